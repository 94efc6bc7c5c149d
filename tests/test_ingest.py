"""Ingestion tests using synthetic files on disk, some of which are deliberately corrupted."""

import codecs
import csv
import hashlib
import io
import json
import random
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymap import datasets
from tallymap.ingest import conversion, guessing
from tallymap.ingest.jobs import (
    convert_guessed_encodings,
    load_encoded_vote_files,
    quarantine_bad_records,
)
from tallymap.sinks.tables import Table
from tallymap.sources import csv_files
from tallymap.sources.csv_files import file_report, is_usable, scan_csv
from tallymap.sources.encodings import aligned_block_bytes
from tallymap.sources.files import OVERLAP_BYTES, Folder
from tests import brute_force, samples
from tests.brute_force import VOTE_HEADER
from tests.expectations import assert_same_rows, rows

VOTES_CSV = samples.to_csv_text(
    VOTE_HEADER, [(2020, 1, 3, "PREFEITO", 11, "JOÃO", 7, "Nº 1", "Vila Açu")]
)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    content=st.lists(
        st.sampled_from(b"\x00\n\rA\x80\xa0\xc3\xd8\xdc\xe2\xf0\x9f"), max_size=40
    ).map(bytes),
    codec=st.sampled_from(["utf-8", "utf-16-le", "utf-16-be", "utf-32-le", "cp1252"]),
)
def test_block_decoding_matches_whole_file_decoding(content, codec):
    def decode(data):
        return data.decode(codec, "replace").replace("\r\n", "\n")

    blocks = [
        aligned_block_bytes(
            content[start : start + 8 + OVERLAP_BYTES],
            start,
            min(8, len(content) - start),
            codec,
        )
        for start in range(0, len(content), 8)
    ]
    assert b"".join(blocks) == content
    assert "".join(map(decode, blocks)) == decode(content)


@pytest.mark.parametrize("block_bytes", [8, 30])
def test_scan_csv_handles_arbitrary_block_boundaries(spark, tmp_path, block_bytes):
    records = [("\ufeffé" * (n % 4), '"\r\n\n,' * (n % 7), str(n)) for n in range(60)]
    content = (
        codecs.BOM_UTF8
        + (
            "\r\n" * 20 + samples.to_csv_text(["a", "long\nname", "c"], records)
        ).encode()
    )
    files = Folder.open(
        spark, samples.write_files(tmp_path, {"x.csv": content}), block_bytes
    )
    scan = scan_csv(files, ["C", "LONG\nNAME", "A"]).where(is_usable())
    _, _, parsed = brute_force.read_csv(content, ["C", "LONG\nNAME", "A"])
    expected = [(record_no, *values) for record_no, _, _, values in parsed]
    assert_same_rows(rows(scan.select("record_no", *scan.columns[-3:])), expected)


def test_stray_quote_does_not_corrupt_other_records(cramped_spark, tmp_path):
    lines = ["a;b", '1;5" tall', *(f"{record_no};x" for record_no in range(2, 200))]
    files = datasets.folder(
        cramped_spark, samples.write_files(tmp_path, {"x.csv": "\n".join(lines)})
    )
    scan = scan_csv(files, ["A", "B"], separator=";")
    assert rows(file_report(scan)) == [("x.csv", "ok", None)]
    expected = [
        (record_no, *line.split(";")) for record_no, line in enumerate(lines[1:], 1)
    ]
    assert_same_rows(
        rows(scan.where(is_usable()).select("record_no", "A", "B")), expected
    )


def record_chunks(content, block_bytes, max_record_bytes):
    offsets = range(0, len(content), block_bytes)
    blocks = [
        (
            content[n : n + block_bytes + OVERLAP_BYTES],
            n,
            min(block_bytes, len(content) - n),
        )
        for n in offsets
    ]
    quote_scans = [
        (offset, csv_files.follow_quotes(*block))
        for offset, block in zip(offsets, blocks)
    ]
    return csv_files.record_chunks(quote_scans, len(content), max_record_bytes)


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('""",,a\r\n', max_size=60), st.booleans(), st.sampled_from([8, 10, 16]))
def test_chunks_align_to_record_boundaries_for_any_quote_placement(
    text, has_bom, block_bytes
):
    def parse_records(data):
        return list(
            filter(None, csv.reader(io.StringIO(data.decode("utf-8-sig"), newline="")))
        )

    content = codecs.BOM_UTF8 * has_bom + text.encode()
    chunks = record_chunks(content, block_bytes, len(content))
    actual = [
        pair
        for first, start, end, _ in chunks
        for pair in enumerate(parse_records(content[start:end]), first)
    ]
    assert actual == list(enumerate(parse_records(content))) and not any(
        chunk.is_set_aside for chunk in chunks
    )
    for _, start, end, _ in chunks:
        assert len(parse_records(content[start:end])) == len(
            parse_records(content[start:end][: block_bytes + 1])
        )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["a,b", '"a\nb",c', '5" x', '"",""', "x" * 45, '"' + 'y""\n' * 12 + '"']
        ),
        max_size=8,
    ),
    st.sampled_from([None, '"never', 'a,"""b', "z" * 9 + ',"']),
    st.sampled_from([8, 10, 16, 30]),
)
def test_chunking_recovers_after_oversized_record_or_unclosed_quote(
    lines, unclosed, block_bytes
):
    lines = ["head", *lines, *([unclosed, *['1,""', '2""'] * 9] if unclosed else [])]
    content = "".join(f"{line}\n" for line in lines).encode()
    starts = [0, *accumulate(len(line) + 1 for line in lines)]
    chunks = record_chunks(content, block_bytes, 40)
    assert [chunk.end for chunk in chunks] == [
        *(starts[chunk.first_record] for chunk in chunks[1:]),
        len(content),
    ]
    oversized = [
        (n, starts[n], starts[n + 1])
        for n, line in enumerate(lines)
        if len(line) > 40 or line == unclosed
    ]
    assert [chunk[:3] for chunk in chunks if chunk.is_set_aside] == oversized
    assert all(
        chunk.is_set_aside or chunk.end - chunk.start <= block_bytes + 40
        for chunk in chunks
    )


def test_stray_quotes_and_quoted_newlines_parse_consistently_across_block_sizes(
    spark, tmp_path
):
    rng = random.Random(0)
    fields = ["x", '5" x', '"a\nb"', '"a""\r\n,"', '"a"b"', 'x""', '""', "", "é"]
    file_lines = {
        n: [
            ",".join(rng.choices(fields, k=rng.choice([2, 2, 2, 3])))
            for _ in range(100)
        ]
        for n in range(6)
    }
    contents = {
        f"{n}.csv": "\n".join(["a,b", *lines, '"never closed\n1,2' * (n % 2)])
        for n, lines in file_lines.items()
    }
    expected = [
        (path, record_no, n_fields, *values)
        for path, text in contents.items()
        for record_no, n_fields, _, values in brute_force.read_csv(
            text.encode(), ["A", "B"]
        )[2]
    ]
    for block_bytes in (8, 50, 256, 10_000):
        scan = scan_csv(
            Folder.open(spark, samples.write_files(tmp_path, contents), block_bytes),
            ["A", "B"],
        )
        actual = scan.where("record_no > 0").select(
            "file_path", "record_no", "n_fields", "A", "B"
        )
        assert_same_rows(rows(actual), expected)


def test_unreadable_files_are_reported_without_blocking_other_files(spark, tmp_path):
    contents = {
        "small.csv": VOTES_CSV,
        "large.csv": VOTES_CSV * 9,
        "small_gone.csv": VOTES_CSV,
        "large_gone.csv": VOTES_CSV * 9,
    }
    input_dir = Path(
        samples.write_files(
            tmp_path / "in", {**contents, "large_cut.csv": VOTES_CSV * 4000}
        )
    )
    files = Folder.open(spark, str(input_dir), 512)
    for name in ("small_gone.csv", "large_gone.csv"):
        (input_dir / name).unlink()
    (input_dir / "large_cut.csv").write_text(VOTES_CSV * 3999)
    unreadable = {"small_gone.csv", "large_gone.csv", "large_cut.csv"}

    report = conversion.convert_files(files, str(tmp_path / "out")).collect()
    assert {
        row.file_path for row in report if not row.ok and row.error
    } == unreadable and len(report) == 5
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "small_utf8.csv",
        "large_utf8.csv",
    }
    statuses = dict(
        rows(file_report(scan_csv(files, VOTE_HEADER)).select("file_path", "status"))
    )
    assert statuses == {
        "small.csv": "ok",
        "large.csv": "ok",
        **dict.fromkeys(unreadable, "unreadable"),
    }
    assert dict(rows(conversion.decode_files(files)[1])) == dict.fromkeys(
        unreadable, "unreadable"
    )
    with pytest.raises(Exception, match="small_gone"):
        files.small().collect()


def test_conversion_preserves_input_and_isolates_file_failures(spark, tmp_path):
    text = "JOÃO – Açu\r\n"
    originals = {
        f"{codec}.csv": text.encode(codec)
        for codec in ("utf-8-sig", "utf-16", "cp1252")
    }
    originals |= {"blocked.csv": b"x", "binary.csv": b"\x00"}
    input_dir = samples.write_files(tmp_path / "in", originals)
    output_dir = tmp_path / "out"
    samples.write_files(
        output_dir,
        {
            "blocked_utf8.csv/obstacle": "",
            ".cp1252_utf8.csv.0.draft": "left by a killed run",
        },
    )
    for _ in range(2):
        report = {
            row.file_path: row
            for row in conversion.convert_folder(
                spark, input_dir, str(output_dir)
            ).collect()
        }

    assert {path for path, row in report.items() if not row.ok and row.error} == {
        "blocked.csv",
        "binary.csv",
    }
    written = {
        path.name: path.read_bytes() for path in output_dir.iterdir() if path.is_file()
    }
    assert written == {
        row.target_name: "JOÃO – Açu\n".encode() for row in report.values() if row.ok
    }
    assert len(written) == 3
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "in").iterdir()
    } == originals


def test_load_skips_converted_copy_of_source_file(spark, tmp_path):
    files = {
        "a.csv": VOTES_CSV.encode("cp1252"),
        "a_utf8.csv": VOTES_CSV.replace("\r", ""),
        "b.csv": VOTES_CSV.encode("utf-16"),
        "b_utf8.csv": VOTES_CSV.replace(",7,", ",100,"),
        "c.csv": b"\x00",
        "d.csv": "x,y\n",
    }
    samples.write_files(tmp_path / "encoded_files", files)
    totals = load_encoded_vote_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(totals) == [(2020, "PREFEITO", "JOÃO", 3, 114)]
    skipped = (
        Table(spark, tmp_path / "out", "vote_records_skipped")
        .read()
        .select("file_path", "status")
    )
    assert dict(rows(skipped)) == {
        "a_utf8.csv": "converted_copy",
        "c.csv": "not_text",
        "d.csv": "missing_columns",
    }


def test_quarantine_preserves_raw_record_text(spark, tmp_path):
    long_record = '1,2,3,"a ""b""\nc",5,6,7,8,9,'
    short_record = '"2020",1'
    samples.write_files(
        tmp_path / "csv_files",
        {"votes/a.csv": f"{VOTES_CSV}{long_record}\r\n\r\n{short_record}"},
    )
    quarantine_bad_records(spark, str(tmp_path), str(tmp_path / "out"))
    quarantined = (
        Table(spark, tmp_path / "out", "bad_records")
        .read()
        .select("record_no", "action", "text")
    )
    assert_same_rows(
        rows(quarantined), [(2, "skipped", long_record), (3, "padded", short_record)]
    )


def test_detection_distinguishes_similar_encodings(spark, tmp_path):
    portuguese = (
        "2020,1,4,PREFEITO,22,SEBASTIÃO MAGALHÃES SIMÕES,9,GINÁSIO,Vila Açu\r\n" * 30
    )
    russian = (
        "Результаты голосования по избирательным участкам города были опубликованы вчера вечером. "
        * 20
    )
    files = {
        "western": (VOTES_CSV + portuguese).encode("cp1252"),
        "cyrillic": russian.encode("cp1251"),
        "unmarked": (VOTES_CSV * 10).encode("utf-16-le"),
        "wide": VOTES_CSV.encode("utf-32"),
        "marked": VOTES_CSV.encode("utf-16"),
        "plain": VOTES_CSV,
        "noise": bytes(range(256)) * 9 + b"\x00",
    }
    detections = guessing.guess_encodings(
        datasets.folder(spark, samples.write_files(tmp_path, files))
    ).collect()
    assert {row.file_path: row.encoding for row in detections} == dict(
        zip(files, ["cp1252", "cp1251", "utf-16-le", "utf-32", "utf-16", "utf-8", None])
    )
    assert all(0 <= row.confidence <= 1 for row in detections)


def test_detection_lowers_confidence_for_corrupt_escaped_or_ambiguous_text(
    spark, tmp_path
):
    files = {
        "damaged": b"\xff".join([VOTES_CSV.encode()] * 2),
        "escaped": b"plain \x1b[1m text",
        "short": b"CR\xc8ME",
    }
    detections = guessing.guess_encodings(
        datasets.folder(spark, samples.write_files(tmp_path, files))
    ).collect()
    corrupt, escaped, ambiguous = sorted(detections)
    assert corrupt.encoding == "utf-8" and corrupt.confidence < 1
    assert escaped.confidence < 1 and ambiguous.confidence == 0.5


def test_detection_distinguishes_encodings_of_short_name_lists(spark, tmp_path):
    names_by_codec = {
        "cp1255": "דוד כהן,שרה לוי,משה מזרחי,רחל פרץ",
        "koi8-r": "ИВАН ПЕТРОВ,АННА СМИРНОВА,ОЛЕГ КОЗЛОВ",
        "gbk": "王伟,李娜,张敏,刘洋,陈静",
        "euc_kr": "김민준,이서연,박지훈",
        "cp1257": "ŠARŪNAS ŽUKAS,GIEDRĖ ČEPAITĖ,KĘSTUTIS",
        "cp1256": "محمد علي,فاطمة حسن,خالد يوسف",
    }
    files = {
        codec: f"nome\n{text}\n".encode(codec) for codec, text in names_by_codec.items()
    }
    detections = guessing.guess_encodings(
        datasets.folder(spark, samples.write_files(tmp_path, files))
    ).collect()
    assert {row.file_path: row.encoding for row in detections} == {
        codec: codec for codec in names_by_codec
    }


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_conversion_from_detected_encoding_preserves_non_ascii_text(
    request, session, tmp_path
):
    portuguese = ["JOÃO SIMÕES", "PRAÇA DA SÉ", "GINÁSIO Nº 1"]
    names_by_codec = dict.fromkeys(
        ("cp850", "cp1252", "utf-8", "utf-16-le", "utf-16-be", "utf-32"), portuguese
    )
    names_by_codec |= dict.fromkeys(
        ("iso-2022-jp", "shift_jis"), ["ジョアン ソウザ", "プラサ", "ガッコウ"]
    )
    names_by_codec |= {
        "cp1250": ["JIŘÍ ČECH", "ŁÓDŹ", "MĚSTO"],
        "cp1251": ["Жоао Симоес", "Школа", "Порто"],
    }
    texts = {
        codec: "".join(f'"{names[n % 3]}",{n}\r\n' for n in range(90))
        for codec, names in names_by_codec.items()
    }
    archive = [
        (f"archive/{codec}.csv", text.encode(codec)) for codec, text in texts.items()
    ]
    data_dir = samples.write_tables(
        tmp_path,
        legacy_files=archive,
        encoded_files=[("archive/utf-8.csv", b"\0\1\2\3")],
    )

    report = convert_guessed_encodings(
        request.getfixturevalue(session), data_dir, str(tmp_path / "out")
    )
    expected = [
        ("legacy_files", f"archive/{codec}.csv", codec, True) for codec in texts
    ]
    expected.append(("encoded_files", "archive/utf-8.csv", None, False))
    assert_same_rows([row[:4] for row in rows(report)], expected)
    for codec, text in texts.items():
        assert (
            tmp_path / f"out/legacy_files/archive/{codec}_utf8.csv"
        ).read_bytes() == text.replace("\r", "").encode()


def test_conversion_from_detected_encoding_yields_vote_files_with_expected_checksums(
    spark, data_dir
):
    contents = {
        name: brute_force.read_archive(data_dir, name)
        for name in ("encoded_files", "legacy_files")
    }
    report = convert_guessed_encodings(spark, data_dir).collect()
    assert len(report) == sum(map(len, contents.values())) and sum(
        row.ok for row in report
    ) > 0.9 * len(report)
    for row in filter(lambda row: row.ok, report):
        text = (
            contents[row.source][row.file_path]
            .decode(row.encoding, "replace")
            .removeprefix("\ufeff")
        )
        assert (
            row.sha256
            == hashlib.sha256(
                text.replace("\r\n", "\n").replace("\r", "\n").encode()
            ).hexdigest()
        )
        assert not text or "NR_TURNO" in text.upper()
