"""The file jobs restated with Python's own codecs, csv and json modules, one whole file at a time.

Each function takes a data folder and returns the rows that the job of the same name must return.
"""

import codecs
import csv
import hashlib
import io
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

PLACE_HEADER = "NAME ZONA LOCALIDADE ENDERECO BAIRRO LATITUDE LONGITUDE".split()
VOTE_HEADER = (
    "ANO_ELEICAO NR_TURNO NR_SECAO DS_CARGO NR_VOTAVEL NM_VOTAVEL QT_VOTOS NM_LOCAL_VOTACAO NM_MUNICIPIO"
).split()
HEADERS = {"places": PLACE_HEADER, "votes": VOTE_HEADER}
ENCODING_SAMPLE_BYTES = 524288


def match_key(text):
    decomposed = unicodedata.normalize("NFD", (text or "").upper())
    plain = "".join(
        character for character in decomposed if unicodedata.category(character) != "Mn"
    )
    return re.sub(r"[^\S\x1c-\x1f]+", " ", plain).strip(" ")


def parse_coordinate(text):
    number = re.match(
        r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        str(text).replace(",", ".", 1),
    )
    return float(number[0]) if number and math.isfinite(float(number[0])) else None


def parse_integer(text, bits=32):
    number = re.fullmatch(r"(-?[0-9]+)(\.0+)?", text or "")
    return (
        int(number[1])
        if number and -(2 ** (bits - 1)) <= int(number[1]) < 2 ** (bits - 1)
        else None
    )


def normalize_zone(text):
    digits = re.fullmatch(r"([0-9]+)(\.0+)?", text or "")
    return digits and str(int(digits[1]))


def haversine_metres(a, b):
    (north_a, east_a), (north_b, east_b) = (
        map(math.radians, point) for point in (a, b)
    )
    across = (
        math.cos(north_a) * math.cos(north_b) * math.sin((east_b - east_a) / 2) ** 2
    )
    return math.floor(
        2
        * 6371000
        * math.asin(min(1, math.sin((north_b - north_a) / 2) ** 2 + across) ** 0.5)
        + 0.5
    )


def read_archive(data_dir, name):
    return dict(zip(*pq.read_table(f"{data_dir}/{name}.parquet").to_pydict().values()))


def is_valid(content, encoding, final=True):
    try:
        codecs.getincrementaldecoder(encoding)().decode(content, final)
    except UnicodeDecodeError:
        return False
    return True


def encoding_of(content):
    sample = content[:ENCODING_SAMPLE_BYTES]
    if sample[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return "utf-16"
    if b"\0" in sample:
        return None
    if sample.startswith(codecs.BOM_UTF8) or is_valid(
        sample, "utf-8", final=len(content) <= ENCODING_SAMPLE_BYTES
    ):
        return "utf-8"
    return "cp1252"


def likeliest_encoding(content):
    """As ``encoding_of``, but a few stray bytes do not make cp1252 of a text whose other special letters are UTF-8."""
    special = [
        letter
        for letter in content[:ENCODING_SAMPLE_BYTES].decode(errors="replace")
        if not letter.isascii()
    ]
    is_mostly_valid = 2 * special.count("\ufffd") <= len(special)
    return (
        "utf-8"
        if encoding_of(content) == "cp1252" and is_mostly_valid
        else encoding_of(content)
    )


def convert_to_utf8(content, detect=encoding_of):
    encoding = detect(content)
    if encoding is None:
        return None
    text = content.decode("utf-8-sig" if encoding == "utf-8" else encoding, "replace")
    return re.sub("\r\n?", "\n", text).encode()


def read_csv(content, required):
    """A file's status, its missing columns, and ``(record_no, n_fields, n_expected, values)`` of its records."""
    if not content:
        return "empty", None, []
    if not is_valid(content, "utf-8"):
        return "not_utf8", None, []
    header, *records = [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ] or [[]]
    names = [name.upper() for name in header]
    if missing := [name for name in required if name not in names]:
        return "missing_columns", ",".join(missing), []
    parsed = []
    for number, fields in enumerate(records, 1):
        values = [(fields + [""] * len(names))[names.index(name)] for name in required]
        values = [
            None if value in ("", "NA", "N/A", "NULL", "NaN") else value
            for value in values
        ]
        parsed.append((number, len(fields), len(names), values))
    return "ok", None, parsed


def read_csv_folder(data_dir, kind):
    files = sorted(read_archive(data_dir, "csv_files").items())
    return {
        path: read_csv(data, HEADERS[kind])
        for path, data in files
        if re.fullmatch(rf"{kind}/[^/]*\.csv", path)
    }


def parse_vote_rows(records):
    for number, n_fields, n_expected, values in records:
        year, round_, section, office, choice, name, votes, *place = values
        if n_fields <= n_expected:
            contest = (
                parse_integer(year),
                parse_integer(round_),
                parse_integer(section),
                office,
            )
            yield number, *contest, parse_integer(choice), name, parse_integer(
                votes, 64
            ), *place


def detect_file_encodings(data_dir):
    for path, content in read_archive(data_dir, "encoded_files").items():
        encoding = encoding_of(content)
        has_mark = content.startswith(
            (codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
        )
        yield path, len(content), encoding, has_mark, encoding and is_valid(
            content, encoding
        )


def convert_files_to_utf8(data_dir):
    for path, content in read_archive(data_dir, "encoded_files").items():
        text = convert_to_utf8(content)
        if text is None:
            yield path, None, False, None, None, None, None
            continue
        name = re.sub(r"(\.[^.]*)?\Z", r"_utf8\1", path.rpartition("/")[2], count=1)
        digest = hashlib.sha256(text).hexdigest()
        yield path, encoding_of(content), True, name, len(
            text
        ), digest, text.decode().count("\ufffd")


def load_encoded_vote_files(data_dir):
    lines = defaultdict(list)
    for path, content in read_archive(data_dir, "encoded_files").items():
        if path.endswith(".csv"):
            for row in parse_vote_rows(
                read_csv(convert_to_utf8(content), VOTE_HEADER)[2]
            ):
                lines[row[1], row[4], row[6]].append(row[7] or 0)
    return [(*line, len(votes), sum(votes)) for line, votes in lines.items()]


def check_file_headers(data_dir):
    checked = read_csv_folder(data_dir, "places") | read_csv_folder(data_dir, "votes")
    return [
        (path, *checked.get(path, ("ignored", None))[:2])
        for path in read_archive(data_dir, "csv_files")
    ]


def scan_place_files(data_dir):
    for path, (_, _, records) in read_csv_folder(data_dir, "places").items():
        for (
            number,
            n_fields,
            n_expected,
            (name, zone, *texts, latitude, longitude),
        ) in records:
            if n_fields <= n_expected:
                yield path, number, name, normalize_zone(
                    zone
                ), *texts, parse_coordinate(latitude), parse_coordinate(longitude)


def scan_vote_files(data_dir):
    return [
        (path, *row)
        for path, file in read_csv_folder(data_dir, "votes").items()
        for row in parse_vote_rows(file[2])
    ]


def quarantine_bad_records(data_dir):
    for path, (_, _, records) in (
        read_csv_folder(data_dir, "places") | read_csv_folder(data_dir, "votes")
    ).items():
        for number, n_fields, n_expected, _ in records:
            if n_fields != n_expected:
                yield path, number, n_fields, n_expected, (
                    "skipped" if n_fields > n_expected else "padded"
                )


def stream_vote_files(data_dir):
    for path, (status, _, records) in read_csv_folder(data_dir, "votes").items():
        votes = [row[7] or 0 for row in parse_vote_rows(records)]
        yield path, status == "ok", len(votes), len(records) - len(votes), sum(votes)


def sum_votes_by_place(listed, delivered):
    """Number the first of each ``(name, municipality)``, and total ``(votes, name, municipality)`` for it."""
    places, votes = {}, defaultdict(list)
    for name, municipality in listed:
        places.setdefault(
            (match_key(name), match_key(municipality)),
            (len(places) + 1, name, municipality),
        )
    for count, name, municipality in delivered:
        votes[match_key(name), match_key(municipality)].append(count or 0)
    return [(*place, len(votes[key]), sum(votes[key])) for key, place in places.items()]


def load_star_from_csv(data_dir):
    listed = [(row[2], row[4]) for row in scan_place_files(data_dir)]
    return sum_votes_by_place(listed, [row[-3:] for row in scan_vote_files(data_dir)])


def publish_site_from_downloads(data_dir):
    def records(collection, pattern, header):
        files = [
            data
            for path, data in sorted(read_archive(data_dir, collection).items())
            if re.fullmatch(pattern, path)
        ]
        texts = [convert_to_utf8(data, likeliest_encoding) for data in files]
        return [
            record
            for text in texts
            for record in read_csv(text, header)[2]
            if record[1] <= record[2]
        ]

    places, tuples = {}, defaultdict(Counter)
    for *_, (name, zone, municipality, _, area, _, _) in records(
        "csv_files", r"places/[^/]*\.csv", PLACE_HEADER
    ):
        place = municipality, name, area or "", normalize_zone(zone) or ""
        places.setdefault((match_key(name), match_key(municipality)), place)
    delivered = records("csv_files", r"votes/[^/]*\.csv", VOTE_HEADER)
    delivered += records("encoded_files", ".*", VOTE_HEADER)
    for (
        _,
        year,
        _,
        section,
        office,
        _,
        candidate,
        votes,
        name,
        municipality,
    ) in parse_vote_rows(delivered):
        place = places.get((match_key(name), match_key(municipality)))
        if place and None not in place and section is not None:
            tuples[place][section, year, office, candidate] += votes or 0
    for index, (place, totals) in enumerate(sorted(tuples.items())):
        counts = len({line[0] for line in totals}), len(totals), totals.total()
        yield index // 200 + 1, index % 200 + 1, *map(str.strip, place), *counts


def parse_json(body, expected_type):
    def refuse(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def read_published_folders(data_dir):
    """The declared number of shards, and the parsed shards by number, of each folder."""
    declared, shards = {}, defaultdict(dict)
    for path, body in read_archive(data_dir, "json_files").items():
        folder, _, name = path.rpartition("/")
        if name == "manifesto.json":
            count = (parse_json(body, dict) or {}).get("total_arquivos")
            declared[folder] = count if type(count) is int and count >= 0 else None
        elif number := re.fullmatch(r"dados_votos_([1-9][0-9]*)\.json", name):
            shards[folder][int(number[1])] = parse_json(body, list)
    return {
        folder: (declared.get(folder), shards[folder])
        for folder in {*declared, *shards}
    }


def flatten_documents(documents, place_keys, sections_key, section_key, entries_key):
    for position, document in enumerate(documents or [], 1):
        for section in (document or {}).get(sections_key) or []:
            for entry in (section or {}).get(entries_key) or []:
                point = parse_coordinate(document.get("lat")), parse_coordinate(
                    document.get("lng")
                )
                yield (
                    position,
                    *map(document.get, place_keys),
                    *point,
                    section.get(section_key),
                ), entry


def check_shard_manifests(data_dir):
    for folder, (declared, shards) in read_published_folders(data_dir).items():
        present = [
            documents
            for number, documents in shards.items()
            if number <= (declared or 0)
        ]
        n_valid = sum(documents is not None for documents in present)
        counts = (
            n_valid,
            len(present) - n_valid,
            (declared or 0) - len(present),
            len(shards) - len(present),
        )
        yield folder, declared, *counts, declared == n_valid


def read_compact_shards(data_dir):
    for folder, (declared, shards) in read_published_folders(data_dir).items():
        for number, documents in shards.items():
            if number <= (declared or 0):
                for place, entry in flatten_documents(
                    documents, "mnbz", "s", "sec", "v"
                ):
                    yield folder, number, *place, *((entry or []) + [None] * 4)[:4]


def read_keyed_trees(data_dir):
    for path, body in read_archive(data_dir, "json_files").items():
        name = path.rpartition("/")[2]
        if name == "dados_votos.json":
            shape = "map"
            keys = ("nome", None, None, None)
            section_key = "numero_secao"
        elif re.fullmatch(r"votos_.*\.json", name):
            shape = "verbose"
            keys = ("nome", "municipio", "bairro", "zona")
            section_key = "secao"
        else:
            continue
        for place, entry in flatten_documents(
            parse_json(body, list), keys, "secoes", section_key, "votos"
        ):
            yield path, shape, *place, *map(
                (entry or {}).get, ("ano", "cargo", "candidato", "qtd")
            )


def migrate_verbose_trees(data_dir):
    def trimmed(values):
        return (value.strip() if isinstance(value, str) else value for value in values)

    folders = defaultdict(lambda: defaultdict(list))
    entries = sorted(read_keyed_trees(data_dir), key=lambda r: r[0])
    for path, shape, _, name, municipality, area, zone, lat, lng, *entry in entries:
        if shape == "verbose" and None not in (name, municipality, entry[0]):
            folders[path.rpartition("/")[0]][
                municipality, name, area or "", zone or ""
            ].append((lat, lng, entry))
    for folder, documents in folders.items():
        for index, (place, own) in enumerate(sorted(documents.items())):
            for *_, entry in own:
                yield folder, index // 200 + 1, index % 200 + 1, *trimmed(place), *own[
                    0
                ][:2], *trimmed(entry)


def dashboard_from_shards(data_dir):
    rows = list(read_compact_shards(data_dir))
    columns = {
        "municipality": 3,
        "neighborhood": 5,
        "zone": 6,
        "section": 9,
        "year": 10,
        "office": 11,
        "candidate": 12,
    }
    for state in pq.read_table(f"{data_dir}/selections.parquet").to_pylist():
        chosen = [
            (index, state[name])
            for name, index in columns.items()
            if state[name] != "TODOS"
        ]
        totals = Counter()
        for row in rows:
            if chosen and all(
                row[index] is not None and str(row[index]) == value
                for index, value in chosen
            ):
                totals[row[10:13]] += row[13] or 0
        order = sorted(
            totals,
            key=lambda line: (
                -totals[line],
                [(value is None, value) for value in line],
            ),
        )
        for position, line in enumerate(order, 1):
            yield state["selection_id"], position, *line, totals[line], totals.total()


def restore_star_from_site(data_dir):
    votes = {
        tuple(map((document or {}).get, "mnbz")): []
        for _, (declared, shards) in sorted(read_published_folders(data_dir).items())
        for number in range(1, (declared or 0) + 1)
        for document in shards.get(number) or []
    }
    for row in read_compact_shards(data_dir):
        votes[row[3:7]].append(row[13] or 0)
    return [
        (number, key[1], key[0], len(votes[key]), sum(votes[key]))
        for number, key in enumerate(votes, 1)
    ]


def build_expected_bundles(data_dir):
    """The documents that each folder's bundle must hold."""
    return {
        folder: [
            document
            for n in sorted(shards)
            if declared is None or n <= declared
            for document in shards[n] or []
        ]
        for folder, (declared, shards) in read_published_folders(data_dir).items()
    }


def bundle_compact_shards(data_dir):
    for folder, documents in build_expected_bundles(data_dir).items():
        for position, document in enumerate(
            (document or {} for document in documents), 1
        ):
            sections = document.get("s") or []
            votes = [
                entry[3] or 0
                for section in sections
                for entry in (section or {}).get("v") or []
            ]
            yield folder, position, *map(document.get, "mnbz"), len(sections), len(
                votes
            ), sum(votes)


def check_municipality_lists(data_dir):
    files = {
        path.rpartition("/")[::2]: body
        for path, body in read_archive(data_dir, "json_files").items()
    }
    for (folder, name), body in files.items():
        if name == "lista_municipios.json":
            listed = {}
            for municipality in sorted(parse_json(body, list) or [], reverse=True):
                listed[
                    f"votos_{re.sub('[^a-z0-9]+', '_', match_key(municipality).lower())}.json"
                ] = municipality
            present = {
                other
                for there, other in files
                if there == folder and re.fullmatch(r"votos_.*\.json", other)
            }
            for tree in {*listed, *present}:
                status = (
                    "missing"
                    if tree not in present
                    else "ok" if tree in listed else "unlisted"
                )
                yield folder, tree, listed.get(tree), status


JOBS = (
    detect_file_encodings,
    convert_files_to_utf8,
    load_encoded_vote_files,
    check_file_headers,
    scan_place_files,
    scan_vote_files,
    quarantine_bad_records,
    stream_vote_files,
    load_star_from_csv,
    publish_site_from_downloads,
    check_shard_manifests,
    read_compact_shards,
    read_keyed_trees,
    migrate_verbose_trees,
    dashboard_from_shards,
    restore_star_from_site,
    bundle_compact_shards,
    check_municipality_lists,
)
