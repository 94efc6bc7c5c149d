"""Helpers for building small test datasets. All data is synthetic, and much of it is deliberately malformed."""

import codecs
import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymap import model
from tests.brute_force import PLACE_HEADER, VOTE_HEADER

SCHEMAS = {
    "raw_places": model.RAW_PLACES_SCHEMA,
    "raw_votes": model.RAW_VOTES_SCHEMA,
    "stored_places": model.PLACES_SCHEMA,
    "stored_votes": model.VOTES_SCHEMA,
    "selections": model.SELECTIONS_SCHEMA,
    "link_labels": model.LINK_LABELS_SCHEMA,
    "csv_files": "file_path string, content binary",
    "encoded_files": "file_path string, content binary",
    "legacy_files": "file_path string, content binary",
    "json_files": "file_path string, body string",
}
_ARROW_TYPES = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}

MUNICIPALITIES = ["Vila Açu"] * 4 + [
    "VILA  ACU",
    "vila açu\xa0",
    "Vila-Açu",
    "Poço d'Água",
    "TODOS",
    "",
    " ",
    None,
]
PLACE_NAMES = [
    *(
        "Escola São João",
        "ESCOLA SĂO JOĂO\t",
        " Escola São João",
        "Escola São Jorge",
        "Escola Nº 1",
        "Escola Nº 2",
    ),
    *('Creche "Sol", anexo', "Posto [Norte]", "Clube\\Sul", "Straße 🗳", "Sé", "", None),
]
MISSPELLINGS = [
    "Escola So Joao",
    "Escola São Joge",
    "Escola N 3",
    "E",
    "Ginásio Desconhecido",
]
NEIGHBORHOODS = ["Centro", "Centro ", "CENTRO", "Zona Rural", "", None]
ADDRESSES = ["Rua A, 1", "RUA  A, 1", "Rua B\nfundos", "Rua C " * 700, "", None] + [
    f"Sítio {n}" for n in range(40)
]
OFFICES = ["Prefeito"] * 3 + ["PREFEITO", "Prefeito ", "Vereador", "", None]
CANDIDATES = [
    "ANA",
    "ANA ",
    "ana",
    "JOÃO",
    "JOĂO",
    "A|B",
    'Zé "do Gás"]',
    "Ａ",
    "🗳",
    "VOTO NULO",
    "",
    None,
]
YEARS = [2020] * 4 + [2022] * 4 + [2016, 0, -1, None]
NUMBERS = [11, 11, 22, 22, 11222, 22001, 33, 95, 96, 95001, 7, -11, None]
LABEL_VALUES = [True, False, None]
POINTS = [
    *[(-5.0 - step / 130, -42.0) for step in range(12)],
    *[(-5.0, -42.0)] * 5,
    *(
        (-5.0001, -42.0002),
        (-42.0, -5.0),
        (10.0, 179.9999),
        (10.0, -179.9999),
        (10.0, 180.0),
        (10.0, -180.0),
    ),
    *(
        (89.9999, 1.0),
        (89.9999, -179.0),
        (90.0, 5.0),
        (85.0, 0.125),
        (0.0, -42.0),
        (-0.0, -0.0),
        (-95.0, -42.0),
    ),
    *(
        (None, -42.0),
        (None, None),
        (math.nan, -42.0),
        (math.inf, -math.inf),
        (-5e7, 1e-7),
    ),
]
COORDINATE_TEXTS = [
    "-5.0003",
    "-5,0006",
    " -5.0009° S",
    "-5.1",
    "-5.2",
    "-5.234,5",
    "+.5e1",
]
COORDINATE_TEXTS += ["1e999", "0", "sem", "", None]


def write_table(folder, name, rows, part=None):
    """Write tuples to the Parquet table ``name``, or to one of its part files if ``part`` is given."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        {
            column: _ARROW_TYPES.get(data_type, data_type)
            for column, data_type in columns
        }
    )
    path = Path(
        folder, f"{name}.parquet", *([f"{part}.parquet"] if part is not None else [])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, path, write_statistics=False)


def write_tables(folder, **tables):
    """Write every table in ``SCHEMAS`` to ``folder``. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return str(folder)


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def to_csv_text(header, records, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue()


def generate_edge_case_tables(seed=0):
    """Generate the input tables from pools of null, blank, near-duplicate, out-of-range and delimiter-heavy values."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_vote_fields():
        counts = [1, 2, 3, 5, 8, 40, 3_000_000_000, 0, -1, None]
        ballot_box_key = (
            choice(YEARS),
            choice([1, 1, 2, None]),
            choice([0, 1, 2, 10, None]),
        )
        return (
            *ballot_box_key,
            choice(OFFICES),
            choice(NUMBERS),
            choice(CANDIDATES),
            choice(counts),
        )

    def make_place():
        zone = choice(
            [
                "31.0",
                "031",
                "9",
                "0",
                "00.00",
                "31.5",
                "-3",
                "9" * 25,
                "S/Z",
                "9\n",
                None,
            ]
        )
        location = choice(MUNICIPALITIES), choice(ADDRESSES), choice(NEIGHBORHOODS)
        return (
            choice(PLACE_NAMES),
            zone,
            *location,
            choice(COORDINATE_TEXTS),
            choice(["-42", "-42,0001", "200", None]),
        )

    def make_vote():
        return (
            *make_vote_fields(),
            choice(PLACE_NAMES + MISSPELLINGS),
            choice([*MUNICIPALITIES, "Lugar Nenhum"]),
        )

    def make_raw_place(line_no):
        name, zone, municipality, *rest = make_place()
        voters = choice(
            ["412.0", "1.27", "19.999", "20.9", "0", "1234567", "1.2345", "x", None]
        )
        source_file = choice(["2020.csv", "2022.csv", "Z.csv", "é.csv"])
        return source_file, line_no, name, None, zone, municipality, None, voters, *rest

    def make_timestamp():
        start_time = datetime(2022, 10, 2, 17, 55)
        return choice(
            [
                None,
                *(
                    start_time + timedelta(minutes=minutes)
                    for minutes in (0, 5, 14, 9000)
                ),
            ]
        )

    place_ids = [-3, 0, *range(1, 56), 2**40]
    stored_places = [
        (
            place_id,
            choice(PLACE_NAMES),
            choice(["9", "31", "31 ", "", None]),
            choice(MUNICIPALITIES),
            choice(ADDRESSES),
        )
        + (choice(NEIGHBORHOODS), *POINTS[index % len(POINTS)])
        for index, place_id in enumerate(place_ids)
    ]
    stored_places += [
        (100 + index, *place[1:6], *choice(POINTS))
        for index, place in enumerate(stored_places[:12])
    ]
    referenced_ids = (
        [place[0] for place in stored_places if place[0] % 9 != 4] + [7] * 25 + [999]
    )
    stored_votes = [(choice(referenced_ids), *make_vote_fields()) for _ in range(2500)]

    raw_votes = [
        (choice(["a.csv", "B.csv", "c.csv"]), line_no, *make_vote(), make_timestamp())
        for line_no in range(2500)
    ]
    resent = [row[2:-1] for row in raw_votes[:20]]
    swapped = [(*row[:3], row[5], row[4], row[3], *row[6:]) for row in resent]
    for name, records in (
        ("x.csv", resent),
        ("W.csv", resent[::-1]),
        ("y.csv", resent * 2),
        ("z.csv", swapped),
    ):
        raw_votes += [
            (name, line_no, *record, make_timestamp())
            for line_no, record in enumerate(records)
        ]

    filter_options = (
        *(
            ["2020", "2022", "02020", "0"],
            ["Vila Açu", "Vila Açu ", ""],
            ["9", "31", ""],
            ["Centro", ""],
        ),
        *(["Prefeito", "Prefeito "], ["0", "1", "1.0"], ["ANA", "A|B", ""]),
    )
    selections = [(0, *["TODOS"] * 7, 7)] + [
        (
            selection_id,
            *(
                choice(values) if rng.random() < 0.2 else "TODOS"
                for values in filter_options
            ),
            choice([None, 7, 8, 999]),
        )
        for selection_id in range(1, 40)
    ]
    return {
        "raw_places": [make_raw_place(line_no) for line_no in range(130)],
        "raw_votes": raw_votes,
        "stored_places": stored_places,
        "stored_votes": stored_votes + stored_votes[:40],
        "selections": selections,
        "link_labels": [
            (
                label_id,
                choice(MUNICIPALITIES),
                choice(PLACE_NAMES + MISSPELLINGS),
                choice(PLACE_NAMES),
                choice(LABEL_VALUES),
            )
            for label_id in range(60)
        ],
        "csv_files": list(_generate_csv_files(make_place, make_vote).items()),
        "encoded_files": list(_generate_encoded_files(make_vote).items()),
        "json_files": list(_generate_json_files(choice).items()),
    }


def _generate_csv_files(make_place, make_vote):
    def make_votes_csv(n_records=25, **dialect):
        return to_csv_text(
            VOTE_HEADER, [make_vote() for _ in range(n_records)], **dialect
        )

    places_csv = to_csv_text(PLACE_HEADER, [make_place() for _ in range(30)])
    reordered_header = ["icon", *map(str.title, PLACE_HEADER[::-1]), "name"]
    reordered_csv = to_csv_text(
        reordered_header, [(1, *make_place()[::-1], 2) for _ in range(30)]
    )
    numeric_edge_cases = '2022.0,1,12a,NA,2147483648,"N/A",9223372036854775808,NULL,NaN\n-0,01,1.,x,+1,na,-7.00,"",Vila Açu\n'
    texts = {
        "places/b.csv": places_csv
        + '\n\r\nLinha Longa,1,"a,b",c,d,1,2,\nCurta,9\n \n""\n',
        "places/A.csv": "\ufeff\n\n" + reordered_csv.rstrip(),
        "places/padded.csv": places_csv.replace("ZONA", " ZONA", 1),
        "places/old/c.csv": places_csv,
        "places/d.CSV": places_csv,
        "votes/a.csv": make_votes_csv(lineterminator="\n")
        + numeric_edge_cases
        + ",,,,,,,,,\n2022,1\n",
        "votes/b.csv": "\ufeff" + make_votes_csv(quoting=csv.QUOTE_ALL),
        "votes/_c d%20[1].csv": make_votes_csv(),
        "votes/header_only.csv": make_votes_csv(0),
        "votes/semicolons.csv": make_votes_csv(delimiter=";"),
        "votes/blank.csv": "\r\n" * 400,
        "votes/mark_only.csv": "\ufeff",
        "votes/empty.csv": "",
        "votes/a.csv.bak": make_votes_csv(),
    }
    return {
        **{path: text.encode() for path, text in texts.items()},
        "votes/latin.csv": make_votes_csv().encode() + b"JO\xc3O\n",
    }


def _generate_encoded_files(make_vote):
    def make_votes_csv(line_end="\r\n"):
        return to_csv_text(
            VOTE_HEADER, [make_vote() for _ in range(25)], lineterminator=line_end
        )

    return {
        "inbox/plain.csv": make_votes_csv("\n").encode(),
        "inbox/marked.rev2.csv": codecs.BOM_UTF8
        + make_votes_csv().encode()
        + b"2022,1,1,x,11,A\xc3A\xf0\x9f\x97,5,x,y\xe2\x82",
        "inbox/little.csv": codecs.BOM_UTF16_LE
        + make_votes_csv().encode("utf-16-le")
        + b"\x00\xd8A\x00B",
        "inbox/big.csv": codecs.BOM_UTF16_BE + make_votes_csv("\r").encode("utf-16-be"),
        "inbox/western.csv": make_votes_csv().encode("cp1252", "replace")
        + b"2022,1,1,x,11,\x80\x81,5,x,y",
        "inbox/cut.csv": make_votes_csv().encode() + b"\xc3",
        "inbox/notes.txt": make_votes_csv().encode(),
        "inbox/other_columns.csv": b"a,b\n1,2\n",
        "inbox/image.csv": b"\x89PNG\x00\x01" * 200,
        "inbox/marked_zero.csv": codecs.BOM_UTF8 + b"a\x00",
        "inbox/empty.csv": b"",
        "inbox/v1.0/README": "\ufeff\ufeffolá\r\r\n\ufffd".encode(),
        "later/plain.csv": make_votes_csv().encode(),
    }


def _generate_json_files(choice):
    def make_places_json(
        place_keys, sections_key, section_key, entries_key, as_objects, **options
    ):
        def make_entry():
            values = [
                choice(YEARS),
                choice(OFFICES),
                choice(CANDIDATES),
                choice([0, 7, 3_000_000_000, None]),
            ]
            return (
                dict(zip(("ano", "cargo", "candidato", "qtd"), values))
                if as_objects
                else values
            )

        def make_document():
            place_values = (
                choice(PLACE_NAMES),
                choice(MUNICIPALITIES),
                choice(NEIGHBORHOODS),
                choice(["9", "31", ""]),
            )
            sections = [
                {
                    section_key: choice(["0", "1", None]),
                    entries_key: [make_entry() for _ in range(4)],
                }
                for _ in range(2)
            ]
            point = {
                "lat": choice([-5.25, 0, -5e-7, "-5,5", "x", None]),
                "lng": -42.0123456,
            }
            return {
                **dict(zip(place_keys, place_values)),
                **point,
                sections_key: [*sections, {section_key: "5"}, None],
            }

        return json.dumps(
            [
                {},
                *(make_document() for _ in range(6)),
                None,
                {sections_key: None},
                make_document(),
            ],
            **options,
        )

    def make_shard():
        return make_places_json(
            "nmbz",
            "s",
            "sec",
            "v",
            as_objects=False,
            ensure_ascii=choice([True, False]),
        )

    verbose_json = make_places_json(
        ("nome", "municipio", "bairro", "zona"),
        "secoes",
        "secao",
        "votos",
        as_objects=True,
        indent=2,
    )
    invalid_manifests = [
        '{"total_arquivos": "1"}',
        '{"total_arquivos": -1}',
        '{"total_arquivos": 1} x',
        "{",
        "[1]",
        "{}",
    ]
    return {
        "a/manifesto.json": '{"total_arquivos": 2}',
        **{
            f"a/dados_votos_{number}.json": make_shard()
            for number in (1, 2, 3, "01", 0)
        },
        "b/c/manifesto.json": '{"total_arquivos": 10, "x": 1}',
        "b/c/dados_votos_1.json": make_shard()[:-1],
        "b/c/dados_votos_2.json": make_shard() + "]",
        "b/c/dados_votos_3.json": " [ ]\n",
        "b/c/dados_votos_4.json": '{"m": "Vila Açu"}',
        "b/c/dados_votos_5.json": "",
        "b/c/dados_votos_6.json": '[],"x":1',
        "b/c/dados_votos_7.json": f"{make_shard()},{make_shard()}",
        "b/c/dados_votos_10.json": make_shard(),
        "unlisted/dados_votos_1.json": make_shard(),
        "nothing/manifesto.json": '{"total_arquivos": 0}',
        **{
            f"bad{index}/manifesto.json": text
            for index, text in enumerate(invalid_manifests)
        },
        **{f"bad{index}/dados_votos_1.json": make_shard() for index in range(3)},
        "d/votos_vila_acu.json": verbose_json,
        "d/votos_cut.json": verbose_json[: len(verbose_json) // 2],
        "d/lista_municipios.json": '["Vila Açu", "VILA ACU", "PORTO BELO"]',
        "e/dados_votos.json": make_places_json(
            ("nome",), "secoes", "numero_secao", "votos", as_objects=True, indent=4
        ),
    }
