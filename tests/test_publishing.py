"""Byte-level tests of the published files."""

import hashlib
import json
from collections import Counter
from pathlib import Path

import pytest

from tallymap import datasets, model
from tallymap.publishing import migration
from tallymap.sinks.tables import Table
from tallymap.star.jobs import vote_detail_view
from tests import samples
from tests.expectations import rows

PLACES = [
    (
        1,
        ' Escola "São João" ',
        "24",
        "Vila Açu",
        "Rua A",
        "CENTRO ",
        -4.75,
        float("nan"),
    ),
    (2, "Creche", None, "Porto Belo", "Rua B", None, None, -41.5),
]
VOTES = [
    (1, 2024, 1, 10, "Prefeito", 11, "JOÃO ", 5),
    (1, 2024, 2, 10, "Prefeito", 11, "JOÃO ", 6),
    (1, 2020, 1, 10, "PREFEITO", 22, "[B]", 1),
    (1, 2024, 1, 9, "Prefeito", 11, None, None),
    (2, 2020, 1, 0, "PREFEITO", 33, "C", 0),
]


def read_current_files(site_dir):
    """Read and verify the files listed in the index, as a static client sees them, keyed by version-relative path."""
    index = json.loads(Path(site_dir, "index.json").read_bytes())
    assert index["counts"] == Counter(file["shape"] for file in index["files"])
    contents = [Path(site_dir, file["path"]).read_bytes() for file in index["files"]]
    assert [file["sha256"] for file in index["files"]] == [
        hashlib.sha256(data).hexdigest() for data in contents
    ]
    return {
        file["path"].partition("/")[2]: data.decode()
        for file, data in zip(index["files"], contents)
    }


def make_entries(*vote_tuples):
    return [
        dict(zip(("ano", "cargo", "candidato", "qtd"), values))
        for values in vote_tuples
    ]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("small"), stored_places=PLACES, stored_votes=VOTES
    )


def test_migrates_verbose_json_to_shards_and_manifests_per_folder(
    spark, tmp_path, stopping_before_commit
):
    def make_place(name, lat, **sections):
        entries = [
            {"secao": section[1:], "votos": make_entries(*votes)}
            for section, votes in sections.items()
        ]
        return {"nome": name, "municipio": "Açu", "lat": lat, "secoes": entries}

    def make_shard(*places):
        headers = (
            {"m": "Açu", "n": name, "b": "", "z": "", "lat": lat, "lng": None}
            for name, lat, _ in places
        )
        entries = (
            [{"sec": section, "v": votes} for section, votes in sections.items()]
            for *_, sections in places
        )
        return json.dumps(
            [header | {"s": s} for header, s in zip(headers, entries)],
            ensure_ascii=False,
            separators=",:",
        )

    ana = (2020, "PREFEITO", "ANA", 5)
    nulls = (None, None, None, None)
    first = [
        make_place("B", 1.0, _1=[]),
        make_place("B", "-4,5 S", _10=[ana, ana], _x=[nulls]),
        make_place("C", None, _1=[ana]),
    ]
    second = [make_place("B", 2.0, _9=[ana], _10=[ana]), make_place("B ", 3, _1=[ana])]
    trees = {"a/votos_1.json": first, "a/votos_2.json": second}
    merged = {"9": [ana], "10": [ana] * 3, "x": [nulls]}
    contents = {name: json.dumps(tree) for name, tree in trees.items()} | {
        "b/votos_cut.json": json.dumps(first)[:-1]
    }
    files = datasets.folder(
        spark,
        samples.write_files(tmp_path / "in", contents | {"c/dados_votos.json": "[]"}),
    )
    with stopping_before_commit("site"):
        migration.migrate_trees(files, str(tmp_path / "out"), places_per_file=2)
    assert not (tmp_path / "out/site/index.json").exists()
    migration.migrate_trees(files, str(tmp_path / "out"), places_per_file=2)
    assert read_current_files(tmp_path / "out/site") == {
        "a/dados_votos_1.json": make_shard(
            ("B", -4.5, merged), ("B", 3.0, {"1": [ana]})
        ),
        "a/dados_votos_2.json": make_shard(("C", None, {"1": [ana]})),
        "a/manifesto.json": '{"total_arquivos": 2}',
        "b/manifesto.json": '{"total_arquivos": 0}',
    }
    assert rows(Table(spark, tmp_path / "out", "invalid_files").read()) == [
        ("b/votos_cut.json",)
    ]
