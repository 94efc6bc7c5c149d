"""End-to-end tests from synthetic place and vote CSVs to the star schema, dashboard queries and published site."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from tallymap.dashboard.filters import Selection
from tallymap.dashboard.jobs import dashboard_page
from tallymap.plans import loading
from tallymap.plans.jobs import election_results, publish_site_from_downloads
from tallymap.sinks.tables import Table
from tallymap.specs import expand
from tallymap.star.facts import trimmed_rows
from tests import samples
from tests.expectations import connect_duckdb, rows

FILES = {
    "places/a.csv": """Name,ZONA,LOCALIDADE,ENDERECO,BAIRRO,LATITUDE,LONGITUDE
Escola São João ,24.0,Vila Açu,"Rua A, 1",CENTRO,-4.75,-42.5
Creche Sol,9.0,Vila Açu,Rua B,,,
Posto Norte,24.0,Vila Açu,Rua C,RURAL,0,-42.25
Linha Longa,24.0,Vila Açu,Rua D,RURAL,-4.5,-42.0,extra
Clube Curto,9.0,Vila Açu
""",
    "places/b.csv": """localidade,name,zona,bairro,endereco,longitude,latitude,icon
VILA ACU,ESCOLA  SAO JOAO,58,NOVO,Rua Z,-40.0,-3.0,x
Porto Belo,Escola São João,58,NA,Rua E,-41.5,-5.25,x
""",
    "votes/a.csv": """\
ANO_ELEICAO,NR_TURNO,NR_SECAO,DS_CARGO,NR_VOTAVEL,NM_VOTAVEL,QT_VOTOS,NM_LOCAL_VOTACAO,NM_MUNICIPIO
2024,1,2,Prefeito,11,ANA,100,ESCOLA SAO JOAO,VILA AÇU
2024,2,2,Prefeito,11,ANA,20,ESCOLA SĂO JOĂO,VILA AÇU
2024,1,10,Prefeito,22,BRUNO,70,escola são joão,vila acu
2024,1,3,Prefeito,22,BRUNO,50,CRECHE SOL,VILA AÇU
2024,1,4,Prefeito,96,VOTO NULO,5,POSTO NORTE,VILA AÇU
2020,1,2,PREFEITO,11,ANA,40,ESCOLA SAO JOAO,VILA AÇU
2024,1,2,Prefeito,33,CARLA,0,ESCOLA SAO JOAO,PORTO BELO
2024,1,7,Prefeito,11,ANA,9,E. SAO JOAO,VILA AÇU
""",
    "votes/b.csv": "ANO_ELEICAO;NR_TURNO\n",
}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = samples.write_files(tmp_path_factory.mktemp("delivery"), FILES)
    return loading.load_folders(
        spark, f"{folder}/places", f"{folder}/votes", f"{folder}/star"
    )


def test_load_assigns_ids_to_deduplicated_places_and_drops_unmatched_votes(spark, star):
    places, votes = star.read()
    assert sorted(rows(places)) == [
        (1, "Escola São João ", "24", "Vila Açu", "Rua A, 1", "CENTRO", -4.75, -42.5),
        (2, "Creche Sol", "9", "Vila Açu", "Rua B", None, None, None),
        (3, "Posto Norte", "24", "Vila Açu", "Rua C", "RURAL", 0.0, -42.25),
        (4, "Clube Curto", "9", "Vila Açu", None, None, None, None),
        (5, "Escola São João", "58", "Porto Belo", "Rua E", None, -5.25, -41.5),
    ]
    assert (1, 2024, 2, 2, "Prefeito", 11, "ANA", 20) in rows(votes)
    assert (votes.count(), sum(row.votes for row in votes.collect())) == (7, 285)
    rejected = Table(spark, star.folder, "rejected_files").read()
    assert rows(rejected.select("kind", "file_path", "status")) == [
        ("votes", "b.csv", "missing_columns")
    ]


def test_load_fails_before_writing_when_folder_has_no_csv_files(spark, tmp_path):
    samples.write_files(
        tmp_path,
        {"places/a.csv": FILES["places/a.csv"], "votes/a.txt": FILES["votes/a.csv"]},
    )
    with pytest.raises(FileNotFoundError, match="no CSV file of votes"):
        loading.load_folders(
            spark, f"{tmp_path}/places", f"{tmp_path}/votes", f"{tmp_path}/star"
        )
    assert not (tmp_path / "star").exists()


def page(spark, star, **filters):
    """Return the non-null values of each dashboard row, grouped by page component."""
    components = {}
    for component, _, *values in sorted(
        rows(dashboard_page(spark, star.folder, Selection(**filters)))
    ):
        non_null = tuple(value for value in values if value is not None)
        components.setdefault(component, []).append(
            non_null if len(non_null) > 1 else non_null[0]
        )
    return components


def test_unfiltered_page_has_all_filter_options_and_no_results(spark, star):
    assert page(spark, star) == {
        "year": ["2024", "2020"],
        "municipality": ["Porto Belo", "Vila Açu"],
        "office": ["PREFEITO", "Prefeito"],
        "zone": ["24", "58", "9"],
        "neighborhood": ["CENTRO", "RURAL"],
        "section": ["2", "3", "4", "10"],
        "candidate": ["ANA", "BRUNO", "CARLA", "VOTO NULO"],
        "total": [0],
    }


def test_page_focuses_on_first_marker_unless_place_is_selected(spark, star):
    region_page = page(spark, star, year=2024)
    place_page = page(spark, star, year=2024, zone="58", place_id=1)
    assert [marker[1] for marker in region_page["marker"]] == [5, 1] and region_page[
        "total"
    ] == [245]
    assert region_page["focus"] == [
        ("Escola São João\n - Porto Belo", 5, -5.25, -41.5, 8, 0)
    ]
    assert place_page["result"] == [
        (2024, "Prefeito", "ANA", 120),
        (2024, "Prefeito", "BRUNO", 70),
    ]
    assert (place_page["total"], place_page["section"], place_page["marker"]) == (
        [190],
        ["2"],
        region_page["marker"][:1],
    )
    assert "focus" not in place_page


def test_publishes_mixed_encoding_downloads_and_reports_unmatched_votes(
    spark, tmp_path
):
    lines = [
        "2018,1,3,SENADOR,111,SIMÕES,100,Escola São João,Vila Açu",
        "2018,1,3,SENADOR,111,JOÃO,2,Praça,Vila Açu",
    ]
    text = "\r\n".join([FILES["votes/a.csv"].splitlines()[0], *lines])
    samples.write_files(tmp_path / "csv_files", {"places/a.csv": FILES["places/a.csv"]})
    downloads = {
        f"{codec}.csv": text.encode(codec)
        for codec in ("utf-8", "cp1252", "cp850", "utf-16-le")
    }
    samples.write_files(tmp_path / "encoded_files", downloads)
    published = publish_site_from_downloads(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(published.select("n", "n_tuples", "votes")) == [
        ("Escola São João", 1, 400)
    ]
    assert rows(Table(spark, tmp_path / "out", "unlinked_votes").read()) == [
        ("VILA ACU", "PRACA", 4, 8)
    ]


def test_changing_filter_resets_dependent_filters():
    selection = Selection(
        2024, "Vila Açu", "24", "CENTRO", "Prefeito", 2, "ANA", place_id=1
    )
    assert selection.choose("municipality", "Porto Belo") == Selection(
        2024, "Porto Belo", office="Prefeito"
    )
    assert selection.choose("zone", None) == replace(selection, zone=None, section=None)
    assert selection.choose("year", 2020) == replace(
        selection, year=2020, candidate=None
    )
    assert selection.choose("section", 0) == replace(selection, section=0)


def test_results_from_raw_rows_apply_all_seven_filters(spark, data_dir):
    query = expand("""
        SELECT year, strip(municipality), zone, strip(neighborhood), strip(office), section, strip(candidate),
               total(votes)
        FROM linked JOIN numbered_places USING (place_id) WHERE neighborhood <> strip(neighborhood)
        GROUP BY ALL ORDER BY 8 DESC LIMIT 1""")
    [(*filters, votes)] = connect_duckdb(data_dir).sql(query).fetchall()
    selection = Selection(*filters)
    assert None not in filters
    assert rows(election_results(spark, data_dir, selection)) == [
        (1, selection.year, selection.office, selection.candidate, votes)
    ]
    assert election_results(spark, data_dir, Selection()).isEmpty()


def test_pipeline_resumes_from_interrupted_step(
    spark, tmp_path, stopping_before_commit
):
    def count_versions():
        steps = ("place_lists", "vote_downloads", "votes", "site")
        return {name: len(list((target / name).glob("v*"))) for name in steps}

    def run_pipeline():
        return dict(
            rows(
                publish_site_from_downloads(spark, str(tmp_path), str(target)).select(
                    "place_pos", "votes"
                )
            )
        )

    target = tmp_path / "out"
    header = FILES["votes/a.csv"].splitlines()[0]
    download = f"{header}\r2018,1,3,SENADOR,111,JOÃO,6,Creche Sol,Vila Açu\r"
    samples.write_files(tmp_path / "csv_files", FILES)
    samples.write_files(
        tmp_path / "encoded_files", {"a.csv": download.encode("cp1252")}
    )
    with stopping_before_commit("votes"):
        run_pipeline()
    with stopping_before_commit("site"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == {1: 0, 2: 56, 3: 230, 4: 5}
    assert count_versions() == {
        "place_lists": 1,
        "vote_downloads": 1,
        "votes": 2,
        "site": 2,
    }

    samples.write_files(
        tmp_path / "encoded_files", {"b.txt": download.encode("utf-16")}
    )
    assert run_pipeline()[2] == 62
    assert count_versions() == {
        "place_lists": 1,
        "vote_downloads": 2,
        "votes": 3,
        "site": 3,
    }
    vote_tuples = [[2018, "SENADOR", "JOÃO", 12], [2024, "Prefeito", "BRUNO", 50]]
    place = {
        "m": "Vila Açu",
        "n": "Creche Sol",
        "b": "",
        "z": "9",
        "lat": None,
        "lng": None,
    }
    shard = json.loads((target / "site/v000003/dados_votos_1.json").read_bytes())
    assert shard[1] == {**place, "s": [{"sec": "3", "v": vote_tuples}]}
