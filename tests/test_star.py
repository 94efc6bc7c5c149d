"""Tests for the output of the star schema jobs after a run, a rerun and an interruption."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymap import datasets, model
from tallymap.sinks.tables import Table
from tallymap.star import constraints, corrections, facts, jobs
from tallymap.star.store import Star
from tests import samples
from tests.expectations import assert_matches_spec, assert_same_rows, rows


def file_scan_fraction(df, **filters):
    """Return the fraction of input files whose min/max statistics (first row group only) may match ``filters``."""

    def may_match(path):
        group = pq.read_metadata(path.removeprefix("file:")).row_group(0)
        stats = {
            column.path_in_schema: column.statistics
            for column in map(group.column, range(group.num_columns))
        }
        range_checks = [(stats[name], value) for name, value in filters.items()]
        return all(
            column.has_min_max and column.min <= value <= column.max
            for column, value in range_checks
        )

    return sum(map(may_match, df.inputFiles())) / len(df.inputFiles())


def test_detects_primary_and_foreign_key_violations(spark):
    places = spark.createDataFrame(
        [(place_id, *[None] * 7) for place_id in (1, 2, 2, None, 5)],
        model.PLACES_SCHEMA,
    )
    votes = spark.createDataFrame(
        [(place_id, *[None] * 7) for place_id in (1, 2, 3, 3, None)], model.VOTES_SCHEMA
    )
    violations = constraints.key_violations(constraints.key_usage(places, votes))
    assert_same_rows(
        rows(violations),
        [(None, 1, 0, "null_id"), (2, 2, 1, "repeated_id"), (3, 0, 2, "missing_place")],
    )
    with pytest.raises(constraints.KeyViolation, match="missing_place: 3"):
        constraints.require_keys(places, votes)


def test_indexing_preserves_all_rows_and_reports_orphans(spark, awkward_dir, tmp_path):
    jobs.constrain_and_index_star(spark, awkward_dir, str(tmp_path))
    places, votes = Star(spark, tmp_path).read()
    assert_same_rows(rows(votes), rows(datasets.votes(spark, awkward_dir)))
    assert places.count() == datasets.places(spark, awkward_dir).count()
    assert places.where("place_id = -3").first().geom == (-42.0, -5.0, 4326)
    assert_same_rows(
        rows(Table(spark, tmp_path, "orphan_votes").read()),
        rows(votes.where("place_id = 999")),
    )


def test_reload_drops_dependent_views_and_recovers_from_interruption(
    spark, awkward_dir, data_dir, tmp_path, stopping_before_commit
):
    jobs.reload_star(spark, data_dir, str(tmp_path), "polls")
    spark.sql("CREATE VIEW polls.large AS SELECT * FROM polls.votes WHERE votes > 100")
    spark.sql("CREATE VIEW polls.larger AS SELECT * FROM polls.large WHERE votes > 200")
    spark.sql("CREATE VIEW polls.Names AS SELECT candidate FROM polls.vote_detail")
    spark.sql("CREATE VIEW polls.unrelated AS SELECT 1 AS votes")
    with stopping_before_commit("votes"):
        jobs.reload_star(spark, awkward_dir, str(tmp_path), "polls")
    with pytest.raises(RuntimeError, match="different loads"):
        Star(spark, tmp_path).read()

    summary = jobs.reload_star(spark, awkward_dir, str(tmp_path), "polls")
    assert_matches_spec("reload_star", summary, awkward_dir)
    relations = {
        table.name
        for table in spark.catalog.listTables("polls")
        if not table.isTemporary
    }
    assert relations == {"places", "votes", "vote_detail", "unrelated"}
    assert rows(spark.sql("SELECT sum(total_votes) FROM polls.vote_detail")) == rows(
        summary.agg(F.sum("votes"))
    )


def test_named_detail_view_supports_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys
):
    jobs.vote_detail_view(spark, data_dir, "my_detail")
    spark.sql(
        "SELECT total_votes FROM my_detail WHERE year = 2018 AND zone = '9'"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(year,2018)" in plan
        and "EqualTo(zone,9)" in plan
        and "address" not in plan
    )


def test_merge_new_places_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        jobs.merge_new_places(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert (
        not first_run.where("is_new").isEmpty() and second_run.where("is_new").isEmpty()
    )
    assert_same_rows(rows(second_run.drop("is_new")), rows(first_run.drop("is_new")))


def test_upsert_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, stopping_before_commit
):
    fact_table = Star(spark, tmp_path).votes
    with stopping_before_commit("votes", nth=2):
        jobs.upsert_vote_counts(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rows(fact_table.read()), rows(datasets.votes(spark, awkward_dir)))

    merged = jobs.upsert_vote_counts(spark, awkward_dir, str(tmp_path))
    assert_matches_spec("upsert_vote_counts", merged, awkward_dir)
    assert_same_rows(rows(fact_table.read()), rows(merged.drop("action")))
    assert (
        jobs.upsert_vote_counts(spark, awkward_dir, str(tmp_path))
        .where("action = 'inserted'")
        .isEmpty()
    )
    assert_same_rows(rows(fact_table.read()), rows(merged.drop("action")))


@pytest.mark.parametrize("n_others", [0, 2000], ids=["crowded place", "usual place"])
def test_upsert_is_null_safe_and_preserves_unmatched_duplicates(
    spark, tmp_path, n_others
):
    # All rows are synthetic.
    nulls = (None,) * 5
    other_rows = [
        (10 + n, None, 1, 1, "Senador", 11, "ANA", 1) for n in range(n_others)
    ]
    duplicates = [(1, None, 1, 1, "Senador", 11, "ANA", 2), (None, *nulls, None, 3)] * 2
    stored_votes = [
        *other_rows,
        *duplicates,
        (1, *nulls, "OLD", 4),
        (1, None, None, None, " ", None, None, 5),
    ]
    incoming_votes = [
        ("a.csv", 1, *nulls, "EARLY", 2**62),
        *[("a.csv", 2, *nulls, None, 2**62)] * 2,
    ]
    incoming_votes += [("a.csv", 3, None, 1, 2, "SENADOR", 11, "ANA", None)]
    data_dir = samples.write_tables(
        tmp_path,
        stored_places=[(1, *[None] * 7)],
        stored_votes=stored_votes,
        raw_votes=[(*vote, None, None, None) for vote in incoming_votes],
    )
    expected = [
        (1, *nulls, None, 2**62, "updated"),
        (1, None, 1, 2, "SENADOR", 11, "ANA", None, "inserted"),
    ]
    expected += [(*row, "kept") for row in other_rows + duplicates]
    assert_same_rows(rows(jobs.upsert_vote_counts(spark, data_dir)), expected)


def test_replacing_reissued_elections_preserves_other_partitions(
    spark, data_dir, tmp_path, stopping_before_commit
):
    fact_table = Star(spark, tmp_path).votes
    with stopping_before_commit("votes", nth=2):
        jobs.replace_reissued_elections(spark, data_dir, str(tmp_path))
    summary = jobs.replace_reissued_elections(spark, data_dir, str(tmp_path))
    assert_matches_spec("replace_reissued_elections", summary, data_dir)
    assert {"v000001/year=2016", "v000001/year=2018", "v000003/year=2020"} <= set(
        fact_table.parts()
    )

    written = fact_table.read()
    joined = written.join(
        facts.municipality_keys(datasets.places(spark, data_dir)), "place_id", "left"
    )
    totals = joined.groupBy("year", "municipality_key").agg(
        F.count("*"), F.zeroifnull(F.sum("votes"))
    )
    assert_same_rows(rows(totals), rows(summary.drop("action", "old_rows")))
    jobs.replace_reissued_elections(spark, data_dir, str(tmp_path))
    assert_same_rows(rows(fact_table.read()), rows(written))


def test_corrected_load_routes_every_row_to_fact_or_quarantine_after_interruption(
    spark, awkward_dir, tmp_path, stopping_before_commit
):
    with stopping_before_commit("quarantine"):
        jobs.load_corrected_fact(spark, awkward_dir, str(tmp_path))
    statuses = jobs.load_corrected_fact(spark, awkward_dir, str(tmp_path)).select(
        *model.LINEAGE_COLUMNS, "fate"
    )
    places, votes = Star(spark, tmp_path).read()
    constraints.require_keys(places, votes)
    quarantined = Table(spark, tmp_path, "quarantine").read().select(*statuses.columns)
    assert_same_rows(
        rows(votes.select(*model.LINEAGE_COLUMNS, F.lit("loaded"))) + rows(quarantined),
        rows(statuses),
    )


def write_edge_case_input(data_dir):
    """Write synthetic input with missing offices, sections and names, huge counts, and a duplicated misspelled row."""
    places = [
        ("list", 1, "Escola", None, "9", "V", *[None] * 6),
        ("list", 2, *[None] * 10),
    ]
    votes = [
        ("a.csv", 1, 2022, 1, 1, None, 11, "ANA", 1, "Escola", "V", None),
        ("a.csv", 2, 2022, 1, None, "Senador", 11, "ANA", 2, None, None, None),
        ("a.csv", 3, 2022, 1, 1, "Senador", 11, None, 2**62, None, None, None),
        ("a.csv", 4, 2022, 1, 1, "Senador", 11, "ANA", 2**62, "Escola", "V", None),
        *[("a.csv", 5, 2022, 1, 1, "SENADOR", 11, "ANA", 5, "Escoa", "V", None)] * 2,
        ("a.csv", 6, 2022, 1, 1, "", 11, "ANA", 6, None, "V", None),
    ]
    return samples.write_tables(data_dir, raw_places=places, raw_votes=votes)


def test_corrected_load_handles_nulls_and_duplicates(spark, tmp_path):
    statuses = jobs.load_corrected_fact(spark, write_edge_case_input(tmp_path)).select(
        "line_no", "place_key", "distance", "fate"
    )
    expected = [
        (1, "ESCOLA", 0, "invalid"),
        (2, "", 0, "invalid"),
        (3, "", 0, "loaded"),
        (6, None, None, "unlinked"),
    ]
    assert_same_rows(
        rows(statuses),
        [*expected, (4, "ESCOLA", 0, "superseded"), *[(5, "ESCOLA", 1, "loaded")] * 2],
    )


def test_corrected_load_detects_lineage_mismatch_with_equal_row_counts(
    spark, tmp_path, monkeypatch
):
    add_status = corrections._with_fate
    monkeypatch.setattr(
        corrections, "_with_fate", lambda df: add_status(df).replace(6, 1, "line_no")
    )
    with pytest.raises(RuntimeError, match="exactly once"):
        jobs.load_corrected_fact(spark, write_edge_case_input(tmp_path))
