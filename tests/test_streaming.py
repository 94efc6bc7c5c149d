"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from contextlib import contextmanager

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tallymap import datasets
from tallymap.operators.joins import BROADCAST_SETTING
from tallymap.sinks.tables import Table
from tallymap.streaming import intake
from tallymap.streaming.jobs import (
    stream_append_fact,
    stream_link_waiting_votes,
    stream_vote_files,
)
from tallymap.streaming.runtime import OPEN_FILES_SETTING, Pace
from tests import brute_force, samples
from tests.expectations import assert_matches_spec, assert_same_rows, rows
from tests.metrics import recording_stages, get_stage_metrics

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
# The last table each streaming job writes in a micro-batch, or None if Spark handles the commit itself.
LAST_TABLE = {
    "stream_running_results": "results",
    "stream_latest_counts": None,
    "stream_count_progress": "progress",
    "stream_append_fact": None,
    "stream_link_waiting_votes": "waiting",
}


def make_vote_row(line_no, place_name):
    return (
        "a.csv",
        line_no,
        2024,
        1,
        1,
        "Prefeito",
        11,
        "ANA",
        5,
        place_name,
        "Vila",
        None,
    )


def listing(source_file, place_name):
    return (
        source_file,
        1,
        place_name,
        None,
        "9",
        "Vila",
        None,
        None,
        f"Rua de {source_file}",
        None,
        None,
        None,
    )


@contextmanager
def failing_to_read(data_dir, part):
    """Temporarily corrupt one vote file and assert that the enclosed stream fails to read it."""
    path = data_dir / f"raw_votes.parquet/{part}.parquet"
    content = path.read_bytes()
    mtime_ns = path.stat().st_mtime_ns
    path.write_bytes(bytes(len(content)))
    os.utime(path, ns=(mtime_ns, mtime_ns))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        yield
    path.write_bytes(content)


def test_stream_rejects_existing_tables_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    Table(spark, tmp_path, "votes").replace(spark.range(1), batch_id=5)
    (tmp_path / "loaded").mkdir()
    for job in (stream_append_fact, stream_link_waiting_votes):
        with pytest.raises(FileExistsError, match="target of its own"):
            job(spark, awkward_dir, str(tmp_path))


def test_pending_votes_match_late_and_out_of_order_places(spark, tmp_path):
    def run_stream():
        result = stream_link_waiting_votes(spark, str(tmp_path), str(tmp_path / "out"))
        counts = (
            Table(spark, tmp_path / "out", name).read().count()
            for name in ("votes", "waiting")
        )
        return *rows(result.select("status", "address"))[0], *counts

    samples.write_table(tmp_path, "raw_places", [], 0)
    samples.write_table(tmp_path, "raw_votes", [make_vote_row(1, "Escola")], 0)
    assert run_stream() == ("waiting", None, 0, 1)
    samples.write_table(tmp_path, "raw_votes", [make_vote_row(2, "escola")], 1)
    assert run_stream() == ("waiting", None, 0, 2)
    samples.write_table(tmp_path, "raw_places", [listing("2024", "ESCOLA")], 1)
    assert run_stream() == ("linked", "Rua de 2024", 2, 0)
    samples.write_table(tmp_path, "raw_places", [listing("2020", "Escola")], 2)
    assert run_stream() == ("linked", "Rua de 2020", 2, 0)


def test_replay_after_dimension_change_loses_no_rows(spark, tmp_path):
    samples.write_tables(tmp_path, raw_votes=[make_vote_row(1, "Escola")])
    stream_append_fact(spark, str(tmp_path), str(tmp_path / "out"))
    for commit_file in (tmp_path / "out/_stream/commits").iterdir():
        commit_file.unlink()
    samples.write_table(
        tmp_path, "stored_places", [(1, "Escola", "9", "Vila", None, None, None, None)]
    )
    assert rows(stream_append_fact(spark, str(tmp_path), str(tmp_path / "out"))) == [
        ("a.csv", 0, 0, 0, 1, 5)
    ]


def test_append_writes_fact_and_quarantine_without_sorting(
    spark, tmp_path, monkeypatch
):
    def spy_start(writer):
        started_queries.append(
            (original_start(writer), int(spark.conf.get(OPEN_FILES_SETTING)))
        )
        return started_queries[-1][0]

    original_start = DataStreamWriter.start
    started_queries = []
    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    places = [
        (place_id, "Escola", "9", "Vila", None, None, None, None) for place_id in (2, 1)
    ]
    votes = [
        make_vote_row(1, "Escola"),
        make_vote_row(2, None),
        ("a.csv", 3, *[None] * 10),
    ] * 100
    data_dir = samples.write_tables(tmp_path, stored_places=places, raw_votes=votes)
    assert rows(stream_append_fact(spark, data_dir, str(tmp_path / "out"))) == [
        ("a.csv", 100, 1, 500, 200, 500)
    ]
    row_counts = (
        spark.read.parquet(str(tmp_path / "out/loaded"))
        .groupBy("table", "place_id")
        .count()
    )
    assert_same_rows(rows(row_counts), [("votes", 1, 100), ("quarantine", None, 200)])

    # The broadcast places table uses one memory page; a sort would allocate a second.
    [(query, max_open_files)] = started_queries
    page_bytes = spark.sparkContext._jsc.sc().env().memoryManager().pageSizeBytes()
    assert (
        0
        < max(stage.bytes_held for stage in get_stage_metrics(spark, str(query.runId)))
        < 2 * page_bytes
    )
    assert max_open_files > row_counts.count()


@pytest.mark.parametrize("chosen", [None, "1"])
def test_failed_append_restores_session_config(spark, tmp_path, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(OPEN_FILES_SETTING, chosen)
    samples.write_table(tmp_path, "stored_places", [])
    samples.write_table(tmp_path, "raw_votes", [make_vote_row(1, "Escola")], 0)
    with failing_to_read(tmp_path, part=0):
        stream_append_fact(session, str(tmp_path))
    assert session.conf.get(OPEN_FILES_SETTING, None) == chosen


def test_stream_ingests_each_file_exactly_once(
    spark, awkward_tables, awkward_dir, tmp_path, stopping_before_commit
):
    def run_stream():
        return stream_vote_files(
            spark, str(tmp_path), str(tmp_path / "out"), Pace(files_per_batch=3)
        )

    files = awkward_tables["csv_files"]
    samples.write_files(
        tmp_path / "csv_files",
        {path: content for path, content in files if "/_" in path},
    )
    with stopping_before_commit("file_log", nth=2):
        run_stream()
    samples.write_files(tmp_path / "csv_files", dict(files[:-3]))
    with stopping_before_commit("file_log"):
        run_stream()
    samples.write_files(tmp_path / "csv_files", dict(files[-3:]))
    for _ in range(2):
        assert_matches_spec("stream_vote_files", run_stream(), awkward_dir)
    records = Table(spark, tmp_path / "out", "vote_records").read()
    assert_same_rows(rows(records), brute_force.scan_vote_files(awkward_dir))


@pytest.mark.parametrize("n_listed", [3, 97])
def test_vote_batch_is_not_shuffled_when_join_keys_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, n_listed
):
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    session.conf.set(BROADCAST_SETTING, "1000")
    places = [listing(f"list {n}", f"Escola {n}") for n in range(n_listed)]
    votes = [make_vote_row(n, f"escola {n % 100}") for n in range(5000)]
    data_dir = samples.write_tables(tmp_path, raw_places=places, raw_votes=votes)
    monkeypatch.setattr(
        intake, "run", lambda batch_df, process_batch, *_: process_batch(batch_df, 0)
    )
    with recording_stages(session) as stages:
        intake.link_vote_and_place_streams(
            *datasets.read_deliveries(session, data_dir), output_dir
        )
    counts = [
        Table(session, output_dir, name).read().count() for name in ("votes", "waiting")
    ]
    assert counts == [50 * n_listed, 50 * (100 - n_listed)]
    assert sum(stage.rows_shuffled for stage in stages) < len(votes) / 4
