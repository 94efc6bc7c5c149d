"""Streaming aggregations. Small aggregates use Spark's state store; those the size of the fact table use a table.

There are no watermarks: a ballot box that is reported days late still counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import strip_columns
from tallymap.model import CONTEST, PLACE_KEY, PLACE_SPELLING
from tallymap.operators.joins import lookup_join
from tallymap.operators.parallel import sort_partition_count
from tallymap.operators.scratch import materialize_with_metric
from tallymap.sinks.tables import Table
from tallymap.star.facts import VOTE_TEXT_COLUMNS
from tallymap.star.linking import listed_keys, with_place_key
from tallymap.star.spellings import MatchKeys
from tallymap.star.updates import recency_key
from tallymap.streaming.runtime import Pace, has_batch, run

PROGRESS_WINDOW = "10 minutes"
_CANDIDATE_NAME_KEY = ("municipality_key", *CONTEST, "candidate")
_CANDIDATE_NUMBER_KEY = (
    "municipality_key",
    "year",
    "round",
    "office_key",
    "candidate_number",
)
_VOTE_KEY = (*_CANDIDATE_NUMBER_KEY, "place_key", "section")
_PROGRESS_KEY = ("municipality_key", "year", "round")
_BALLOT_BOX_KEY = ("year", "round", "section")


def results_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of running linked-row counts and vote totals per municipality, contest and candidate."""
    return Table(spark, output_dir, "results")


def write_running_results(
    votes_df: DataFrame, places_df: DataFrame, output_dir: str, options: Pace = Pace()
) -> DataFrame:
    """Overwrite the ``results_table`` after each batch, and return it. Duplicates and recounts are summed."""
    table = results_table(votes_df.sparkSession, output_dir)
    linked_df = lookup_join(
        with_place_key(votes_df), listed_keys(places_df), PLACE_KEY, "left_semi"
    )
    totals = linked_df.withColumns(strip_columns(*VOTE_TEXT_COLUMNS)).groupBy(
        *_CANDIDATE_NAME_KEY
    )
    totals = totals.agg(
        F.count("*").alias("vote_rows"), sum_or_zero("votes").alias("votes")
    )
    run(
        totals,
        lambda batch_df, _: table.replace(batch_df),
        [table],
        output_dir,
        options,
        output_mode="complete",
    )
    return table.read()


def read_live_counts(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Return the latest count per ballot box and candidate number, and how often it was ``reported``.

    Returns None before the first batch. Safe to call while the stream is running.
    """
    table = _counts_table(spark, output_dir)
    if not table.exists():
        return None
    parts, counts_df = table.parts(), table.read()
    is_compacted = len(parts) == 1 and table.parts() == parts
    return (
        counts_df if is_compacted else _get_latest_counts(counts_df, counts_df.count())
    )


def write_latest_counts(
    votes_df: DataFrame, output_dir: str, options: Pace = Pace()
) -> DataFrame:
    """Write the counts for ``read_live_counts``, and return totals by municipality, contest and candidate number.

    There are as many counts as fact rows, too many for executors to hold as state. Each batch therefore appends only
    its own latest counts to the ``latest_counts`` table, which is compacted across batches when the run ends.
    """
    spark = votes_df.sparkSession
    table = _counts_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            return
        spellings_df, n_rows = materialize_with_metric(
            batch_df.groupBy(*PLACE_SPELLING, "office").count(), sum_or_zero("count")
        )
        keyed_df = MatchKeys(spellings_df.drop("count")).add_to(batch_df)
        table.append(
            _get_latest_counts(keyed_df.withColumn("reported", F.lit(1)), n_rows),
            batch_id=batch_id,
        )

    run(votes_df.drop("candidate"), process_batch, [table], output_dir, options)
    counts_df = (
        table.replace(read_live_counts(spark, output_dir))
        if len(table.parts()) > 1
        else table.read()
    )
    return counts_df.groupBy(*_CANDIDATE_NUMBER_KEY).agg(
        F.count("*").alias("n_sections"),
        sum_or_zero("votes").alias("votes"),
        F.sum(F.col("reported") - 1).alias("superseded_rows"),
    )


def progress_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of newly counted and cumulative ballot boxes per municipality and time window."""
    return Table(spark, output_dir, "progress")


def write_count_progress(
    votes_df: DataFrame, output_dir: str, options: Pace = Pace()
) -> DataFrame:
    """Overwrite the ``progress_table`` after each batch, and return it.

    Late data can move a ballot box into an earlier window, so the state holds each box's earliest timestamp rather
    than the window aggregates.
    """
    table = progress_table(votes_df.sparkSession, output_dir)

    def process_batch(boxes_df: DataFrame, batch_id: int) -> None:
        window_start = F.window("counted_at", PROGRESS_WINDOW)["start"].alias(
            "window_start"
        )
        window_counts_df = boxes_df.groupBy(*_PROGRESS_KEY, window_start).agg(
            F.count("*").alias("n_boxes")
        )
        running_total = F.sum("n_boxes").over(
            Window.partitionBy(*_PROGRESS_KEY).orderBy("window_start")
        )
        table.replace(window_counts_df.withColumn("boxes_so_far", running_total))

    keyed_df = with_place_key(votes_df.dropna(subset=[*_BALLOT_BOX_KEY, "counted_at"]))
    earliest_df = keyed_df.groupBy(*PLACE_KEY, *_BALLOT_BOX_KEY).agg(
        F.min("counted_at").alias("counted_at")
    )
    run(
        earliest_df, process_batch, [table], output_dir, options, output_mode="complete"
    )
    return table.read()


def _counts_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, output_dir, "latest_counts")


def _get_latest_counts(counts_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest count for each vote key, with ``reported`` summed over all of the key's rows.

    Partitioning by ballot box co-locates its rows, so they compress well in the shuffle. Numeric columns lead the
    sort key to avoid most string comparisons.
    """
    hashed_df = counts_df.withColumn("box", F.xxhash64(*PLACE_KEY, *_BALLOT_BOX_KEY))
    partitioned_df = hashed_df.repartition(
        sort_partition_count(counts_df.sparkSession, n_rows), "box"
    )
    grouped = partitioned_df.groupBy(
        "box", "candidate_number", "office_key", *_BALLOT_BOX_KEY, *PLACE_KEY
    )
    latest_df = grouped.agg(
        F.max(recency_key("votes")).alias("latest"), F.sum("reported").alias("reported")
    )
    return latest_df.select(*_VOTE_KEY, "latest.*", "reported")
