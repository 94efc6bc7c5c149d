"""Streaming jobs. Each needs its own ``target``; rerunning with the same target resumes from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import datasets
from tallymap.ingest.records import VOTES
from tallymap.operators.scratch import output_folder
from tallymap.streaming import intake, tallies
from tallymap.streaming.runtime import Pace, file_stream, place_stream, vote_stream


def stream_running_results(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain running candidate totals per municipality as vote rows arrive."""
    incoming_votes = vote_stream(spark, data_dir, pace)
    listings = datasets.read_listed_places(spark, data_dir)
    return tallies.write_running_results(
        incoming_votes, listings, output_folder(spark, target), pace
    )


def stream_latest_counts(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain live totals, deduplicating resent files and applying recounts regardless of arrival order."""
    return tallies.write_latest_counts(
        vote_stream(spark, data_dir, pace), output_folder(spark, target), pace
    )


def stream_count_progress(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track how many ballot boxes each municipality has counted, in ten-minute event-time windows."""
    return tallies.write_count_progress(
        vote_stream(spark, data_dir, pace), output_folder(spark, target), pace
    )


def stream_append_fact(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append incoming vote rows to a fact table exactly once, quarantining those that match no existing place."""
    incoming_votes = vote_stream(spark, data_dir, pace)
    places = datasets.places(spark, data_dir)
    return intake.append_fact(
        incoming_votes, places, output_folder(spark, target), pace
    )


def stream_link_waiting_votes(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Join the independent vote and place streams, buffering unmatched votes until their place arrives."""
    listings = place_stream(spark, data_dir, pace)
    incoming_votes = vote_stream(spark, data_dir, pace)
    return intake.link_vote_and_place_streams(
        listings, incoming_votes, output_folder(spark, target), pace
    )


def stream_vote_files(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Watch the vote folder and ingest each new CSV file exactly once, parsing it with its own header."""
    source = file_stream(spark, data_dir, "csv_files", VOTES, pace)
    file_log = intake.ingest_vote_files(source, output_folder(spark, target), pace)
    return file_log.select(
        "file_path",
        (F.col("status") == "ok").alias("accepted"),
        "vote_rows",
        "skipped_rows",
        "votes",
    )
