"""End-to-end jobs that turn source data into a result or a published site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import datasets
from tallymap.dashboard.filters import PLACE_FILTERS, Selection
from tallymap.dashboard.results import result_table
from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import strip_columns
from tallymap.ingest.records import PLACES, VOTES
from tallymap.model import RESULT_LINE
from tallymap.operators.scratch import output_folder
from tallymap.plans import loading
from tallymap.publishing.audits import shard_contents
from tallymap.sources.files import FileSet
from tallymap.star.dimension import first_listings
from tallymap.star.facts import VOTE_TEXT_COLUMNS
from tallymap.star.linking import linked_totals, with_place_key
from tallymap.star.store import Star


def election_results(
    spark: SparkSession, data_dir: str, selection: Selection = Selection(year=2022)
) -> DataFrame:
    """Rank candidates directly from the raw place lists and vote rows, applying the seven ``selection`` filters."""
    raw_places, raw_votes = datasets.read_deliveries(spark, data_dir)
    places = with_place_key(raw_places)
    if selection.is_active(PLACE_FILTERS):
        places = (
            first_listings(places)
            .withColumns(strip_columns(*PLACE_FILTERS))
            .where(selection.predicate(PLACE_FILTERS))
        )
    votes = raw_votes.where(
        selection.predicate(["year", "section"]) & F.lit(selection.is_active())
    )
    totals = linked_totals(votes, places, RESULT_LINE).withColumns(
        strip_columns(*VOTE_TEXT_COLUMNS)
    )
    return result_table(totals.where(selection.predicate(VOTE_TEXT_COLUMNS))).drop(
        "total"
    )


def load_star_from_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the star schema from the place and vote CSV files, and return vote totals per place."""
    return _place_totals(
        loading.load_files(*_csv_folders(spark, data_dir), output_folder(spark, target))
    )


def restore_star_from_site(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema from published shards when the source files are lost, and return totals per place."""
    published_files = datasets.files(spark, data_dir, "json_files")
    return _place_totals(
        loading.restore_star(published_files, output_folder(spark, target))
    )


def publish_site_from_raw(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the star schema from raw rows, validate it, publish its shards, and summarize each published document."""
    star = Star(spark, output_folder(spark, target))
    star.load(*datasets.read_deliveries(spark, data_dir))
    return shard_contents(loading.publish_star(star))


def publish_site_from_downloads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode all source files, load, validate and publish the star schema, and summarize each published document.

    Every download is attempted, regardless of name or encoding. The table ``vote_downloads_skipped`` lists those
    without vote records, and ``unlinked_votes`` lists unmatched place names, whose votes are not published.
    A rerun with the same ``target`` skips completed steps whose input has not changed.
    """
    place_files, vote_files = _csv_folders(spark, data_dir)
    vote_sources = {
        "vote_files": vote_files,
        "vote_downloads": datasets.files(spark, data_dir, "encoded_files"),
    }
    star = loading.load_downloads(
        place_files, vote_sources, output_folder(spark, target)
    )
    return shard_contents(loading.publish_star(star))


def _csv_folders(spark: SparkSession, data_dir: str) -> tuple[FileSet, FileSet]:
    files = datasets.files(spark, data_dir, "csv_files")
    return files.where(PLACES.is_member()), files.where(VOTES.is_member())


def _place_totals(star: Star) -> DataFrame:
    places, votes = star.read()
    totals = votes.groupBy("place_id").agg(
        F.count("*").alias("vote_rows"), sum_or_zero("votes").alias("votes")
    )
    return (
        places.select("place_id", "place_name", "municipality")
        .join(totals, "place_id", "left")
        .fillna(0)
    )
