"""Jobs that build, validate, optimize and update the star schema.

Each job reads from ``data_dir`` and writes under ``target``. Inputs are never modified: an update job starts from
the tables in ``target``, falling back to those in ``data_dir`` if they do not exist yet.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import datasets
from tallymap.functions.geo import COORDINATES
from tallymap.functions.numbers import nan_to_null, sum_or_zero
from tallymap.model import LINEAGE_COLUMNS, PLACE_COLUMNS
from tallymap.operators.joins import lookup_join
from tallymap.operators.parallel import run_concurrently
from tallymap.operators.scratch import materialize, output_folder, stage
from tallymap.sinks.tables import Table
from tallymap.sources.database import Database, SqlTable
from tallymap.star import (
    constraints,
    corrections,
    delivery,
    dimension,
    facts,
    layout,
    updates,
)
from tallymap.star.store import DETAIL_VIEW, Star


def build_place_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the dimension with the distinct places of all yearly lists, assigning ids by first appearance."""
    places = dimension.build_dimension(datasets.read_listed_places(spark, data_dir))
    return Star(spark, output_folder(spark, target)).places.replace(
        places, load_id=uuid.uuid4().hex
    )


def build_vote_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the fact table with vote rows that match a listed place, including source file, line and place id."""
    _, votes = Star(spark, output_folder(spark, target)).load(
        *datasets.read_deliveries(spark, data_dir), keep=LINEAGE_COLUMNS
    )
    return votes


def load_corrected_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load deduplicated votes, resolving misspelled places and applying recounts, and report each row's outcome."""
    return corrections.load_corrected(
        Star(spark, output_folder(spark, target)),
        *datasets.read_deliveries(spark, data_dir)
    )


def reload_star(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str = "elections",
) -> DataFrame:
    """Drop the star schema and its views from the catalog, reload it from raw history, and summarize it by year."""
    _, votes = Star(spark, output_folder(spark, target)).reload(
        *datasets.read_deliveries(spark, data_dir), namespace
    )
    return votes.groupBy("year").agg(
        F.count_distinct("place_id").alias("n_places"),
        F.count("*").alias("vote_rows"),
        sum_or_zero("votes").alias("votes"),
    )


def constrain_and_index_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the primary and foreign keys, add point geometries, and write both tables for fast filtering.

    Returns one row per place id. Violations are written to the ``key_violations`` and ``orphan_votes`` tables.
    """
    places, votes = datasets.read_star_schema(spark, data_dir)
    star = Star(spark, output_folder(spark, target))

    def validate_keys() -> DataFrame:
        usage = materialize(constraints.key_usage(places, votes))
        violations = Table(spark, star.folder, "key_violations").replace(
            constraints.key_violations(usage)
        )
        Table(spark, star.folder, "orphan_votes").replace(
            constraints.orphan_votes(votes, violations)
        )
        return usage

    write_tasks = partial(layout.store_places, places, star.places), partial(
        layout.store_votes, votes, star.votes
    )
    usage, *_ = run_concurrently(spark, validate_keys, *write_tasks)
    return usage.select(
        "place_id",
        "place_rows",
        "vote_rows",
        F.when(F.col("place_rows") == 0, "missing_place")
        .otherwise("ok")
        .alias("status"),
        F.col("geom.x").alias("geom_x"),
        F.col("geom.y").alias("geom_y"),
        "geom.srid",
    )


def check_vote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete or duplicate natural keys in the fact table."""
    return constraints.natural_key_violations(datasets.votes(spark, data_dir))


def vote_detail_view(
    spark: SparkSession, data_dir: str, name: str = DETAIL_VIEW
) -> DataFrame:
    """Register the section totals and their place attributes as a temporary view."""
    facts.vote_detail(
        *datasets.read_star_schema(spark, data_dir)
    ).createOrReplaceTempView(name)
    return spark.table(name)


def section_totals_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section's totals per round and ballot number, alongside the published combined total."""
    return facts.totals_by_round(datasets.votes(spark, data_dir))


def layout_detail_for_filters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the joined, trimmed vote rows for data skipping on dashboard filters, and summarize the output."""
    table = layout.detail_table(spark, output_folder(spark, target))
    fingerprint = datasets.star_fingerprint(spark, data_dir)
    detail = layout.store_detail(
        facts.trimmed_rows(*datasets.read_star_schema(spark, data_dir)),
        table,
        source=fingerprint,
    )
    return detail.groupBy("year", "office", "municipality").agg(
        F.count("*").alias("vote_rows"),
        F.count_distinct("place_id").alias("n_places"),
        F.count_distinct("candidate").alias("n_candidates"),
        sum_or_zero("votes").alias("votes"),
    )


def layout_places_by_location(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write places clustered by location, and return the resulting grid cells with their bounds."""
    table = layout.location_table(spark, output_folder(spark, target))
    fingerprint = datasets.star_fingerprint(spark, data_dir, ("places",))
    return layout.cell_bounds(
        layout.store_by_location(
            datasets.places(spark, data_dir), table, source=fingerprint
        )
    )


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address history of each place. The dimension keeps only the first address."""
    return dimension.address_history(datasets.read_listed_places(spark, data_dir))


def merge_new_places(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert the listed places that are missing from the dimension, preserving existing ids."""
    table = Star(spark, output_folder(spark, target)).places
    existing_places = (
        table.read() if table.exists() else datasets.places(spark, data_dir)
    ).select("place_id", *PLACE_COLUMNS)
    new_places = dimension.new_places(
        existing_places, datasets.read_listed_places(spark, data_dir)
    )
    table.replace(existing_places.unionByName(new_places))
    merged = existing_places.withColumn("is_new", F.lit(False)).unionByName(
        new_places.withColumn("is_new", F.lit(True))
    )
    return merged.withColumns({name: nan_to_null(name) for name in COORDINATES})


def upsert_vote_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert deliveries and recounts into the fact table, keeping the latest count for each vote key."""
    return updates.upsert_counts(*_prepare_update(spark, data_dir, target))


def replace_reissued_elections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the municipality-years that a delivery covers, leaving the rest of the fact table unchanged."""
    return updates.replace_slices(*_prepare_update(spark, data_dir, target))


def database_round_trip(
    spark: SparkSession, data_dir: str, jdbc: Mapping[str, str] | None = None
) -> DataFrame:
    """Load the star schema into a SQL database, then read it back and compute the section totals.

    ``jdbc`` holds the connection options; if omitted, a single-machine session uses an in-process database.
    Aggregation runs in Spark because database collations differ in how they treat case and trailing spaces.
    """
    database = Database(spark, jdbc) if jdbc else Database.in_process(spark)
    places, votes = datasets.read_star_schema(spark, data_dir)
    database.replace_all(
        SqlTable("places", delivery.with_finite_coordinates(places)),
        SqlTable("votes", votes),
    )
    db_votes = database.read("votes", split_by="place_id")
    totals = stage(
        db_votes.groupBy(*facts.ENTRY_KEY).agg(F.sum("votes").alias("total_votes"))
    )
    db_places = database.read("places", split_by="place_id").select(
        "place_id", "place_name", "address", *COORDINATES
    )
    joined = lookup_join(totals, db_places, ["place_id"])
    return joined.select(
        *db_places.columns, "year", "section", "office", "candidate", "total_votes"
    )


def constrain_and_index_database(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    jdbc: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export the star schema to a SQL database with keys, geometries and indexes, and report its catalog entries.

    Vote rows that reference a missing place are quarantined in the ``orphan_votes`` table in ``target``.
    """
    database = Database(spark, jdbc) if jdbc else Database.in_process(spark)
    quarantine = Table(spark, output_folder(spark, target), "orphan_votes")
    orphans = delivery.deliver_star(
        database, *datasets.read_star_schema(spark, data_dir), quarantine
    )
    n_rejected = (
        F.when(F.col("table_name") == "votes", orphans.count())
        .otherwise(0)
        .cast("bigint")
    )
    return materialize(
        delivery.confirmed_keys(database).withColumn("n_rejected", n_rejected)
    )


def _prepare_update(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Table, DataFrame, DataFrame]:
    """Return the fact table (initialized from ``data_dir`` if missing), the dimension and the incoming votes."""
    star = Star(spark, output_folder(spark, target))
    if not star.votes.exists():
        star.replace_votes(datasets.votes(spark, data_dir))
    places = (
        star.read()[0] if star.places.exists() else datasets.places(spark, data_dir)
    )
    return star.votes, places, datasets.read_delivered_votes(spark, data_dir)
