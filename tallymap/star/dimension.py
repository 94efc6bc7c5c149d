"""Build the polling place dimension from the yearly lists, with one row and surrogate key per place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.text import match_key
from tallymap.model import LINEAGE_COLUMNS, PLACE_COLUMNS, PLACE_KEY
from tallymap.operators.ordering import with_rank
from tallymap.star.linking import listed_keys, with_place_key


def first_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate by place key, keeping the entire first row, nulls included. Zone and address are not in the key."""
    first_row = F.min_by(
        F.struct(*LINEAGE_COLUMNS, *PLACE_COLUMNS), F.struct(*LINEAGE_COLUMNS)
    )
    return (
        listings.groupBy(*PLACE_KEY)
        .agg(first_row.alias("first"))
        .select(*PLACE_KEY, "first.*")
    )


def build_dimension(listed: DataFrame) -> DataFrame:
    """Return the distinct places, with IDs assigned from 1 in order of first appearance."""
    return _number(first_listings(with_place_key(listed)), after=0)


def new_places(places: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the listed places not yet in the dimension, with IDs continuing from its maximum ``place_id``."""
    unmatched = first_listings(with_place_key(listed)).join(
        listed_keys(places), list(PLACE_KEY), "left_anti"
    )
    return _number(
        unmatched, after=places.agg(F.zeroifnull(F.max("place_id"))).first()[0]
    )


def address_history(listed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version whenever a place's address or neighborhood changes.

    Each row is compared with its predecessor through a self-join on position. A window would send all rows of a
    skewed key, such as those without a name, to a single task.
    """
    location = F.struct(
        match_key("address").alias("address"),
        match_key("neighborhood").alias("neighborhood"),
    )
    keyed = with_place_key(listed).select(
        *PLACE_KEY, *LINEAGE_COLUMNS, "address", "neighborhood", location.alias("site")
    )
    rows = with_rank(keyed, LINEAGE_COLUMNS, PLACE_KEY).withColumnsRenamed(
        {"position": "row_no", "group_rows": "place_rows"}
    )
    previous_rows = rows.select(
        *PLACE_KEY, "site", (F.col("row_no") + 1).alias("row_no")
    )
    versions = with_rank(
        rows.join(previous_rows, [*PLACE_KEY, "row_no", "site"], "left_anti"),
        ["row_no"],
        PLACE_KEY,
    )
    next_versions = versions.select(
        *PLACE_KEY,
        (F.col("position") - 1).alias("position"),
        F.col("source_file").alias("until_file"),
        F.col("row_no").alias("until_row"),
    )
    return versions.join(next_versions, [*PLACE_KEY, "position"], "left").select(
        *PLACE_KEY,
        F.col("position").cast("int").alias("version"),
        "address",
        "neighborhood",
        F.col("source_file").alias("from_file"),
        "until_file",
        (F.coalesce("until_row", F.col("place_rows") + 1) - F.col("row_no")).alias(
            "n_rows"
        ),
    )


def _number(places: DataFrame, after: int) -> DataFrame:
    ranked = with_rank(places.select(*LINEAGE_COLUMNS, *PLACE_COLUMNS), LINEAGE_COLUMNS)
    return ranked.select((F.col("position") + after).alias("place_id"), *PLACE_COLUMNS)
