"""Key constraint checks. Parquet does not enforce constraints, so they are validated by query after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.geo import make_point
from tallymap.operators.joins import lookup_join

NATURAL_KEY = ("place_id", "year", "round", "section", "office", "candidate_number")


class KeyViolation(RuntimeError):
    """Raised when the dimension's primary key or the fact table's foreign key is violated."""


def key_usage(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the row counts (``place_rows``, ``vote_rows``) and point ``geom`` per ``place_id`` in either table."""
    place_counts = places.groupBy("place_id").agg(
        F.count("*").alias("place_rows"), F.min(make_point()).alias("geom")
    )
    vote_counts = votes.groupBy("place_id").agg(F.count("*").alias("vote_rows"))
    return place_counts.join(vote_counts, "place_id", "full").fillna(
        0, ["place_rows", "vote_rows"]
    )


def key_violations(usage: DataFrame) -> DataFrame:
    """Return the IDs from ``key_usage`` that violate a constraint. As in SQL, null foreign keys are allowed."""
    has_id = F.col("place_id").isNotNull()
    in_dimension = F.col("place_rows") > 0
    violation = (
        F.when(in_dimension & ~has_id, "null_id")
        .when(F.col("place_rows") > 1, "repeated_id")
        .when(has_id & ~in_dimension, "missing_place")
    )
    return usage.select(
        "place_id", "place_rows", "vote_rows", violation.alias("violation")
    ).dropna(subset="violation")


def require_keys(places: DataFrame, votes: DataFrame) -> None:
    """Validate the primary and foreign keys, raising ``KeyViolation`` with a few examples on failure."""
    examples = key_violations(key_usage(places, votes)).take(5)
    if examples:
        raise KeyViolation(
            ", ".join(f"{row.violation}: {row.place_id}" for row in examples)
        )


def orphan_votes(votes: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the fact rows whose place is reported as missing by ``key_violations``."""
    missing_ids = violations.where(F.col("violation") == "missing_place").select(
        "place_id"
    )
    return lookup_join(votes, missing_ids, ["place_id"], "left_semi")


def natural_key_violations(votes: DataFrame) -> DataFrame:
    """Return the natural keys that contain a null or are duplicated. ``n_counts`` > 1 means conflicting vote counts."""
    counts = votes.groupBy(*NATURAL_KEY, "votes").agg(F.count("*").alias("n_rows"))
    has_null = F.array_contains(
        F.array(*(F.isnull(name) for name in NATURAL_KEY)), True
    )
    key_stats = counts.groupBy(*NATURAL_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        has_null.alias("has_null"),
        F.count("votes").alias("n_counts"),
    )
    return key_stats.where(F.col("has_null") | (F.col("n_rows") > 1))
