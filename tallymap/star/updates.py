"""Incremental fact table updates: upsert by vote key, or overwrite whole (year, municipality) slices."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.numbers import sum_or_zero
from tallymap.model import LINEAGE_COLUMNS, PLACE_KEY, VOTE_COLUMNS
from tallymap.operators.joins import lookup_join
from tallymap.operators.parallel import sort_partition_count
from tallymap.operators.scratch import materialize, materialize_with_metric, stage
from tallymap.sinks.tables import Table
from tallymap.star.facts import municipality_keys, sums_by_municipality
from tallymap.star.linking import (
    link_votes,
    place_index,
    totals_by_place_key,
    with_match_key,
)

FACT_COLUMNS = ("place_id", *VOTE_COLUMNS)
SLICE_KEY = ("year", "municipality_key")
VOTE_KEY = ("place_id", "year", "round", "section", "office_key", "candidate_number")
RECENCY_COLUMNS = ("counted_at", *LINEAGE_COLUMNS)
# Columns that a recount may update.
_VALUE_COLUMNS = ("office", "candidate", "votes")


def recency_key(*payload_cols: str) -> Column:
    """Build a struct that sorts by ``counted_at`` (nulls first), then lineage, so the latest count is the maximum."""
    return F.struct(*RECENCY_COLUMNS, *payload_cols)


def upsert_counts(
    fact_table: Table, places: DataFrame, incoming_votes: DataFrame
) -> DataFrame:
    """Upsert the latest linked row for each vote key, and return all fact rows with their ``action``.

    Only the year partitions in the delivery are compared and rewritten, and they are committed atomically. Existing
    and incoming rows are merged in one shuffle by place and year, which co-locates similar rows for compression.
    Skewed places are partitioned by vote key instead, and their existing rows are anti-joined with the updated keys.
    """
    contests = materialize(incoming_votes.select("year", "office").distinct())
    is_affected_year = _year_partition_filter(contests)
    existing_votes = fact_table.read().select(*FACT_COLUMNS)
    place_lookup = materialize(place_index(places))
    affected_votes = existing_votes.where(is_affected_year).withColumn(
        "is_new", F.lit(False)
    )
    linked_votes = link_votes(incoming_votes, place_lookup).withColumn(
        "is_new", F.lit(True)
    )
    combined = linked_votes.unionByName(affected_votes, allowMissingColumns=True)
    offices = materialize(
        contests.select("office").union(affected_votes.select("office")).distinct()
    )
    with_office_key = partial(with_match_key, column="office", spellings=offices)

    n_partitions, is_skewed = _plan_place_partitions(
        affected_votes, incoming_votes, place_lookup
    )
    non_skewed = _merge_latest_counts(
        with_office_key(
            combined.where(~is_skewed).repartition(n_partitions, "place_id", "year")
        )
    )
    staged_votes = stage(
        non_skewed.unionByName(
            _latest_incoming_rows(with_office_key(combined.where(is_skewed)))
        )
    )
    updated_keys = staged_votes.where(
        is_skewed & (F.col("action") == "updated")
    ).select(*VOTE_KEY)
    unchanged_votes = lookup_join(
        with_office_key(affected_votes.where(is_skewed)),
        updated_keys,
        VOTE_KEY,
        "left_anti",
        null_safe=True,
    )
    merged = staged_votes.select(*FACT_COLUMNS, "action").unionByName(
        _mark_as_kept(unchanged_votes)
    )
    fact_table.replace_partitions(merged.drop("action"))
    return merged.unionByName(_mark_as_kept(existing_votes.where(~is_affected_year)))


def replace_slices(
    fact_table: Table, places: DataFrame, incoming_votes: DataFrame
) -> DataFrame:
    """Overwrite each (year, municipality) slice that has linked incoming rows, and return a summary per slice.

    Only year partitions with linked rows are rewritten, and they are committed atomically.
    """
    linked_votes = link_votes(incoming_votes, place_index(places))
    existing_votes = fact_table.read()
    summary = materialize(_compare_slices(existing_votes, places, linked_votes))
    affected_slices = summary.where(F.col("action") != "kept").select(*SLICE_KEY)
    replaced_keys = lookup_join(
        municipality_keys(places), affected_slices, ["municipality_key"]
    ).select("place_id", "year")
    unchanged_votes = lookup_join(
        existing_votes.where(_year_partition_filter(affected_slices)),
        replaced_keys,
        ["place_id", "year"],
        "left_anti",
        null_safe=True,
    )
    fact_table.replace_partitions(
        unchanged_votes.select(*FACT_COLUMNS).unionByName(
            linked_votes.select(*FACT_COLUMNS)
        )
    )
    return summary


def _plan_place_partitions(
    existing_votes: DataFrame, incoming_votes: DataFrame, place_lookup: DataFrame
) -> tuple[int, Column]:
    """Return the partition count for the combined rows and a predicate that selects skewed places.

    A place is skewed if it has over a quarter of an average partition's rows, so there are fewer than four per
    partition. The predicate compares hashes of ``place_id``, which are never null.
    """
    place_hash = F.xxhash64("place_id")
    incoming_counts = (
        totals_by_place_key(incoming_votes)
        .join(place_lookup, list(PLACE_KEY))
        .select("place_id", "vote_rows")
    )
    combined = incoming_counts.unionByName(
        existing_votes.select("place_id", F.lit(1).alias("vote_rows"))
    )
    counts = combined.groupBy(place_hash.alias("place_hash")).agg(
        F.sum("vote_rows").alias("n_rows")
    )
    counts, n_rows = materialize_with_metric(counts, sum_or_zero("n_rows"))
    n_partitions = sort_partition_count(existing_votes.sparkSession, n_rows)
    skewed_places = counts.where(F.col("n_rows") > n_rows / n_partitions / 4).collect()
    return n_partitions, place_hash.isin([row.place_hash for row in skewed_places])


def _merge_latest_counts(df: DataFrame) -> DataFrame:
    """Return the latest incoming row for each vote key, or all of its existing rows if there is no incoming row."""
    versions = df.select(
        *VOTE_KEY, "is_new", recency_key(*_VALUE_COLUMNS).alias("version")
    )
    latest_first = Window.partitionBy(*VOTE_KEY).orderBy(
        F.desc("is_new"), F.desc("version")
    )
    unbounded_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    any_new = F.bool_or("is_new").over(unbounded_window)
    all_new = F.bool_and("is_new").over(unbounded_window)
    action = F.when(~any_new, "kept").when(
        F.row_number().over(latest_first) == 1, _upsert_action(all_new)
    )
    current_versions = versions.withColumn("action", action).where(
        F.isnotnull("action")
    )
    return current_versions.select(
        *VOTE_KEY, *(f"version.{name}" for name in _VALUE_COLUMNS), "action"
    )


def _latest_incoming_rows(df: DataFrame) -> DataFrame:
    """Return the latest incoming row for each vote key. Partial aggregation reduces hot keys before the shuffle."""
    latest = F.max(F.when(F.col("is_new"), recency_key(*_VALUE_COLUMNS))).alias(
        "latest"
    )
    votes = df.groupBy(*VOTE_KEY).agg(
        latest, _upsert_action(F.bool_and("is_new")).alias("action")
    )
    return votes.where(F.isnotnull("latest")).select(
        *VOTE_KEY, *(f"latest.{name}" for name in _VALUE_COLUMNS), "action"
    )


def _upsert_action(all_new: Column) -> Column:
    return F.when(all_new, "inserted").otherwise("updated")


def _compare_slices(
    existing_votes: DataFrame, places: DataFrame, linked_votes: DataFrame
) -> DataFrame:
    old_counts = existing_votes.select(
        "place_id",
        "year",
        F.lit(1).alias("old_rows"),
        F.col("votes").alias("old_votes"),
    )
    old_counts = sums_by_municipality(old_counts, places, ["year"], "left")
    new_counts = linked_votes.select(
        *SLICE_KEY, F.lit(1).alias("new_rows"), F.col("votes").alias("new_votes")
    )
    sum_exprs = (
        sum_or_zero(name).alias(name)
        for name in ("old_rows", "old_votes", "new_rows", "new_votes")
    )
    is_unchanged = F.col("new_rows") == 0
    return (
        old_counts.unionByName(new_counts, allowMissingColumns=True)
        .groupBy(*SLICE_KEY)
        .agg(*sum_exprs)
        .select(
            *SLICE_KEY,
            F.when(is_unchanged, "kept")
            .when(F.col("old_rows") > 0, "replaced")
            .otherwise("added")
            .alias("action"),
            "old_rows",
            F.when(is_unchanged, F.col("old_rows"))
            .otherwise(F.col("new_rows"))
            .alias("vote_rows"),
            F.when(is_unchanged, F.col("old_votes"))
            .otherwise(F.col("new_votes"))
            .alias("votes"),
        )
    )


def _mark_as_kept(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS, F.lit("kept").alias("action"))


def _year_partition_filter(df: DataFrame) -> Column:
    """Build a null-safe filter on the few distinct years in ``df``, using literals to enable partition pruning."""
    years = [row.year for row in df.select("year").distinct().collect()]
    matches_year = F.col("year").isin([year for year in years if year is not None])
    return F.when(F.isnull("year"), None in years).otherwise(matches_year)
