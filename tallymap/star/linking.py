"""Link vote rows to polling places, joining on the normalized place name and municipality.

There are far fewer spellings than vote rows, so names are normalized per distinct spelling rather than per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import match_key
from tallymap.model import PLACE_KEY, PLACE_SPELLING
from tallymap.operators.joins import (
    get_broadcast_threshold,
    equi_join,
    lookup_join,
    materialize_and_check_broadcast,
    materialize_with_size,
)
from tallymap.operators.scratch import materialize_with_metric

_BUNDLES = 4
# If the keys are within this multiple of the broadcast threshold, the unmatched spellings may be broadcastable.
_OPTIMISTIC_BROADCAST_FACTOR = 16


def with_place_key(rows: DataFrame) -> DataFrame:
    """Add ``municipality_key`` and ``place_key``. Null and blank names both map to the empty key."""
    return rows.withColumns(
        {key: match_key(name) for key, name in zip(PLACE_KEY, PLACE_SPELLING)}
    )


def listed_keys(listings: DataFrame) -> DataFrame:
    """Return the distinct keys of the listed places."""
    return with_place_key(listings).select(*PLACE_KEY).distinct()


def place_index(places: DataFrame) -> DataFrame:
    """Map each place key in the dimension to its ``place_id``, using the lowest id when places share a key."""
    return (
        with_place_key(places)
        .groupBy(*PLACE_KEY)
        .agg(F.min("place_id").alias("place_id"))
    )


def link_votes(
    incoming_votes: DataFrame,
    place_lookup: DataFrame,
    how: str = "inner",
    counter: Observation | None = None,
) -> DataFrame:
    """Add ``municipality_key`` and the non-key columns of ``place_lookup``, such as ``place_id``, to each vote row.

    Unmatched rows are dropped, or kept with nulls if ``how="left"``. ``incoming_votes`` is scanned twice. The first
    scan counts rows per spelling, which identifies hot keys for the join and lets ``counter`` report the number of
    matching rows up front, as ``n_linked``.
    """
    spellings = with_place_key(
        incoming_votes.groupBy(*PLACE_SPELLING).agg(F.count("*").alias("_n_rows"))
    )
    known_places = place_lookup.withColumn("_is_known", F.lit(True))
    spelling_lookup = spellings.join(known_places, list(PLACE_KEY), "left").drop(
        "place_key"
    )
    if counter:
        n_linked = sum_or_zero(F.when(F.col("_is_known"), F.col("_n_rows")))
        spelling_lookup = spelling_lookup.observe(counter, n_linked.alias("n_linked"))
    join_options = {
        "null_safe": True,
        "condition": F.col("_is_known"),
        "row_counts": "_n_rows",
    }
    return lookup_join(
        incoming_votes, spelling_lookup, PLACE_SPELLING, how, **join_options
    ).drop("_is_known")


def smaller_spelling_set(
    spellings: DataFrame, keys: DataFrame
) -> tuple[DataFrame, bool]:
    """Match distinct ``spellings`` to ``keys``; return the smaller of ``(matched, True)`` and ``(unmatched, False)``.

    Either set determines which rows link, and ties go to the matched set. Typically almost all names match (or none
    do, before the place lists arrive), so the result is small.
    """
    known_keys = keys.select(*PLACE_KEY, F.lit(True).alias("is_listed"))
    joined = with_place_key(spellings).join(known_keys, list(PLACE_KEY), "left")
    match_flags = joined.groupBy(*PLACE_SPELLING).agg(
        (F.count("is_listed") > 0).alias("is_listed")
    )
    match_flags, is_matched_set = materialize_with_metric(
        match_flags, 2 * F.count_if("is_listed") <= F.count("*")
    )
    return (
        match_flags.where(F.col("is_listed") == is_matched_set).drop("is_listed"),
        is_matched_set,
    )


def linked_totals(
    incoming_votes: DataFrame, keys: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum ``votes`` by ``group_cols`` for rows whose place key is in ``keys``, choosing a plan by the size of ``keys``.

    If ``smaller_spelling_set``, found by scanning only the name columns, can be broadcast, rows are filtered map-side
    and only partial sums are shuffled. Otherwise ``incoming_votes`` is pre-aggregated by raw spelling in a single
    scan and the sums are joined, which leaves too few rows per spelling to cause skew.
    """
    (keys, n_bytes), threshold = materialize_with_size(
        keys.select(*PLACE_KEY)
    ), get_broadcast_threshold(keys.sparkSession)
    vote_sum = F.sum("votes").alias("votes")
    if n_bytes <= _OPTIMISTIC_BROADCAST_FACTOR * threshold:
        spellings = incoming_votes.select(*PLACE_SPELLING).distinct()
        smaller_set, is_matched_set = smaller_spelling_set(
            spellings, keys.hint("broadcast" if n_bytes <= threshold else "merge")
        )
        smaller_set, can_broadcast = materialize_and_check_broadcast(smaller_set)
        if can_broadcast:
            how = "left_semi" if is_matched_set else "left_anti"
            return (
                equi_join(
                    incoming_votes,
                    F.broadcast(smaller_set),
                    PLACE_SPELLING,
                    how,
                    null_safe=True,
                )
                .groupBy(*group_cols)
                .agg(vote_sum)
            )
    # Collect each spelling's sums into a few arrays, so names are normalized once per array instead of once per sum.
    grouped_sums = (
        incoming_votes.groupBy(*PLACE_SPELLING, *group_cols)
        .agg(vote_sum)
        .groupBy(*PLACE_SPELLING, F.pmod(F.hash(*group_cols), _BUNDLES))
    )
    sum_arrays = with_place_key(
        grouped_sums.agg(F.collect_list(F.struct(*group_cols, "votes")).alias("sums"))
    )
    linked = sum_arrays.join(keys.hint("merge"), list(PLACE_KEY), "left_semi").select(
        F.inline("sums")
    )
    return linked.groupBy(*group_cols).agg(vote_sum)


def with_match_key(
    rows: DataFrame, column: str, spellings: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_key`` for a low-cardinality ``column``, normalizing each distinct value once.

    To avoid an extra scan of ``rows``, pass a smaller ``spellings`` table that contains every value of ``column``.
    """
    distinct_values = (
        (rows if spellings is None else spellings).select(column).distinct()
    )
    key_lookup = distinct_values.withColumn(f"{column}_key", match_key(column))
    return lookup_join(rows, key_lookup, [column], null_safe=True)


def totals_by_place_key(incoming_votes: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``vote_rows`` and ``votes`` by place key and ``group_cols``."""
    spelling_totals = incoming_votes.groupBy(*PLACE_SPELLING, *group_cols).agg(
        F.count("*").alias("vote_rows"), sum_or_zero("votes").alias("votes")
    )
    return roll_up_totals(with_place_key(spelling_totals), *PLACE_KEY, *group_cols)


def roll_up_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``vote_rows`` and ``votes`` by ``group_cols``."""
    return totals.groupBy(*group_cols).agg(
        F.sum("vote_rows").alias("vote_rows"), F.sum("votes").alias("votes")
    )
