"""Load the star schema with corrected place names and deduplicated votes, and reconcile it against the input."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallymap.functions.numbers import sum_or_zero
from tallymap.model import LINEAGE_COLUMNS, PLACE_KEY, PLACE_SPELLING, VOTE_COLUMNS
from tallymap.operators.joins import lookup_join
from tallymap.operators.parallel import sort_partition_count
from tallymap.operators.scratch import materialize, materialize_with_metric, stage
from tallymap.quality.links import suggest_by_spelling
from tallymap.sinks.tables import Table
from tallymap.star.dimension import build_dimension
from tallymap.star.linking import place_index, with_match_key
from tallymap.star.spellings import MatchKeys
from tallymap.star.store import Star
from tallymap.star.updates import RECENCY_COLUMNS

# Rows are partitioned by place key and a salt (``lane``). Valid rows use their section as the salt; invalid rows
# are hashed into this many buckets.
_INVALID_ROW_SALTS = 64
_SALTED_KEY = ["lane", *PLACE_KEY]


def load_corrected(star: Star, listed: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Overwrite the star schema and its ``quarantine`` table; return each input row with its place and status (``fate``).

    A row is ``invalid`` if a key column is null or its vote count is null or negative, and ``unlinked`` if its place
    name has no unique closest match within edit distance 3. Of the rest, the latest record per key is ``loaded`` into
    the fact table, while older records and duplicates are ``superseded``. All rows not loaded are quarantined.
    """
    places = build_dimension(listed)
    salt = F.when(_is_valid(), F.col("section")).otherwise(
        F.pmod(F.hash(*LINEAGE_COLUMNS), _INVALID_ROW_SALTS)
    )
    rows = raw_votes.withColumn("lane", salt)
    salted_totals, offices, stats = _summarize(rows)
    rows = _with_fate(
        _with_place(
            with_match_key(rows, "office", offices), salted_totals, stats.n_rows, places
        )
    )
    match_columns = {
        "place": F.struct(*PLACE_KEY),
        "distance": F.zeroifnull("distance"),
    }
    linked_columns = (
        F.when(F.isnotnull("place_id"), value).alias(name)
        for name, value in match_columns.items()
    )
    staged = stage(rows.select(*raw_votes.columns, "place_id", *linked_columns, "fate"))

    is_loaded = F.col("fate") == "loaded"
    _, fact = star.replace(
        places,
        staged.where(is_loaded).select(*LINEAGE_COLUMNS, "place_id", *VOTE_COLUMNS),
        stats.n_rows,
    )
    quarantine = Table(star.spark, star.folder, "quarantine").replace(
        staged.where(~is_loaded)
    )
    if (
        _count_and_checksum(
            fact.select(*LINEAGE_COLUMNS).union(quarantine.select(*LINEAGE_COLUMNS))
        )
        != stats
    ):
        raise RuntimeError(
            "The fact and the quarantine do not hold every delivered row exactly once."
        )
    return staged.select(*LINEAGE_COLUMNS, "place.*", "distance", "fate", "votes")


def _summarize(rows: DataFrame) -> tuple[DataFrame, DataFrame, Row]:
    """Compute ``votes`` per spelling and salt, the distinct offices, and the ``_count_and_checksum`` in one pass."""
    group_keys = [*PLACE_SPELLING, "lane"]
    groups = rows.withColumn("origin_hash", _lineage_hash()).groupingSets(
        [group_keys, ["office"]], *group_keys, "office"
    )
    sums = groups.agg(
        F.count("*").alias("n_rows"),
        F.sum("origin_hash").alias("origin_hash"),
        F.try_sum("votes").alias("votes"),
    )
    is_office = F.isnull("lane")
    n_rows, lineage_hash = (
        F.when(is_office, F.col(name)) for name in ("n_rows", "origin_hash")
    )
    sums, stats = materialize_with_metric(
        sums, F.struct(sum_or_zero(n_rows).alias("n_rows"), F.sum(lineage_hash))
    )
    return (
        sums.where(~is_office).select(*group_keys, "votes"),
        sums.where(is_office).select("office"),
        stats,
    )


def _suggest_corrections(places: DataFrame, salted_totals: DataFrame) -> DataFrame:
    """Return the ``suggested_key`` and edit ``distance`` for each unmatched key with a unique closest match."""
    corrections = suggest_by_spelling(places, salted_totals).where(
        F.col("n_nearest") == 1
    )
    return materialize(corrections.drop("n_nearest", "votes"))


def _with_place(
    rows: DataFrame, salted_totals: DataFrame, n_rows: int, places: DataFrame
) -> DataFrame:
    """Add the corrected place key, the edit ``distance`` of any correction, and the ``place_id`` if matched.

    Names are corrected map-side, so the single shuffle for the ID join also co-locates all records of a vote
    for deduplication.
    """
    corrections = _suggest_corrections(places, salted_totals)
    keys = MatchKeys(salted_totals.select(*PLACE_SPELLING))
    n_partitions = sort_partition_count(rows.sparkSession, n_rows)

    def correct_keys(df: DataFrame) -> DataFrame:
        joined = lookup_join(keys.add_to(df), corrections, PLACE_KEY, "left")
        return joined.withColumn("place_key", F.coalesce("suggested_key", "place_key"))

    ids = (
        correct_keys(salted_totals)
        .select(*_SALTED_KEY)
        .join(place_index(places), list(PLACE_KEY))
    )
    ids = ids.repartition(n_partitions, *_SALTED_KEY).distinct()
    return (
        correct_keys(rows)
        .repartition(n_partitions, *_SALTED_KEY)
        .join(ids.hint("shuffle_hash"), _SALTED_KEY, "left")
    )


def _with_fate(rows: DataFrame) -> DataFrame:
    """Add each row's load status as ``fate``. Numeric window keys come first to minimize string comparisons."""
    rows = rows.withColumns(
        {"box": F.xxhash64(*_SALTED_KEY, "year", "round"), "is_valid": _is_valid()}
    )
    vote_window = Window.partitionBy(
        "box",
        "candidate_number",
        "office_key",
        "is_valid",
        "year",
        "round",
        *_SALTED_KEY
    )
    is_latest = F.rank().over(vote_window.orderBy(*map(F.desc, RECENCY_COLUMNS))) == 1
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.isnull("place_id"), "unlinked")
        .when(is_latest, "loaded")
    )
    return rows.withColumn("fate", status.otherwise("superseded"))


def _is_valid() -> Column:
    null_checks = (F.isnull(name) for name in VOTE_COLUMNS if name != "candidate")
    return ~F.greatest(*null_checks) & (F.col("votes") >= 0)


def _count_and_checksum(rows: DataFrame) -> tuple:
    """Return the row count and a checksum of the lineage columns, used to detect dropped or duplicated rows."""
    return tuple(rows.agg(F.count("*"), F.sum(_lineage_hash())).first())


def _lineage_hash() -> Column:
    return F.xxhash64(*LINEAGE_COLUMNS).cast("decimal(38,0)")
