"""Lookup joins with size-checked broadcasts and salting for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tallymap.operators.scratch import materialize_with_metric

BROADCAST_SETTING = "spark.tallymap.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# A stream cannot be scanned for hot keys in advance, so every key gets this many salt values.
_STREAM_SALTS = 16


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` and ``condition``. If ``null_safe``, null keys match."""
    right_aliases = {key: _unused_name(f"_right_{key}", left, right) for key in keys}
    predicates = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_aliases), predicates, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    row_counts: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup_df`` with few rows per key.

    The lookup table is materialized and measured first. If small enough, it is broadcast and ``df`` is not shuffled.
    Otherwise both sides are shuffled, each hot key is salted in proportion to its row count, and its lookup rows are
    replicated for every salt value. The salt is derived from a row's integer columns and input partition id, so both
    duplicate and co-located rows are spread across tasks, and task retries assign the same salts.

    Detecting hot keys requires a pass over ``df``, unless ``row_counts`` names a lookup column holding the row count
    for each key; that column is dropped from the result. Both sides must have the same join key types.
    """
    lookup_df, can_broadcast = materialize_and_check_broadcast(lookup_df)
    options = {"null_safe": null_safe, "condition": condition}
    right = lookup_df.drop(row_counts) if row_counts else lookup_df
    if can_broadcast:
        return equi_join(df, F.broadcast(right), keys, how, **options)
    count_source, count_expr = (
        (lookup_df, F.sum(row_counts)) if row_counts else (df, F.count("*"))
    )
    n_salts = (
        F.lit(_STREAM_SALTS)
        if count_source.isStreaming
        else _salts_per_key(count_source, keys, count_expr)
    )
    if n_salts is None:
        return equi_join(df, right.hint("merge"), keys, how, **options)
    salt = _unused_name("_salt", df, right)
    int_cols = (
        f"`{f.name.replace('`', '``')}`"
        for f in df.schema
        if isinstance(f.dataType, IntegralType)
    )
    salted = df.withColumn(
        salt,
        F.pmod(
            F.spark_partition_id() + F.hash(F.lit(0), *int_cols).cast("bigint"), n_salts
        ),
    )
    replicated = right.withColumn(salt, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return equi_join(
        salted, replicated.hint("merge"), [*keys, salt], how, **options
    ).drop(salt)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if its measured size allows, otherwise a sort-merge join."""
    df, can_broadcast = materialize_and_check_broadcast(df)
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized ``df`` and whether it is small enough to broadcast."""
    df, n_bytes = materialize_with_size(df)
    return df, n_bytes <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized ``df`` and its estimated broadcast size in bytes."""
    row_bytes = F.lit(16 + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += 2 * F.zeroifnull(
                F.octet_length(F.col(field.name).cast("string"))
            )
    df, n_bytes = materialize_with_metric(df, F.sum(row_bytes))
    return df, n_bytes or 0


def _unused_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _salts_per_key(
    df: DataFrame, keys: Sequence[str], count_expr: Column
) -> Column | None:
    """Return an expression for the number of salt values per key, or None if no key needs salting.

    Each salt value covers at most half an average shuffle partition, so at most two keys per partition can need
    salting. Hot keys are identified by their hashes.
    """
    max_salts = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key_hash")).agg(count_expr.alias("count"))
    key_counts, n_rows = materialize_with_metric(key_counts, F.sum("count"))
    n_salts = F.ceil(F.col("count") * max_salts / (n_rows or 1)).cast("int")
    hot_keys = dict(key_counts.where(n_salts > 1).select("key_hash", n_salts).collect())
    salt_counts = F.create_map(
        *(F.lit(value) for pair in hot_keys.items() for value in pair)
    )
    return (
        F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
        if hot_keys
        else None
    )
