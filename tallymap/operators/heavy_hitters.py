"""Weighted heavy hitters using a hash-based prefilter (the multistage filter of Estan and Varghese, SIGCOMM 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.operators.joins import lookup_join

# Number of hash buckets per possible heavy hitter in a group.
CELLS_PER_ITEM = 64


def heavy_hitters(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    weight_col: str,
    share: float,
) -> DataFrame:
    """Return ``(*group_cols, item_col, amount, total)`` for items with at least ``share`` of their group's weight.

    Weights are first summed into a fixed number of hash buckets per group. Only items in buckets that reach the
    threshold can be heavy hitters, and a second pass computes exact sums for those candidates. The long tail is never
    shuffled, and everything runs in the JVM. All columns must be non-null and weights must be positive.
    """
    bucket = F.pmod(F.hash(item_col), F.lit(round(CELLS_PER_ITEM / share)))
    hashed = df.select(*group_cols, item_col, weight_col, bucket.alias("_cell"))
    keys = [*group_cols, "_cell"]
    amount = F.sum(weight_col).alias("amount")
    is_heavy = F.col("amount") / F.col("total") >= share
    sketch = (
        hashed.groupBy(*keys)
        .agg(amount)
        .withColumn("total", F.sum("amount").over(Window.partitionBy(*group_cols)))
    )
    candidates = lookup_join(hashed, sketch.where(is_heavy).drop("amount"), keys)
    return (
        candidates.groupBy(*group_cols, item_col)
        .agg(amount, F.max("total").alias("total"))
        .where(is_heavy)
    )
