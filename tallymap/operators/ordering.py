"""Row numbers, running totals and medians within groups of any size.

A window function sends each group to a single task. These operators use range partitioning instead, so a large group
spans several partitions that are numbered in parallel and then offset by the totals of the preceding partitions.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.operators.joins import equi_join, with_join_hint
from tallymap.operators.scratch import materialize


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order_by`` within each group, and the group size ``group_rows``.

    Given a non-null ``weight`` column, also add its inclusive cumulative sum ``running_weight`` and its group total
    ``group_weight``. Tied rows land in the same partition, so ``order_by`` should be unique within a group.
    The sorted rows are materialized once, by ``store``.
    """
    sort_keys = [*group_cols, *order_by]
    sorted_df = store(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_keys = ["_slice", *group_cols]
    stats = sorted_df.groupBy(*partition_keys).agg(
        F.min("_serial").alias("_first"),
        F.count("*").alias("rows"),
        F.sum(weight or F.lit(0)).alias("weight"),
    )
    offsets = (
        _offsets_by_group(stats, group_cols) if group_cols else _global_offsets(stats)
    )
    ranked = equi_join(sorted_df, offsets, partition_keys, null_safe=True)
    ranked = ranked.withColumn(
        "position", F.col("_rows_before") + F.col("_serial") - F.col("_first") + 1
    )
    if not weight:
        return ranked.select(*df.columns, "position", "group_rows")
    running_sum = F.col("_weight_before") + F.sum(weight).over(
        Window.partitionBy(*partition_keys).orderBy("_serial")
    )
    return ranked.select(
        *df.columns,
        "position",
        "group_rows",
        running_sum.alias("running_weight"),
        "group_weight",
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the exact median of each of ``value_cols`` per group, averaging the middle two values for even counts.

    ``F.median`` would hold all values of a group in one task's memory.
    """
    values = df.unpivot(list(group_cols), list(value_cols), "_column", "_value").dropna(
        subset=["_value"]
    )
    counts = values.groupBy(*group_cols, "_column", "_value").agg(
        F.count("*").alias("_copies")
    )
    running_count = F.col("running_weight")
    midpoint = F.col("group_weight") / 2
    middle_values = with_rank(
        counts, ["_value"], [*group_cols, "_column"], weight="_copies"
    ).where(
        (running_count - F.col("_copies") <= midpoint) & (midpoint <= running_count)
    )
    return middle_values.groupBy(*group_cols).agg(
        *(
            F.avg(F.when(F.col("_column") == name, F.col("_value"))).alias(name)
            for name in value_cols
        )
    )


def cluster_for_write(
    df: DataFrame,
    range_cols: Sequence[Column | str],
    sort_cols: Sequence[Column | str],
    n_files: int | None = None,
) -> DataFrame:
    """Range-partition ``df`` by ``range_cols`` and sort each partition by ``sort_cols`` for writing.

    Filters on ``range_cols`` can then skip whole files, and filters on ``sort_cols`` can skip row groups and pages.
    The input partition id breaks ties, so even duplicate rows can be spread across files.
    """
    keys = [*range_cols, "_input"]
    tagged = df.withColumn("_input", F.spark_partition_id())
    partitioned = (
        tagged.repartitionByRange(n_files, *keys)
        if n_files
        else tagged.repartitionByRange(*keys)
    )
    return partitioned.drop("_input").sortWithinPartitions(*sort_cols)


def _offsets_by_group(stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's row and weight totals and per-partition offsets. A window holds one row per partition."""
    window = Window.partitionBy(*group_cols)
    for metric in ("rows", "weight"):
        offset = F.sum(metric).over(window.orderBy("_slice")) - F.col(metric)
        stats = stats.withColumns(
            {f"_{metric}_before": offset, f"group_{metric}": F.sum(metric).over(window)}
        )
    return with_join_hint(stats.drop("rows", "weight"))


def _global_offsets(stats: DataFrame) -> DataFrame:
    """Compute offsets and totals for a single group on the driver, as there is only one small row per partition."""
    local_stats = stats.toArrow().sort_by("_slice")
    offsets = local_stats.select(["_slice", "_first"])
    for metric in ("rows", "weight"):
        values = local_stats[metric].to_numpy()
        offsets = offsets.append_column(f"_{metric}_before", [values.cumsum() - values])
        offsets = offsets.append_column(
            f"group_{metric}", [np.full_like(values, values.sum())]
        )
    return F.broadcast(stats.sparkSession.createDataFrame(offsets))
