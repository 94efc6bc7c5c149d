"""Helpers for tuning parallelism and running Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Above this many partitions, Spark by default also sorts, and may spill, on the map side of a shuffle.
_UNSORTED_PARTITIONS = 200
_USUAL_TASK_ROWS, _MOST_TASK_ROWS = 2**19, 2**21


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a materialized ``df`` across all cores for a CPU-heavy step. Large inputs are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # The 2x margin allows for files with few row groups, which are planned as several mostly empty partitions.
    return (
        df
        if df.rdd.getNumPartitions() > 2 * n_cores
        else df.repartition(n_cores, *keys)
    )


def sort_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count large enough to sort ``n_rows`` narrow rows in memory."""
    target_partitions = min(-(-n_rows // _USUAL_TASK_ROWS), _UNSORTED_PARTITIONS)
    return max(
        spark.sparkContext.defaultParallelism,
        target_partitions,
        -(-n_rows // _MOST_TASK_ROWS),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps as concurrent Spark jobs that inherit the caller's job group and tags."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
