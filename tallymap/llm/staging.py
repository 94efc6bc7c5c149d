"""Staging tables for steps whose intermediate data is about as large as the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymap import storage
from tallymap.operators.scratch import new_scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    prev_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, prev_value)


class StagedTable:
    """A DataFrame materialized as Parquet in the shared scratch directory, so that it survives executor loss.

    ``rows`` reads the staged data. Aggregates passed as keyword arguments are computed during the write and stored in
    ``measures``.
    """

    def __init__(self, df: DataFrame, **measures: Column):
        spark = df.sparkSession
        observation = Observation()
        self._folder = new_scratch_folder(spark, "stage")
        if measures:
            df = df.observe(
                observation,
                *(measure.alias(name) for name, measure in measures.items())
            )
        with freeing_shuffles(spark):
            df.write.parquet(self._folder, compression="zstd")
        self.rows = spark.read.schema(df.schema).parquet(self._folder)
        self.measures = observation.get if measures else {}

    def discard(self) -> None:
        """Delete the table's files. Call only after everything derived from it has been materialized."""
        fs, path = storage.resolve(self._folder)
        fs.delete_dir(path)


class Workspace:
    """Context manager that deletes its staged tables on exit. Results needed afterwards must be staged separately."""

    def __enter__(self) -> "Workspace":
        self._tables: list[StagedTable] = []
        return self

    def __exit__(self, *error: object) -> None:
        for table in self._tables:
            table.discard()

    def stage(self, df: DataFrame, **measures: Column) -> StagedTable:
        self._tables.append(StagedTable(df, **measures))
        return self._tables[-1]

    def store(self, df: DataFrame) -> DataFrame:
        return self.stage(df).rows

    def discard(self, table: StagedTable) -> None:
        """Delete a staged table before the context exits."""
        self._tables.remove(table)
        table.discard()
