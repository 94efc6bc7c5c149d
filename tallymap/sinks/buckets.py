"""Native Spark bucketing for path-based tables.

Rows with the same bucket column value are stored in the same sorted bucket. Aggregations and joins on that column
then avoid a shuffle, and filters on it use bucket pruning. Spark stores bucketing metadata only in its catalog, so
the files are written and read through an external table, which can be dropped without deleting them.
"""

import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymap import storage

BUCKET_ROWS = 2**24
# One task reads a whole bucket. If a bucket exceeds this size and several times the mean, an unbucketed scan is faster.
SKEW_THRESHOLD_BYTES = 2**28
_SKEW_FACTOR = 5
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Buckets(NamedTuple):
    column: str
    count: int

    @classmethod
    def for_rows(cls, spark: SparkSession, column: str, n_rows: int) -> "Buckets":
        """Choose a bucket count that keeps buckets small and is at least the default parallelism."""
        return cls(
            column,
            max(-(-n_rows // BUCKET_ROWS), spark.sparkContext.defaultParallelism),
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer with one task per bucket. Spark splits a skewed bucket across tasks, each writing a file."""
        rebalanced = df.hint("rebalance", self.count, F.col(self.column))
        return rebalanced.write.bucketBy(self.count, self.column).sortBy(self.column)

    def are_even(self, folders: Sequence[str]) -> bool:
        """Return True if no bucket in ``folders`` is skewed, based on file sizes."""
        sizes = Counter()
        for name, file in (
            entry for folder in folders for entry in storage.list_folder(folder).items()
        ):
            if bucket_match := re.match(r"part-.*_([0-9]+)\.", name):
                sizes[bucket_match[1]] += file.size
        return max(sizes.values(), default=0) <= max(
            SKEW_THRESHOLD_BYTES, _SKEW_FACTOR * sizes.total() / self.count
        )

    def read(
        self,
        spark: SparkSession,
        table_name: str,
        schema: StructType,
        folders: Sequence[str],
    ) -> DataFrame:
        """Read the partition ``folders`` through the external table ``table_name``, creating it if needed."""
        partition_specs = [
            posixpath.basename(folder).split("=", 1) for folder in folders
        ]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({partition_specs[0][0]}) CLUSTERED BY ({self.column}) SORTED BY ({self.column}) "
            f"INTO {self.count} BUCKETS LOCATION {sql_literal(posixpath.dirname(folders[0]))}"
        )
        partition_clauses = (
            f"PARTITION ({key} = {'NULL' if value == _NULL_PARTITION else sql_literal(value)}) LOCATION {sql_literal(folder)}"
            for (key, value), folder in zip(partition_specs, folders)
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
        return spark.table(table_name)


def unused_table_name() -> str:
    return f"spark_catalog.default.tallymap_{uuid.uuid4().hex}"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
