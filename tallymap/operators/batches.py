"""Arrow batch size configuration for Python workers."""

from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to 4 MiB, unless it is already configured.

    Spark's default batch of documents or files is over ten times larger, and several copies are held off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, "4m")
