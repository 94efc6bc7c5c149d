"""SparkSession builders tuned for the jobs. The jobs also run on any other Spark 4.1 session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, with ``settings`` overriding the defaults."""
    return (
        SparkSession.builder.appName("tallymap")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, driver_memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned so that inputs of a few megabytes still use every core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "128k",
            **(settings or {}),
        }
    )
