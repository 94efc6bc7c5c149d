"""Intermediate results that survive the loss of executors, in the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymap import storage


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it if needed. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or configured_dir.split(":")[-1].strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(storage.uri(tempfile.mkdtemp(prefix="tallymap-")))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique URI under the checkpoint folder."""
    return storage.uri(get_checkpoint_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def resolve_shared_uri(spark: SparkSession, location: str) -> str:
    """Resolve an output location to a URI. Clusters require a scheme, since a plain path may be executor-local."""
    if not storage.has_scheme(location) and not is_local_mode(spark):
        raise ValueError(
            f"Name {location} by a URI; write file:{location} if every machine has it mounted."
        )
    return storage.uri(location)


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output URI: ``target`` if given, otherwise a new scratch folder for a trial run."""
    return (
        resolve_shared_uri(spark, target)
        if target
        else new_scratch_folder(spark, "output")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` once and store the result in a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"]


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. For large data this is smaller and faster to reread."""
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the table on exit so that long-running streams do not accumulate staging data."""
    with temporary_folder(rows.sparkSession, "stage") as folder:
        yield _write_and_read(rows, storage.uri(folder, "rows"))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder under the checkpoint folder and delete it on exit."""
    folder = new_scratch_folder(spark, purpose)
    fs, path = storage.resolve(folder)
    fs.create_dir(path)
    try:
        yield folder
    finally:
        fs.delete_dir(path)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
