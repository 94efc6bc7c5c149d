"""Concatenating a folder's compact shards into the single bundle file that the dashboard page loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.text import folder_name
from tallymap.model import BUNDLE_FILE
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import staged
from tallymap.sinks.trees import write_arrays
from tallymap.sources.files import FileSet, Folder
from tallymap.sources.json_arrays import read_elements
from tallymap.sources.trees import shard_number


def write_bundles(files: FileSet, inventory: DataFrame, target: str) -> FileSet:
    """Write one bundle under ``target`` for each folder in the ``inventory`` of ``files``, and return the bundles.

    A bundle contains the documents of the valid shards declared in the manifest, or of all valid shards if the
    manifest is unusable.
    """
    is_included = F.coalesce(
        F.col("shard") <= F.col("n_declared"), F.lit(True)
    ) & F.col("is_array")
    elements = read_elements(files.where(shard_number().isNotNull())).select(
        folder_name("file_path").alias("folder"),
        shard_number().alias("shard"),
        "index",
        "text",
    )
    included = lookup_join(
        elements,
        inventory.where(is_included).select("folder", "shard"),
        ["folder", "shard"],
        "left_semi",
    )
    with staged(included) as documents:
        nonempty_folders = documents.select("folder").distinct()
        empty_folders = (
            inventory.select("folder")
            .distinct()
            .join(nonempty_folders, "folder", "left_anti")
        )
        chunks = documents.unionByName(
            empty_folders.withColumn("text", F.lit("")), allowMissingColumns=True
        )
        file_chunks = chunks.withColumn(
            "file_name",
            F.concat_ws("/", F.nullif("folder", F.lit("")), F.lit(BUNDLE_FILE)),
        )
        written_files = write_arrays(
            file_chunks, ["folder", "shard", "index"], F.col("text"), target
        )
    listing = written_files.select("file_name", "n_bytes", F.xxhash64("sha256")).toDF(
        "file_path", "size", "stamp"
    )
    return Folder(target, listing, files.block_bytes)
