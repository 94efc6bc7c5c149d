"""Audit downloaded files of unknown encoding and convert them to UTF-8."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import datasets, storage
from tallymap.functions.text import file_name
from tallymap.ingest import guessing
from tallymap.ingest.records import FileKind
from tallymap.operators.joins import lookup_join
from tallymap.operators.parallel import run_concurrently
from tallymap.operators.scratch import (
    materialize,
    materialize_with_metric,
    resolve_shared_uri,
    staged,
)
from tallymap.sinks.files import write_file_parts, write_whole_files
from tallymap.sinks.tables import Table
from tallymap.sources import encodings
from tallymap.sources.csv_files import get_scan_errors
from tallymap.sources.files import FileSet


def converted_path() -> Column:
    """Insert ``_utf8`` before the extension of ``file_path``, or append it if there is none. Paths never collide."""
    path = F.col("file_path")
    extension = F.regexp_extract("file_path", r"\.[^./]*\z", 0)
    return F.concat(
        F.left(path, F.length(path) - F.length(extension)), F.lit("_utf8"), extension
    )


def audit_encodings(files: FileSet) -> DataFrame:
    """Detect each file's encoding from its leading bytes and validate the whole file against it."""
    blocks = encodings.sniffed_blocks(files).withColumn(
        "is_valid", encodings.is_valid_block(F.col("codec"))
    )
    return blocks.groupBy(
        "file_path",
        F.col("size").alias("n_bytes"),
        encodings.encoding_name("codec").alias("encoding"),
        "has_mark",
    ).agg(F.bool_and("is_valid").alias("decodes_cleanly"))


def convert_files(files: FileSet, output_folder: str, guess: bool = False) -> DataFrame:
    """Write a UTF-8 copy of each file under ``output_folder``, preserving the directory structure.

    Files are assumed to be UTF-8, UTF-16 or cp1252. With ``guess``, all encodings are considered and a ``confidence``
    is reported. Returns one row per file. Non-text files and read or write failures are reported in ``error`` and do
    not affect other files. Text is decoded and written in the same task, without being persisted or shuffled.
    """
    files = files.reporting_errors()
    detect_encoding = guessing.with_guess if guess else _sniff_files
    metadata_columns = ["file_path", "file_name", "codec", "encoding", "confidence"]

    def transcode_blocks(blocks: DataFrame) -> DataFrame:
        transcoded = encodings.transcode_to_utf8(blocks).withColumn(
            "file_name", converted_path()
        )
        return transcoded.select(
            *metadata_columns, "n_replaced", "start", "data", "error"
        )

    report = write_whole_files(
        transcode_blocks(encodings.small_blocks(files, detect_encoding)).drop("start"),
        output_folder,
    )
    if files.has_large():
        large_file_report = write_file_parts(
            transcode_blocks(encodings.large_blocks(files, detect_encoding)),
            output_folder,
            counts=["n_replaced"],
        )
        report = report.unionByName(large_file_report)
    is_written = F.isnotnull("sha256")
    return report.select(
        "file_path",
        *(
            F.when(F.isnotnull("codec"), F.col(name)).alias(name)
            for name in ("encoding", "confidence")
        ),
        is_written.alias("ok"),
        F.when(is_written, file_name("file_name")).alias("target_name"),
        "n_bytes",
        "sha256",
        F.when(is_written, F.col("n_replaced")).alias("n_replaced"),
        F.coalesce("error", F.when(F.isnull("codec"), "not a text file")).alias(
            "error"
        ),
    )


def convert_collections(
    collections: Mapping[str, FileSet], output_folder: str
) -> DataFrame:
    """Convert each collection using guessed encodings. Its name is used as the subfolder and the ``source`` value."""

    def convert_collection(name: str) -> DataFrame:
        report = convert_files(
            collections[name], storage.uri(output_folder, name), guess=True
        )
        return report.select(F.lit(name).alias("source"), "*")

    spark = next(iter(collections.values())).spark
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(convert_collection, name) for name in collections)
        ),
    )


def convert_folder(
    spark: SparkSession, input_folder: str, output_folder: str, guess: bool = False
) -> DataFrame:
    """Convert every file under ``input_folder`` to UTF-8, leaving the originals unchanged."""
    validate_output_folder(output_folder, input_folder)
    return convert_files(
        datasets.folder(spark, input_folder),
        resolve_shared_uri(spark, output_folder),
        guess,
    )


def validate_output_folder(output_folder: str, input_folder: str) -> None:
    if storage.is_within(output_folder, input_folder):
        raise ValueError(
            "Converted files must go outside the input folder, or a load would read each one twice."
        )


def load_decoded_files(
    files: FileSet,
    kind: FileKind,
    output_folder: str,
    table_name: str,
    guess: bool = False,
    **metadata: Any,
) -> DataFrame:
    """Overwrite ``table_name`` with typed records from CSV files in the default encodings, or any with ``guess``.

    The decoded text is parsed directly in one pass, so no converted copy is left for a later load to read. The
    table ``<table_name>_skipped`` lists the skipped files and oversized records, with the reason.
    """
    decoded_files, skipped_files = decode_files(files, guess)
    with staged(kind.scan(decoded_files)) as scan:
        skipped_report = get_scan_errors(scan).unionByName(
            skipped_files, allowMissingColumns=True
        )
        Table(files.spark, output_folder, f"{table_name}_skipped").replace(
            skipped_report
        )
        return Table(files.spark, output_folder, table_name).replace(
            kind.records(scan), **metadata
        )


def decode_files(files: FileSet, guess: bool = False) -> tuple[FileSet, DataFrame]:
    """Return the text files transcoded to UTF-8, and ``(file_path, status)`` for the skipped files.

    A file is skipped if it is ``unreadable``, ``not_text`` or a ``converted_copy``: a duplicate whose path and
    content match the conversion output of another file.
    """
    detect_encoding = guessing.with_guess if guess else encodings.sniff
    blocks = materialize(
        encodings.transcode_to_utf8(
            encodings.sniffed_blocks(files.reporting_errors(), detect_encoding)
        )
    )
    status = F.when(F.count("error") > 0, "unreadable").when(
        F.count("codec") == 0, "not_text"
    )
    file_statuses, n_unreadable = materialize_with_metric(
        blocks.groupBy("file_path").agg(status.alias("status")),
        F.count_if(F.col("status") == "unreadable"),
    )
    skipped_files = file_statuses.dropna()
    valid_paths = file_statuses.where(F.isnull("status")).select("file_path")
    if n_unreadable:
        blocks = lookup_join(blocks, skipped_files, ["file_path"], "left_anti")
    candidate_pairs = valid_paths.withColumns(
        {"original": F.col("file_path"), "file_path": converted_path()}
    ).join(valid_paths, "file_path")
    decoded_files = encodings.blocks_to_archive(blocks, files.block_bytes)
    if candidate_pairs.isEmpty():
        return decoded_files, skipped_files

    digests = _compute_text_digests(decoded_files)
    original_digests = digests.withColumnRenamed("file_path", "original")
    duplicates = (
        candidate_pairs.join(digests, "file_path")
        .join(original_digests, ["original", "digest"])
        .select("file_path")
    )
    deduplicated_blocks = lookup_join(blocks, duplicates, ["file_path"], "left_anti")
    skipped_files = skipped_files.unionByName(
        duplicates.withColumn("status", F.lit("converted_copy"))
    )
    return (
        encodings.blocks_to_archive(deduplicated_blocks, files.block_bytes),
        skipped_files,
    )


def _sniff_files(files: DataFrame) -> DataFrame:
    metadata_columns = {
        "encoding": encodings.encoding_name("codec"),
        "confidence": F.lit(None).cast("double"),
    }
    return encodings.sniff(files).withColumns(metadata_columns)


def _compute_text_digests(files: FileSet) -> DataFrame:
    blocks = (
        files.small()
        .withColumn("start", F.lit(0))
        .unionByName(files.blocks(files.large()).drop("length"))
    )
    return blocks.groupBy("file_path").agg(
        F.bit_xor(F.xxhash64("size", "start", "data")).alias("digest")
    )
