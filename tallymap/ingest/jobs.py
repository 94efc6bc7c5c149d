"""Ingestion jobs for ``csv_files`` (``places`` and ``votes``), ``encoded_files`` and ``legacy_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import datasets, storage
from tallymap.functions.numbers import sum_or_zero
from tallymap.ingest import conversion, guessing
from tallymap.ingest.records import PLACES, VOTES, FileKind, find_malformed_records
from tallymap.model import RESULT_LINE
from tallymap.operators.scratch import output_folder
from tallymap.sinks.tables import Table
from tallymap.sources.csv_files import file_report


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each download's encoding from its first 512 KiB and validate the whole file against it."""
    return conversion.audit_encodings(datasets.files(spark, data_dir, "encoded_files"))


def guess_any_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess each download's encoding among all known character sets, with a confidence from 0 to 1."""
    return guessing.guess_encodings(datasets.files(spark, data_dir, "encoded_files"))


def convert_files_to_utf8(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a UTF-8 copy of every download under ``target`` and report each file's conversion status."""
    folder = output_folder(spark, target)
    conversion.validate_output_folder(folder, storage.uri(data_dir, "encoded_files"))
    report = conversion.convert_files(
        datasets.files(spark, data_dir, "encoded_files"), folder
    )
    return report.drop("confidence", "error")


def convert_guessed_encodings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert every download and archived file to UTF-8 using its guessed encoding, to preserve accents.

    Each collection is written to its own subfolder of ``target``. The ``conversions`` table in ``target`` also
    records each file's detection confidence and any error.
    """
    folder = output_folder(spark, target)
    collection_names = ("encoded_files", "legacy_files")
    for name in collection_names:
        conversion.validate_output_folder(
            storage.uri(folder, name), storage.uri(data_dir, name)
        )
    report = conversion.convert_collections(
        {name: datasets.files(spark, data_dir, name) for name in collection_names},
        folder,
    )
    return (
        Table(spark, folder, "conversions").replace(report).drop("confidence", "error")
    )


def load_encoded_vote_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load mixed-encoding CSV downloads into the table ``vote_records`` and return totals by candidate.

    Skipped files are listed, with the reason, in the table ``vote_records_skipped``.
    """
    csv_files = datasets.files(spark, data_dir, "encoded_files").where(
        F.col("file_path").endswith(".csv")
    )
    votes = conversion.load_decoded_files(
        csv_files, VOTES, output_folder(spark, target), "vote_records"
    )
    return votes.groupBy(*RESULT_LINE).agg(
        F.count("*").alias("vote_rows"), sum_or_zero("votes").alias("votes")
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input file is readable before a load, and report any missing required columns."""
    places, votes = (
        file_report(_scan_csv_files(spark, data_dir, kind, headers_only=True))
        for kind in (PLACES, VOTES)
    )
    unmatched_files = datasets.files(spark, data_dir, "csv_files").where(
        ~PLACES.is_member() & ~VOTES.is_member()
    )
    ignored = unmatched_files.listing().select(
        "file_path", F.lit("ignored").alias("status")
    )
    return places.unionByName(votes).unionByName(ignored, allowMissingColumns=True)


def scan_place_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all polling place lists into one typed table, regardless of header differences."""
    return PLACES.records(_scan_csv_files(spark, data_dir, PLACES))


def scan_vote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all vote files into one typed table, regardless of header differences."""
    return VOTES.records(_scan_csv_files(spark, data_dir, VOTES))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the malformed records that a load skips or pads, and save their raw text in the table ``bad_records``."""
    places, votes = (
        find_malformed_records(_scan_csv_files(spark, data_dir, kind))
        for kind in (PLACES, VOTES)
    )
    quarantined = Table(spark, output_folder(spark, target), "bad_records").replace(
        places.unionByName(votes)
    )
    return quarantined.drop("text", "first_byte", "n_bytes")


def _scan_csv_files(
    spark: SparkSession, data_dir: str, kind: FileKind, headers_only: bool = False
) -> DataFrame:
    return kind.scan(
        datasets.files(spark, data_dir, "csv_files").where(kind.is_member()),
        headers_only,
    )
