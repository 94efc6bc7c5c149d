"""Load job inputs by name from a data directory.

Tables are stored as ``<name>.parquet``, either a file or a directory. A file collection is either a directory
``<name>`` or an archive table ``<name>.parquet`` with one row per file. The star schema is read from
``stored_places`` and ``stored_votes``, unless the directory is a load target, in which case the loaded tables are used.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import model, storage
from tallymap.functions.numbers import parse_voter_count
from tallymap.ingest.records import PLACES, VOTES
from tallymap.sources.files import BLOCK_BYTES, Archive, FileSet, Folder
from tallymap.star.store import Star

BLOCK_BYTES_CONFIG_KEY = "spark.tallymap.blockBytes"


def table_path(data_dir: str, name: str) -> str:
    return storage.uri(data_dir, f"{name}.parquet")


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def _open_star_schema(spark: SparkSession, data_dir: str) -> Star:
    """Open the star schema in ``data_dir``, if any. Access is read-only, so a plain path also works on a cluster."""
    return Star(spark, storage.uri(data_dir))


def from_raw_places(raw: DataFrame) -> DataFrame:
    """Map raw place rows to the model's column names and types, and add the ``eligible`` voter count."""
    renamed_columns = (
        F.col(source.lower()).alias(target) for source, target in PLACES.columns.items()
    )
    return PLACES.apply_types(
        raw.select(
            *model.LINEAGE_COLUMNS,
            *renamed_columns,
            parse_voter_count("qtd_aptos").alias("eligible"),
        )
    )


def from_raw_votes(raw: DataFrame) -> DataFrame:
    """Map raw vote rows to the model's column names."""
    renamed_columns = (
        F.col(source.lower()).alias(target) for source, target in VOTES.columns.items()
    )
    return raw.select(*model.LINEAGE_COLUMNS, *renamed_columns, "counted_at")


def read_listed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the yearly polling place lists."""
    return from_raw_places(
        _read_table(spark, data_dir, "raw_places", model.RAW_PLACES_SCHEMA)
    )


def read_delivered_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered vote rows, which reference their polling place by name only."""
    return from_raw_votes(
        _read_table(spark, data_dir, "raw_votes", model.RAW_VOTES_SCHEMA)
    )


def read_star_schema(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored place dimension and vote fact tables."""
    return places(spark, data_dir), votes(spark, data_dir)


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    if (star := _open_star_schema(spark, data_dir)).exists():
        return star.read()[0].select("place_id", *model.PLACE_COLUMNS)
    return _read_table(spark, data_dir, "stored_places", model.PLACES_SCHEMA)


def votes(spark: SparkSession, data_dir: str) -> DataFrame:
    if (star := _open_star_schema(spark, data_dir)).exists():
        return star.read()[1].select("place_id", *model.VOTE_COLUMNS)
    return _read_table(spark, data_dir, "stored_votes", model.VOTES_SCHEMA)


def star_fingerprint(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("places", "votes")
) -> str | None:
    """Fingerprint ``tables`` for change detection without reading any rows. Return None if they do not exist."""
    if (star := _open_star_schema(spark, data_dir)).exists():
        return " ".join(
            [
                str(star.load_id()),
                *(part for name in tables for part in getattr(star, name).parts()),
            ]
        )
    try:
        paths = [table_path(data_dir, f"stored_{name}") for name in tables]
        listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return Folder(
        data_dir, listing.drop("content").toDF("file_path", "stamp", "size")
    ).fingerprint()


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the listed places and the delivered votes."""
    return read_listed_places(spark, data_dir), read_delivered_votes(spark, data_dir)


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filter selections."""
    return _read_table(spark, data_dir, "selections", model.SELECTIONS_SCHEMA)


def link_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pairs of place names labeled as matches or non-matches."""
    return _read_table(spark, data_dir, "link_labels", model.LINK_LABELS_SCHEMA)


def block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_CONFIG_KEY, str(BLOCK_BYTES)))


def folder(spark: SparkSession, location: str) -> FileSet:
    """Open the files under ``location`` as a file set."""
    return Folder.open(spark, location, block_bytes(spark))


def files(spark: SparkSession, data_dir: str, name: str) -> FileSet:
    """Open the file collection ``name`` from a directory or an archive table."""
    if storage.is_folder(storage.uri(data_dir, name)):
        return folder(spark, storage.uri(data_dir, name))
    content_column, data_type = (
        ("body", "string") if name == "json_files" else ("content", "binary")
    )
    table = _read_table(
        spark, data_dir, name, f"file_path string, {content_column} {data_type}"
    )
    return Archive(table.toDF("file_path", "data"), block_bytes=block_bytes(spark))
