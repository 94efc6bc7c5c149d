"""File stream sources and helpers for running them with exactly-once batch processing."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallymap import datasets, model, storage
from tallymap.functions.text import file_name
from tallymap.ingest.records import FileKind
from tallymap.sinks.tables import Table
from tallymap.sources.files import Archive, FileSet, Folder

SWEEP_SECONDS = 60
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_PROGRESS = "_stream"


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options. By default a stream processes all available files and then stops.

    With an ``interval`` such as ``"30 seconds"`` it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        reader = spark.readStream.schema(schema)
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


@dataclass(frozen=True)
class FileStreamSource:
    """A ``stream`` with one row per new file, and a function that opens a micro-batch as a ``FileSet``.

    ``hidden`` lists the files that Spark's file source skips, for sources that can have such files.
    """

    stream: DataFrame
    open_batch: Callable[[DataFrame], FileSet]
    hidden: Callable[[], DataFrame] | None = None


def has_batch(table: Table, batch_id: int, batch_id_key: str = "batch_id") -> bool:
    """Return whether ``table`` already committed this batch. Non-stream batches use their own ``batch_id_key``."""
    last_batch_id = table.noted(batch_id_key)
    return last_batch_id is not None and last_batch_id >= batch_id


def append_batch(
    table: Table, batch_df: DataFrame, batch_id: int, batch_id_key: str = "batch_id"
) -> None:
    """Append ``batch_df`` idempotently, skipping a batch that is replayed after a restart."""
    if not has_batch(table, batch_id, batch_id_key):
        table.append(batch_df, **{batch_id_key: batch_id})


def vote_stream(spark: SparkSession, data_dir: str, options: Pace) -> DataFrame:
    """Stream vote rows from incoming ``raw_votes`` Parquet files."""
    return datasets.from_raw_votes(
        _table_stream(spark, data_dir, "raw_votes", model.RAW_VOTES_SCHEMA, options)
    )


def place_stream(spark: SparkSession, data_dir: str, options: Pace) -> DataFrame:
    """Stream place rows from incoming ``raw_places`` Parquet files."""
    return datasets.from_raw_places(
        _table_stream(spark, data_dir, "raw_places", model.RAW_PLACES_SCHEMA, options)
    )


def file_stream(
    spark: SparkSession, data_dir: str, name: str, kind: FileKind, options: Pace
) -> FileStreamSource:
    """Create a streaming source for the files of one ``kind`` in a collection.

    For a directory, only the file listing is streamed, so that large files can still be split across tasks.
    """
    root = storage.uri(data_dir, name)
    block_bytes = datasets.block_bytes(spark)
    if not storage.is_folder(root):
        archive_df = _table_stream(
            spark, data_dir, name, "file_path string, content binary", options
        )
        stream_df = archive_df.toDF("file_path", "data").where(kind.is_member())
        return FileStreamSource(
            stream_df, lambda batch_df: Archive(batch_df, block_bytes=block_bytes)
        )

    def select_matching_files(listing_df: DataFrame) -> DataFrame:
        path = F.concat(F.lit(f"{kind.name}/"), file_name("file_path"))
        return listing_df.withColumn("file_path", path).where(kind.is_member())

    source_dir = storage.uri(root, kind.name)
    is_hidden = (F.col("size") == 0) | file_name("file_path").rlike("^[_.]")
    is_top_level = ~F.col("file_path").contains("/")
    reader = options.reader(
        spark, "path string, modificationTime timestamp, length bigint, content binary"
    )
    files_df = reader.load(source_dir, format="binaryFile").select(
        "path", "length", F.unix_micros("modificationTime")
    )
    return FileStreamSource(
        select_matching_files(
            files_df.toDF("file_path", "size", "stamp").where(~is_hidden)
        ),
        lambda batch_df: Folder(root, batch_df, block_bytes),
        lambda: select_matching_files(
            Folder.open(spark, source_dir).listing().where(is_hidden & is_top_level)
        ),
    )


def run(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    tables: Sequence[Table],
    output_dir: str,
    options: Pace,
    periodic_task: Callable[[], None] | None = None,
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on each micro-batch of ``stream_df``, resuming from the checkpoint in ``output_dir``.

    If no data has ever arrived, ``tables`` are created empty. ``periodic_task`` is called every minute between
    batches, and after the last one.
    """
    lock = Lock()

    def call_with_lock(callback: Callable | None, *args: object) -> None:
        with lock:
            if callback:
                callback(*args)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        partial(call_with_lock, process_batch)
    )
    run_from_checkpoint(
        writer,
        output_dir,
        options,
        any(table.exists() for table in tables),
        partial(call_with_lock, periodic_task),
    )
    if not all(table.exists() for table in tables):
        process_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), -1)
    call_with_lock(periodic_task)


def run_from_checkpoint(
    writer: DataStreamWriter,
    output_dir: str,
    options: Pace,
    has_output: bool,
    periodic_task: Callable[[], None] | None = None,
) -> None:
    """Run a streaming query from its checkpoint in ``output_dir``. The checkpoint must exist if ``has_output``."""
    checkpoint_dir = storage.uri(output_dir, _PROGRESS)
    if has_output and not storage.exists(checkpoint_dir):
        # A new stream restarts its batch IDs at 0, so its batches would be mistaken for replays.
        raise FileExistsError(
            f"{output_dir} holds tables that this stream did not write; give it a target of its own."
        )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )
    try:
        while not query.awaitTermination(SWEEP_SECONDS):
            if periodic_task:
                periodic_task()
    finally:
        query.stop()


@contextmanager
def writing_unsorted(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily let each task keep a file writer open per output partition, instead of sorting by partition.

    A file sink reads this setting from the session for every batch, so the context must last as long as the stream.
    Spark falls back to sorting as soon as the limit is reached, so the limit must exceed ``n_partitions``.
    """
    previous_limit = spark.conf.get(OPEN_FILES_SETTING, None)
    spark.conf.set(OPEN_FILES_SETTING, max(int(previous_limit or 0), n_partitions + 1))
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(OPEN_FILES_SETTING)
        else:
            spark.conf.set(OPEN_FILES_SETTING, previous_limit)


def _table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str, options: Pace
) -> DataFrame:
    path = datasets.table_path(data_dir, name)
    if storage.exists(path) and not storage.is_folder(path):
        # A streaming source path must be a directory or a glob, so match a single file with a glob.
        path = datasets.table_path(data_dir, f"{{{name}}}")
    return options.reader(spark, schema).parquet(path)
