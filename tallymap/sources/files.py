"""Read files as DataFrames of bytes, either from a folder or from rows archived in a table.

Small files are read whole in a single pass. Large files are read as byte ranges in parallel, so task memory and
runtime are independent of the largest file's size. Python workers receive batches of a few megabytes, so their
memory usage is also independent of the number of files.
"""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallymap import storage
from tallymap.operators.batches import prefer_small_batches
from tallymap.operators.joins import equi_join, with_join_hint
from tallymap.operators.parallel import repartition_if_small
from tallymap.operators.scratch import materialize_with_metric

BLOCK_BYTES = 8 * 2**20
# Extra bytes read past the end of a block, to complete a character or line ending that spans the boundary.
OVERLAP_BYTES = 8
_TASK_BYTES = 64 * 2**20
_BUFFER_BYTES = 2**20
_CONTENT_SCHEMA = pa.schema({"data": "binary", "error": "string"})
_ENTRY_SCHEMA = "file_path string, size bigint, stamp bigint, is_folder boolean"


class FileSet(ABC):
    """A set of files identified by relative ``file_path``. Files over ``block_bytes`` are considered large.

    Every DataFrame with a ``data`` column also has an ``error`` column. Unless ``reporting_errors`` is used,
    ``error`` is always null and an unreadable file fails the job.
    """

    def __init__(self, spark: SparkSession, block_bytes: int):
        if block_bytes % 2 or block_bytes < OVERLAP_BYTES:
            raise ValueError(
                f"A block must be an even number of bytes, at least {OVERLAP_BYTES}."
            )
        self.spark, self.block_bytes = spark, block_bytes
        prefer_small_batches(spark)

    @abstractmethod
    def keeping(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "FileSet":
        """Return the files selected by ``filter_fn``, which must filter on ``file_path`` only."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return ``(file_path, size, stamp)`` for every file. ``stamp`` changes when the file is modified."""

    @abstractmethod
    def small(self) -> DataFrame:
        """Return ``(file_path, size, data)`` for the small files."""

    @abstractmethod
    def has_large(self) -> bool:
        """Return whether any file is large. If not, readers can skip the passes that split files."""

    @abstractmethod
    def large(self) -> DataFrame:
        """Return ``(file_path, size)`` for the large files."""

    @abstractmethod
    def read(self, ranges: DataFrame) -> DataFrame:
        """Read the bytes in ``[start, end)`` into ``data``. Expects distinct, non-empty ranges of large files."""

    def where(self, condition: Column) -> "FileSet":
        """Return the files whose ``file_path`` satisfies ``condition``."""
        return self.keeping(lambda df: df.where(condition))

    def measured(self) -> "FileSet":
        """Evaluate ``has_large`` eagerly so that subsets can reuse the cached result, and return ``self``."""
        self.has_large()
        return self

    def reporting_errors(self) -> "FileSet":
        """Return a file set whose failed reads yield an ``error`` and empty ``data`` instead of raising."""
        return self

    def blocks(self, files: DataFrame) -> DataFrame:
        """Split large ``files`` into blocks ``(..., start, length, data)``; ``data`` includes the overlap."""
        starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(self.block_bytes))
        ranges = files.withColumn("start", F.explode(starts)).withColumns(
            {
                "length": F.least(
                    F.lit(self.block_bytes), F.col("size") - F.col("start")
                ),
                "end": F.least(
                    F.col("start") + self.block_bytes + OVERLAP_BYTES, F.col("size")
                ),
            }
        )
        return self.read(ranges).drop("end")

    def large_heads(self, n_bytes: int) -> DataFrame:
        """Return ``(file_path, size, data)`` with the first ``n_bytes`` of each large file."""
        ranges = self.large().withColumns(
            {"start": F.lit(0).cast("bigint"), "end": F.least("size", F.lit(n_bytes))}
        )
        return self.read(ranges).drop("start", "end")

    def heads(self, n_bytes: int) -> DataFrame:
        """Return ``(file_path, size, data)`` with the first ``n_bytes`` of every file."""
        heads = self.small().withColumn("data", F.substring("data", 1, n_bytes))
        return (
            heads.unionByName(self.large_heads(n_bytes)) if self.has_large() else heads
        )

    def fingerprint(self) -> str:
        """Return a short digest that changes when a file is added, removed or modified."""
        digest = F.sum(F.xxhash64("file_path", "size", "stamp").cast("decimal(38,0)"))
        return "{}:{}".format(*self.listing().agg(F.count("*"), digest).first())

    def _tasks_for(self, n_bytes: int | None) -> int:
        """Return the partition count for reading ``n_bytes``. Spark cannot infer it, since byte range rows are tiny."""
        return max(
            self.spark.sparkContext.defaultParallelism, (n_bytes or 0) // _TASK_BYTES
        )


class Folder(FileSet):
    """A file set backed by the files in ``listing(file_path, size, stamp)``, relative to ``root``.

    ``sizes`` optionally gives upper bounds on the ``total`` and ``largest`` size; otherwise they are computed lazily.
    """

    def __init__(
        self,
        root: str,
        listing: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        sizes: Row | None = None,
        report_errors: bool = False,
    ):
        super().__init__(listing.sparkSession, block_bytes)
        self._root = storage.uri(root)
        self._listing = listing
        self._known_sizes = sizes
        self._report_errors = report_errors

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, block_bytes: int = BLOCK_BYTES
    ) -> "Folder":
        """List ``root`` and its subfolders breadth-first on the executors.

        Unlike Spark's file sources, this also finds empty files and those whose name begins with ``_`` or ``.``.
        """
        if not storage.is_folder(root):
            raise FileNotFoundError(f"{root} is not a folder")
        metrics = F.struct(
            F.count_if("is_folder"),
            F.zeroifnull(F.sum("size")),
            F.zeroifnull(F.max("size")),
        )
        folders = spark.sql("SELECT '' AS file_path")
        listings = []
        total_size = 0
        max_size = 0
        while folders:
            entries = folders.mapInArrow(
                partial(_list_folders, storage.uri(root)), _ENTRY_SCHEMA
            )
            entries, (n_folders, level_size, level_max_size) = materialize_with_metric(
                entries, metrics
            )
            listings.append(entries.where("NOT is_folder").drop("is_folder"))
            total_size = total_size + level_size
            max_size = max(max_size, level_max_size)
            n_partitions = min(n_folders, spark.sparkContext.defaultParallelism)
            folders = (
                entries.where("is_folder").repartition(n_partitions, "file_path")
                if n_folders
                else None
            )
        return cls(
            root,
            reduce(DataFrame.union, listings),
            block_bytes,
            Row(total=total_size, largest=max_size),
        )

    def keeping(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Folder":
        return Folder(
            self._root,
            filter_fn(self._listing),
            self.block_bytes,
            self._known_sizes,
            self._report_errors,
        )

    def reporting_errors(self) -> "Folder":
        return Folder(
            self._root,
            self._listing,
            self.block_bytes,
            self._known_sizes,
            report_errors=True,
        )

    def listing(self) -> DataFrame:
        return self._listing

    def small(self) -> DataFrame:
        files = self._listing.where(F.col("size") <= self.block_bytes)
        ranges = files.withColumns({"start": F.lit(0), "end": F.col("size")})
        return self.read(ranges).select("file_path", "size", "data", "error")

    def has_large(self) -> bool:
        return (self._sizes.largest or 0) > self.block_bytes

    def large(self) -> DataFrame:
        return self._listing.where(F.col("size") > self.block_bytes).select(
            "file_path", "size"
        )

    def read(self, ranges: DataFrame) -> DataFrame:
        read_batches = partial(
            _read_ranges, partial(_read_range, self._root, self._report_errors)
        )
        partitioned = ranges.drop("error").repartition(
            self._tasks_for(self._sizes.total), "file_path", "start"
        )
        return partitioned.mapInArrow(
            read_batches,
            StructType([*partitioned.schema, *from_arrow_schema(_CONTENT_SCHEMA)]),
        )

    @property
    def _sizes(self) -> Row:
        metrics = F.sum("size").alias("total"), F.max("size").alias("largest")
        self._known_sizes = self._known_sizes or self._listing.agg(*metrics).first()
        return self._known_sizes


class Archive(FileSet):
    """A file set backed by DataFrames: ``whole_files(file_path, data)`` and, optionally, files split into ``parts``.

    ``parts(file_path, size, offset, data)`` must cover each file without gaps or overlaps. These files are
    treated as large regardless of size.
    """

    def __init__(
        self,
        whole_files: DataFrame,
        parts: DataFrame | None = None,
        block_bytes: int = BLOCK_BYTES,
    ):
        super().__init__(whole_files.sparkSession, block_bytes)
        size = F.octet_length("data").cast("bigint").alias("size")
        offset = F.lit(0).cast("bigint").alias("offset")
        self._whole = whole_files.select(
            "file_path", size, offset, F.col("data").cast("binary")
        )
        self._parts = self._whole.limit(0) if parts is None else parts

    def keeping(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Archive":
        has_cached_pages = "_pages" in vars(self)
        may_have_large = not has_cached_pages or self.has_large()
        filtered = Archive(
            filter_fn(self._whole),
            filter_fn(self._parts) if may_have_large else None,
            self.block_bytes,
        )
        if has_cached_pages:
            filtered._pages = (
                (filter_fn(self._pages[0]), self._pages[1])
                if may_have_large
                else self._pages
            )
        return filtered

    def listing(self) -> DataFrame:
        checksum = F.bit_xor(F.xxhash64("offset", "data"))
        return (
            self._whole.unionByName(self._parts)
            .groupBy("file_path", "size")
            .agg(checksum.alias("stamp"))
        )

    def small(self) -> DataFrame:
        files = repartition_if_small(
            self._whole.where(F.col("size") <= self.block_bytes).drop("offset"),
            "file_path",
        )
        return files.withColumn("error", F.lit(None).cast("string"))

    def has_large(self) -> bool:
        return self._pages[1] is not None

    def large(self) -> DataFrame:
        return self._pages[0].where(F.col("offset") == 0).select("file_path", "size")

    def read(self, ranges: DataFrame) -> DataFrame:
        """Join each range to the pages it overlaps and concatenate the slices in offset order."""
        (pages, n_bytes), key, ranges = (
            self._pages,
            ["file_path", "start", "end"],
            with_join_hint(ranges),
        )
        requests = ranges.select(
            *key, self._page_numbers(F.col("start"), F.col("end")).alias("page")
        )
        slices = pages.join(with_join_hint(requests), ["file_path", "page"]).select(
            *key, *_clip(F.col("start"), F.col("end"))
        )
        sorted_slices = F.sort_array(F.collect_list(F.struct("offset", "data")))
        concatenated = F.aggregate(
            sorted_slices, F.lit(b""), lambda acc, x: F.concat(acc, x["data"])
        )
        contents = (
            slices.repartition(self._tasks_for(n_bytes), *key)
            .groupBy(*key)
            .agg(concatenated.alias("data"))
        )
        return equi_join(contents, ranges, key).withColumn(
            "error", F.lit(None).cast("string")
        )

    @cached_property
    def _pages(self) -> tuple[DataFrame, int | None]:
        """The large files split into block-sized pages, and their total size, computed in a single scan."""
        page_numbers = self._page_numbers(
            F.col("offset"), F.col("offset") + F.octet_length("data")
        )
        start = F.col("page") * self.block_bytes
        large_files = self._whole.where(F.col("size") > self.block_bytes).unionByName(
            self._parts
        )
        pages = large_files.withColumn("page", page_numbers)
        pages = pages.select(
            "file_path", "size", "page", *_clip(start, start + self.block_bytes)
        )
        return materialize_with_metric(pages, F.sum(F.octet_length("data")))

    def _page_numbers(self, start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(
                F.floor(start / self.block_bytes), F.floor((end - 1) / self.block_bytes)
            )
        )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of directory entries per input folder. Paths are relative to ``root``."""
    schema = pa.schema(
        {"file_path": "string", "size": "int64", "stamp": "int64", "is_folder": "bool"}
    )
    for folder in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        entries = [
            (
                posixpath.join(folder, name),
                info.size or 0,
                info.mtime_ns,
                info.type == fs.FileType.Directory,
            )
            for name, info in storage.list_folder(storage.uri(root, folder)).items()
            if info.type != fs.FileType.Unknown
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(schema)))


def _read_ranges(
    read_range: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each byte range, adding ``data`` and ``error``.

    A small input batch can reference all of a task's bytes, so output is flushed whenever the buffer fills.
    """
    for batch in batches:
        ranges = zip(
            *(batch[name].to_pylist() for name in ("file_path", "start", "end"))
        )
        buffer, n_bytes = [], 0
        for n_read, (path, start, end) in enumerate(ranges, 1):
            buffer.append(read_range(path, start, end))
            n_bytes += end - start
            if n_bytes >= _BUFFER_BYTES or n_read == len(batch):
                metadata = batch[n_read - len(buffer) : n_read]
                contents = pa.array(buffer, pa.struct(_CONTENT_SCHEMA))
                buffer, n_bytes = [], 0
                yield pa.record_batch(
                    metadata.columns + contents.flatten(),
                    metadata.column_names + _CONTENT_SCHEMA.names,
                )


def _read_range(
    root: str, report_errors: bool, path: str, start: int, end: int
) -> tuple[bytes, str | None]:
    filesystem, folder = storage.resolve(root)
    try:
        with filesystem.open_input_file(f"{folder}/{path}") as file:
            data = file.read_at(end - start, start)
        if len(data) < end - start:
            raise OSError(f"{path} has become shorter since it was listed")
    except OSError as error:
        if not report_errors:
            raise
        return b"", str(error)
    return data, None


def _clip(start: Column, end: Column) -> tuple[Column, Column]:
    """Return a part's ``offset`` and ``data``, clipped to the file byte range ``[start, end)``."""
    offset = F.greatest("offset", start)
    data = F.substring(
        "data", (offset - F.col("offset") + 1).cast("int"), (end - offset).cast("int")
    )
    return offset.alias("offset"), data.alias("data")
