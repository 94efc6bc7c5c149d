"""Read multiple RFC 4180 CSV files into one DataFrame, resolving columns from each file's own header.

``spark.read.csv`` is unsuitable for this input. It maps columns by position from a single header, provides no record
numbers, hides invalid UTF-8, and cannot split files with line breaks inside quotes. Instead, Spark splits the files
into chunks at record boundaries, and Arrow's CSV reader parses each chunk in a task.

A small file is a single chunk. A large file is split in two passes (following Ge et al., SIGMOD 2019). The first scans
each block's quotes from every possible initial parser state. Chaining these summaries resolves each block's actual
state and the offset and number of its first record. The second pass reads from one such offset to the next. The
resulting records are therefore independent of the block size, wherever the quotes fall.

A record too large for a task is reported and skipped, and parsing resumes at the next record. If an unterminated
quote caused the excess length, parsing resumes on the line after that quote.
"""

import codecs
import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize
from tallymap.sources.encodings import is_valid_block
from tallymap.sources.files import FileSet

# Field values that are parsed as null.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "NaN")

# Longer records are not parsed. They are reported with their file position and their first EXCERPT_BYTES bytes.
MAX_RECORD_BYTES = 256 * 2**20
EXCERPT_BYTES = 4096
TOO_LONG = "record_too_long"

_GATHERED_BYTES, _GATHERED_TABLES = 2**20, 1024
_LINE_ENDS, _QUOTE = list(b"\r\n"), ord('"')
# Parser states, named for the effect of a quote: it opens a quoted field, is literal text, or closes a quoted field.
_STATES = _OPENS, _IS_TEXT, _CLOSES = range(3)
_RANGE_SCHEMA = "file_path string, size bigint, fault string, first_record bigint, start bigint, end bigint, n_bytes bigint"
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
_METADATA_COLUMNS = {
    "file_path": "string",
    "record_no": "bigint",
    "status": "string",
    "missing": "string",
    "n_fields": "int",
    "n_expected": "int",
    "text": "string",
    "first_byte": "bigint",
    "n_bytes": "bigint",
}


class Chunk(NamedTuple):
    """A byte range of complete records starting at number ``first_record``, or of a single skipped record."""

    first_record: int
    start: int
    end: int
    is_set_aside: bool = False


def scan_csv(
    files: FileSet,
    columns: Sequence[str],
    separator: str = ",",
    headers_only: bool = False,
) -> DataFrame:
    """Return one row per record of the UTF-8 files whose header contains all ``columns``, ignoring order and case.

    Record 0 of each file represents its header; see ``file_report``. Data records of readable files are numbered from
    ``record_no`` 1, skipping empty lines. Each has ``n_fields``, the header's field count ``n_expected``, the raw
    ``text`` if those counts differ, and ``columns`` as strings, null for absent fields and missing values. An oversized
    record instead has the ``status`` record_too_long, its ``first_byte`` and ``n_bytes``, and its leading bytes in
    ``text``.
    """
    files = files.reporting_errors()
    reader = _ChunkReader(tuple(columns), separator, headers_only)
    encoding_error = F.when(~F.is_valid_utf8(F.col("data").cast("string")), "not_utf8")
    chunks = files.small().withColumns(
        {"fault": encoding_error, "first_record": F.lit(0).cast("bigint")}
    )
    if files.has_large():
        chunks = chunks.unionByName(
            _split_files(files, reader), allowMissingColumns=True
        )
    return chunks.mapInArrow(
        reader.read,
        ", ".join(f"`{name}` {sql_type}" for name, sql_type in reader.types.items()),
    )


def file_report(scan: DataFrame) -> DataFrame:
    """Return ``(file_path, status, missing)`` for each file in a scan.

    The status is ok, unreadable, empty, not_utf8, missing_columns, or record_too_long for an oversized header.
    """
    return scan.where(F.col("record_no") == 0).select("file_path", "status", "missing")


def get_scan_errors(scan: DataFrame) -> DataFrame:
    """Return a scan's file-level errors, reported as record 0, and its skipped oversized records."""
    error_columns = (
        "file_path",
        "status",
        "missing",
        "record_no",
        "first_byte",
        "n_bytes",
    )
    return scan.where(F.col("status") != "ok").select(*error_columns)


def is_usable() -> Column:
    """Return a predicate for data records without extra fields, which would make the column mapping ambiguous."""
    return F.col("n_fields") <= F.col("n_expected")


@dataclass(frozen=True)
class _ChunkReader:
    columns: tuple[str, ...]
    separator: str
    headers_only: bool

    @property
    def types(self) -> dict[str, str]:
        return {**_METADATA_COLUMNS, **dict.fromkeys(self.columns, "string")}

    def header(self, data: bytes) -> list[str]:
        return [
            name.upper()
            for name in self._first_record(data.removeprefix(codecs.BOM_UTF8))
        ]

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield record batches as chunks are parsed, buffering small files into larger batches."""
        chunks = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        tables, n_bytes = [], 0
        for chunk in chunks:
            tables += self._read_chunk(chunk)
            n_bytes += len(chunk["data"])
            if n_bytes >= _GATHERED_BYTES or len(tables) >= _GATHERED_TABLES:
                yield from _as_batches(tables)
                tables, n_bytes = [], 0
        yield from _as_batches(tables)

    def _read_chunk(self, chunk: dict) -> Iterator[pa.Table]:
        path = chunk["file_path"]
        data = chunk["data"]
        first_record = chunk["first_record"]
        if first_record and (chunk["error"] or not chunk["header"]):
            raise OSError(
                f"{path} became unreadable while it was read: {chunk['error']}"
            )
        header = chunk["header"] if first_record else self.header(data)
        missing = ",".join(name for name in self.columns if name not in header)
        errors = (
            chunk["error"] and "unreadable",
            not chunk["size"] and "empty",
            chunk["fault"],
        )
        status = next(filter(None, errors), "missing_columns" if missing else "ok")
        if first_record == 0:
            missing = missing if status == "missing_columns" else None
            yield self._table(
                1, file_path=path, record_no=0, status=status, missing=missing
            )
        if status == "ok" and chunk.get("n_bytes"):
            location = {
                "record_no": first_record,
                "first_byte": chunk["start"],
                "n_bytes": chunk["n_bytes"],
            }
            text = data.decode(errors="ignore").rstrip("\r\n")
            yield self._table(
                1,
                file_path=path,
                status=TOO_LONG,
                n_expected=len(header),
                text=text,
                **location,
            )
        elif status == "ok" and not self.headers_only:
            yield from self._read_records(path, data, first_record, header)

    def _read_records(
        self, path: str, data: bytes, first_record: int, header: list[str]
    ) -> Iterator[pa.Table]:
        malformed = []

        def collect_malformed(record: arrow_csv.InvalidRow) -> str:
            malformed.append(record)
            return "skip"

        # Arrow strips a leading BOM, which is only correct at the start of a file, so prefix later chunks.
        data = b"\n" + data if first_record else data
        names = [
            name if header.index(name) == index else ""
            for index, name in enumerate(header)
        ]
        parsed = arrow_csv.read_csv(
            pa.BufferReader(data),
            arrow_csv.ReadOptions(
                column_names=names, block_size=len(data) + 1, use_threads=False
            ),
            arrow_csv.ParseOptions(
                delimiter=self.separator,
                newlines_in_values=True,
                invalid_row_handler=collect_malformed,
            ),
            arrow_csv.ConvertOptions(
                include_columns=self.columns,
                column_types=dict.fromkeys(self.columns, pa.string()),
                null_values=MISSING_VALUES,
                strings_can_be_null=True,
            ),
        )
        metadata = {"file_path": path, "n_expected": len(header)}
        bad_indexes = [record.number - 1 for record in malformed]
        record_nos = first_record + np.arange(len(parsed) + len(malformed))
        values = {
            "record_no": np.delete(record_nos, bad_indexes),
            **dict(zip(self.columns, parsed.columns)),
        }
        yield self._table(
            len(parsed), n_fields=len(header), **values, **metadata
        ).slice(0 if first_record else 1)

        if malformed:
            padded = [
                self._first_record(record.text.encode()) + [""] * len(header)
                for record in malformed
            ]
            values = {
                name: [
                    _null_if_missing(fields[header.index(name)]) for fields in padded
                ]
                for name in self.columns
            }
            values.update(
                n_fields=[record.actual_columns for record in malformed],
                record_no=record_nos[bad_indexes],
            )
            yield self._table(
                len(malformed),
                text=[record.text for record in malformed],
                **values,
                **metadata,
            )

    def _first_record(self, data: bytes) -> list[str]:
        csv.field_size_limit(max(len(data), csv.field_size_limit()))
        lines = io.TextIOWrapper(io.BytesIO(data), "utf-8", "replace", newline="")
        return next(filter(None, csv.reader(lines, delimiter=self.separator)), [])

    def _table(self, n_rows: int, **values: object) -> pa.Table:
        """Build an output table from column arrays and scalars repeated for every row. Omitted columns are null."""
        columns = {}
        for name, sql_type in self.types.items():
            value = values.get(name)
            arrow_type = _ARROW_TYPES[sql_type]
            if value is None or isinstance(value, (str, int)):
                value = pa.repeat(pa.scalar(value, arrow_type), n_rows)
            columns[name] = (
                value
                if isinstance(value, pa.ChunkedArray)
                else pa.array(value, arrow_type)
            )
        return pa.table(columns)


def _as_batches(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    return (
        pa.concat_tables(tables).combine_chunks().to_batches(max_chunksize=65_536)
        if tables
        else []
    )


def _null_if_missing(field: str) -> str | None:
    return None if field in MISSING_VALUES else field


def _split_files(files: FileSet, reader: _ChunkReader) -> DataFrame:
    """Split large files into one chunk per block that contains a record start, each with the file's ``header``."""

    @F.pandas_udf("array<string>")
    def parse_header(data: pd.Series) -> pd.Series:
        return data.map(reader.header)

    ranges = materialize(_record_ranges(files, reader.separator))
    first_chunks = files.read(ranges.where(F.col("first_record") == 0))
    if reader.headers_only:
        return first_chunks
    return files.read(
        lookup_join(
            ranges,
            first_chunks.select("file_path", parse_header("data").alias("header")),
            ["file_path"],
        )
    )


def _record_ranges(files: FileSet, separator: str) -> DataFrame:
    """Compute chunk byte ranges from small per-block summaries, without shuffling file contents."""
    scan_block = partial(follow_quotes, separator=separator)
    max_record_bytes = MAX_RECORD_BYTES

    @F.pandas_udf("array<array<bigint>>")
    def summarize_blocks(
        data: pd.Series, starts: pd.Series, lengths: pd.Series
    ) -> pd.Series:
        return pd.Series(map(scan_block, data, starts, lengths))

    def compute_file_ranges(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("start")
        path = blocks["file_path"].iloc[0]
        size = blocks["size"].iloc[0]
        chunks = record_chunks(
            list(zip(blocks["start"], blocks["outcomes"])), size, max_record_bytes
        )
        error_flags = {
            "unreadable": blocks["error"].notna().any(),
            "not_utf8": not blocks["is_utf8"].all(),
            TOO_LONG: chunks and chunks[0].is_set_aside,
        }
        error = next((name for name, applies in error_flags.items() if applies), None)
        # Emit a placeholder chunk for a file with no usable records so that it is still reported.
        ranges = [
            (
                (record_no, start, min(end, start + EXCERPT_BYTES), end - start)
                if is_skipped
                else (record_no, start, end, 0)
            )
            for record_no, start, end, is_skipped in (
                [Chunk(0, 0, 1)] if error or not chunks else chunks
            )
        ]
        return pd.DataFrame([(path, size, error, *chunk) for chunk in ranges])

    blocks = files.blocks(files.large()).withColumns(
        {
            "outcomes": summarize_blocks("data", "start", "length"),
            "is_utf8": is_valid_block(F.lit("utf-8")),
        }
    )
    return (
        blocks.drop("data")
        .groupBy("file_path")
        .applyInPandas(compute_file_ranges, _RANGE_SCHEMA)
    )


def follow_quotes(
    data: bytes, start: int, length: int, separator: str = ","
) -> list[list[int]]:
    """Summarize a block for each initial parser state: end state, record count, and first and last record offsets.

    An even-length run of quotes has no effect. An odd-length run closes an open quoted field; otherwise it opens one at
    the start of a field and is literal text elsewhere. A record start belongs to the block with the preceding newline.

    To allow recovery from an unterminated quote, each summary also includes the offset of the block's last record or
    quoted field, followed by the result of restarting the scan on the next line.
    """
    bom_length = len(codecs.BOM_UTF8) * (
        start == 0 and data.startswith(codecs.BOM_UTF8)
    )
    buffer = np.frombuffer(
        (b"\n" * bom_length + data[bom_length:]).ljust(length + 1, b"\n"), np.uint8
    )
    delimiters = [*_LINE_ENDS, ord(separator)]
    run_starts, run_ends = (
        np.flatnonzero(np.diff(buffer[:length] == _QUOTE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_odd = (run_ends - run_starts) % 2 == 1
    follows_delimiter = np.isin(buffer[run_starts - 1], delimiters)
    line_starts = np.flatnonzero(np.isin(buffer[:length], _LINE_ENDS, kind="sort")) + 1
    line_starts = np.append(0, line_starts) if start == 0 else line_starts
    line_starts = line_starts[~np.isin(buffer[line_starts], _LINE_ENDS)]
    runs_before_line = np.searchsorted(run_starts, line_starts)

    def scan_from(state: int, offset: int) -> tuple[list[int], int]:
        """Scan from ``offset`` and return the summary and the start of the last record or quoted field."""
        first_run = np.searchsorted(run_starts, offset)
        first_line = np.searchsorted(line_starts, offset)
        remaining_runs = run_starts[first_run:]
        odd_mask = is_odd[first_run:]
        may_open = np.where(
            remaining_runs == offset, state == _OPENS, follows_delimiter[first_run:]
        )
        toggles = np.cumsum(np.append(state == _CLOSES, odd_mask & may_open))
        in_quotes = (
            toggles
            - np.maximum.accumulate(toggles * np.append(False, odd_mask & ~may_open))
        ) % 2 == 1
        has_just_closed = buffer[length - 1] == _QUOTE and (
            may_open[-1] or in_quotes[-2]
        )
        unquoted_state = (
            _OPENS if has_just_closed or buffer[length - 1] in delimiters else _IS_TEXT
        )
        record_starts = line_starts[first_line:][
            ~in_quotes[runs_before_line[first_line:] - first_run]
        ]
        bounds = record_starts[[0, -1]].tolist() if len(record_starts) else [0, 0]
        last_opening = int(
            remaining_runs[in_quotes[1:] & ~in_quotes[:-1]].max(initial=bounds[1])
        )
        return [
            _CLOSES if in_quotes[-1] else unquoted_state,
            len(record_starts),
            *bounds,
        ], last_opening

    summaries = []
    for state in _STATES:
        summary, last_opening = scan_from(state, 0)
        next_lines = line_starts[line_starts > last_opening]
        summaries.append(
            [
                *summary,
                last_opening,
                *(
                    scan_from(_OPENS, next_lines[0])[0]
                    if len(next_lines)
                    else [state, 0, 0, 0]
                ),
            ]
        )
    return summaries


def record_chunks(
    blocks: Sequence[tuple[int, Sequence]], file_size: int, max_record_bytes: int
) -> list[Chunk]:
    """Split a file at the first record of each block, given each block's offset and ``follow_quotes`` summaries.

    A record over ``max_record_bytes``, which must be at least the block size, gets its own ``is_set_aside`` chunk.
    """
    chunks, state, n_records, last_start, index, recovery = (
        [],
        _OPENS,
        0,
        file_size,
        0,
        None,
    )

    def close_chunk(end: int, is_unterminated: bool) -> None:
        if chunks:
            chunk = chunks.pop()
            if is_unterminated or end - last_start > max_record_bytes:
                chunks.extend(
                    [chunk._replace(end=last_start)] if chunk.start < last_start else []
                )
                chunk = Chunk(n_records - 1, last_start, end, is_set_aside=True)
            chunks.append(chunk._replace(end=end))

    while index < len(blocks) or (
        state == _CLOSES and recovery and file_size - last_start > max_record_bytes
    ):
        if is_unterminated := index == len(blocks):
            (index, (state, count, first_offset, last_offset)), recovery = (
                recovery,
                None,
            )
        else:
            state, count, first_offset, last_offset, last_opening, *restart_summary = (
                blocks[index][1][state]
            )
            if count or last_opening or not recovery:
                recovery = (index, restart_summary) if restart_summary[1] else None
        start, index = blocks[index][0], index + 1
        if count:
            close_chunk(start + first_offset, is_unterminated)
            chunks.append(Chunk(n_records, start + first_offset, file_size))
            n_records, last_start = n_records + count, start + last_offset
    close_chunk(file_size, is_unterminated=False)
    return chunks
