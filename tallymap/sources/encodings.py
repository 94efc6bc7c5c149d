"""Decode files of any size and detect the encodings common in election downloads: UTF-8, UTF-16 and cp1252."""

import codecs
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.operators.joins import equi_join, with_join_hint
from tallymap.operators.scratch import materialize_with_metric
from tallymap.sources.files import Archive, FileSet

SAMPLE_BYTES = 512 * 1024
# Adds ``codec``, and optionally other columns, given each file's ``size`` and its leading bytes in ``data``.
Detector = Callable[[DataFrame], DataFrame]

# In these codec families, line endings are the only reliable character boundaries.
_LINE_BOUND_CODECS = "^(big5|cp932|cp949|cp950|euc|gb|hz|iso-?2022|johab|shift)"

# Any truncated UTF-8 sequence can be completed by one of these suffixes.
_UTF8_ENDINGS = (b"\x80", b"\x80\x80", b"\xa0\x80", b"\x80\x80\x80", b"\x90\x80\x80")


def encoding_name(codec: Column | str) -> Column:
    """Return the codec name for reporting, without its byte order suffix."""
    return F.regexp_replace(codec, "-[lb]e$", "")


def sniff(files: DataFrame) -> DataFrame:
    """Detect each file's encoding from its first 512 KiB, adding ``codec`` and ``has_mark``.

    A UTF-16 byte order mark (BOM) takes precedence. Otherwise a NUL byte marks the file as binary (null codec).
    The remaining files are UTF-8 if they have a UTF-8 BOM or are valid UTF-8, and fall back to cp1252.
    """
    sample = F.substring("data", 1, SAMPLE_BYTES)
    has_le_bom, has_be_bom, has_utf8_bom = (
        F.substring(sample, 1, len(bom)) == F.lit(bom)
        for bom in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE, codecs.BOM_UTF8)
    )
    is_truncated_utf8 = (F.col("size") > SAMPLE_BYTES) & F.exists(
        F.array(*map(F.lit, _UTF8_ENDINGS)),
        lambda suffix: F.is_valid_utf8(F.concat(sample, suffix).cast("string")),
    )
    codec = (
        F.when(has_le_bom, "utf-16-le")
        .when(has_be_bom, "utf-16-be")
        .when(F.contains(sample, F.lit(b"\0")), None)
        .when(
            has_utf8_bom | F.is_valid_utf8(sample.cast("string")) | is_truncated_utf8,
            "utf-8",
        )
        .otherwise("cp1252")
    )
    return files.withColumns(
        {"codec": codec, "has_mark": has_le_bom | has_be_bom | has_utf8_bom}
    )


def aligned_block_bytes(data: bytes, start: int, length: int, codec: str) -> bytes:
    """Return a block's bytes, with both boundaries advanced past any split character or CRLF."""
    if re.match(_LINE_BOUND_CODECS, codec):
        return data
    unit_size = len("\n".encode(codec))
    begin = -start % unit_size
    end = length + -(start + length) % unit_size
    return data[
        _next_boundary(data, begin, codec) if start else 0 : _next_boundary(
            data, end, codec
        )
    ]


def _next_boundary(data: bytes, offset: int, codec: str) -> int:
    """Advance ``offset`` to a safe split point. This only looks ahead, so adjacent blocks agree on the boundary."""
    newline = "\n".encode(codec)
    if codec == "utf-8":
        limit = min(offset + 3, len(data))
        while offset < limit and data[offset] & 0xC0 == 0x80:
            offset += 1
    elif codec.startswith("utf-16"):
        code_unit = int.from_bytes(
            data[offset : offset + 2], "little" if codec.endswith("le") else "big"
        )
        offset += 2 * (0xDC00 <= code_unit <= 0xDFFF)
    if data.startswith(newline, offset):
        offset += len(newline)
    return offset if len(data) - offset >= len(newline) else len(data)


def _is_valid(data: bytes, start: int, length: int, codec: str | None) -> bool | None:
    if codec is None:
        return None
    try:
        aligned_block_bytes(data, start, length, codec).decode(codec)
    except UnicodeDecodeError:
        return False
    return True


def _to_utf8(
    data: bytes, start: int, length: int, codec: str | None
) -> tuple[bytes | None, int]:
    if codec is None:
        return None, 0
    text = aligned_block_bytes(data, start, length, codec).decode(codec, "replace")
    if start == 0:
        text = text.removeprefix("\ufeff")
    return text.replace("\r\n", "\n").replace("\r", "\n").encode(), text.count("\ufffd")


def is_valid_block(codec: Column) -> Column:
    """Check whether the block (``data``, ``start``, ``length``) decodes without errors; null if ``codec`` is null."""

    @F.pandas_udf("boolean")
    def is_valid_udf(
        data: pd.Series, starts: pd.Series, lengths: pd.Series, codec_names: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(_is_valid, data, starts, lengths, codec_names), dtype=object
        )

    return is_valid_udf("data", "start", "length", codec)


def small_blocks(files: FileSet, detector: Detector = sniff) -> DataFrame:
    """Read each small file as one undecoded block: ``(file_path, size, codec, ..., start, length, data, error)``."""
    full_range = {"start": F.lit(0).cast("bigint"), "length": F.col("size")}
    return _with_codec(files.small(), detector).withColumns(full_range)


def large_blocks(files: FileSet, detector: Detector = sniff) -> DataFrame:
    """Split the large files into undecoded blocks with the same columns as ``small_blocks``."""
    detected = _with_codec(files.large_heads(SAMPLE_BYTES), detector).withColumnRenamed(
        "error", "early_error"
    )
    is_line_bound = F.coalesce(F.col("codec").rlike(_LINE_BOUND_CODECS), F.lit(False))
    detected, has_line_bound_files = materialize_with_metric(
        detected.drop("data"), F.bool_or(is_line_bound)
    )
    blocks = files.blocks(detected.where(~is_line_bound))
    if has_line_bound_files:
        blocks = blocks.unionByName(
            _line_aligned_blocks(files, detected.where(is_line_bound))
        )
    return blocks.withColumn("error", F.coalesce("early_error", "error")).drop(
        "early_error"
    )


def sniffed_blocks(files: FileSet, detector: Detector = sniff) -> DataFrame:
    """Return the blocks of all files, with ``codec`` and any other columns added by ``detector``."""
    blocks = small_blocks(files, detector)
    return (
        blocks.unionByName(large_blocks(files, detector))
        if files.has_large()
        else blocks
    )


def transcode_to_utf8(blocks: DataFrame) -> DataFrame:
    """Transcode each block's ``data`` to UTF-8 and add ``n_replaced``, its number of U+FFFD characters.

    Strips the BOM, replaces invalid bytes with U+FFFD, and normalizes CRLF and CR to LF. Binary files have a
    null ``codec`` and null ``data``.
    """

    @F.pandas_udf("data binary, n_replaced bigint")
    def transcode_udf(
        data: pd.Series, starts: pd.Series, lengths: pd.Series, codec_names: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(_to_utf8, data, starts, lengths, codec_names),
            columns=["data", "n_replaced"],
        )

    transcoded = blocks.withColumn(
        "utf8", transcode_udf("data", "start", "length", "codec")
    )
    return transcoded.select(*blocks.drop("data").columns, "utf8.*")


def blocks_to_archive(blocks: DataFrame, block_bytes: int) -> Archive:
    """Wrap the text blocks from ``transcode_to_utf8`` in an ``Archive``, without reassembling the files on disk."""
    text_blocks = blocks.where(F.col("codec").isNotNull()).withColumn(
        "n_bytes", F.octet_length("data").cast("bigint")
    )
    is_whole_file = F.col("length") == F.col("size")
    chunks = text_blocks.where(~is_whole_file & (F.col("n_bytes") > 0))
    # Run the window over block lengths only, leaving out the payload.
    file_window = Window.partitionBy("file_path")
    offsets = chunks.select(
        "file_path",
        "start",
        F.sum("n_bytes").over(file_window).alias("size"),
        (F.sum("n_bytes").over(file_window.orderBy("start")) - F.col("n_bytes")).alias(
            "offset"
        ),
    )
    parts = equi_join(
        chunks.select("file_path", "start", "data"),
        with_join_hint(offsets),
        ["file_path", "start"],
    )
    return Archive(text_blocks.where(is_whole_file), parts.drop("start"), block_bytes)


def _with_codec(samples: DataFrame, detector: Detector) -> DataFrame:
    return detector(samples).withColumn(
        "codec", F.when(F.isnull("error"), F.col("codec"))
    )


def _line_aligned_blocks(files: FileSet, listing: DataFrame) -> DataFrame:
    """Split large files into line-aligned blocks, at the first line start within each fixed-size block."""

    @F.pandas_udf("bigint")
    def first_line_start_udf(data: pd.Series, lengths: pd.Series) -> pd.Series:
        line_ends = zip((re.search(rb"\r\n?|\n", block) for block in data), lengths)
        return pd.Series(
            [
                match.end() if match and match.start() < n else None
                for match, n in line_ends
            ],
            dtype="Int64",
        )

    start = F.when(F.col("start") == 0, 0).otherwise(
        F.col("start") + first_line_start_udf("data", "length")
    )
    starts = (
        files.blocks(listing)
        .select(*listing.columns, start.alias("start"))
        .distinct()
        .where("start < size")
    )
    end = F.coalesce(
        F.lead("start").over(Window.partitionBy("file_path").orderBy("start")), "size"
    )
    return files.read(
        starts.withColumns({"end": end, "length": end - F.col("start")})
    ).drop("end")
