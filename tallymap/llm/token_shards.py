"""Read and write a corpus as a single stream of token ids, stored in grammar-compressed shards.

A stream is a directory containing two Parquet tables:

``shards``
    One row per shard of whole documents: its ``part``, its ``offset`` within that part, ``n_tokens``, ``doc_ids``,
    ``doc_lengths``, and the five arrays of its Re-Pair ``Grammar`` as little-endian bytes. Symbols take
    ``symbol_bytes`` bytes each; token ids and expansion lengths take four.
``parts``
    One row per write task: the ``start`` offset of that ``part`` in the stream. This table is written last, so a
    stream without it is incomplete.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymap import storage
from tallymap.llm.arrays import releasing_memory
from tallymap.llm.grammar import MIN_COUNT, Grammar
from tallymap.llm.staging import freeing_shuffles
from tallymap.llm.tokenizing import Encoder
from tallymap.llm.words import slice_batches

SHARD_TEXT_BYTES = 2 * 2**20

_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "symbol_bytes int, alphabet binary, lengths binary, lefts binary, rights binary, sequence binary"
)
# Rows are large, so the writer must check the row group size after every row.
_FILE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_stream(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_token_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    min_count: int = MIN_COUNT,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write the ids to the new directory ``output_dir``.

    Documents are sorted by ``order_by``, with nulls first and ties broken by text. Rows are not deduplicated.
    A null or empty text produces only ``eos_token_id``, a text over ``shard_text_bytes`` is stored unsplit in a larger
    shard, and an empty input produces an empty stream. Only ``doc_id``, ``text`` and the ``order_by`` columns are used.
    """
    spark = docs.sparkSession
    # Workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    worker_cache = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    @releasing_memory
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in slice_batches(batches, limit=shard_text_bytes):
            if "encoder" not in worker_cache.value:
                worker_cache.value["encoder"] = Encoder(
                    worker_cache.value["definition"]
                )
            encoded = worker_cache.value["encoder"].encode(batch["text"])
            doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_token_id)
            header = {
                "part": batch["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "doc_lengths": [np.diff(doc_offsets) + 1],
            }
            yield pa.record_batch(
                header | _serialize_grammar(Grammar.of(ids, min_count))
            )
            offset += len(ids)

    keyed = docs.select(
        F.struct(*order_by).alias("key"), F.col("doc_id").cast("bigint"), "text"
    )
    ordered = keyed.repartitionByRange("key").sortWithinPartitions("key", "text")
    shards = ordered.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(compress, _SHARD_SCHEMA)
    with freeing_shuffles(spark):
        shards.write.options(**_FILE_OPTIONS).parquet(storage.uri(output_dir, "shards"))
    part_sizes = (
        _read_shards(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", start.alias("start")).write.parquet(
        storage.uri(output_dir, "parts")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode a whole stream as ``(doc_id, start, n_tokens, ids)``; ``ids`` are little-endian 32-bit integers."""

    @releasing_memory
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            ids = (
                _deserialize_grammar(shard)
                .expand(0, shard["n_tokens"])
                .astype("<u4", copy=False)
            )
            doc_offsets = np.cumsum([0, *shard["doc_lengths"]])
            buffers = [None, pa.py_buffer(4 * doc_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_offsets) - 1, buffers
                    ).cast(pa.binary()),
                }
            )

    return _read_shards_with_offsets(spark, path).mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Decode a whole stream and replace each document's ``ids`` with their CRC-32 checksum, ``ids_crc32``."""
    return (
        read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return the token ids at offsets ``[start, stop)`` as ``(start, ids)``, one row per overlapping shard.

    Only those shards are read, and only the rules that overlap the range are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = (
                _deserialize_grammar(shard)
                .expand(local_start, local_stop)
                .astype(np.int64)
            )
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids]}
            )

    part_bounds = (
        F.max(F.when(F.col("start") <= offset, F.col("part")))
        for offset in (max(start, 0), stop)
    )
    first_part, last_part = _read_parts(spark, path).agg(*part_bounds).first()
    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    shards = _read_shards_with_offsets(spark, path).where(
        F.col("part").between(first_part, last_part) & overlaps
    )
    return shards.mapInArrow(decode, "start bigint, ids array<bigint>")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(storage.uri(path, "shards"))


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, start bigint").parquet(
        storage.uri(path, "parts")
    )


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards with their ``start`` offset in the stream. The broadcast has one small row per write task."""
    shards = _read_shards(spark, path).join(
        F.broadcast(_read_parts(spark, path)), "part"
    )
    return shards.withColumn("start", F.col("start") + F.col("offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch[i : i + 1].to_pylist()[0]


def _array_types(symbol_bytes: int) -> dict[str, str]:
    return {"alphabet": "<u4", "lengths": "<u4"} | dict.fromkeys(
        ("lefts", "rights", "sequence"), f"<u{symbol_bytes}"
    )


def _serialize_grammar(grammar: Grammar) -> dict[str, pa.Array]:
    symbol_bytes = 2 if len(grammar.alphabet) + len(grammar.lengths) <= 2**16 else 4
    arrays = {
        name: pa.array([getattr(grammar, name).astype(dtype).tobytes()])
        for name, dtype in _array_types(symbol_bytes).items()
    }
    return {"symbol_bytes": pa.array([symbol_bytes], pa.int32())} | arrays


def _deserialize_grammar(shard: dict) -> Grammar:
    dtypes = _array_types(shard["symbol_bytes"])
    return Grammar(
        **{name: np.frombuffer(shard[name], dtype) for name, dtype in dtypes.items()}
    )
