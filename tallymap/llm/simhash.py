"""Detect near-duplicate documents with SimHash and an anchor-points similarity join (Afrati et al., 2012).

The anchors are the codewords of a covering code, so every point is within the covering radius of one, its *home*
anchor. Any neighbor of that point is within the radius plus the distance threshold of the same anchor. Each point is
therefore replicated to all anchors within that distance, and each anchor compares its home points with the rest.

A code over all 64 bits would replicate each fingerprint thousands of times. However, two fingerprints at Hamming
distance ``d`` differ by at most ``d // 2`` bits in one of their halves, so each half is covered separately by the
perfect Hamming code of length 31 and radius 1. This gives 2^27 anchors, an average replication factor of 31, and no
false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import rebatch_by_group
from tallymap.llm.staging import StagedTable, Workspace
from tallymap.llm.tiles import (
    PART_ROWS,
    TILE,
    SpanningForest,
    repartition_by_tile,
    pairs_in_tiles,
    assign_tiles,
    with_component_id,
)
from tallymap.operators.joins import lookup_join
from tallymap.operators.parallel import repartition_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CODE_BITS, COVERING_RADIUS = 31, 1
_HASHES_PER_BATCH = 2**15


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, connecting fingerprints within ``max_distance`` bits.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null. Null
    and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    with Workspace() as workspace:
        return StagedTable(
            _compute_components(docs, shingle_words, max_distance, part_rows, workspace)
        ).rows


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, choosing the smallest id and preserving all columns.

    Rows with the same id, including null, are distinguished by fingerprint.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    keys = ["doc_id", "fingerprint"]
    with Workspace() as workspace:
        components = _compute_components(
            docs, shingle_words, max_distance, PART_ROWS, workspace
        )
        id_flags = components.groupBy("doc_id").agg(
            F.bool_or(is_canonical).alias("stays"),
            (F.count("*") > 1).alias("is_repeated"),
        )
        affected = StagedTable(
            id_flags.where(~F.col("stays") | F.col("is_repeated")),
            n_repeated=F.count_if("stays"),
        )
        has_dup_ids = affected.measures["n_repeated"] > 0
        keep_keys = (
            StagedTable(components.where(is_canonical).select(*keys).distinct()).rows
            if has_dup_ids
            else None
        )
    unique_docs = lookup_join(
        docs, affected.rows.select("doc_id"), ["doc_id"], "left_anti", null_safe=True
    )
    if not has_dup_ids:
        return unique_docs
    dup_docs = lookup_join(
        docs,
        affected.rows.where("stays").select("doc_id"),
        ["doc_id"],
        "left_semi",
        null_safe=True,
    )
    hashed = dup_docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words), F.struct("*")
    ).toDF(*keys, "row")
    canonical_docs = lookup_join(hashed, keep_keys, keys, "left_semi", null_safe=True)
    return unique_docs.union(canonical_docs.dropDuplicates(keys).select("row.*"))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` is a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash_udf(text.cast("binary"))


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return fingerprint edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, TILE):
            fingerprints = tiles["fingerprint"].to_numpy()
            forest = SpanningForest(tiles.num_rows)
            for a, b in pairs_in_tiles(
                tiles, tiles["is_home"].to_numpy(zero_copy_only=False)
            ):
                is_match = (
                    np.bitwise_count(
                        (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
                    )
                    <= max_distance
                )
                forest.link(a[is_match], b[is_match])
            non_roots = np.flatnonzero(fingerprints != fingerprints[forest.roots])
            yield pa.record_batch(
                {
                    "a": fingerprints[non_roots],
                    "b": fingerprints[forest.roots[non_roots]],
                }
            )

    replicas = _assign_anchor_buckets(
        repartition_if_small(distinct_df.select("fingerprint"), "fingerprint"),
        COVERING_RADIUS + max_distance // 2,
    )
    tiles = repartition_by_tile(
        assign_tiles(replicas, "fingerprint", part_rows).drop("part"), F.desc("is_home")
    )
    return tiles.mapInArrow(find_edges, "a bigint, b bigint")


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    part_rows: int,
    workspace: Workspace,
) -> DataFrame:
    hashed = workspace.store(
        docs.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    vertices = workspace.store(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    labeled = with_component_id(
        vertices,
        "fingerprint",
        link_fingerprints(vertices, max_distance, part_rows),
        workspace,
    )
    duplicates = labeled.where(
        (F.col("copies") > 1) | ~F.col("component_id").eqNullSafe(F.col("first_id"))
    )
    joined = lookup_join(
        hashed,
        duplicates.select("fingerprint", "component_id"),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _assign_anchor_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Replicate each fingerprint to every anchor (``bucket``) within ``radius`` bits of either of its halves.

    A word's syndrome is the XOR of the 1-based positions of its set bits, and codewords have syndrome 0. The nearby
    anchors are therefore found by applying exactly those bit-flip masks whose syndrome equals the word's.
    """
    masks_by_syndrome = [[] for _ in range(CODE_BITS + 1)]
    for n_flips in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), n_flips):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    mask_lookup = F.from_json(F.lit(str(masks_by_syndrome)), "array<array<bigint>>")

    def compute_parity(bit: int) -> Column:
        mask = sum(1 << (pos - 1) for pos in range(1, CODE_BITS + 1) if pos >> bit & 1)
        return F.shiftleft(F.bit_count(F.col("word").bitwiseAND(mask)) % 2, bit)

    halves = (
        F.shiftright("fingerprint", shift).bitwiseAND(2**CODE_BITS - 1)
        for shift in (0, 32)
    )
    words = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*halves)).alias("half", "word")
    )
    syndrome = reduce(add, map(compute_parity, range(CODE_BITS.bit_length())))
    return words.withColumn("flips", F.explode(mask_lookup[syndrome])).select(
        (2 * F.col("word").bitwiseXOR(F.col("flips")) + F.col("half")).alias("bucket"),
        (F.bit_count("flips") <= COVERING_RADIUS).alias("is_home"),
        "fingerprint",
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(chunk)
    return np.packbits(2 * bit_counts > n_hashes).tobytes()
