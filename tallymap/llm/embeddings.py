"""Find near-duplicate vectors using iterative quantization (Gong and Lazebnik, 2011) and multi-index Hamming search.

Learned rotations map each vector to a balanced binary code, and each substring of the code is the key for one hash
table. Codes that share a substring and lie within a Hamming radius become candidates, which are verified against the
original vectors. The tables store only codes; vectors are joined back only for rows that have a candidate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import slice_by_size, rebatch_by_group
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

MIN_COSINE = 0.98
SAMPLE_ROWS = 16_384
# Mean centering balances the bits but widens the angles between vectors near the mean. Capping the shift at this
# value widens the angle between unit vectors by at most a third.
MAX_SHIFT = 0.25
# Smaller samples are padded with random unit vectors; otherwise many bits would learn the same few hyperplanes.
_MIN_TRAINING_ROWS = 4096
_ITERATIONS = 30
_MAX_KEY_BITS = 32
_VALUES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Tables:
    """Hash table settings. By default, a pair with cosine 0.98 collides in at least one table 99.9% of the time.

    ``count`` and ``key_bits`` (at most 32) are minimums; see ``grown_for``.
    """

    count: int = 16
    key_bits: int = 16
    part_rows: int = PART_ROWS

    @property
    def code_bits(self) -> int:
        return self.count * self.key_bits

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.key_bits - 1)

    def chance_meetings(self, n_vectors: int) -> float:
        """Return the expected collisions per vector across all tables, for ``n_vectors`` uniformly spread vectors."""
        return self.count * n_vectors / 2**self.key_bits

    def grown_for(self, n_vectors: int, min_cosine: float) -> "Tables":
        """Return settings with enough key bits to cap random collisions at ``count`` and enough tables to keep recall."""
        scaled = self
        bit_match_prob = 1 - _bit_flip_probability(min_cosine)
        while (
            scaled.chance_meetings(n_vectors) > self.count
            and scaled.key_bits < _MAX_KEY_BITS
            and bit_match_prob > 0.5
        ):
            key_bits = scaled.key_bits + 1
            count = math.ceil(self.count / bit_match_prob ** (key_bits - self.key_bits))
            scaled = replace(self, count=count, key_bits=key_bits)
        return scaled

    def radius(self, min_cosine: float) -> float:
        """Return the expected Hamming distance of a pair at ``min_cosine`` plus five standard deviations."""
        flip_prob = _bit_flip_probability(min_cosine)
        return self.code_bits * flip_prob + 5 * math.sqrt(
            self.code_bits * flip_prob * (1 - flip_prob)
        )


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer. Bit ``i`` encodes a unit vector's side of hyperplane ``planes[:, i]`` through ``origin``."""

    origin: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int, seed: int = 0) -> "Quantizer":
        """Learn rotations of the principal axes that minimize quantization error on a sample of unit vectors.

        Each rotation yields one bit per dimension; longer codes use several, each with its own random initialization.
        """
        rng = np.random.default_rng(seed)
        padding = rng.normal(
            size=(max(_MIN_TRAINING_ROWS - len(sample), 0), sample.shape[1])
        )
        sample = np.concatenate(
            [sample, padding / np.linalg.norm(padding, axis=1, keepdims=True)]
        )
        mean = sample.mean(axis=0)
        origin = mean * MAX_SHIFT / max(np.linalg.norm(mean), MAX_SHIFT)
        centered = sample - origin
        axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -n_bits:]
        projected = (centered @ axes).astype(np.float32)
        planes = []
        for _ in range(math.ceil(n_bits / axes.shape[1])):
            rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2)).Q.astype(
                np.float32
            )
            for _ in range(_ITERATIONS):
                u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vh
            planes.append(axes @ rotation)
        return cls(origin, np.hstack(planes)[:, :n_bits])

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.origin) @ self.planes > 0


def find_embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    tables: Tables = Tables(),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Find connected components of near-duplicate vectors within each ``label``.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at least
    ``min_cosine``. For each row, returns ``vec_id``, ``n_links`` (the number of other directly linked rows),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that id is its own). There are no false
    positives and few false negatives. Rotations are trained on at most ``sample_rows`` distinct vectors; all vectors
    are indexed, with ``tables`` scaled to the largest label group.

    A row is never linked if its id or label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions never link. Repeated rows count as duplicates of each other,
    other columns are ignored, and empty input returns an empty result.
    """
    with Workspace() as workspace:
        return StagedTable(
            _compute_components(vectors, min_cosine, tables, sample_rows, workspace)
        ).rows


def _bit_flip_probability(cosine: float) -> float:
    """Return an upper bound on the probability that a bit differs between two vectors with this cosine similarity."""
    return min(math.acos(cosine) / math.pi / (1 - MAX_SHIFT), 1)


def _compute_components(
    vectors: DataFrame,
    min_cosine: float,
    tables: Tables,
    sample_rows: int,
    workspace: Workspace,
) -> DataFrame:
    hashed = vectors.select(
        F.col("vec_id").cast("bigint"), "label", "embedding"
    ).withColumn("content", _content_digest())
    agg_exprs = [F.min("vec_id").alias("first_id"), F.count("*").alias("copies")]
    deduped = workspace.stage(
        hashed.where(F.col("content").isNotNull())
        .groupBy("content", "label", "embedding")
        .agg(*agg_exprs),
        width=F.max(F.size("embedding")),
    )
    max_label_count = (
        deduped.rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    tables = tables.grown_for(max_label_count, min_cosine)
    n_dims = deduped.measures["width"] or 1
    links = workspace.store(
        _find_similarity_links(
            deduped.rows, n_dims, min_cosine, tables, sample_rows, workspace
        )
    )
    edges = links.select(F.col("first_id").alias("a"), F.col("root").alias("b"))
    components = with_component_id(
        deduped.rows.select("content", "first_id", "copies"),
        "first_id",
        edges,
        workspace,
    )
    with_counts = components.join(
        links.groupBy("first_id").agg(F.sum("n_links").alias("n_links")),
        "first_id",
        "left",
    )
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    linked = with_counts.where(n_links > 0).select(
        "content", n_links.alias("n_links"), "component_id"
    )

    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        hashed.select("vec_id", "content"), linked, ["content"], "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _content_digest() -> Column:
    """Return a 128-bit digest that identifies exact duplicates, or null for rows that cannot be linked."""
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    hashes = (F.hex(F.xxhash64(F.lit(seed), "label", "embedding")) for seed in (1, 2))
    return F.when(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid,
        F.concat_ws("-", *hashes),
    )


def _find_similarity_links(
    deduped: DataFrame,
    n_dims: int,
    min_cosine: float,
    tables: Tables,
    sample_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the spanning forest ``root`` and the number of linked rows for each linked vector in each tile."""
    sample = (
        deduped.orderBy("content")
        .limit(sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    quantizer = Quantizer.fit(
        _normalize_vectors(sample.combine_chunks(), n_dims), tables.code_bits
    )
    radius = tables.radius(min_cosine)

    @F.arrow_udf("array<int>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        bits = quantizer.bits(_normalize_vectors(embeddings, n_dims)).reshape(
            -1, tables.key_bits
        )
        keys = (bits @ (1 << np.arange(tables.key_bits))).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, tables.count, dtype=np.int32), keys
        )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, TILE):
            is_candidate = np.zeros(tiles.num_rows, bool)
            for a, b in _find_candidate_pairs(tiles, tables, radius):
                is_candidate[a] = is_candidate[b] = True
            yield tiles.filter(is_candidate)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, TILE):
            ids = tiles["first_id"].to_numpy()
            copies = tiles["copies"].to_numpy()
            unit_vectors = _normalize_vectors(tiles["embedding"], n_dims)
            forest = SpanningForest(len(ids))
            n_links = np.zeros(len(ids), np.int64)
            for a, b in _find_candidate_pairs(tiles, tables, radius):
                is_link = _cosine_similarities(unit_vectors, a, b) >= min_cosine
                a, b = a[is_link], b[is_link]
                forest.link(a, b)
                np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
            yield pa.record_batch(
                {"first_id": ids, "root": ids[forest.roots], "n_links": n_links}
            ).filter(n_links > 0)

    blocking_key = F.xxhash64("label", F.size("embedding")).alias("space")
    codes = workspace.store(
        repartition_if_small(deduped, "first_id").select(
            "first_id", blocking_key, compute_keys("embedding").alias("keys")
        )
    )
    entries = codes.select("*", F.posexplode("keys").alias("table", "key"))
    bucketed = entries.select(
        F.xxhash64("space", "table", "key").alias("bucket"), "table", *codes.columns
    )
    tiles = repartition_by_tile(
        assign_tiles(bucketed, "first_id", tables.part_rows), "part"
    )
    vectors = deduped.select("first_id", "embedding", "copies")
    candidates = repartition_by_tile(
        tiles.mapInArrow(filter_candidates, tiles.schema).join(vectors, "first_id"),
        "part",
    )
    return candidates.mapInArrow(
        verify_candidates, "first_id bigint, root bigint, n_links bigint"
    )


def _find_candidate_pairs(
    tiles: pa.RecordBatch, tables: Tables, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within Hamming ``radius``. Each is emitted by one tile of the first table where it collides."""
    keys = (
        tiles["keys"]
        .flatten()
        .to_numpy()
        .astype(tables.key_type)
        .reshape(-1, tables.count)
    )
    blocking_key, table, part, low_part, high_part = (
        tiles[name].to_numpy()
        for name in ("space", "table", "part", "low_part", "high_part")
    )
    for a, b in pairs_in_tiles(tiles, part == low_part):
        in_tile = (part[b] == high_part[b]) & (blocking_key[a] == blocking_key[b])
        a, b = a[in_tile], b[in_tile]
        diff_bits = keys.take(a, axis=0) ^ keys.take(b, axis=0)
        is_first_collision = (diff_bits == 0).argmax(axis=1) == table[a]
        in_radius = (
            np.bitwise_count(diff_bits[is_first_collision]).sum(axis=1) <= radius
        )
        yield a[is_first_collision][in_radius], b[is_first_collision][in_radius]


def _cosine_similarities(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(a))
    for batch in slice_by_size(
        np.full(len(a), unit_vectors.shape[1]), _VALUES_PER_BATCH
    ):
        cosines[batch] = np.einsum(
            "ij,ij->i", unit_vectors[a[batch]], unit_vectors[b[batch]]
        )
    return cosines


def _normalize_vectors(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """Return L2-normalized vectors in double precision, zero-padded to ``n_dims``."""
    matrix = np.zeros((len(embeddings), n_dims))
    matrix[np.arange(n_dims) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
