"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize, materialize_with_metric

# Contraction stops once at most this many edges remain (4 MB of ids).
MAX_LOCAL_EDGES = 250_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(vertex, component)`` labels for the graph ``edges(a bigint, b bigint)``.

    Each component is identified by one of its vertices. Vertices with no edge to another vertex are omitted.

    In each iteration, every vertex merges into the lowest-hashing vertex among itself and its neighbors. This shrinks
    the graph by a constant factor, so even a long chain needs only a logarithmic number of iterations, and no
    iteration collects a whole component or adjacency list in a single task.
    """
    leader_maps = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges > max_local_edges:
        leader_map = materialize(_choose_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leader_map)
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges, leader_map.withColumnRenamed("vertex", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, n_edges = _deduplicate_edges(edges)

    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "vertex bigint, component bigint"
    )
    for leader_map in reversed(leader_maps):
        resolved = lookup_join(
            leader_map, labels.withColumnRenamed("vertex", "leader"), ["leader"], "left"
        )
        labels = resolved.select(
            "vertex", F.coalesce("component", "leader").alias("component")
        )
    return labels


def with_component(df: DataFrame, vertex_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's vertex. An isolated vertex forms its own component."""
    labels = connected_components(edges).withColumnRenamed("vertex", vertex_col)
    return lookup_join(df, labels, [vertex_col], "left").withColumn(
        "component", F.coalesce("component", vertex_col)
    )


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertices of an in-memory graph and, for each, the minimum vertex in its component.

    Uses union-find, linking each root to a smaller one until no edge connects two trees.
    """
    vertices, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = indices.reshape(2, -1)
    root = np.arange(len(vertices))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return vertices, vertices[root]


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    canonical_edges = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_metric(canonical_edges.distinct(), F.count("*"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"), F.col(endpoint).alias("id")
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("vertex"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("vertex").agg(
        F.min_by("offer.id", "offer.draw").alias("leader")
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        yield pa.record_batch(
            list(local_connected_components(*np.concatenate(edges, axis=1))),
            ["vertex", "component"],
        )
