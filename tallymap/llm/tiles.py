"""Pairwise comparison within buckets of any size, without emitting or shuffling the pairs.

A large bucket is split into parts, and each pair of parts forms a *tile* that any task can process. Pairs are
generated only inside a task, in bounded batches, and the task outputs a spanning forest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import slice_by_size, concat_ranges, run_bounds
from tallymap.llm.staging import Workspace
from tallymap.operators.components import local_connected_components, with_component
from tallymap.operators.joins import lookup_join

PART_ROWS = 1024
TILE = ["bucket", "low_part", "high_part"]
_PAIRS_PER_BATCH = 2**16


def assign_tiles(members: DataFrame, id_col: str, part_rows: int) -> DataFrame:
    """Assign each ``bucket`` member a ``part`` and replicate it to every tile ``(low_part, high_part)`` of the part."""
    part_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / part_rows).cast("int").alias("n_parts")
    )
    joined = lookup_join(
        members, part_counts.where(F.col("n_parts") > 1), ["bucket"], "left"
    ).fillna(1, "n_parts")
    exploded = joined.select(
        *members.columns,
        F.pmod(F.hash(id_col), "n_parts").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("other"),
    )
    tile_cols = {
        "low_part": F.least("part", "other"),
        "high_part": F.greatest("part", "other"),
    }
    return exploded.withColumns(tile_cols).drop("other")


def repartition_by_tile(members: DataFrame, *order_by: Column | str) -> DataFrame:
    return members.repartition(*TILE).sortWithinPartitions(*TILE, *order_by)


def pairs_in_tiles(
    tiles: pa.RecordBatch, left_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices that pair each row in ``left_mask`` with every later row in its tile."""
    bounds = run_bounds(*(tiles[key].to_numpy() for key in TILE))
    left_indices = np.flatnonzero(left_mask)
    n_pairs = np.repeat(bounds[1:], np.diff(bounds))[left_indices] - left_indices - 1
    for chunk in slice_by_size(n_pairs, _PAIRS_PER_BATCH):
        yield np.repeat(left_indices[chunk], n_pairs[chunk]), concat_ranges(
            left_indices[chunk] + 1, n_pairs[chunk]
        )


class SpanningForest:
    """Union-find over the rows of a batch, storing at most one edge per row."""

    def __init__(self, n_rows: int):
        self.roots = np.arange(n_rows)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.roots[a], self.roots[b]
        old_roots, new_roots = local_connected_components(a[a != b], b[a != b])
        self.roots[old_roots] = new_roots
        self.roots = self.roots[self.roots]


def with_component_id(
    df: DataFrame, vertex_col: str, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each row's vertex."""
    labeled = workspace.store(with_component(df, vertex_col, edges))
    components = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("size")
    )
    joined = lookup_join(
        labeled, components.where(F.col("size") > 1).drop("size"), ["component"], "left"
    )
    return joined.select(
        *df.columns, F.coalesce("component_id", "first_id").alias("component_id")
    )
