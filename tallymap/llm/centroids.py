"""Subtree aggregation over a forest using centroid decomposition.

The forest is split into *components*, each identified by its root node (``top``). A node's *load* is the weight of its
subtree within its component. The nodes with more than half of the root's load form a path, whose deepest node is the
*centroid*. The centroid's subtree total is added to every node on that path, and the centroid is removed. Each
remaining component has at most half the load, so a chain of any length needs a logarithmic number of splits, whereas
propagating totals from child to parent would need one step per node.

Components that are too large for one task are split with DataFrame operations. Smaller ones are then decomposed
within a task using the same algorithm.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import rebatch_by_group
from tallymap.llm.staging import Workspace
from tallymap.operators.joins import lookup_join

# Maximum load, and therefore node count, of a "light" component processed in one task. Does not affect the result.
MAX_TASK_LOAD = 1024


def compute_subtree_totals(
    nodes: DataFrame,
    routes: DataFrame,
    amounts: Sequence[str],
    workspace: Workspace,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Sum the bigint columns ``amounts`` over the subtree of each ``node``, including the node itself.

    ``nodes(node, parent, depth, load, top, top_load, route, ...)`` starts with one component per tree; every node must
    have a weight of at least 1. ``routes(route, node)`` lists paths from the roots, and a node's ``route`` is any path
    that contains it. This lets a join find which child of a centroid a node descends from, without a tree traversal.
    """
    sum_exprs = [F.sum(name).alias(name) for name in amounts]
    partial_totals = []
    light_dfs = []
    is_light = F.col("top_load") <= task_load
    while nodes is not None:
        split = workspace.stage(
            _split(nodes, routes, amounts), n_heavy=F.count_if(~is_light)
        )
        centroid_totals = (
            split.rows.where("is_lower").groupBy("component").agg(*sum_exprs)
        )
        path_nodes = split.rows.where("is_on_path").select("node", "component")
        partial_totals.append(
            lookup_join(path_nodes, centroid_totals, ["component"]).drop("component")
        )
        light_dfs.append(split.rows.where(is_light))
        nodes = split.rows.where(~is_light) if split.measures["n_heavy"] else None
    partial_totals.append(
        _sum_light_components(reduce(DataFrame.union, light_dfs), amounts)
    )
    return reduce(DataFrame.union, partial_totals).groupBy("node").agg(*sum_exprs)


def decompose(
    parents: np.ndarray, loads: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Compute subtree totals of ``amounts`` (one row per node) for a forest that fits in one task.

    A root is its own parent. Each iteration splits all components, and each removed centroid remains as an isolated
    node with zero load.
    """
    node_ids = np.arange(len(parents))
    totals = np.zeros_like(amounts)
    while loads.any():
        roots = _find_roots(parents)
        path = np.flatnonzero(2 * loads > loads[roots])
        is_centroid = np.zeros(len(node_ids), bool)
        centroids = node_ids.copy()
        is_centroid[path] = True
        is_centroid[parents[path[parents[path] != path]]] = False
        centroids[roots[is_centroid]] = node_ids[is_centroid]
        centroid_totals = np.zeros_like(amounts)
        np.add.at(
            centroid_totals,
            _find_roots(np.where(is_centroid, node_ids, parents)),
            amounts,
        )
        totals[path] += centroid_totals[centroids[roots[path]]]
        loads = loads.copy()
        loads[path] -= loads[centroids[roots[path]]]
        parents = np.where(is_centroid | is_centroid[parents], node_ids, parents)
    return totals


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return parents


def _split(nodes: DataFrame, routes: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Split each component at its centroid and assign the other nodes to their new components.

    Each row also has its previous ``component`` and two flags relative to it: ``is_on_path`` (on the path from the
    root to the centroid) and ``is_lower`` (the centroid or one of its descendants).
    """
    is_on_path = 2 * F.col("load") > F.col("top_load")
    centroids = nodes.where(is_on_path).groupBy("top")
    centroids = centroids.agg(F.min_by("node", "load"), F.max("depth"), F.min("load"))
    with_centroid = lookup_join(
        nodes,
        centroids.toDF("top", "centroid", "centroid_depth", "centroid_load"),
        ["top"],
    )
    children = with_centroid.where(F.col("parent") == F.col("centroid")).select(
        "top", "node", "load"
    )
    branches = lookup_join(routes, children, ["node"]).withColumnsRenamed(
        {"node": "branch", "load": "branch_load"}
    )
    is_deeper = F.col("depth") > F.col("centroid_depth")
    with_branch = lookup_join(
        with_centroid,
        branches,
        ["top", "route"],
        "left",
        null_safe=True,
        condition=is_deeper,
    )

    is_centroid = F.col("node") == F.col("centroid")
    centroid_load = F.col("centroid_load")
    return with_branch.select(
        *("node", "parent", "depth", "route", *amounts),
        (F.col("load") - F.when(is_on_path, centroid_load).otherwise(0)).alias("load"),
        F.coalesce("branch", "top").alias("top"),
        F.when(
            ~is_centroid, F.coalesce("branch_load", F.col("top_load") - centroid_load)
        ).alias("top_load"),
        F.col("top").alias("component"),
        is_on_path.alias("is_on_path"),
        (is_centroid | F.isnotnull("branch")).alias("is_lower"),
    )


def _sum_light_components(light_nodes: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Compute subtree totals within light components. A root's parent is a removed centroid, so it has no row."""

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["group"]):
            parents = (
                pc.index_in(batch["parent"], batch["node"]).fill_null(-1).to_numpy()
            )
            parents = np.where(parents < 0, np.arange(len(batch)), parents)
            totals = decompose(
                parents,
                batch["load"].to_numpy(),
                np.column_stack([batch[name] for name in amounts]),
            )
            yield pa.record_batch(
                {"node": batch["node"], **dict(zip(amounts, totals.T))}
            )

    keyed_nodes = light_nodes.select(
        F.xxhash64("top").alias("group"), "node", "parent", "load", *amounts
    )
    schema = light_nodes.select("node", *amounts).schema.simpleString()
    return (
        keyed_nodes.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(decompose_batches, schema)
    )
