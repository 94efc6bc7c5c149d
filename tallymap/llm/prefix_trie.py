"""Build a prefix trie of conversations and count the tokens saved by training on each shared turn only once.

A *node* is a distinct prefix of turns; the root is the empty prefix at depth 0. A node's *members* are the
conversations with that prefix. Its id is a 128-bit Zobrist hash: the XOR of the hashes of each turn and its depth.
These hashes can be combined block by block, so no task needs a whole conversation and text is never shuffled.
Accidental collisions are negligible, but the hash does not resist adversarial input.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.text import null_to_empty
from tallymap.llm.centroids import MAX_TASK_LOAD, compute_subtree_totals
from tallymap.llm.staging import StagedTable, Workspace
from tallymap.operators.joins import lookup_join
from tallymap.operators.ordering import with_rank

ROOT = bytes(16)
# Block size for processing a conversation's turns or a node's conversation ids. Does not affect the result.
BLOCK_ROWS = 2**16
_WORD = r"[^\x20\x09-\x0D]+"
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class Trie:
    """A trie stored as two staged tables. ``ends(conv_id, node)`` maps each conversation to its terminal node.

    ``nodes`` has ``node``, ``parent`` and ``depth``; ``conv_id`` (the smallest member id) and ``turn``, which locate
    the node's text; ``parent_conv_id`` (the parent's smallest member id); the counts ``n_convs`` (members),
    ``n_children`` and ``n_words``; and the subtree totals ``n_leaves`` and ``saved_tokens`` (words in all but one copy
    of each turn).
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    task_load: int = MAX_TASK_LOAD,
    block_rows: int = BLOCK_ROWS,
) -> Trie:
    """Build a trie from ``turns(conv_id, turn, role, text)``. ``conv_ids`` may add conversations with no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by the SHA-256 of role, NUL and text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are compared in full
    regardless of length. Rows with a null id form one conversation, which represents a node only if it is the sole
    member. Other columns are ignored. With no conversations, the trie is empty and has no root.
    """
    with Workspace() as workspace:
        paths = workspace.stage(
            _build_prefix_paths(turns, conv_ids, block_rows, workspace),
            n_rows=F.count("*"),
        )
        tree_cols = {
            "top": F.lit(ROOT),
            "top_load": F.lit(paths.measures["n_rows"]),
            "route": F.col("conv_id"),
        }
        nodes = workspace.store(_aggregate_nodes(paths.rows).withColumns(tree_cols))
        metrics = {
            "n_leaves": (F.col("n_children") == 0).cast("bigint"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("n_words"),
        }
        routes = paths.rows.select(F.col("conv_id").alias("route"), "node")
        totals = compute_subtree_totals(
            nodes.withColumns(metrics), routes, list(metrics), workspace, task_load
        )

        parents = nodes.where(F.col("n_children") > 0).select(
            "node", "conv_id", "n_children"
        )
        parents = parents.toDF("parent", "parent_conv_id", "n_rows")
        nodes_with_totals = nodes.drop("load", *tree_cols).join(
            totals.hint("merge"), "node"
        )
        return Trie(
            StagedTable(
                lookup_join(
                    nodes_with_totals, parents, ["parent"], "left", row_counts="n_rows"
                )
            ).rows,
            StagedTable(
                paths.rows.where(F.col("load") == 1).select("conv_id", "node")
            ).rows,
        )


def summarize_nodes(trie: Trie, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each node's counts and a digest of the conversations ending there, keyed by ``conv_id`` and ``depth``.

    ``ends_sha256`` hashes their non-null ids, sorted ascending and comma-separated. Ids are sorted and serialized per
    block. Only the hashing, which cannot be parallelized, streams all of a node's blocks through a single task.
    """
    block = F.call_function("div", F.col("conv_id"), F.lit(block_rows)).alias("block")
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    blocks = (
        trie.ends.dropna()
        .groupBy("node", block)
        .agg(ids_csv.cast("binary").alias("ids"))
    )
    sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block")
    digests = sorted_blocks.mapInArrow(_digest_blocks, "node binary, digest string")
    return trie.nodes.join(digests.hint("merge"), "node", "left").select(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _build_prefix_paths(
    turns: DataFrame, conv_ids: DataFrame | None, block_rows: int, workspace: Workspace
) -> DataFrame:
    """Return ``node`` and ``parent`` per conversation and ``depth``. ``load`` counts its rows from that depth on."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    turn_digests = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(
            F.unhex(F.sha2(F.concat(role, F.lit("\0"), text), 256)), 1, len(ROOT)
        ).alias("digest"),
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("n_words"),
        # Final sort key, so that even duplicate rows are distributed across tasks.
        F.spark_partition_id().alias("input"),
    )
    ids = turns.select("conv_id")
    roots = (
        ids if conv_ids is None else ids.union(conv_ids.select("conv_id"))
    ).distinct()
    combined = workspace.store(
        turn_digests.unionByName(roots, allowMissingColumns=True)
    )
    # A conversation's root row has a null turn and role, so it sorts first.
    ranked = with_rank(
        combined,
        ["turn", "role", "digest", "input"],
        ["conv_id"],
        store=workspace.store,
    )
    depth = F.col("position") - 1
    turn_hash = {
        half: F.when(
            depth > 0, F.xxhash64(F.lit(half), depth, "role", "digest")
        ).otherwise(0)
        for half in _HASH_HALVES
    }
    hashed = ranked.withColumns(
        {**turn_hash, "block": F.call_function("div", depth, F.lit(block_rows))}
    )

    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        hashed.where(F.col("group_rows") > block_rows)
        .groupBy("conv_id", "block")
        .agg(*(F.bit_xor(half).alias(half) for half in _HASH_HALVES))
        .select(
            "conv_id",
            "block",
            *(
                F.bit_xor(half).over(preceding).alias(f"{half}_before")
                for half in _HASH_HALVES
            ),
        )
    )
    window = (
        Window.partitionBy("conv_id", "block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    node_hash = {
        half: F.bit_xor(half).over(window).bitwiseXOR(F.zeroifnull(f"{half}_before"))
        for half in _HASH_HALVES
    }
    return lookup_join(
        hashed, block_prefixes, ["conv_id", "block"], "left", null_safe=True
    ).select(
        "conv_id",
        "turn",
        depth.alias("depth"),
        _pack_hash(*node_hash.values()).alias("node"),
        F.when(
            depth > 0,
            _pack_hash(
                *(col.bitwiseXOR(F.col(half)) for half, col in node_hash.items())
            ),
        ).alias("parent"),
        F.zeroifnull("n_words").alias("n_words"),
        (F.col("group_rows") - depth).alias("load"),
    )


def _pack_hash(*halves: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _aggregate_nodes(paths: DataFrame) -> DataFrame:
    """Aggregate paths to one row per node.

    A node's weight is its member count, so its subtree's ``load`` is the sum of its members' loads.
    """
    nodes = paths.groupBy("node", "parent", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"),
        F.coalesce(
            F.min_by("turn", "conv_id"), F.when(F.count("conv_id") == 0, F.min("turn"))
        ).alias("turn"),
        F.count("*").alias("n_convs"),
        F.sum("load").alias("load"),
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    return nodes.join(child_counts.hint("merge"), "node", "left").fillna(
        0, "n_children"
    )


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, blocks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(blocks)[1])
            for _, ids in blocks:
                digest.update(b"," + ids)
            yield {"node": node, "digest": digest.hexdigest()}

    digests = iter_digests()
    while chunk := list(islice(digests, BLOCK_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk)
