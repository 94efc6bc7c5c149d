"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymap import storage
from tallymap.llm import centroids, jobs
from tallymap.llm.prefix_trie import ROOT, build_trie, summarize_nodes
from tallymap.llm.statements import PREFIX_TRIE_NODES
from tallymap.operators.scratch import get_checkpoint_folder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    records,
    with_clashing_columns,
)

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def table(rows):
    return pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )


def as_rows(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def reference_nodes(conversations):
    """Yield a brute-force node summary for every prefix in ``{conv_id: [(role, text), ...]}``."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    non_null_ids = {
        prefix: sorted(set(ids) - {None}) for prefix, ids in ids_by_prefix.items()
    }
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in non_null_ids.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        yield (
            min(ids, default=None),
            len(prefix),
            min(non_null_ids[prefix[:-1]], default=None) if prefix else None,
            len(ids_by_prefix[prefix]),
            child_counts[prefix],
            sum(not child_counts[node] for node in subtree),
            sum(
                (len(ids_by_prefix[p]) - 1) * len(re.findall(r"[^ \t-\r]+", p[-1][1]))
                for p in subtree
                if p
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def generate_branching_conversations(seed, n_conversations):
    """Generate conversations that each extend a prefix of an earlier one with turns from a small pool."""
    rng, conversations = random.Random(seed), {0: []}
    for conv_id in rng.sample(range(-200, 2000), n_conversations):
        base_turns = rng.choice(list(conversations.values()))
        new_turns = [
            (rng.choice("ua"), "w " * rng.randint(0, 2))
            for _ in range(rng.randint(0, 5))
        ]
        conversations[conv_id] = base_turns[: rng.randint(0, 12)] + new_turns
    return conversations


def summary(spark, conversations, block_rows=2**16, **options):
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = build_trie(
        spark.createDataFrame(table(as_rows(conversations))),
        ids_df,
        block_rows=block_rows,
        **options,
    )
    return Counter(summarize_nodes(trie, block_rows).collect())


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(1, 9), st.integers(-99, 99)),
        max_size=60,
    )
)
def test_centroid_decomposition_matches_bottom_up_subtree_totals(nodes):
    parents = np.array(
        [max(index - offset, 0) for index, (offset, _, _) in enumerate(nodes)], np.int64
    )
    amounts = np.array([node[1:] for node in nodes], np.int64).reshape(-1, 2)
    totals = amounts.copy()
    for index in reversed(range(len(nodes))):
        totals[parents[index]] += totals[index] * (parents[index] != index)
    assert (
        centroids.decompose(parents, totals[:, 0], amounts).tolist() == totals.tolist()
    )


def test_node_summaries_match_brute_force_reference(spark):
    conversations = generate_branching_conversations(0, 150)
    conv_ids = table([(conv_id,) for conv_id in conversations])
    expected = Counter(reference_nodes(conversations))
    assert (
        summary(spark, conversations)
        == summary(spark, conversations, task_load=8, block_rows=3)
        == expected
    )
    conn = (
        duckdb.connect()
        .register("conversations", table(as_rows(conversations)))
        .register("conv_ids", conv_ids)
    )
    assert Counter(conn.sql(PREFIX_TRIE_NODES).fetchall()) == expected


def test_handles_skewed_prefix_and_duplicate_conversations_without_broadcast(
    cramped_spark,
):
    conversations = {
        conv_id: [("u", "hello there"), *turns]
        for conv_id, turns in generate_branching_conversations(1, 40).items()
    }
    conversations |= dict.fromkeys(
        range(5000, 5040), [("u", "hello there"), ("a", "good day to you")]
    )
    assert summary(
        cramped_spark, conversations, task_load=100, block_rows=4
    ) == Counter(reference_nodes(conversations))


def test_long_conversation_needs_logarithmic_number_of_splits(spark, monkeypatch):
    original_split, split_calls = centroids._split, []
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    conversations = {
        1: [("u", "and so on")] * 500,
        2: [("u", "and so on")] * 300 + [("a", "stop")],
    }
    assert summary(spark, conversations, task_load=110, block_rows=64) == Counter(
        reference_nodes(conversations)
    )
    assert len(split_calls) == 3


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, 5, "u", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 9, "u", long_text),
        (3, 0, "", ""),
    ]
    rows += [
        (3, 1, "u", long_text + "!"),
        (4, 0, "b", "x"),
        (4, 0, "a", "y"),
        (4, 0, "a", "y"),
        (5, 0, "a\0", "y"),
    ]
    rows += [(6, 0, "a", "\0y"), (None, 1, "a", "y"), (None, 2, "u", "no id")]
    conversations = {
        1: [("", ""), ("u", long_text)],
        2: [("", ""), ("u", long_text)],
        3: [("", ""), ("u", long_text + "!")],
        4: [("a", "y"), ("a", "y"), ("b", "x")],
        5: [("a\0", "y")],
        6: [("a", "\0y")],
        None: [("a", "y"), ("u", "no id")],
        **dict.fromkeys((7, 10), [("u", text or "") for text in EDGE_CASE_TEXTS]),
    }
    rows += [
        (conv_id, n, "u", text)
        for conv_id in (7, 10)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    before = set(storage.list_folder(get_checkpoint_folder(spark)))
    trie = build_trie(with_clashing_columns(spark, table(rows)))
    assert (
        sum(
            name.startswith("stage")
            for name in set(storage.list_folder(get_checkpoint_folder(spark))) - before
        )
        == 2
    )
    assert Counter(summarize_nodes(trie).collect()) == Counter(
        reference_nodes(conversations)
    )

    nodes = {node["node"]: node for node in records(trie.nodes)}
    texts = {row[:2]: row[3] or "" for row in rows}
    for terminal in records(trie.ends.where("conv_id IS DISTINCT FROM 4")):
        node, path_texts = nodes[terminal["node"]], []
        while node["node"] != ROOT:
            node, path_texts = nodes[node["parent"]], [
                texts[node["conv_id"], node["turn"]],
                *path_texts,
            ]
        assert path_texts == [text for _, text in conversations[terminal["conv_id"]]]


@pytest.mark.parametrize("conversations", [{}, {9: [], 10: []}])
def test_input_without_turns_yields_at_most_a_root_node(spark, conversations):
    assert summary(spark, conversations) == Counter(reference_nodes(conversations))


def test_job_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(str(Path(data_dir, "conversations.parquet"))).create_view(
        "conversations"
    )
    conn.sql("SELECT DISTINCT conv_id FROM conversations").create_view("conv_ids")
    expected = Counter(conn.sql(PREFIX_TRIE_NODES).fetchall())
    assert (
        Counter(jobs.merge_conversation_prefixes(spark, data_dir).collect()) == expected
    )
