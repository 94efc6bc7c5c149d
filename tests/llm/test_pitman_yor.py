import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymap.llm import jobs, statements
from tallymap.llm.parcels import SHARDS_PER_TASK, ShardRouter, pack, unpack
from tallymap.llm.pitman_yor import PitmanYorConfig, score_documents
from tallymap.llm.seating import RestaurantParams
from tests.expectations import assert_same_rows, rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, records, stored
from tests.metrics import get_executed_plan

FAST_SETTINGS = PitmanYorConfig(
    RestaurantParams(0.6, 1.0), RestaurantParams(0.4, 2.0), burn_in=1, samples=2
)


def train_and_score(spark, train_texts, eval_texts, config):
    """Return scored rows by ID. Training texts get negative IDs; evaluation texts use their list index."""
    docs_df = documents(
        spark, [*zip(range(-len(train_texts), 0), train_texts), *enumerate(eval_texts)]
    )
    return {
        row["doc_id"]: row
        for row in records(score_documents(docs_df, F.col("doc_id") < 0, config))
    }


class ReferenceRestaurant:
    """Chinese restaurant process that seats one customer at a time, as in the standard Gibbs sampler."""

    def __init__(self, params, parent, uniform_prob, rng):
        self.level = params
        self.parent = parent
        self.uniform = uniform_prob
        self.draw = rng
        self.sizes = defaultdict(list)

    def weights(self, dish):
        new_table_weight = self.level.strength + self.level.discount * sum(
            map(len, self.sizes.values())
        )
        parent_prob = self.parent.chance(dish) if self.parent else self.uniform
        return [size - self.level.discount for size in self.sizes[dish]] + [
            new_table_weight * parent_prob
        ]

    def chance(self, dish):
        return sum(self.weights(dish)) / (
            self.level.strength + sum(map(sum, self.sizes.values()))
        )

    def add(self, dish):
        [table] = self.draw.choices(
            range(len(self.sizes[dish]) + 1), self.weights(dish)
        )
        if table == len(self.sizes[dish]):
            self.sizes[dish].append(0)
            if self.parent:
                self.parent.add(dish)
        self.sizes[dish][table] += 1

    def remove(self, dish):
        [table] = self.draw.choices(range(len(self.sizes[dish])), self.sizes[dish])
        self.sizes[dish][table] -= 1
        if not self.sizes[dish][table]:
            del self.sizes[dish][table]
            if self.parent:
                self.parent.remove(dish)


def get_bigrams(text):
    return list(pairwise(["", *text.split(), ""]))


def test_pack_unpack_round_trip():
    values = np.array([[0, -1, 2**63 - 1], [-(2**63), 255, 256]])
    assert (
        unpack(pa.array([pack(values), pack(values[:, :1])])).tolist()
        == values[:, [0, 1, 2, 0]].tolist()
    )


@pytest.mark.parametrize(
    ("n", "parent"), [(2, 0.01), (9, 0.02), (300, 0.05), (4000, 0.2)]
)
def test_reseat_samples_table_counts_from_exact_distribution(n, parent):
    params = RestaurantParams(0.75, 3.0)
    other_tables = 100
    n_dishes = 2000
    log_stirling = np.zeros(1)
    for n_seated in range(1, n):
        log_existing = log_stirling + np.log(
            n_seated - params.discount * np.arange(1, n_seated + 1)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
        )
    log_weights = (
        log_stirling
        + np.log((3 + 0.75 * (other_tables + np.arange(n))) * parent).cumsum()
    )
    expected_cdf = np.exp(log_weights - np.logaddexp.reduce(log_weights)).cumsum()

    table_counts = np.ones(n_dishes, np.int64)
    for sweep in range(4):
        seeds = np.arange(n_dishes) + sweep * n_dishes
        table_counts = params.reseat(
            np.full(n_dishes, n),
            table_counts,
            other_tables + table_counts,
            parent,
            0,
            seeds,
        )
    assert (
        np.abs(
            np.bincount(table_counts, minlength=n + 1)[1:].cumsum() / n_dishes
            - expected_cdf
        ).max()
        < 0.04
    )


def test_scores_approximate_sequential_gibbs_sampler(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghijkl", [1 / k for k in range(1, 13)], k=30))
        for _ in range(24)
    ]
    train_texts = texts[:20]
    eval_texts = [*texts[20:], "unseen a"]
    uniform_prob = 1 / (len({*" ".join(train_texts).split()}) + 2)
    parent = ReferenceRestaurant(FAST_SETTINGS.parent, None, uniform_prob, rng)
    restaurants = defaultdict(
        lambda: ReferenceRestaurant(FAST_SETTINGS.contexts, parent, None, rng)
    )
    mean_probs = Counter()
    for sweep in range(70):
        for context, token in (
            bigram for text in train_texts for bigram in get_bigrams(text)
        ):
            if sweep:
                restaurants[context].remove(token)
            restaurants[context].add(token)
        if sweep >= 20:
            mean_probs.update(
                {
                    (u, w): restaurants[u].chance(w) / 50
                    for text in eval_texts
                    for u, w in get_bigrams(text)
                }
            )
    actual = train_and_score(
        spark,
        train_texts,
        eval_texts,
        replace(FAST_SETTINGS, shard_tokens=200, burn_in=2, samples=4),
    )
    for doc_id, text in enumerate(eval_texts):
        expected = sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        assert actual[doc_id]["score"] == pytest.approx(expected, abs=0.3)


def test_deterministic_seating_gives_exact_scores_with_fine_sharding(cramped_spark):
    """With no repeated training tokens, each customer has its own table, so the scores are deterministic."""
    words = [f"w{n}" for n in range(30)]
    eval_texts = ["w3 w4 w4 w4 w4 w4 w4 new w0", "", "new new w29"]
    train_bigrams = set(get_bigrams(" ".join(words)))

    def compute_prob(context, token):
        parent_prob = ((token != "new") * (1 - 0.4) + (2 + 0.4 * 31) / 32) / (2 + 31)
        return (
            parent_prob
            if context == "new"
            else (
                ((context, token) in train_bigrams) * (1 - 0.6)
                + (1 + 0.6) * parent_prob
            )
            / (1 + 1)
        )

    config = replace(FAST_SETTINGS, shard_tokens=1, short_codes=2, fan_out=8, burn_in=0)
    actual = train_and_score(cramped_spark, [" ".join(words)], eval_texts, config)
    for doc_id, text in enumerate(eval_texts):
        assert actual[doc_id]["score"] == pytest.approx(
            sum(math.log10(compute_prob(*bigram)) for bigram in get_bigrams(text))
        )


def test_job_reproduces_sql_baseline_and_outperforms_it_on_held_out_documents(
    spark, data_dir
):
    ids = [doc["doc_id"] for doc in stored(data_dir, "documents")]
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    conn.register(
        "folds",
        pa.table(
            {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 10 == 0 for n in ids]}
        ),
    )
    actual = records(jobs.score_perplexity(spark, data_dir))
    expected = conn.sql(statements.UNIGRAM_BASE_SCORES).fetchall()
    assert_same_rows([tuple(row.values())[:6] for row in actual], expected)
    held_out = [row for row in actual if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_scores_edge_case_rows_deterministically_without_truncation(
    spark, cramped_spark
):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "a b " * 100_000, generate_text(1, 500)]),
        (None, "A B"),
        (50, "a b"),
        (50, "a b"),
    ]
    config = replace(FAST_SETTINGS, shard_tokens=20_000, burn_in=0)
    first_run, second_run = (
        {
            row["doc_id"]: row
            for row in records(score_documents(df, F.col("doc_id") < 9, config))
        }
        for df in (
            documents(spark, docs),
            documents(cramped_spark, docs).repartition(3),
        )
    )
    assert first_run == second_run
    assert [first_run[doc_id]["n_tokens"] for doc_id in (0, 1, 2, 3, 7, None, 50)] == [
        1,
        1,
        1,
        2,
        200_001,
        3,
        6,
    ]
    assert first_run[50]["score"] == 2 * first_run[None]["score"]
    assert all(row["score"] < 0 and row["perplexity"] > 1 for row in first_run.values())


def test_empty_training_set_gives_zero_log_probability(spark):
    config = replace(FAST_SETTINGS, burn_in=0, samples=1)
    [row] = train_and_score(spark, [], ["a b"], config).values()
    assert (row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (
        0,
        0,
        0,
        0,
    )
    assert train_and_score(spark, [], [], config) == {}


def test_cogroup_balances_shards_across_tasks_and_shuffles_each_side_once(spark):
    router = ShardRouter(40)
    left_df = spark.range(400).selectExpr("int(id % 40) AS shard")
    right_df = spark.range(40).selectExpr("int(id) AS shard")
    cogrouped_df = (
        router.gather(left_df)
        .cogroup(router.gather(right_df))
        .applyInArrow(lambda _, right: right, "shard int")
    )
    assert get_executed_plan(cogrouped_df).count("Exchange") == 2
    assert set(
        rows(cogrouped_df.groupBy(F.spark_partition_id()).count().select("count"))
    ) == {(SHARDS_PER_TASK,)}
