import math
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tallymap.llm import jobs
from tallymap.llm.mixing import (
    BLOCK_DOCS,
    SCHEDULE,
    compute_capped_weights,
    select_in_mixture_order,
    mix_sources,
)
from tests.expectations import rows
from tests.llm.samples import documents, records, stored


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, None, None, source) for n, source in enumerate(sources)]
    )


def make_weights_df(spark, source_weights):
    return spark.createDataFrame(list(source_weights), "source string, weight double")


def collect_selected_in_order(mixture_df):
    return sorted(
        (row for row in records(mixture_df) if row["selected"]),
        key=lambda row: row["position"],
    )


def earliest_deadline_first(shares, n_docs, block_docs=1):
    """Yield the source assigned to each position by earliest-deadline-first (EDF) scheduling."""

    def get_deadline(source):
        return min(
            math.ceil((counts[source] // block_docs + 1) / shares[source]),
            math.ceil(n_docs / block_docs),
        )

    counts = Counter()
    for slot in (position // block_docs for position in range(n_docs)):
        pending = (
            source
            for source, share in shares.items()
            if counts[source] < share * n_docs
        )
        released = [
            source
            for source in pending
            if math.floor(counts[source] // block_docs / shares[source]) <= slot
        ]
        source = min(released, key=lambda source: (get_deadline(source), source))
        counts[source] += 1
        yield source


def max_share_deviation(sources):
    """Return the largest deviation, in documents, of any source from its share over all prefixes of ``sources``."""
    totals = Counter(sources)
    counts = Counter()
    max_deviation = 0
    for slot, source in enumerate(sources):
        share = Fraction(totals[source], len(sources))
        max_deviation = max(
            max_deviation,
            share * slot - counts[source],
            counts[source] + 1 - share * (slot + 1),
        )
        counts[source] += 1
    return max_deviation


@pytest.mark.parametrize("parts", [[50, 30, 20], [88, 2, 2, 2, 2, 2, 1, 1], [1, 1, 1]])
def test_order_matches_edf_and_stays_within_one_block_of_target(cramped_spark, parts):
    shares = {f"s{n}": Fraction(part, sum(parts)) for n, part in enumerate(parts)}
    docs_df = make_corpus_df(
        cramped_spark, {source: int(3000 * share) for source, share in shares.items()}
    )
    weights_df = make_weights_df(cramped_spark, zip(shares, map(float, parts)))
    selected = collect_selected_in_order(
        mix_sources(docs_df, weights_df, n_docs=2700, block_docs=3, period_slots=300)
    )

    assert [row["position"] for row in selected] == list(range(2700))
    assert [row["source"] for row in selected] == [
        s for s in earliest_deadline_first(shares, 900) for _ in range(3)
    ]
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in selected)
    counts = Counter()
    for n_selected, row in enumerate(selected, 1):
        counts[row["source"]] += 1
        assert all(
            abs(counts[source] - share * n_selected) < 3
            for source, share in shares.items()
        )


def test_mixture_is_independent_of_shuffle_partitions(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "11")
    mixtures = []
    for session in spark, other_session:
        docs_df = make_corpus_df(
            session, {"hot": 900, **{f"s{n}": 10 for n in range(10)}}
        )
        mixtures.append(
            collect_selected_in_order(
                mix_sources(docs_df, compute_capped_weights(docs_df))
            )
        )
    assert mixtures[0] == mixtures[1]
    assert Counter(row["source"] for row in mixtures[0]) == {
        "hot": 100,
        **{f"s{n}": 10 for n in range(10)},
    }


def test_low_weight_sources_receive_their_combined_share(spark):
    docs_df = make_corpus_df(
        spark, {"a": 100, "b": 100, **{f"s{n}": 2 for n in range(100)}}
    )
    selected = collect_selected_in_order(
        mix_sources(
            docs_df, compute_capped_weights(docs_df, 1), block_docs=1, period_slots=20
        )
    )
    assert [row["position"] for row in selected] == list(range(400))
    assert Counter(row["source"][0] for row in selected[:40]) == {
        "a": 10,
        "b": 10,
        "s": 20,
    }


def test_each_long_tail_source_tracks_its_target_share(spark):
    sizes = {"head": 6000, **{f"s{n}": 2 + n % 4 for n in range(5000)}}
    docs_df = make_corpus_df(spark, sizes)
    n_docs = sum(sizes.values())
    selected = collect_selected_in_order(
        mix_sources(docs_df, compute_capped_weights(docs_df, 1), block_docs=1)
    )
    assert max_share_deviation([row["source"] for row in selected]) < 1
    assert [row["position"] for row in selected] == list(range(n_docs))
    assert all(row["weight"] == sizes[row["source"]] / n_docs for row in selected)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in selected)


def test_preserves_order_of_blocks_deferred_across_periods(cramped_spark):
    sizes = {f"s{n}": 1 + 500 // n for n in range(1, 80)}
    n_docs = sum(sizes.values())
    expected_order = earliest_deadline_first(
        {source: Fraction(size, n_docs) for source, size in sizes.items()}, n_docs, 3
    )
    docs_df = make_corpus_df(cramped_spark, sizes)
    selected = collect_selected_in_order(
        mix_sources(
            docs_df, compute_capped_weights(docs_df, 1), block_docs=3, period_slots=7
        )
    )
    assert [(row["position"], row["source"]) for row in selected] == list(
        enumerate(expected_order)
    )
    assert Counter(row["source"] for row in selected) == sizes


def test_partial_blocks_keep_sources_within_one_block_of_target(spark):
    sizes = {
        "head": 4000,
        **{f"one{n}": 1 for n in range(800)},
        **{f"eight{n}": 8 for n in range(400)},
    }
    targets = {source: size / 8000 for source, size in sizes.items()}
    selected = collect_selected_in_order(
        mix_sources(
            make_corpus_df(spark, sizes), make_weights_df(spark, targets.items())
        )
    )
    assert [row["position"] for row in selected] == list(range(8000))
    assert {row["source"]: row["weight"] for row in selected} == targets
    assert max_share_deviation([row["source"] for row in selected]) < BLOCK_DOCS


def test_fractional_slots_per_period_do_not_cause_drift(spark):
    docs_df = make_corpus_df(spark, {"a": 229, "b": 19})
    selected = collect_selected_in_order(
        mix_sources(
            docs_df, compute_capped_weights(docs_df, 1), block_docs=1, period_slots=20
        )
    )
    assert max_share_deviation([row["source"] for row in selected]) < 1
    assert [row["position"] for row in selected] == list(range(248))


def test_edge_case_rows_and_weights(spark):
    edge_cases = [
        (1, "x" * 10**6, None, None),
        (1, "x" * 10**6, None, None),
        (None, "", None, "a"),
        (5, None, None, "a"),
    ]
    docs_df = documents(
        spark, edge_cases + [(n, "", None, source) for n, source in enumerate("bcde")]
    )
    source_weights = [
        (None, 1.0),
        ("a", 0.5),
        ("a", 0.5),
        ("b", 0.0),
        ("c", math.nan),
        ("d", None),
        ("absent", 9.0),
    ]
    mixture_df = mix_sources(
        docs_df, make_weights_df(spark, source_weights), block_docs=1
    )
    assert (
        mixture_df.columns
        == [name for name in docs_df.columns if name not in SCHEDULE] + SCHEDULE
    )
    assert mixture_df.count() == 8
    assert [
        (row["source"], row["position"])
        for row in collect_selected_in_order(mixture_df)
    ] == [(None, 0), ("a", 1), (None, 2), ("a", 3)]
    assert (
        collect_selected_in_order(mix_sources(docs_df, make_weights_df(spark, [])))
        == []
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert rows(mix_sources(docs_df, compute_capped_weights(docs_df))) == []


def test_job_returns_all_documents_and_tracks_unequal_targets(spark, data_dir):
    docs = stored(data_dir, "documents")
    mixture_df = jobs.schedule_mixture(spark, data_dir)
    quality = {row["doc_id"]: row["quality"] for row in stored(data_dir, "labels")}
    sizes = Counter()
    labels_by_source = defaultdict(lambda: [0, 1])
    for doc in docs:
        sizes[doc["source"]] += 1
        labels_by_source[doc["source"]] += (
            [quality[doc["doc_id"]]] if doc["doc_id"] in quality else []
        )
    weights = {
        source: min(size, len(docs) / 10) * statistics.mean(labels_by_source[source])
        for source, size in sizes.items()
    }

    selected = collect_selected_in_order(mixture_df)
    counts = Counter()
    assert sorted(rows(mixture_df.select("doc_id"))) == sorted(
        (doc["doc_id"],) for doc in docs
    )
    assert [row["position"] for row in selected] == list(range(len(selected))) and len(
        set(weights.values())
    ) > 1
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in selected)
    for n_selected, row in enumerate(selected, 1):
        counts[row["source"]] += 1
        assert all(
            abs(counts[s] - n_selected * w / sum(weights.values())) < BLOCK_DOCS
            for s, w in weights.items()
        )
    assert any(counts[source] == size for source, size in sizes.items())


def test_returns_full_rows_in_schedule_order_with_null_and_duplicate_ids(spark):
    input_rows = [(n, f"text {n}", None, f"s{n % 3}") for n in range(12)]
    input_rows += [
        (None, "no id", None, "s0"),
        (None, None, None, None),
        input_rows[1],
        (2, "the same id", None, "s0"),
    ]
    docs_df = documents(spark, input_rows)
    weights_df = compute_capped_weights(docs_df, max_share=1.0)
    ordered_df = select_in_mixture_order(docs_df, weights_df)
    scheduled_df = mix_sources(docs_df, weights_df).orderBy("position")
    actual = records(ordered_df)
    assert Counter(map(str, actual)) == Counter(map(str, records(docs_df)))
    assert [(row["doc_id"], row["source"]) for row in actual] == rows(
        scheduled_df.select("doc_id", "source")
    )
