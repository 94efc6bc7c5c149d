import random
from collections import Counter
from itertools import product

import pytest
import regex

from tallymap.llm import jobs
from tallymap.llm.decontamination import (
    WORD_PATTERN,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.expectations import assert_same_rows, rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, records, stored


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items],
        "item_id bigint, text string, doc_id string",
    )


def reference_best_windows(docs, items, width=5, min_similarity=0.8):
    """Yield the best item-sized window for each document-item pair that reaches ``min_similarity``."""

    def get_shingles(text, width):
        words = regex.findall(WORD_PATTERN, (text or "").lower())
        return [
            tuple(words[n : n + width]) for n in range(len(words) - width + 1) if width
        ]

    bags = [
        (item_id, get_shingles(text, min(width, len(get_shingles(text, 1)))))
        for item_id, text in set(items)
    ]
    item_freq = Counter(shingle for _, bag in bags for shingle in set(bag))

    def get_word_weights(window, bag):
        """Map matched word positions to IDF weights, matching each shingle at most as often as it occurs in ``bag``."""
        weights, remaining = {}, Counter(bag)
        for position, shingle in window:
            remaining[shingle] -= 1
            for word_idx in (
                range(position, position + len(shingle))
                if remaining[shingle] >= 0
                else ()
            ):
                weights[word_idx] = max(
                    weights.get(word_idx, 0),
                    ((len(bags) + 1) // (item_freq[shingle] + 1)).bit_length(),
                )
        return weights

    for (doc_id, text), width in product(set(docs), set(map(len, item_freq))):
        doc_shingles = list(enumerate(get_shingles(text, width)))
        known = {shingle for _, shingle in doc_shingles if shingle in item_freq}
        for item_id, bag in (
            (item_id, bag) for item_id, bag in bags if not known.isdisjoint(bag)
        ):
            size, common = len(bag), known.intersection(bag)
            starts = sorted(
                {
                    max(n - offset, 0)
                    for n, shingle in doc_shingles
                    if shingle in common
                    for offset in range(size)
                }
            )
            best = max(
                (
                    get_word_weights(doc_shingles[start : start + size], bag)
                    for start in starts
                ),
                key=lambda w: sum(w.values()),
            )
            if (
                similarity := sum(best.values())
                / sum(get_word_weights(enumerate(bag), bag).values())
            ) >= min_similarity:
                yield doc_id, item_id, min(similarity, 1.0), min(best), max(best) + 1


def test_job_matches_brute_force_reference(spark, data_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in stored(data_dir, "documents")]
    leak_counts = Counter(
        leak[0]
        for leak in reference_best_windows(
            docs, [tuple(i.values()) for i in stored(data_dir, "benchmark")]
        )
    )
    actual = rows(
        jobs.flag_benchmark_leaks(spark, data_dir).select(
            "doc_id", "contaminated", "n_items"
        )
    )
    assert leak_counts
    assert_same_rows(
        actual,
        [(doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in docs],
    )


@pytest.mark.parametrize(
    ("session", "width", "min_similarity"),
    [("spark", 5, 0.8), ("cramped_spark", 3, 0.85)],
)
def test_finds_edited_truncated_and_edge_case_leaks(
    request, session, width, min_similarity
):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    texts = [generate_text(n, rng.randint(12, 90)) for n in range(20)]
    texts += ["go on " * 20, "only four words here", "five words are just enough"]
    items = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (99, texts[1]),
        (None, generate_text("long item", 400)),
    ]

    def apply_random_edit(text):
        words = text.split()
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = ["changed"] * rng.randint(0, 1)
        return " ".join(words)

    docs = [
        f"{generate_text(-n, rng.randint(0, 500))} {apply_random_edit(texts[n % 20])} {generate_text(-n, n % 7)}"
        for n in range(1, 80)
    ]
    docs += [
        texts[2].upper().replace(" ", "!!\n"),
        texts[3].rsplit(" ", 2)[0],
        texts[4] + " " + texts[5],
        *EDGE_CASE_TEXTS,
    ]
    docs += [
        "go on " * 100,
        texts[-1],
        f"{generate_text('long', 50_000)} {items[-1][1]}",
        f"{texts[6]} and {texts[6]}",
    ]
    docs += [
        "Only four words here.",
        f"{generate_text(1, 9)} only four words here",
        "only four words",
    ]
    docs = [*enumerate(docs), (None, texts[7]), (500, texts[8]), (500, texts[8])]
    leaks_df = find_leaks(
        documents(spark, docs),
        make_benchmark_df(spark, items),
        MatchConfig(width, min_similarity),
    )
    assert_same_rows(
        rows(leaks_df), list(reference_best_windows(docs, items, width, min_similarity))
    )


def test_finds_items_truncated_at_document_boundaries_down_to_threshold(spark):
    items = [(n, generate_text(f"item {n}", 54)) for n in range(150)]
    docs = [
        (n, f"{generate_text(n, 10)} {text.rsplit(' ', 10)[0]}") for n, text in items
    ]
    docs += [
        (200 + n, f"{text.split(' ', 10)[-1]} {generate_text(n, 10)}")
        for n, text in items
    ]
    docs += [
        (
            400 + n,
            f"{text.split(' ', 11)[-1]} {generate_text(n, 60)} {text.rsplit(' ', 11)[0]}",
        )
        for n, text in items
    ]
    leaks_df = find_leaks(documents(spark, docs), make_benchmark_df(spark, items))
    expected = [(n, n, 44 / 54, 10, 54) for n in range(150)] + [
        (200 + n, n, 44 / 54, 0, 44) for n in range(150)
    ]
    assert_same_rows(rows(leaks_df), expected)


def test_finds_edited_items_with_sharded_index(spark, data_dir):
    items = [tuple(item.values()) for item in stored(data_dir, "benchmark")]
    rng = random.Random(1)
    edits = {"changed": (1, ["other"]), "dropped": (1, []), "added": (0, ["other"])}

    def make_edited_doc(text, n_removed, added):
        words = text.split()
        index = rng.randrange(len(words))
        return " ".join(
            [
                generate_text(index, 20),
                *words[:index],
                *added,
                *words[index + n_removed :],
                generate_text(-index, 20),
            ]
        )

    cases = list(product(edits, items))
    docs = [
        (n, make_edited_doc(text, *edits[edit]))
        for n, (edit, (_, text)) in enumerate(cases)
    ]
    leaks = rows(
        find_leaks(
            documents(spark, docs),
            make_benchmark_df(spark, items),
            MatchConfig(shard_items=16),
        )
    )
    assert_same_rows(leaks, list(reference_best_windows(docs, items)))
    hits_by_edit = Counter(
        cases[doc_id][0]
        for doc_id, item_id, *_ in leaks
        if cases[doc_id][1][0] == item_id
    )
    assert min(hits_by_edit[edit] for edit in edits) >= 0.9 * len(items)


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, generate_text(2, 30)),
            (None, generate_text(1, 40)),
            (3, None),
        ],
    )
    items_df = documents(spark, [(7, generate_text(1, 20))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted(
        rows(clean_df.select("doc_id"))
    ) == [(2,), (3,)]


def test_empty_tables(spark):
    [clean_row] = records(
        flag_contaminated(
            documents(spark, [(1, generate_text(1, 30))]), make_benchmark_df(spark, [])
        )
    )
    assert (clean_row["contaminated"], clean_row["n_items"], clean_row["item_id"]) == (
        False,
        0,
        None,
    )
    assert (
        rows(
            flag_contaminated(
                documents(spark, []),
                make_benchmark_df(spark, [(1, generate_text(1, 30))]),
            )
        )
        == []
    )
