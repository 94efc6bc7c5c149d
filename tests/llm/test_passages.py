import random
import re
from collections import Counter
from itertools import groupby

import duckdb
import pytest

from tallymap.llm import jobs, statements
from tallymap.llm.passages import remove_recurring_passages
from tests.expectations import assert_same_rows, rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def reference_passage_deduplication(docs, width):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    ngram_counts = Counter(
        tuple(words[n : n + width])
        for words in tokenized
        for n in range(len(words) - width + 1)
    )
    for (doc_id, _), words in zip(docs, tokenized):
        removed = {
            n + k
            for n in range(len(words))
            if ngram_counts[tuple(words[n : n + width])] > 1
            for k in range(width)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        yield doc_id, len(words), len(removed), [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ], deduped_text


def test_job_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(statements.WITHOUT_REPEATED_PASSAGES).fetchall()
    assert_same_rows(rows(jobs.remove_repeated_passages(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_bytes": 20_000, "group_excerpts": 3, "automaton_bytes": 2000}],
)
def test_matches_reference_on_injected_duplicates_and_edge_cases(cramped_spark, limits):
    shared_words = generate_text("shared", 120).split()
    shared_line = generate_text("line", 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 30)} {shared_line} {generate_text(-n, 30)}"
            for n in range(1, 30)
        ),
        *(
            f"{generate_text(n, 5)} {' '.join(shared_words[n : n + 33 + n % 5])} {generate_text(n, 7)}"
            for n in range(40, 80, 3)
        ),
        "\n\t".join(shared_words),
        f"{generate_text('long', 50_000)} {' '.join(shared_words[:35])}",
        f"{generate_text('self', 40)} between {generate_text('self', 40)}",
        "a " * 35,
        "b " * 36,
        "c d e " * 3000,
        f"pre{generate_text('edge', 35)}",
        f"{generate_text('edge', 35)}post",
        "🙂\x00 é " * 18 + "end",
    ]
    docs = [
        *enumerate(texts),
        (None, generate_text("copy", 50)),
        (2**40, generate_text("row", 35)),
        (2**40, generate_text("row", 35)),
    ]
    actual = rows(remove_recurring_passages(documents(cramped_spark, docs), **limits))
    assert_same_rows(actual, list(reference_passage_deduplication(docs, 35)))


@pytest.mark.parametrize("width", [1, 6, 13])
def test_matches_reference_on_small_vocabulary(spark, width):
    rng = random.Random(width)
    docs = [
        (
            n,
            " ".join(
                rng.choices(["a", "aa", f"w{n}"], [10, 10, 1], k=rng.randint(0, 60))
            ),
        )
        for n in range(150)
    ]
    actual = rows(
        remove_recurring_passages(
            documents(spark, docs), width, shard_bytes=500, group_excerpts=10
        )
    )
    assert_same_rows(actual, list(reference_passage_deduplication(docs, width)))


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, docs):
    assert rows(remove_recurring_passages(documents(spark, docs))) == list(
        reference_passage_deduplication(docs, 35)
    )
