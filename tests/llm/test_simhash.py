import random
import re
from itertools import combinations

import pytest
import xxhash

from tallymap.llm import jobs
from tallymap.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
)
from tests.expectations import assert_same_rows, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    stored,
)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def test_job_matches_all_pairs_reference(spark, data_dir):
    docs = stored(data_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [simhash(doc["text"]) for doc in docs]
    expected = list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            find_connected_components(ids, find_near_duplicate_pairs(fingerprints)),
        )
    )
    assert_same_rows(rows(jobs.group_near_duplicates(spark, data_dir)), expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_anchor_links_preserve_components_in_dense_cluster(cramped_spark, distance):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    centers = [rng.getrandbits(64) for _ in range(400)]
    cluster = [flip_bits(centers[0], rng.randint(1, 4), 40) for _ in range(300)]
    fingerprints = sorted(
        map(
            signed,
            {
                0,
                2**63,
                *centers,
                *cluster,
                *(flip_bits(c, rng.randint(1, 5)) for c in centers),
            },
        )
    )
    df = cramped_spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = {
        (fingerprints.index(a), fingerprints.index(b))
        for a, b in set(rows(link_fingerprints(df, distance, part_rows=40)))
    }
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_edge_case_rows_match_reference(cramped_spark):
    long_text = generate_text(0, 70_000)
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "X",
                "two Words",
                "TWO\twords",
                long_text,
                f"{long_text} more",
            ],
            1,
        )
    ]
    docs += [
        (None, "x"),
        (None, "alone without an id"),
        (-(2**40), "a repeated row"),
        (-(2**40), "a repeated row"),
    ]
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [simhash(text) for _, text in docs]
    expected = list(
        zip(
            ids,
            map(signed, fingerprints),
            find_connected_components(ids, find_near_duplicate_pairs(fingerprints)),
        )
    )
    assert_same_rows(rows(simhash_components(documents(cramped_spark, docs))), expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (4, "a b c"),
            (2, "A B C"),
            (3, "other"),
            (3, "other"),
            (None, "no id"),
            (9, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        rows(deduplicated_df.select("doc_id")), [(2,), (3,), (None,), (9,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(simhash_components(documents(spark, []))) == []
