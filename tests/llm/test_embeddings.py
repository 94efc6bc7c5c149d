import math

import numpy as np
import pyarrow as pa

from tallymap.llm import jobs
from tallymap.llm.embeddings import Quantizer, Tables, find_embedding_components
from tests.expectations import assert_same_rows, rows
from tests.llm.samples import find_connected_components, stored, with_clashing_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_df(spark, input_rows):
    return with_clashing_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row)) for row in input_rows], SCHEMA
        ),
    )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_to_cosine(rng, originals, cosine):
    """Rotate each unit vector in a random direction so its cosine similarity to the original is ``cosine``."""
    noise = rng.normal(size=originals.shape)
    orthogonal = l2_normalize(
        noise - (noise * originals).sum(axis=-1, keepdims=True) * originals
    )
    return cosine * originals + math.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_clusters(input_rows):
    ids, matrix, labels = zip(*input_rows)
    unit_vectors = l2_normalize(np.array(matrix, np.float32).astype(float))
    labels = np.array(labels)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = find_connected_components(ids, np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(degree), root_id, vec_id == root_id)
        for vec_id, degree, root_id in zip(ids, adjacency.sum(axis=1), components)
    ]


def test_job_matches_all_pairs_reference(spark, data_dir):
    expected = reference_duplicate_clusters(
        [tuple(row.values()) for row in stored(data_dir, "embeddings")]
    )
    assert_same_rows(rows(jobs.group_similar_embeddings(spark, data_dir)), expected)


def test_fitted_rotation_balances_bits_and_quantizes_better_than_random():
    rng = np.random.default_rng(0)
    sample = l2_normalize(rng.normal(size=(5000, 32)) * np.linspace(3, 0.3, 32) + 0.3)
    quantizer = Quantizer.fit(sample, 32)
    centred = sample - quantizer.origin
    random_rotation = np.linalg.qr(rng.normal(size=(32, 32))).Q
    assert np.allclose(quantizer.planes.T @ quantizer.planes, np.eye(32), atol=1e-4)
    assert np.abs(quantizer.bits(sample).mean(axis=0) - 0.5).max() < 0.05
    assert (
        np.abs(centred @ quantizer.planes).sum()
        > 1.01 * np.abs(centred @ random_rotation).sum()
    )


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(3000, 64)) + 0.4)
    above = rotate_to_cosine(rng, originals[:2000], 0.9801)
    below = rotate_to_cosine(rng, originals[2000:], 0.9799)
    input_rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(np.concatenate([originals, above, below]))
    ]
    result_df = find_embedding_components(
        make_embeddings_df(spark, input_rows), sample_rows=4500
    )
    degrees = np.array([n for _, n, _, _ in sorted(rows(result_df))])
    expected = np.array([n for _, n, _, _ in reference_duplicate_clusters(input_rows)])
    assert (
        degrees <= expected
    ).all() and degrees.sum() >= 0.98 * expected.sum() == 0.98 * 4000


def test_scaled_hash_tables_keep_collisions_bounded_and_recall_high():
    rng = np.random.default_rng(3)
    base_tables = Tables(key_bits=10)
    for n_vectors in (1000, 10_000, 100_000):
        tables, originals = base_tables.grown_for(n_vectors, 0.98), l2_normalize(
            rng.normal(size=(n_vectors, 64))
        )
        bits = (
            Quantizer.fit(originals[:1000], tables.code_bits)
            .bits(originals)
            .reshape(n_vectors, tables.count, -1)
        )
        bucket_sizes = [
            np.bincount(bits[:, n] @ (1 << np.arange(tables.key_bits)))
            for n in range(tables.count)
        ]
        assert (
            sum((size * (size - 1)).sum() for size in bucket_sizes) / n_vectors
            < 1.25 * base_tables.count
        )

    large_tables = Tables().grown_for(10**9, 0.98)
    quantizer = Quantizer.fit(originals[:1000], large_tables.code_bits)
    sample = originals[-2000:]
    bit_matches = quantizer.bits(sample) == quantizer.bits(
        rotate_to_cosine(rng, sample, 0.98)
    )
    assert (
        large_tables.chance_meetings(10**9) <= 16
        and bit_matches.reshape(2000, large_tables.count, -1).all(2).any(1).mean()
        > 0.99
    )


def test_auto_scaled_index_finds_all_similar_pairs(spark):
    rng = np.random.default_rng(4)
    originals = l2_normalize(rng.normal(size=(600, 64)))
    input_rows = [
        (n, v.tolist(), 0)
        for n, v in enumerate(
            np.concatenate([originals, rotate_to_cosine(rng, originals, 0.985)])
        )
    ]
    assert_same_rows(
        rows(
            find_embedding_components(
                make_embeddings_df(spark, input_rows), tables=Tables(key_bits=4)
            )
        ),
        reference_duplicate_clusters(input_rows),
    )


def test_handles_dense_clusters_chains_duplicates_and_labels(cramped_spark):
    rng = np.random.default_rng(2)
    chain = [l2_normalize(rng.normal(size=64))]
    for _ in range(25):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.988))
    cluster = rotate_to_cosine(
        rng, np.tile(l2_normalize(rng.normal(size=64)), (300, 1)), 0.997
    )
    matrix = np.concatenate(
        [chain, cluster, cluster[:20], cluster[:5] * 8, rng.normal(size=(200, 64))]
    )
    input_rows = [
        (1000 - n, vector.tolist(), int(n % 50 == 49))
        for n, vector in enumerate(matrix)
    ]
    result_df = find_embedding_components(
        make_embeddings_df(cramped_spark, input_rows), tables=Tables(part_rows=50)
    )
    assert_same_rows(rows(result_df), reference_duplicate_clusters(input_rows))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    singletons += [(None, [1.0, 2.0], 1), (22, [1.0, 2.0, 0.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (32, [1e-40, 2e-40], 1),
    ]
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicates
    ]
    assert_same_rows(
        rows(
            find_embedding_components(
                make_embeddings_df(spark, singletons + duplicates)
            )
        ),
        expected,
    )


def test_empty_table(spark):
    assert rows(find_embedding_components(make_embeddings_df(spark, []))) == []
