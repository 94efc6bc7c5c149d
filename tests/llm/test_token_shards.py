import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymap.llm import corpus, jobs, token_shards
from tallymap.llm.grammar import Grammar
from tallymap.llm.tokenizing import Encoder
from tests.expectations import assert_same_rows, rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, records, stored


def reference_token_ids(texts, tokenizer_name=jobs.TOKENIZER):
    tokenizer = Tokenizer.from_file(corpus.tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 7, 70_000]), max_size=6), min_size=1, max_size=4
    ),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(phrases, data):
    ids = np.array(
        sum(data.draw(st.lists(st.sampled_from(phrases), max_size=60)), [3]), np.uint32
    )
    min_count = data.draw(st.integers(2, 5))
    grammar = Grammar.of(ids, min_count)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()
    assert (
        max(Counter(pairwise(grammar.sequence.tolist())).values(), default=0)
        < min_count
    )


def test_grammar_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = Grammar.of(np.array([5, 6, 7] * 1000 + [6, 7] * 100, np.uint32))
    assert grammar.alphabet[[grammar.lefts[0], grammar.rights[0]]].tolist() == [6, 7]
    assert (
        grammar.lengths.max() > 300
        and len(grammar.sequence) + 2 * len(grammar.lefts) < 70
    )


def test_grammar_supports_symbols_beyond_16_bits():
    ids = np.tile(np.random.default_rng(0).permutation(60_000), 6).astype(np.uint32)
    grammar = Grammar.of(ids)
    assert len(grammar.alphabet) + len(grammar.lefts) > 2**16
    assert (grammar.expand(0, len(ids)) == ids).all()


@pytest.fixture(scope="module", params=[jobs.TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(corpus.tokenizer_file(request.param))
    return Encoder(tokenizer.to_str()), tokenizer


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.text("aAbsÉéßΣя'.,!)\" \n1́ İ"),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_tokenizers_library(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_job_round_trips_all_documents_in_id_order(spark, data_dir):
    docs = sorted(stored(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    encoded = reference_token_ids(doc["text"] for doc in docs)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_same_rows(rows(jobs.encode_token_shards(spark, data_dir)), expected)


def test_edge_case_rows_round_trip_and_support_range_reads(cramped_spark, tmp_path):
    docs = [
        (None, "no id"),
        (-5, generate_text(0, 60_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (2**40, "twice"),
        (2**40, "twice"),
    ]
    docs += [(2**41 + n, generate_text(n, 100)) for n in range(40)]
    folder = str(tmp_path / "ids")
    tokenizer_path = corpus.tokenizer_file(jobs.TOKENIZER)
    token_shards.write_stream(
        documents(cramped_spark, docs[::-1]),
        folder,
        tokenizer_path,
        2,
        shard_text_bytes=2000,
    )

    expected = reference_token_ids(text for _, text in docs)
    actual = sorted(
        records(token_shards.read_documents(cramped_spark, folder)),
        key=lambda doc: doc["start"],
    )
    assert [doc["doc_id"] for doc in actual] == [doc_id for doc_id, _ in docs]
    assert [np.frombuffer(doc["ids"], "<u4").tolist() for doc in actual] == expected
    stream = sum(expected, [])
    for start, stop in (
        (0, 1),
        (70_001, 70_050),
        (len(stream) - 9000, len(stream) + 5),
        (8, 8),
    ):
        chunks = sorted(
            rows(token_shards.read_range(cramped_spark, folder, start, stop))
        )
        assert sum((ids for _, ids in chunks), []) == stream[start:stop]


def test_empty_input_writes_empty_stream(spark, tmp_path):
    token_shards.write_stream(
        documents(spark, []), str(tmp_path), corpus.tokenizer_file(jobs.TOKENIZER), 2
    )
    assert rows(token_shards.read_documents(spark, str(tmp_path))) == []
    assert rows(token_shards.read_range(spark, str(tmp_path), 0, 10)) == []
