import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymap.llm import corpus, jobs
from tallymap.llm.alignment import align_tokens, count_links, score_links
from tallymap.llm.byte_tokens import ByteTokenizer, load_tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, records, stored

TOKENIZER_FILES = [
    corpus.tokenizer_file(name) for name in (jobs.BYTE_PAIRS, jobs.PIECES)
]
ALIGNMENT_RULES = {
    "same_end": lambda a, b: a[1] == b[1],
    "same_start": lambda a, b: a[0] == b[0],
    "same_range": lambda a, b: a == b,
    "overlap": lambda a, b: a[0] < b[1] and b[0] < a[1],
}
FRAGMENTS = [
    *" " * 9,
    *"\n\t\r\xa0\x85 \x1c\x00'.é終🙂я1",
    "'s",
    "the",
    "  ",
    " \xa0",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


def generate_edge_case_texts(seed, n_texts):
    """Generate texts dense in tokenizer edge cases. A few contain the SentencePiece whitespace marker."""
    rng = random.Random(seed)
    fragment_pools = (FRAGMENTS + ["▁"] * (n % 9 == 0) for n in range(n_texts))
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        for fragments in fragment_pools
    ]


@cache
def libraries():
    bpe_tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    sp_tokenizer = SentencePieceProcessor(model_file=TOKENIZER_FILES[1])
    bpe_tokenizer.encode_special_tokens = True
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = [byte for byte in range(256) if byte not in printable]
    return (
        bpe_tokenizer,
        sp_tokenizer,
        {chr(byte): byte for byte in printable}
        | {chr(256 + n): b for n, b in enumerate(remapped)},
    )


def reference_tokens(text):
    """Return the token IDs and byte ranges for both tokenizers, using their libraries directly."""
    bpe_tokenizer, sp_tokenizer, char_to_byte = libraries()
    a = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
    b = sp_tokenizer.encode(text or "")
    a_bytes = [bytes(map(char_to_byte.get, token)) for token in a.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b, map(sp_tokenizer.id_to_piece, b))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    sides = (a.ids, a_bytes), (b, b_bytes)
    return [
        list(zip(ids, pairwise(accumulate(map(len, token_bytes), initial=0))))
        for ids, token_bytes in sides
    ]


def reference_groups(a, b):
    """Return the group boundaries in both token sequences, and the groups serialized as a string."""
    shared_ends = {end for _, (_, end) in a} & {end for _, (_, end) in b}
    boundaries = [
        [n for n, (_, (_, end)) in enumerate(side, 1) if end in shared_ends]
        for side in (a, b)
    ]
    groups = [
        [
            ",".join(str(token_id) for token_id, _ in side[start:end])
            for start, end in pairwise([0, *ends])
        ]
        for side, ends in zip((a, b), boundaries)
    ]
    return *boundaries, ";".join(map("|".join, zip(*groups)))


def reference_alignment(doc_id, text, rule):
    a, b = reference_tokens(text)
    links = [
        (i, j)
        for i in range(len(a))
        for j in range(len(b))
        if ALIGNMENT_RULES[rule](a[i][1], b[j][1])
    ]
    return {
        "doc_id": doc_id,
        "a_ids": [token_id for token_id, _ in a],
        "b_ids": [token_id for token_id, _ in b],
        **dict(zip(("a_cuts", "b_cuts", "listing"), reference_groups(a, b))),
        "a_links": [i for i, _ in links],
        "b_links": [j for _, j in links],
        "id_pairs": [a[i][0] * 2**32 + b[j][0] for i, j in links],
    }


def reference_report(docs):
    tokens = [reference_tokens(text) for _, text in docs]
    links = []
    for a, b in tokens:
        b_id_by_end = {end: token_id for token_id, (_, end) in b}
        links.append(
            [
                (token_id, b_id_by_end[end])
                for token_id, (_, end) in a
                if end in b_id_by_end
            ]
        )
    counts = Counter(pair for pairs in links for pair in pairs)
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(counts.most_common())
    }
    for (doc_id, _), (a, b), pairs in zip(docs, tokens, links):
        boundaries, _, serialized_groups = reference_groups(a, b)
        n_best = sum(counts[pair] == max_count_by_b_id[pair[1]] for pair in pairs)
        digest = (
            serialized_groups and hashlib.sha256(serialized_groups.encode()).hexdigest()
        )
        yield doc_id, len(a), len(b), len(boundaries), len(pairs), n_best, sum(
            map(counts.get, pairs)
        ), digest


@pytest.mark.parametrize("seed", range(3))
def test_per_word_encoding_matches_full_text_encoding(seed):
    texts = generate_edge_case_texts(seed, 3000)
    a, b = (
        load_tokenizer(Path(file).read_bytes()).encode(pa.array(texts)).to_pylist()
        for file in TOKENIZER_FILES
    )
    actual = [list(ids) if all(ids) else [[], []] for ids in zip(a, b)]
    assert actual == [
        [[token_id for token_id, _ in side] for side in reference_tokens(text)]
        for text in texts
    ]


def test_encodes_full_texts_when_tokens_span_words():
    def encode(texts):
        return [[0] if text == " a b" else [1, 2] for text in texts]

    texts = pa.array(["a b", None, "a", "c"])
    assert ByteTokenizer([b" a b", b" ", b"a"], encode).encode(texts).to_pylist() == [
        [0],
        None,
        [1, 2],
        None,
    ]


@pytest.mark.parametrize("rule", ALIGNMENT_RULES)
def test_groups_and_links_match_all_pairs_reference(spark, rule):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 60), *generate_edge_case_texts(7, 150)]
        ),
        (None, "no id"),
        (3, "x"),
        (None, None),
    ]
    actual = records(align_tokens(documents(spark, rows), *TOKENIZER_FILES, rule))
    assert actual == [reference_alignment(*row, rule) for row in rows]


def test_marks_all_top_tied_pairs_per_b_id_as_best(cramped_spark):
    pairs = {"x": 1 << 32 | 7, "y": 2 << 32 | 7, "z": 3 << 32 | 7, "w": 3 << 32 | 8}
    rows = [
        (name, [pairs[letter] for letter in name])
        for name in ("xyz", "xyw", "", "xy", "xy")
    ]
    aligned_df = cramped_spark.createDataFrame(
        rows, "serial string, id_pairs array<bigint>"
    )
    counts = count_links(aligned_df).drop("id_pair").collect()
    assert sorted(counts) == [
        (1, 7, 4, True),
        (2, 7, 4, True),
        (3, 7, 1, False),
        (3, 8, 1, True),
    ]
    scores = sorted(score_links(aligned_df).collect())
    assert scores == [
        ("", 0, 0),
        ("xy", 2, 8),
        ("xy", 2, 8),
        ("xyw", 3, 9),
        ("xyz", 2, 9),
    ]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, "", "▁"],
        [*EDGE_CASE_TEXTS, "x", generate_text(2, 80_000), "終" * 50_000],
    ],
)
def test_job_handles_empty_tables_and_very_long_texts(spark, tmp_path, texts):
    rows = [(n // 2 or None, text) for n, text in enumerate(texts)]
    documents(spark, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert Counter(jobs.align_tokenizers(spark, str(tmp_path)).collect()) == Counter(
        reference_report(rows)
    )


def test_job_matches_reference_for_every_document(spark, data_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in stored(data_dir, "documents")]
    assert Counter(jobs.align_tokenizers(spark, data_dir).collect()) == Counter(
        reference_report(docs)
    )
