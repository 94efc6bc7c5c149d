import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymap.llm import corpus, jobs
from tallymap.llm.language import fit_language_models, read_vocabulary
from tallymap.llm.lattice import Vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, records, stored

SYLLABLES = {"aa": "ka lo mi ren", "bb": "šč ví zd ął", "cc": "ろ か みん た"}


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(corpus.tokenizer_file(jobs.PIECES))


def predict_languages(models, docs_df):
    predictions_df = docs_df.select(
        "doc_id", models.identify(F.col("text")).alias("guess")
    ).orderBy("doc_id")
    return [
        (row["guess"]["lang"], row["guess"]["score"]) for row in records(predictions_df)
    ]


def test_lattice_sums_over_all_segmentations():
    multibyte_pieces = [b" a", b"ab", b"aba", b"ba", b" abab", "é".encode()]
    pieces = sorted({*multibyte_pieces, *(bytes([byte]) for byte in range(256))})
    probs = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))

    def get_segmentations(data):
        prefix_ids = [n for n, piece in enumerate(pieces) if data.startswith(piece)]
        return (
            [
                [n, *rest]
                for n in prefix_ids
                for rest in get_segmentations(data[len(pieces[n]) :])
            ]
            if data
            else [[]]
        )

    words = ["ababab", "b", "éaba", "xyz"]
    weights = np.array([3, 1, 2, 5])
    likelihoods = [
        sum(probs[path].prod() for path in get_segmentations(f" {word}".encode()))
        for word in words
    ]
    expected_counts = np.zeros(len(pieces))
    for word, weight, likelihood in zip(words, weights, likelihoods):
        for path in get_segmentations(f" {word}".encode()):
            np.add.at(expected_counts, path, weight * probs[path].prod() / likelihood)
    [(_, lattice)] = Vocabulary.of(multibyte_pieces).lattices(pa.array(words), 1000)
    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))
    assert np.allclose(lattice.expected_counts(np.log(probs), weights), expected_counts)


def test_fit_and_prediction_match_brute_force_reference(spark):
    multibyte_pieces = [b" a", b"ab", b"aba", b"ba", b" bb", "é".encode()]
    pieces = sorted({*multibyte_pieces, *(bytes([byte]) for byte in range(256))})
    train_texts = {"aa": ["abab aba", "ABA ab", "aba"], "bb": ["bb béb ba", "bba bb"]}

    def get_segmentations(data):
        prefix_ids = [n for n, piece in enumerate(pieces) if data.startswith(piece)]
        return (
            [
                [n, *rest]
                for n in prefix_ids
                for rest in get_segmentations(data[len(pieces[n]) :])
            ]
            if data
            else [[]]
        )

    def segment_words(text):
        return [get_segmentations(f" {word}".encode()) for word in text.lower().split()]

    def run_em_step(texts, probs):
        expected_counts = np.zeros(len(pieces))
        for paths in segment_words(" ".join(texts)):
            for path in paths:
                np.add.at(
                    expected_counts,
                    path,
                    probs[path].prod()
                    / sum(probs[candidate].prod() for candidate in paths),
                )
        return expected_counts / expected_counts.sum()

    def compute_likelihood(text, probs):
        return np.prod(
            [sum(probs[path].prod() for path in paths) for paths in segment_words(text)]
        )

    expected = np.full((2, len(pieces)), 1 / len(pieces))
    for _ in range(3):
        unsmoothed = np.array(list(map(run_em_step, train_texts.values(), expected)))
        expected = (
            0.9899 * unsmoothed + 0.01 * unsmoothed.mean(axis=0) + 0.0001 / len(pieces)
        )
    labelled_df = documents(
        spark,
        [
            (None, text, lang)
            for lang, texts in train_texts.items()
            for text in [*texts, None, "1"]
        ],
    )
    models = fit_language_models(
        labelled_df, Vocabulary.of(multibyte_pieces), iterations=3
    )
    assert np.allclose(models.log_probabilities[:, :2].T, np.log(expected))

    eval_texts = ["ab", "Ba bb", "é aba", "b", "xyz"]
    background_probs = np.full(len(pieces), 0.01 / len(pieces))
    for text, prediction in zip(
        eval_texts, predict_languages(models, documents(spark, enumerate(eval_texts)))
    ):
        joint = np.array(
            [
                n_docs * compute_likelihood(text, probs)
                for n_docs, probs in zip((3, 2, 1), (*expected, background_probs))
            ]
        )
        assert prediction == (
            list(train_texts)[joint[:2].argmax()],
            pytest.approx(joint[:2].max() / joint.sum()),
        )


@pytest.mark.parametrize(
    "word", ["abaéxba" * 900, "ab" * 17_000], ids=["with free positions", "without"]
)
def test_long_word_likelihood_includes_all_segmentations(word):
    multibyte_pieces = [b"ab", b"aba", b"ba", "aé".encode()]
    data = f" {word}".encode()
    pieces = sorted({*multibyte_pieces, *(bytes([byte]) for byte in range(256))})
    log_probs = dict(
        zip(pieces, np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces)))))
    )
    forward_scores = [0.0]
    for end in range(1, len(data) + 1):
        path_scores = [
            forward_scores[start] + log_probs.get(data[start:end], -np.inf)
            for start in range(max(end - 3, 0), end)
        ]
        forward_scores.append(np.logaddexp.reduce(path_scores))
    lattices = Vocabulary.of(multibyte_pieces).lattices(
        pa.array(["b", word, "a"]), 3000
    )
    actual = sum(
        lattice.log_likelihoods(np.array([*log_probs.values()]))[word_ids == 1].sum()
        for word_ids, lattice in lattices
    )
    assert actual == pytest.approx(forward_scores[-1], rel=1e-12)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in stored(data_dir, "documents")}
    predictions = records(jobs.identify_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_langs)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_langs[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_tolerates_edge_case_rows_and_scores_full_text(spark, vocabulary):
    labelled = [
        (n, generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(30)
    ]
    edge_cases = [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (7, "unlabelled", None),
        (8, "ka" * 50_000, "aa"),
    ]
    models = fit_language_models(
        documents(spark, labelled + labelled[:3] + edge_cases),
        vocabulary,
        docs_per_language=20,
    )
    assert np.allclose(np.exp(models.log_probabilities[:, :-1]).sum(axis=0), 1)

    bilingual_text = (
        generate_text(1, 3000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 60_000, SYLLABLES["bb"])
    )
    texts = [
        None,
        "",
        "12 34 !!",
        bilingual_text,
        generate_text(3, 30_000, SYLLABLES["cc"]).replace(" ", ""),
        "KALO",
    ]
    texts.append("Это другой язык, которого никто не учил")
    predictions = predict_languages(models, documents(spark, enumerate(texts)))
    assert [lang for lang, _ in predictions[:6]] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
        "aa",
    ]
    assert (
        predictions[0][1] == 0
        and predictions[6][0] in SYLLABLES
        and predictions[6][1] < 0.01 < 0.99 < predictions[4][1] <= 1
    )


def test_breaks_ties_alphabetically_by_language(spark, vocabulary):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert (
        predict_languages(
            fit_language_models(docs_df, vocabulary, iterations=1), docs_df
        )
        == [("aa", pytest.approx(0.5))] * 2
    )


def test_predicts_undetermined_without_training_labels(spark, vocabulary):
    models = fit_language_models(documents(spark, []), vocabulary)
    assert predict_languages(models, documents(spark, [(1, "word")])) == [("und", 0)]
    assert predict_languages(models, documents(spark, [])) == []
