"""Language identification with unigram models over the subword pieces of a public vocabulary.

Each language has its own probability for every piece. A text's likelihood is summed over all segmentations with the
forward algorithm, so no language depends on the segmentation of a particular tokenizer. Pieces never span whitespace,
so the sum factorizes into a product over words, and each distinct word is scored once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallymap.llm.arrays import slice_by_size, releasing_memory
from tallymap.llm.lattice import Vocabulary
from tallymap.llm.staging import StagedTable
from tallymap.llm.words import SLICE_BYTES, Words, byte_lengths, slice_batches
from tallymap.operators.parallel import repartition_if_small

UNDETERMINED = "und"
# The model stores one float per piece and language and is sent to every task: at most 128 MB for 32,000 pieces.
MAX_LANGUAGES = 500
DOCS_PER_LANGUAGE = 10_000
# Smoothing weights: each language is interpolated with the mean of all languages and with the uniform distribution.
POOLED_SHARE, UNIFORM_SHARE = 0.01, 0.0001
# The background model for unknown languages gives each piece this fraction of the uniform probability, so it only
# outscores the trained languages on text made up mostly of pieces they never use.
UNKNOWN_LANGUAGE_SHARE = 0.01
_LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models.

    ``log_probabilities`` has a row per piece, a column for each of ``languages``, and a final column for unknown
    languages.
    """

    languages: list[str]
    vocabulary: Vocabulary
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang``, the most likely language of the whole ``text``, and its posterior ``score``.

        Returns ``und`` with a score of 0 if the text is null or has no letters, or if no language was trained. Ties
        go to the language that sorts first. Text that fits no language, such as text in an unseen script, gets the
        closest one with a score near 0.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang string, score double")
        @releasing_memory
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for batch_slice in slice_by_size(byte_lengths(texts), SLICE_BYTES):
                    log_joint = (
                        self.log_likelihoods(texts[batch_slice]) + self.log_priors
                    )
                    known_log_joint = log_joint[:, :-1]
                    score = np.exp(
                        known_log_joint.max(axis=1)
                        - np.logaddexp.reduce(log_joint, axis=1)
                    )
                    language = pa.array(self.languages).take(
                        known_log_joint.argmax(axis=1)
                    )
                    yield pa.StructArray.from_arrays(
                        [language, score], ["lang", "score"]
                    )

        return F.when(has_letter(text), predict_language(text)).otherwise(undetermined)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood (natural log) of each lowercased text under each language."""
        words = Words.of(pc.utf8_lower(texts))
        word_scores = np.zeros((len(words.distinct), len(self.log_priors)))
        for word_ids, lattice in self.vocabulary.lattices(
            words.distinct, _LATTICE_CELLS // len(self.log_priors)
        ):
            np.add.at(
                word_scores, word_ids, lattice.log_likelihoods(self.log_probabilities)
            )
        text_ids = words.text_of_word()
        return np.column_stack(
            [
                np.bincount(text_ids, scores.take(words.ids), len(texts))
                for scores in word_scores.T
            ]
        )


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def read_vocabulary(model_file: str) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model. Only the piece strings are used, not the scores or merges."""
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = (
        n
        for n in range(len(model))
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    )
    return Vocabulary.of(
        model.id_to_piece(n).replace("▁", " ").encode() for n in piece_ids
    )


def fit_language_models(
    docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    iterations: int = 4,
) -> LanguageModels:
    """Fit piece probabilities from ``text`` and ``lang`` by expectation maximization over all segmentations.

    A language with more than ``docs_per_language`` documents is downsampled to about that many whole documents by
    hashing their text. Rows with no letters or a null ``lang`` are skipped, duplicate rows count each time, and other
    columns are ignored. If there are no labelled rows, the returned model has no languages.
    """
    labelled = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    log_probabilities = np.full(
        (vocabulary.size, len(doc_counts)), -np.log(vocabulary.size)
    )
    if not doc_counts:
        return LanguageModels([], vocabulary, log_probabilities, np.empty(0))

    language_id = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    sample_rate = F.lit([docs_per_language / count for count in doc_counts.values()])[
        language_id
    ]
    sample = labelled.where(
        F.pmod(F.xxhash64("text"), F.lit(2**40)) < sample_rate * 2**40
    )
    partial_counts = sample.select(language_id.alias("language"), "text").mapInArrow(
        _count_words, "language int, word string, count bigint"
    )
    word_counts = StagedTable(
        partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        piece_counts = (
            _compute_expected_counts(
                repartition_if_small(word_counts.rows, "word"),
                vocabulary,
                log_probabilities,
            )
            + np.finfo(float).eps
        )
        probabilities = piece_counts / piece_counts.sum(axis=0)
        smoothing = (
            POOLED_SHARE * probabilities.mean(axis=1, keepdims=True)
            + UNIFORM_SHARE / vocabulary.size
        )
        log_probabilities = np.log(
            (1 - POOLED_SHARE - UNIFORM_SHARE) * probabilities + smoothing
        )
    word_counts.discard()
    background = np.full(
        vocabulary.size, np.log(UNKNOWN_LANGUAGE_SHARE / vocabulary.size)
    )
    priors = np.array([*doc_counts.values(), 1]) / (sum(doc_counts.values()) + 1)
    return LanguageModels(
        list(doc_counts),
        vocabulary,
        np.column_stack([log_probabilities, background]),
        np.log(priors),
    )


@releasing_memory
def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(pc.utf8_lower(batch["text"]))
        keys = (
            words.ids.astype(np.int64) * MAX_LANGUAGES
            + batch["language"].to_numpy()[words.text_of_word()]
        )
        keys, counts = np.unique(keys, return_counts=True)
        word_ids, language_ids = np.divmod(keys, MAX_LANGUAGES)
        yield pa.record_batch(
            {
                "language": language_ids.astype(np.int32),
                "word": words.distinct.take(word_ids),
                "count": counts,
            }
        )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute the expected count of each piece per language under the current ``log_probs``."""

    @releasing_memory
    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs.shape)
        for batch in batches:
            for language_id in pc.unique(batch["language"]).to_pylist():
                rows = batch.filter(pc.equal(batch["language"], language_id))
                for word_ids, lattice in vocabulary.lattices(
                    rows["word"], _LATTICE_CELLS
                ):
                    counts[:, language_id] += lattice.expected_counts(
                        log_probs[:, language_id], rows["count"].to_numpy()[word_ids]
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "used": counts.ravel()[cells]})

    partial_counts = word_counts.mapInArrow(
        accumulate_counts, "cell bigint, used double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("used").alias("used")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["used"].to_numpy(), log_probs.size
    ).reshape(log_probs.shape)
