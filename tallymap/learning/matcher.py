"""Logistic regression classifier for matching place names in vote files to names in the place registry."""

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap import storage
from tallymap.functions.text import match_key
from tallymap.operators.parallel import run_concurrently
from tallymap.operators.scratch import materialize
from tallymap.operators.similarity import (
    candidates_by_all_words,
    candidates_by_phrase,
    within_edit_distance,
    words,
)
from tallymap.quality.links import build_fuzzy_match_inputs
from tallymap.sinks.versions import Versions

N_FOLDS = 4
MAX_TYPOS = 2
MATCH_THRESHOLD = 0.5
MAX_ITERATIONS = 500


class Matcher:
    """Place name classifier. ``model`` is ``None`` if the training data did not contain both classes."""

    def __init__(self, model: LogisticRegressionModel | None):
        self.model = model

    @classmethod
    def fit(cls, examples: DataFrame) -> "Matcher":
        """Train on the rows of ``examples(features, same_place)`` with a non-null label."""
        training_df = examples.dropna(subset="same_place").select(
            array_to_vector("features").alias("features"),
            F.col("same_place").cast("double").alias("label"),
        )
        min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return cls(None)
        # Regularize to limit the effect of mislabelled examples.
        model = LogisticRegression(
            regParam=0.003, maxIter=MAX_ITERATIONS, tol=1e-4
        ).fit(training_df)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"The matcher did not converge in {MAX_ITERATIONS} iterations."
            )
        return cls(model)

    @classmethod
    def load(cls, folder: str) -> "Matcher":
        version = Versions(folder).current()
        if version is None:
            raise FileNotFoundError(f"No matcher has been saved to {folder}")
        path = storage.uri(version.folder, "model")
        return cls(
            LogisticRegressionModel.load(path) if version.note["fitted"] else None
        )

    def save(self, folder: str) -> None:
        versions = Versions(folder)
        draft = versions.draft()
        if self.model:
            self.model.save(storage.uri(draft, "model"))
        versions.commit(draft, fitted=self.model is not None)

    def score(self) -> Column:
        """Return the match probability for ``features``, rounded to remove floating-point summation order effects."""
        if self.model is None:
            return F.lit(MATCH_THRESHOLD)
        terms = (
            F.col("features")[index] * float(weight)
            for index, weight in enumerate(self.model.coefficients)
        )
        return F.round(1 / (1 + F.exp(-sum(terms, F.lit(self.model.intercept)))), 6)


def with_features(pairs: DataFrame) -> DataFrame:
    """Add ``features`` comparing the match keys ``query`` (vote file) and ``option`` (place registry).

    Features cover edit distance and unmatched words on either side, allowing for abbreviations and typos. This
    distinguishes an abbreviated name from an annex, or from a different type of place with the same name.
    """
    query_words = F.col("asked")
    option_words = F.col("listed")
    compared = pairs.withColumns(
        {
            "asked": words("query"),
            "listed": words("option"),
            "edits": F.levenshtein("query", "option"),
        }
    ).withColumns(
        {
            "extra": F.filter(
                query_words,
                lambda q: ~F.exists(
                    option_words, lambda o: _is_abbreviation_or_typo(q, o)
                ),
            ),
            "lacking": F.filter(
                option_words,
                lambda o: ~F.exists(
                    query_words, lambda q: _is_abbreviation_or_typo(q, o)
                ),
            ),
        }
    )
    features = [
        F.col("edits") / F.greatest(F.length("query"), F.length("option"), F.lit(1)),
        F.col("edits") <= 1,
        F.size("extra") > 0,
        F.size("lacking") > 0,
        _count_letters("extra") / F.greatest(_count_letters("asked"), F.lit(1)),
        _count_letters("lacking") / F.greatest(_count_letters("listed"), F.lit(1)),
        F.array_contains("extra", F.get(query_words, 0)),
        F.array_contains("lacking", F.try_element_at(option_words, F.lit(-1))),
        _extract_numerals(query_words) != _extract_numerals(option_words),
    ]
    feature_array = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features)
    )
    return compared.select(*pairs.columns, feature_array.alias("features"))


def build_training_examples(labels: DataFrame) -> DataFrame:
    """Return labelled pairs with ``features`` and ``fold``. Rows with the same two names share a fold."""
    pairs = labels.select(
        "label_id",
        "same_place",
        match_key("vote_name").alias("query"),
        match_key("registry_name").alias("option"),
    )
    fold = F.pmod(
        F.xxhash64(F.least("query", "option"), F.greatest("query", "option")),
        F.lit(N_FOLDS),
    )
    return materialize(
        with_features(pairs.withColumn("fold", fold)).drop("query", "option")
    )


def score_out_of_fold(examples: DataFrame) -> DataFrame:
    """Score each example with a model trained on the other folds."""
    fit_tasks = (
        partial(Matcher.fit, examples.where(F.col("fold") != fold))
        for fold in range(N_FOLDS)
    )
    matchers = run_concurrently(examples.sparkSession, *fit_tasks)
    score = F.coalesce(
        *(
            F.when(F.col("fold") == fold, matcher.score())
            for fold, matcher in enumerate(matchers)
        )
    )
    return examples.select("label_id", "same_place", score.alias("score"))


def suggest_links(places: DataFrame, votes: DataFrame, matcher: Matcher) -> DataFrame:
    """For each unmatched name, suggest the best registry name in its municipality scoring above ``MATCH_THRESHOLD``.

    Candidates are registry names within edit distance 2 of the query, or containing all its known words with at most
    one typo each. Names that share a single selective word or phrase with the query are also scored.
    """
    queries, options = build_fuzzy_match_inputs(places, votes)
    typo_candidates = within_edit_distance(queries, options, MAX_TYPOS).drop("distance")
    candidates = candidates_by_all_words(queries, options).union(
        candidates_by_phrase(queries, options)
    )
    candidates = typo_candidates.unionByName(candidates).distinct()
    scored = with_features(candidates).withColumn("score", matcher.score())
    best = scored.groupBy("scope", "query").agg(
        F.min(F.struct(-F.col("score"), "option", "score")).alias("best")
    )
    return queries.join(
        best.where(F.col("best.score") > MATCH_THRESHOLD), ["scope", "query"], "left"
    ).select(
        F.col("scope").alias("municipality_key"),
        F.col("query").alias("place_key"),
        "votes",
        F.col("best.option").alias("suggested_key"),
        "best.score",
    )


def _is_abbreviation_or_typo(word: Column, full_word: Column) -> Column:
    """Check if ``word`` is ``full_word``, its prefix (PROF), its first and last letters (DR), or one edit away."""
    is_contraction = word == F.concat(
        F.substring(full_word, 1, 1), F.substring(full_word, -1, 1)
    )
    is_typo = (F.length(full_word) > 3) & (F.levenshtein(word, full_word, 1) >= 0)
    return full_word.startswith(word) | is_contraction | is_typo


def _count_letters(words_col: str) -> Column:
    return F.length(F.array_join(words_col, ""))


def _extract_numerals(words_col: Column) -> Column:
    """Extract Arabic and Roman numerals, which distinguish annexes and numbered schools."""
    return F.filter(words_col, lambda word: word.rlike("^([0-9]+|[IVX]{1,4})$"))
