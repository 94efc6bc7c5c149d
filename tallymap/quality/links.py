"""Match quality reports for the vote-to-place join, and fuzzy match suggestions for unmatched rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import match_key, strip_columns
from tallymap.model import PLACE_KEY, PLACE_SPELLING, RESULT_LINE
from tallymap.operators.joins import lookup_join
from tallymap.operators.ordering import with_rank
from tallymap.operators.scratch import materialize
from tallymap.operators.similarity import within_edit_distance
from tallymap.star.facts import VOTE_TEXT_COLUMNS
from tallymap.star.linking import link_votes, listed_keys, totals_by_place_key

MAX_EDITS = 3


def spelling_dictionary(raw_places: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Return every spelling of a place or municipality name, with its match key and row count in each input."""
    place_counts = raw_places.groupBy(*PLACE_SPELLING).agg(
        F.count("*").alias("place_rows")
    )
    vote_counts = raw_votes.groupBy(*PLACE_SPELLING).agg(
        F.count("*").alias("vote_rows")
    )
    count_columns = ["place_rows", "vote_rows"]
    return (
        place_counts.unionByName(vote_counts, allowMissingColumns=True)
        .withColumnRenamed("place_name", "place")
        .unpivot(count_columns, ["place", "municipality"], "kind", "spelling")
        .groupBy("kind", "spelling")
        .agg(*(sum_or_zero(name).alias(name) for name in count_columns))
        .select(
            "kind", "spelling", match_key("spelling").alias("match_key"), *count_columns
        )
    )


def reconcile(raw_places: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Count matched and unmatched rows and votes per year and municipality."""
    known_keys = listed_keys(raw_places).withColumn("is_listed", F.lit(True))
    totals = totals_by_place_key(raw_votes, "year").join(
        known_keys, list(PLACE_KEY), "left"
    )
    sums = (
        sum_or_zero(F.when(condition, F.col(measure))).alias(f"{status}_{unit}")
        for measure, unit in (("vote_rows", "rows"), ("votes", "votes"))
        for status, condition in (
            ("matched", F.isnotnull("is_listed")),
            ("unmatched", F.isnull("is_listed")),
        )
    )
    unmatched_rate = F.col("unmatched_rows") / (
        F.col("matched_rows") + F.col("unmatched_rows")
    )
    return (
        totals.groupBy("year", "municipality_key")
        .agg(*sums)
        .withColumn("unmatched_rate", unmatched_rate)
    )


def unmatched_place_keys(raw_places: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Return the place keys in vote rows that match no listed place, ranked by votes in descending order."""
    known_keys = listed_keys(raw_places)
    unmatched = totals_by_place_key(raw_votes, "year").join(
        known_keys, list(PLACE_KEY), "left_anti"
    )
    totals = unmatched.groupBy(*PLACE_KEY).agg(
        F.sum("vote_rows").alias("vote_rows"),
        F.sum("votes").alias("votes"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    municipalities = known_keys.select(
        "municipality_key", F.lit(True).alias("municipality_known")
    ).distinct()
    flagged = lookup_join(totals, municipalities, ["municipality_key"], "left").fillna(
        {"municipality_known": False}
    )
    return with_rank(flagged, [F.desc("votes"), *PLACE_KEY]).select(
        "position", *flagged.columns
    )


def build_fuzzy_match_inputs(
    raw_places: DataFrame, raw_votes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unmatched place names as ``(scope, query, votes)`` and listed names as ``(scope, option)``.

    ``scope`` is the municipality key. Empty names are excluded.
    """
    known_keys = materialize(listed_keys(raw_places).where(F.col("place_key") != ""))
    totals = totals_by_place_key(raw_votes).where(F.col("place_key") != "")
    unmatched = materialize(
        totals.join(known_keys, list(PLACE_KEY), "left_anti").select(
            *PLACE_KEY, "votes"
        )
    )
    return unmatched.toDF("scope", "query", "votes"), known_keys.toDF("scope", "option")


def suggest_by_spelling(raw_places: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """For each unmatched name, suggest the closest listed name in its municipality within ``MAX_EDITS`` edits."""
    queries, options = build_fuzzy_match_inputs(raw_places, raw_votes)
    best_matches = (
        within_edit_distance(queries, options, MAX_EDITS)
        .groupBy("scope", "query", "distance")
        .agg(F.min("option").alias("option"), F.count("*").alias("n_options"))
        .groupBy("scope", "query")
        .agg(F.min(F.struct("distance", "option", "n_options")).alias("nearest"))
    )
    return queries.join(best_matches, ["scope", "query"], "left").select(
        F.col("scope").alias("municipality_key"),
        F.col("query").alias("place_key"),
        F.col("nearest.option").alias("suggested_key"),
        "nearest.distance",
        F.zeroifnull("nearest.n_options").alias("n_nearest"),
        "votes",
    )


def recoverable_votes(raw_places: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Break down each candidate's raw votes into linked, recoverable by an unambiguous fuzzy match, and lost."""
    unambiguous_matches = suggest_by_spelling(raw_places, raw_votes).where(
        F.col("n_nearest") == 1
    )
    statuses = listed_keys(raw_places).withColumn("fate", F.lit("linked"))
    statuses = statuses.unionByName(
        unambiguous_matches.select(*PLACE_KEY, F.lit("recoverable").alias("fate"))
    )
    totals = (
        link_votes(raw_votes, statuses, "left")
        .groupBy(*RESULT_LINE, "fate")
        .agg(F.sum("votes").alias("votes"))
    )
    sums = (
        sum_or_zero(F.when(F.col("fate") == status, F.col("votes"))).alias(
            f"{status}_votes"
        )
        for status in ("linked", "recoverable", "lost")
    )
    return (
        totals.fillna({"fate": "lost"})
        .withColumns(strip_columns(*VOTE_TEXT_COLUMNS))
        .groupBy(*RESULT_LINE)
        .agg(*sums)
    )
