"""Base views of the vote fact table, shared by exports and analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import is_counted, is_valid_choice
from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import match_key, strip, strip_columns
from tallymap.model import CONTEST, RESULT_LINE
from tallymap.operators.joins import lookup_join

# The grain of every export. Votes are summed across rounds, ballot numbers and duplicate rows.
ENTRY_KEY = ("place_id", "section", *RESULT_LINE)
PLACE_TEXT_COLUMNS = ("place_name", "zone", "municipality", "address", "neighborhood")
VOTE_TEXT_COLUMNS = ("office", "candidate")

# Aggregate before the join to keep place attributes out of the shuffle. Written in SQL so a catalog can store it.
VOTE_DETAIL_SQL = """
SELECT place_id, municipality, place_name, nanvl(latitude, NULL) AS latitude, nanvl(longitude, NULL) AS longitude,
       neighborhood, zone, section, year, office, candidate, total_votes
FROM (SELECT place_id, section, year, office, candidate, sum(votes) AS total_votes FROM {votes} GROUP BY ALL)
JOIN {places} USING (place_id)
"""


def vote_detail(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Return section totals with untrimmed place attributes. The result is lazy, so filters push down to both scans."""
    return places.sparkSession.sql(VOTE_DETAIL_SQL, places=places, votes=votes)


def trimmed_rows(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Inner join votes to places, keeping all columns and trimming the text columns."""
    places = places.withColumns(
        strip_columns(*(name for name in PLACE_TEXT_COLUMNS if name in places.columns))
    )
    return lookup_join(
        votes.withColumns(strip_columns(*VOTE_TEXT_COLUMNS)), places, ["place_id"]
    )


def totals_by_round(votes: DataFrame) -> DataFrame:
    """Return section totals per round and ballot number, with the total at the export grain as ``merged_votes``."""
    group_keys = (
        "place_id",
        "year",
        "round",
        "section",
        "office",
        "candidate_number",
        "candidate",
    )
    totals = votes.groupBy(*group_keys).agg(
        F.count("*").alias("vote_rows"), F.sum("votes").alias("votes")
    )
    return totals.withColumn(
        "merged_votes", F.sum("votes").over(Window.partitionBy(*ENTRY_KEY))
    )


def valid_votes(votes: DataFrame) -> DataFrame:
    """Filter to rows with votes for a candidate or party in a known contest, and trim ``office``."""
    return votes.where(is_counted() & is_valid_choice()).withColumn(
        "office", strip("office")
    )


def municipal_totals(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Sum the valid ``votes`` per ``municipality_key``, contest and ``candidate_number``."""
    by = (*CONTEST, "candidate_number")
    return sums_by_municipality(
        valid_votes(votes).select("place_id", *by, "votes"), places, by
    )


def votes_by_party() -> Column:
    """Aggregate totals into a map of ``party`` to ``votes``, with at most 90 entries. Expects one row per party."""
    return F.map_from_entries(F.collect_list(F.struct("party", "votes")))


def most_voted(number_column: str) -> Column:
    """Return an aggregate that selects the ``number_column`` value with the most ``votes``; ties go to the lowest."""
    return F.min_by(number_column, F.struct(-F.col("votes"), number_column))


def municipality_keys(places: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``place_id``, ``municipality_key`` and any ``extra_columns`` for every place."""
    return places.select(
        "place_id", match_key("municipality").alias("municipality_key"), *extra_columns
    )


def sums_by_municipality(
    votes: DataFrame, places: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sum the measure columns of ``votes(place_id, *by, ...)`` per ``municipality_key`` and ``by``; nulls count as 0.

    Pre-aggregating by place means the join shuffles only a fraction of the fact table and avoids hot keys.
    """
    sums = [
        sum_or_zero(name).alias(name) for name in votes.drop("place_id", *by).columns
    ]
    place_totals = votes.groupBy("place_id", *by).agg(*sums)
    return (
        place_totals.join(municipality_keys(places), "place_id", how)
        .groupBy("municipality_key", *by)
        .agg(*sums)
    )
