"""Candidate and party standings by area: totals, rankings, margins and swings.

The window functions here run over totals per ballot number or party, so their input does not grow with the fact table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import (
    BLANK_NUMBER,
    SPOILED_NUMBER,
    is_counted,
    is_valid_choice,
    party,
)
from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import match_key, strip, strip_columns
from tallymap.model import CONTEST, RESULT_LINE
from tallymap.operators.joins import lookup_join
from tallymap.operators.ordering import with_rank
from tallymap.star.facts import (
    VOTE_TEXT_COLUMNS,
    municipal_totals,
    sums_by_municipality,
    valid_votes,
    votes_by_party,
)

# The rollup levels and the place columns that each one groups by.
LEVELS = {
    "all": (),
    "municipality": ("municipality",),
    "zone": ("municipality", "zone"),
    "neighborhood": ("municipality", "neighborhood"),
}
_MUNICIPAL_CONTEST_KEYS = ("municipality_key", *CONTEST)


def rollup_candidate_totals(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Roll up candidate totals to each of ``LEVELS``. Pre-aggregating per place avoids a distinct count of places."""
    areas = ("municipality", "zone", "neighborhood")
    trimmed_votes = votes.withColumns(strip_columns(*VOTE_TEXT_COLUMNS))
    place_totals = trimmed_votes.groupBy("place_id", *RESULT_LINE).agg(
        sum_or_zero("votes").alias("votes")
    )
    level = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in reversed(areas)), F.lit("all")
    )
    return (
        lookup_join(
            place_totals,
            places.withColumns(strip_columns(*areas)).select("place_id", *areas),
            ["place_id"],
        )
        .groupingSets(
            [[*columns, *RESULT_LINE] for columns in LEVELS.values()],
            *areas,
            *RESULT_LINE,
        )
        .agg(
            level.alias("level"),
            F.sum("votes").alias("votes"),
            F.count("*").alias("n_places"),
        )
        .select("level", *areas, *RESULT_LINE, "votes", "n_places")
    )


def find_contest_leaders(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the leader of each contest in each municipality, with their vote share and margin over the runner-up."""
    totals = municipal_totals(places, votes)
    contest_window = Window.partitionBy(*_MUNICIPAL_CONTEST_KEYS)
    rank_window = contest_window.orderBy(F.desc("votes"), "candidate_number")
    return (
        totals.select(
            *_MUNICIPAL_CONTEST_KEYS,
            F.col("candidate_number").alias("leader_number"),
            F.col("votes").alias("leader_votes"),
            F.lead("candidate_number").over(rank_window).alias("second_number"),
            F.sum("votes").over(contest_window).alias("valid_votes"),
            (F.col("votes") / F.sum("votes").over(contest_window)).alias("share"),
            (F.col("votes") - F.lead("votes", default=0).over(rank_window)).alias(
                "margin"
            ),
            F.row_number().over(rank_window).alias("position"),
        )
        .where(F.col("position") == 1)
        .drop("position")
    )


def get_top_candidates(votes: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` ballot numbers by votes per place and contest, with a candidate name and vote share."""
    totals = (
        valid_votes(votes)
        .groupBy("place_id", *CONTEST, "candidate_number")
        .agg(
            F.min(F.nullif(strip("candidate"), F.lit(""))).alias("candidate"),
            F.sum("votes").alias("votes"),
        )
    )
    contest_window = Window.partitionBy("place_id", *CONTEST)
    return totals.select(
        "place_id",
        *CONTEST,
        F.row_number()
        .over(contest_window.orderBy(F.desc("votes"), "candidate_number"))
        .alias("position"),
        "candidate_number",
        "candidate",
        "votes",
        (F.col("votes") / F.sum("votes").over(contest_window)).alias("share"),
    ).where(F.col("position") <= n)


def sum_votes_by_ballot_type(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Sum the valid, blank, spoiled and unknown votes per municipality and contest."""
    ballot_number = F.col("candidate_number")
    ballot_types = {
        "valid_votes": is_valid_choice(),
        "blank_votes": ballot_number == BLANK_NUMBER,
        "spoiled_votes": ballot_number == SPOILED_NUMBER,
        "unknown_votes": ballot_number.isNull() | (ballot_number < 10),
    }
    type_columns = (
        F.when(condition, F.col("votes")).alias(name)
        for name, condition in ballot_types.items()
    )
    rows = (
        votes.where(is_counted())
        .withColumns(strip_columns("office"))
        .select("place_id", *CONTEST, *type_columns)
    )
    totals = sums_by_municipality(rows, places, CONTEST)
    return totals.withColumn(
        "invalid_rate",
        (F.col("blank_votes") + F.col("spoiled_votes")) / sum(map(F.col, ballot_types)),
    )


def compute_party_swings(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute the change in each party's first-round share since the previous election, per municipality and office."""
    first_round = (
        valid_votes(votes).where(F.col("round") == 1).withColumn("party", party())
    )
    group_keys = ("year", "office", "party")
    race_keys = ("municipality_key", "office_key")
    elections = (
        sums_by_municipality(
            first_round.select("place_id", *group_keys, "votes"), places, group_keys
        )
        .withColumn("office_key", match_key("office"))
        .groupBy(*race_keys, "year", "party")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*race_keys, "year")
        .agg(votes_by_party().alias("votes"), F.sum("votes").alias("total"))
    )
    previous_election = F.lag(F.struct("year", "votes", "total")).over(
        Window.partitionBy(*race_keys).orderBy("year")
    )
    pairs = elections.withColumn("before", previous_election).where(
        F.isnotnull("before")
    )
    share = F.zeroifnull(F.try_element_at("votes", "party")) / F.col("total")
    previous_share = F.zeroifnull(F.try_element_at("before.votes", "party")) / F.col(
        "before.total"
    )
    return pairs.withColumn(
        "party",
        F.explode(F.array_union(F.map_keys("votes"), F.map_keys("before.votes"))),
    ).select(
        *race_keys,
        "year",
        "party",
        F.col("before.year").alias("previous_year"),
        share.alias("share"),
        previous_share.alias("previous_share"),
        (share - previous_share).alias("swing"),
    )


def compute_vote_concentration(votes: DataFrame) -> DataFrame:
    """Compute each candidate's top place, Herfindahl index over places, and fewest places covering half their votes.

    Places with equal vote counts are grouped first, so only a small histogram is sorted for each candidate.
    """
    candidate_keys = (*CONTEST, "candidate_number", "candidate")
    histogram = (
        valid_votes(votes)
        .withColumns(strip_columns("candidate"))
        .groupBy(*candidate_keys, "place_id")
        .agg(F.sum("votes").alias("each"))
        .groupBy(*candidate_keys, "each")
        .agg(
            F.count("*").alias("n_places"),
            F.min("place_id").alias("place_id"),
            F.sum("each").alias("votes"),
        )
    )
    votes_to_half = F.col("group_weight") / 2 - (
        F.col("running_weight") - F.col("votes")
    )
    places_needed = F.least(
        "n_places", F.greatest(F.ceil(votes_to_half / F.col("each")), F.lit(0))
    )
    return (
        with_rank(histogram, [F.desc("each")], candidate_keys, weight="votes")
        .groupBy(*candidate_keys)
        .agg(
            F.sum("votes").alias("votes"),
            F.sum("n_places").alias("n_places"),
            F.max_by("place_id", "each").alias("top_place_id"),
            F.sum(
                F.col("n_places") * (F.col("each") / F.col("group_weight")) ** 2
            ).alias("concentration"),
            F.sum(places_needed).alias("places_for_half"),
        )
    )
