"""Analyses per ballot box and polling place: relocated sections, turnout and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import match_key
from tallymap.model import CONTEST, LINEAGE_COLUMNS, PLACE_KEY
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize
from tallymap.star.facts import (
    most_voted,
    municipal_totals,
    municipality_keys,
    valid_votes,
)
from tallymap.star.linking import roll_up_totals, totals_by_place_key, with_place_key

OUTLIER_STDDEV_THRESHOLD = 3.5
_ROUNDING_TOLERANCE = 1e-6


def find_relocated_sections(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the sections whose polling place changed since their previous election.

    A section is keyed by municipality, zone and number. Each year it is assigned to the place with most of its rows.
    """
    place_zones = municipality_keys(places.dropna(subset="zone"), "zone")
    section_keys = ("municipality_key", "zone", "section")
    section_places = (
        votes.where(F.isnotnull("section") & (F.col("year") != 0))
        .groupBy("place_id", "section", "year")
        .count()
        .join(place_zones, "place_id")
        .groupBy(*section_keys, "year")
        .agg(
            F.min_by("place_id", F.struct(-F.col("count"), "place_id")).alias(
                "to_place_id"
            )
        )
    )
    section_window = Window.partitionBy(*section_keys).orderBy("year")
    return section_places.select(
        *section_keys,
        "year",
        F.lag("year").over(section_window).alias("previous_year"),
        F.lag("to_place_id").over(section_window).alias("from_place_id"),
        "to_place_id",
    ).where(F.col("from_place_id") != F.col("to_place_id"))


def compute_turnout(raw_places: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Compute turnout (ballots cast / eligible voters) per listed place and round.

    A voter casts one vote per office, or two for some offices, so the lowest office total is used as the ballot count.
    The eligible voter count is the latest non-null value listed for the place.
    """
    latest_eligible = F.max_by(
        "eligible", F.when(F.isnotnull("eligible"), F.struct(*LINEAGE_COLUMNS))
    )
    voters = (
        with_place_key(raw_places)
        .groupBy(*PLACE_KEY)
        .agg(latest_eligible.alias("eligible"))
    )
    vote_totals = totals_by_place_key(
        raw_votes.where(F.col("votes") > 0).dropna(subset=list(CONTEST)), *CONTEST
    )
    office_totals = roll_up_totals(
        vote_totals.withColumn("office", match_key("office")), *PLACE_KEY, *CONTEST
    )
    ballots = office_totals.groupBy(*PLACE_KEY, "year", "round").agg(
        F.min("votes").alias("ballots")
    )
    return ballots.join(voters, list(PLACE_KEY)).withColumn(
        "turnout", F.try_divide("ballots", "eligible")
    )


def flag_outlier_boxes(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute the municipal leader's vote share per ballot box, and flag shares far from the contest's mean."""
    contest_keys = ("municipality_key", *CONTEST)
    vote_rows = lookup_join(valid_votes(votes), municipality_keys(places), ["place_id"])
    totals = municipal_totals(places, votes)
    leaders = totals.groupBy(*contest_keys).agg(
        most_voted("candidate_number").alias("leader_number")
    )
    leader_votes = F.when(
        F.col("candidate_number") == F.col("leader_number"), F.col("votes")
    )
    boxes = materialize(
        lookup_join(vote_rows, leaders, contest_keys)
        .groupBy(*contest_keys, "place_id", "section", "leader_number")
        .agg((sum_or_zero(leader_votes) / F.sum("votes")).alias("share"))
    )
    stats = boxes.groupBy(*contest_keys).agg(
        F.avg("share").alias("mean_share"), F.stddev_pop("share").alias("deviation")
    )
    threshold = _ROUNDING_TOLERANCE + OUTLIER_STDDEV_THRESHOLD * F.col("deviation")
    is_outlier = F.abs(F.col("share") - F.col("mean_share")) > threshold
    return (
        lookup_join(boxes, stats, contest_keys)
        .withColumn("is_outlier", is_outlier)
        .drop("deviation")
    )
