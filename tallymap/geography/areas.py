"""Aggregate party results by map tile, radius and contiguous stronghold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.dashboard.results import MUNICIPALITY_ZOOM, REGION_ZOOM
from tallymap.functions.ballots import party
from tallymap.functions.geo import COORDINATES, has_valid_coordinates, mercator_tile
from tallymap.geography.places import select_valid_points
from tallymap.model import CONTEST
from tallymap.operators.components import with_component
from tallymap.operators.joins import lookup_join
from tallymap.operators.proximity import connectivity_edges, sums_within
from tallymap.operators.scratch import materialize, materialize_with_metric
from tallymap.star.facts import most_voted, valid_votes

MERCATOR_MAX_LATITUDE = 85
NEARBY_METRES = 1000


def aggregate_by_tile(
    places: DataFrame,
    votes: DataFrame,
    zoom_levels: Sequence[int] = (REGION_ZOOM, MUNICIPALITY_ZOOM),
) -> DataFrame:
    """Compute the place count, valid votes and leading party per contest and Web Mercator tile at each zoom level."""
    is_on_map = (
        has_valid_coordinates()
        & (F.abs("latitude") <= MERCATOR_MAX_LATITUDE)
        & (F.col("longitude") < 180)
    )
    tile_keys = ("zoom", "tile_x", "tile_y")
    place_tiles = places.where(is_on_map).withColumn(
        "zoom", F.explode(F.lit(list(zoom_levels)))
    )
    place_tiles = place_tiles.withColumns(mercator_tile(F.col("zoom"))).select(
        "place_id", *tile_keys
    )
    tile_totals = (
        _aggregate_place_votes(votes)
        .join(place_tiles, "place_id")
        .groupBy(*tile_keys, *CONTEST, "party")
        .agg(F.sum("votes").alias("votes"), F.sum("n_places").alias("n_places"))
    )
    return _with_leading_party(tile_totals, tile_keys)


def aggregate_within_radius(
    places: DataFrame, votes: DataFrame, radius_m: int = NEARBY_METRES
) -> DataFrame:
    """Compute the place count, valid votes and leading party per contest within ``radius_m`` of each geocoded place.

    Parties (at most 90) are pivoted into columns, so each part of a search area contributes one row per contest.
    """
    points = select_valid_points(places)
    vote_rows = valid_votes(votes).withColumn("party", party())
    party_totals, parties = materialize_with_metric(
        vote_rows.groupBy("place_id", *CONTEST, "party").agg(
            F.sum("votes").alias("votes")
        ),
        F.collect_set("party"),
    )
    party_columns = {number: f"for_{number}" for number in parties or [0]}
    place_totals = party_totals.groupBy(
        F.col("place_id").alias("point_id"), *CONTEST
    ).agg(
        F.lit(1).alias("n_places"),
        F.sum("votes").alias("votes"),
        *(
            F.sum(F.when(F.col("party") == number, F.col("votes"))).alias(name)
            for number, name in party_columns.items()
        ),
    )
    sort_keys = (
        F.struct((-F.zeroifnull(name)).alias("lack"), F.lit(n).alias("party"))
        for n, name in party_columns.items()
    )
    radius_totals = sums_within(points, place_totals, CONTEST, radius_m).withColumn(
        "first", F.array_min(F.array(*sort_keys))
    )
    leader_columns = {
        "leading_party": F.col("first.party"),
        "party_votes": -F.col("first.lack"),
    }
    radius_results = radius_totals.withColumns(leader_columns).drop(
        "first", *party_columns.values()
    )
    return (
        lookup_join(points, radius_results, COORDINATES)
        .drop(*COORDINATES)
        .withColumnRenamed("point_id", "place_id")
    )


def find_strongholds(
    places: DataFrame, votes: DataFrame, radius_m: int = NEARBY_METRES
) -> DataFrame:
    """Find connected components of places where the same party leads a contest, linking places within ``radius_m``."""
    place_leaders = (
        valid_votes(votes)
        .groupBy(*CONTEST, "place_id", party().alias("party"))
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*CONTEST, "place_id")
        .agg(most_voted("party").alias("party"), F.max("votes").alias("votes"))
    )
    geocoded = place_leaders.join(
        places.where(has_valid_coordinates()).select("place_id", *COORDINATES),
        "place_id",
    )
    points = materialize(
        geocoded.withColumn("point_id", F.monotonically_increasing_id())
    )
    clustered = with_component(
        points,
        "point_id",
        connectivity_edges(points, radius_m, within=[*CONTEST, "party"]),
    )
    strongholds = clustered.groupBy("component").agg(
        F.min("place_id").alias("stronghold_id"),
        F.count("*").alias("n_places"),
        F.sum("votes").alias("party_votes"),
    )
    return lookup_join(clustered, strongholds, ["component"]).select(
        *CONTEST, "place_id", "party", *strongholds.columns[1:]
    )


def _aggregate_place_votes(votes: DataFrame) -> DataFrame:
    """Sum valid votes by place, contest and party. A null-party subtotal row counts the place and its total votes."""
    group_keys = ["place_id", *CONTEST]
    grouped = (
        valid_votes(votes)
        .withColumn("party", party())
        .groupingSets([[*group_keys, "party"], group_keys], *group_keys, "party")
    )
    return grouped.agg(F.sum("votes").alias("votes"), F.lit(1).alias("n_places"))


def _with_leading_party(area_totals: DataFrame, area_keys: Sequence[str]) -> DataFrame:
    """Reduce area totals of ``_aggregate_place_votes`` to one row per area and contest, with the leading party."""
    is_party_row = F.isnotnull("party")
    return area_totals.groupBy(*area_keys, *CONTEST).agg(
        F.max(F.when(~is_party_row, F.col("n_places"))).alias("n_places"),
        F.max(F.when(~is_party_row, F.col("votes"))).alias("votes"),
        F.min_by(
            "party", F.when(is_party_row, F.struct(-F.col("votes"), "party"))
        ).alias("leading_party"),
        F.max(F.when(is_party_row, F.col("votes"))).alias("party_votes"),
    )
