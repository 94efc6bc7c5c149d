"""Coordinate validation, imputation, nearest neighbor search and clustering for polling places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.geo import (
    COORDINATES,
    distance_to,
    has_coordinates,
    is_in_range,
    has_valid_coordinates,
    is_mappable,
)
from tallymap.functions.text import match_key
from tallymap.model import PLACE_KEY
from tallymap.operators.components import with_component
from tallymap.operators.joins import lookup_join
from tallymap.operators.ordering import exact_medians
from tallymap.operators.proximity import connectivity_edges, nearest_neighbors
from tallymap.operators.scratch import materialize
from tallymap.star.linking import with_place_key

# An outlier's distance from its municipality's centre exceeds both this threshold and this multiple of the median.
OUTLIER_DISTANCE_METRES = 25_000
OUTLIER_MEDIAN_MULTIPLIER = 5
SAME_SITE_METRES = 50


def select_valid_points(places: DataFrame) -> DataFrame:
    return places.where(has_valid_coordinates()).select(
        F.col("place_id").alias("point_id"), *COORDINATES
    )


def find_nearest_places(
    places: DataFrame, k: int = 3, radius_m: int = 5000
) -> DataFrame:
    """Find the ``k`` nearest neighbors within ``radius_m`` of each geocoded place, across all municipalities."""
    return nearest_neighbors(
        select_valid_points(places), k, radius_m
    ).withColumnRenamed("point_id", "place_id")


def find_coordinate_errors(places: DataFrame) -> DataFrame:
    """Find places whose coordinates are missing, zero, out of range, or far from their municipality's median."""
    error_type = (
        F.when(~has_coordinates(), "missing")
        .when(~is_mappable(), "zero")
        .when(~is_in_range(), "out_of_range")
    )
    keyed_places = places.select(
        "place_id", *COORDINATES, match_key("municipality").alias("municipality_key")
    )
    keyed_places = materialize(keyed_places.withColumn("fault", error_type))
    group_keys = ["municipality_key"]
    valid_places = keyed_places.where(
        F.isnull("fault") & (F.col("municipality_key") != "")
    )
    centres = exact_medians(valid_places, group_keys, COORDINATES).toDF(
        *group_keys, "centre_latitude", "centre_longitude"
    )
    distances = lookup_join(valid_places, centres, group_keys).withColumn(
        "distance_m", distance_to("centre_latitude", "centre_longitude")
    )
    median_distances = exact_medians(distances, group_keys, ["distance_m"]).toDF(
        *group_keys, "usual_m"
    )
    is_outlier = F.col("distance_m") > F.greatest(
        F.lit(OUTLIER_DISTANCE_METRES), OUTLIER_MEDIAN_MULTIPLIER * F.col("usual_m")
    )
    outliers = lookup_join(
        distances, median_distances, group_keys, "left_semi", condition=is_outlier
    ).withColumn("fault", F.lit("far"))
    invalid_places = outliers.unionByName(
        keyed_places.where(F.isnotnull("fault")), allowMissingColumns=True
    )
    return invalid_places.select("place_id", *group_keys, "fault", "distance_m")


def fill_coordinates(places: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates with the neighborhood median, falling back to the municipality median."""
    keys = {f"{name}_key": match_key(name) for name in ("municipality", "neighborhood")}
    keyed_places = materialize(
        places.withColumns(keys).select("place_id", *keys, *COORDINATES)
    )
    # An empty neighborhood key represents the whole municipality, so one sort computes the medians at both levels.
    area_keys = F.explode(F.array_distinct(F.array("neighborhood_key", F.lit(""))))
    valid_places = keyed_places.where(
        has_valid_coordinates() & (F.col("municipality_key") != "")
    ).withColumn("neighborhood_key", area_keys)
    is_municipality_level = F.col("neighborhood_key") == ""
    origin = F.when(is_municipality_level, "municipality").otherwise("neighborhood")
    centres = materialize(
        exact_medians(valid_places, list(keys), COORDINATES).select(
            *keys, _fallback_point(origin).alias("point")
        )
    )

    with_neighborhood = lookup_join(
        keyed_places, centres.withColumnRenamed("point", "near"), list(keys), "left"
    )
    with_fallbacks = lookup_join(
        with_neighborhood,
        centres.where(is_municipality_level).drop("neighborhood_key"),
        ["municipality_key"],
        "left",
    )
    resolved_point = F.coalesce(
        F.when(has_valid_coordinates(), _fallback_point(F.lit("own"))), "near", "point"
    )
    return (
        with_fallbacks.select("place_id", resolved_point.alias("chosen"))
        .select("place_id", "chosen.*")
        .fillna({"origin": "none"})
    )


def cluster_place_names(listed_places: DataFrame) -> DataFrame:
    """Find connected components of each municipality's place names, linking those at one address or within 50 m."""
    locations = with_place_key(listed_places).select(
        *PLACE_KEY, match_key("address").alias("address_key"), *COORDINATES
    )
    locations = materialize(
        locations.where(
            (F.col("municipality_key") != "") & (F.col("place_key") != "")
        ).distinct()
    )
    vertices = materialize(
        locations.select(*PLACE_KEY)
        .distinct()
        .withColumn("point_id", F.monotonically_increasing_id())
    )
    locations = lookup_join(locations, vertices, PLACE_KEY)

    # Linking each name to one representative per address yields the same components as linking all pairs.
    address_keys = ["municipality_key", "address_key"]
    with_address = locations.where(F.col("address_key") != "").select(
        *address_keys, F.col("point_id").alias("a")
    )
    address_edges = lookup_join(
        with_address,
        with_address.groupBy(*address_keys).agg(F.min("a").alias("b")),
        address_keys,
    ).select("a", "b")
    proximity_edges = connectivity_edges(
        locations.where(has_valid_coordinates()),
        SAME_SITE_METRES,
        within=["municipality_key"],
    )

    clustered = with_component(
        vertices, "point_id", address_edges.unionByName(proximity_edges)
    )
    clusters = clustered.groupBy("component").agg(
        F.min("place_key").alias("cluster_key"), F.count("*").alias("cluster_size")
    )
    return lookup_join(clustered, clusters, ["component"]).select(
        *PLACE_KEY, "cluster_key", "cluster_size"
    )


def _fallback_point(origin: Column) -> Column:
    return F.struct(*COORDINATES, origin.alias("origin"))
