"""Reporting jobs based on polling place locations."""

from pyspark.sql import DataFrame, SparkSession

from tallymap import datasets
from tallymap.geography import areas, places


def map_tile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by web map tile, so that the map scales to any number of places at its two zoom levels."""
    return areas.aggregate_by_tile(*datasets.read_star_schema(spark, data_dir))


def votes_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth results spatially by computing the valid votes and leading party within one kilometre of each place."""
    return areas.aggregate_within_radius(*datasets.read_star_schema(spark, data_dir))


def party_strongholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of polling places where the same party leads a contest."""
    return areas.find_strongholds(*datasets.read_star_schema(spark, data_dir))


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each place's three nearest neighbors within 5 km, for relocating sections or detecting duplicates."""
    return places.find_nearest_places(datasets.places(spark, data_dir))


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places with missing, invalid or outlier coordinates, with the reason."""
    return places.find_coordinate_errors(datasets.places(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates, so that the votes of those places appear on the map."""
    return places.fill_coordinates(datasets.places(spark, data_dir))


def place_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listed names that refer to the same site across renames and annexes."""
    return places.cluster_place_names(datasets.read_listed_places(spark, data_dir))
