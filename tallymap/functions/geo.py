"""Geospatial column expressions. Functions without arguments read the columns ``latitude`` and ``longitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymap.functions.numbers import nan_to_null

EARTH_RADIUS_M = 6_371_000
WGS84_SRID = 4326
COORDINATES = ("latitude", "longitude")


def has_coordinates() -> Column:
    """Check that neither coordinate is null or NaN."""
    return nan_to_null("latitude").isNotNull() & nan_to_null("longitude").isNotNull()


def is_mappable() -> Column:
    """Check that both coordinates are present and nonzero, as a map marker requires. Geocoders use 0 for "unknown"."""
    return has_coordinates() & (F.col("latitude") != 0) & (F.col("longitude") != 0)


def is_in_range() -> Column:
    return has_coordinates() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def has_valid_coordinates() -> Column:
    """Check that the coordinates are usable for distance calculations: present, nonzero and in range."""
    return is_mappable() & is_in_range()


def make_point() -> Column:
    """Build a ``struct<x, y, srid>`` point geometry, longitude first. Return null if either coordinate is missing."""
    x = F.col("longitude").alias("x")
    y = F.col("latitude").alias("y")
    return F.when(has_coordinates(), F.struct(x, y, F.lit(WGS84_SRID).alias("srid")))


def round_to_metres(distance: Column) -> Column:
    return F.floor(distance + 0.5).cast("int")


def distance_to(latitude_column: str, longitude_column: str) -> Column:
    """Return the haversine distance, in whole metres, to the point in the given columns."""
    half_delta_lat = F.radians(F.col(latitude_column) - F.col("latitude")) / 2
    half_delta_lon = F.radians(F.col(longitude_column) - F.col("longitude")) / 2
    cos_lat_product = F.cos(F.radians("latitude")) * F.cos(F.radians(latitude_column))
    haversine = (
        F.sin(half_delta_lat) ** 2 + cos_lat_product * F.sin(half_delta_lon) ** 2
    )
    return round_to_metres(
        2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    )


def mercator_tile(zoom: Column) -> dict[str, Column]:
    """Return the Web Mercator tile indices ``tile_x`` and ``tile_y``, with the origin at the north-west corner."""
    tiles_per_axis = F.pow(F.lit(2), zoom)
    normalized_x = (F.col("longitude") + 180) / 360
    normalized_y = (1 - F.asinh(F.tan(F.radians("latitude"))) / F.pi()) / 2
    return {
        "tile_x": F.least(
            F.floor(normalized_x * tiles_per_axis), tiles_per_axis - 1
        ).cast("int"),
        "tile_y": F.floor(normalized_y * tiles_per_axis).cast("int"),
    }


def z_order() -> Column:
    """Return a Z-order sort key that preserves spatial locality, or null if the coordinates are out of range.

    Both coordinates are quantized to 1/128 degree and their bits are interleaved, so every grid cell whose side
    is a power-of-two multiple of that step maps to a contiguous key range.
    """
    x, y = (F.floor(F.col(name) * 128) + 2**15 for name in ("longitude", "latitude"))
    # Parsing binary digits as base 4 moves each one to an even bit position.
    spread_x, spread_y = (
        F.conv(F.bin(quantized), 4, 10).cast("bigint") for quantized in (x, y)
    )
    return F.when(is_in_range(), spread_x + 2 * spread_y)
