"""Spatial queries for polling places inside bounding boxes, such as the map viewport."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.dashboard.results import MUNICIPALITY_ZOOM, REGION_ZOOM
from tallymap.functions.geo import COORDINATES, has_valid_coordinates
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize

EDGES = ("south", "north", "west", "east")
# Maximum number of bounding boxes in the scan filter. Each one covers a subset of the requested boxes.
_MAX_SCAN_BOXES = 64
_FINEST_LEVEL = -16


def build_viewports(centres: DataFrame) -> DataFrame:
    """Replace each row's coordinates with ``zoom`` and the surrounding viewport's edges, for both zoom levels."""
    centres_with_zoom = centres.withColumn(
        "zoom", F.explode(F.lit([REGION_ZOOM, MUNICIPALITY_ZOOM]))
    )
    half_width = 360 / F.pow(F.lit(2), "zoom")
    edges = (
        F.col(name) + sign * half_width for name in COORDINATES for sign in (-1, 1)
    )
    return centres_with_zoom.withColumns(dict(zip(EDGES, edges))).drop(*COORDINATES)


def find_places_in_boxes(places: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join ``boxes(south, north, west, east, ...)`` to the id and coordinates of each place inside, edges included.

    On the table written by ``layout_places_by_location``, the scan skips data outside the boxes. The remaining rows
    are equi-joined on grid cell. Each box uses the finest grid whose cells are at least its size, so it overlaps at
    most four cells.
    """
    limits = zip(EDGES, (90, 90, 180, 180))
    south, north, west, east = (
        F.greatest(F.least(edge, F.lit(limit)), F.lit(-limit)) for edge, limit in limits
    )
    level = F.greatest(
        F.ceil(F.log2(F.greatest(north - south, east - west))), F.lit(_FINEST_LEVEL)
    ).cast("int")
    boxes = materialize(
        boxes.dropna(subset=EDGES)
        .where("south <= north AND west <= east")
        .withColumn("_level", level)
    )

    def to_cell_index(degrees: Column) -> Column:
        return F.floor(degrees / F.pow(F.lit(2), "_level"))

    prefiltered_places = places.where(
        has_valid_coordinates()
        & reduce(
            or_,
            (_is_inside(*box) for box in _compute_covering_boxes(boxes)),
            F.lit(False),
        )
    )
    levels = F.lit(
        [level for (level,) in boxes.select("_level").distinct().collect()]
    ).cast("array<int>")
    points = prefiltered_places.select(
        "place_id", *COORDINATES, F.explode(levels).alias("_level")
    )
    points = points.withColumns(
        {
            "_row": to_cell_index(F.col("latitude")),
            "_column": to_cell_index(F.col("longitude")),
        }
    )
    box_cells = boxes.withColumn(
        "_row", F.explode(F.sequence(to_cell_index(south), to_cell_index(north)))
    )
    box_cells = box_cells.withColumn(
        "_column", F.explode(F.sequence(to_cell_index(west), to_cell_index(east)))
    )
    join_keys = ["_level", "_row", "_column"]
    return lookup_join(
        points, box_cells, join_keys, condition=_is_inside(*map(F.col, EDGES))
    ).drop(*join_keys)


def _compute_covering_boxes(boxes: DataFrame) -> list[tuple[float, ...]]:
    """Return at most ``_MAX_SCAN_BOXES`` boxes that cover ``boxes``, merging them only if there are too many."""
    distinct_boxes = boxes.select(*EDGES).distinct()
    collected_boxes = distinct_boxes.take(_MAX_SCAN_BOXES + 1)
    if len(collected_boxes) <= _MAX_SCAN_BOXES:
        return collected_boxes
    partitions = distinct_boxes.repartitionByRange(
        _MAX_SCAN_BOXES, F.floor("south"), "west"
    ).groupBy(F.spark_partition_id())
    return [
        row[1:]
        for row in partitions.agg(
            F.min("south"), F.max("north"), F.min("west"), F.max("east")
        ).collect()
    ]


def _is_inside(
    south: Column | float,
    north: Column | float,
    west: Column | float,
    east: Column | float,
) -> Column:
    return F.col("latitude").between(south, north) & F.col("longitude").between(
        west, east
    )
