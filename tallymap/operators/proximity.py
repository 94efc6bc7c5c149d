"""Exact geospatial neighbor searches that avoid all-pairs comparisons in dense areas.

Points with the same coordinates are deduplicated into one *site*. Sites are binned in an Earth-centred 3D grid,
which has no discontinuity at the poles or the date line. A cell with few sites is compared site by site. A dense
cell is split into child cells, each summarized by a bounding box and one sample site, and a search expands a child
cell only if its summary is inconclusive. Sparse data therefore needs one join, and dense data needs one more join
for each level of splitting.

All functions take ``points(point_id bigint, latitude, longitude)``. Distances are in whole metres.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.geo import (
    COORDINATES,
    EARTH_RADIUS_M,
    distance_to,
    round_to_metres,
)
from tallymap.operators.joins import lookup_join, with_join_hint
from tallymap.operators.parallel import repartition_if_small
from tallymap.operators.scratch import materialize, materialize_with_metric, stage

LEAF_SITES = 64
_SPLIT_PER_AXIS = 4
# Exceeds any floating-point error in a position or distance. Cells smaller than this are not split.
_TOLERANCE_M = 1e-6
_AXES = ("x", "y", "z")


def nearest_neighbors(
    points: DataFrame, k: int, radius_m: int, leaf_sites: int = LEAF_SITES
) -> DataFrame:
    """Find each point's ``k`` nearest neighbors within the radius, breaking ties by lowest id.

    Returns ``(point_id, position, neighbor_id, distance_m)``.
    """
    # All points at a site share one neighbor list, so it needs an extra entry for the point itself.
    site_window = Window.partitionBy(*COORDINATES).orderBy("point_id")
    top_points = points.withColumn("rank", F.row_number().over(site_window)).where(
        F.col("rank") <= k + 1
    )
    sites = top_points.groupBy(*COORDINATES).agg(
        F.min("point_id").alias("site_id"), F.collect_list("point_id").alias("ids")
    )
    grid = _Grid(radius_m, leaf_sites)
    sites = materialize(_with_cartesian_coordinates(sites))

    distance_window = Window.partitionBy(*COORDINATES).orderBy(
        "distance_m", "neighbor_id"
    )
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    searches = grid.start(sites.drop("ids"))
    resolved = None
    for level in grid.levels(sites):
        candidates = level.meet(searches).withColumn(
            "neighbor_id", F.explode("sample.ids")
        )
        candidates = candidates.withColumn(
            "is_lowest", F.col("neighbor_id") == F.col("sample.site_id")
        ).drop("sample")
        candidates = (
            candidates if resolved is None else candidates.unionByName(resolved)
        )
        if not level.is_last:
            # Samples are real points, so they give an upper bound. Keep a cell if its lowest id could rank within it.
            upper_bound = F.nth_value(
                _neighbor_struct("distance_m", "neighbor_id"), k + 1
            ).over(full_window)
            within_bound = F.coalesce(
                _neighbor_struct("nearest_m", "neighbor_id") <= upper_bound, F.lit(True)
            )
            eligible = materialize(
                candidates.withColumn("may_win", within_bound)
                .where("may_win")
                .drop("may_win")
            )
            resolved = eligible.where(F.isnull("inner"))
            searches = _next_level_searches(eligible.where("is_lowest"), searches)

    ranked = candidates.where(F.col("distance_m") <= radius_m).withColumn(
        "rank", F.row_number().over(distance_window)
    )
    neighbors = ranked.where(F.col("rank") <= k + 1).groupBy(*COORDINATES)
    neighbors = neighbors.agg(
        F.sort_array(F.collect_list(F.struct("distance_m", "neighbor_id"))).alias(
            "list"
        )
    )
    top_k = F.slice(
        F.filter("list", lambda entry: entry["neighbor_id"] != F.col("point_id")), 1, k
    )
    entries = lookup_join(points, neighbors, COORDINATES).select(
        "point_id", F.posexplode(top_k).alias("index", "entry")
    )
    return entries.select(
        "point_id",
        (F.col("index") + 1).alias("position"),
        "entry.neighbor_id",
        "entry.distance_m",
    )


def sums_within(
    points: DataFrame,
    amounts: DataFrame,
    by: Sequence[str],
    radius_m: int,
    leaf_sites: int = LEAF_SITES,
) -> DataFrame:
    """Sum ``amounts(point_id, *by, ...)`` over the points within the radius of each distinct position.

    ``amounts`` must be aggregated per point. Returns ``(latitude, longitude, *by, ...)``. A cell that lies entirely
    within the radius contributes its pre-aggregated subtotal.
    """
    grid = _Grid(radius_m, leaf_sites)
    sites = materialize(
        _with_cartesian_coordinates(
            points.groupBy(*COORDINATES).agg(F.min("point_id").alias("site_id"))
        )
    )
    # Subtotals are keyed by (depth, part): a single site at depth 0, otherwise a cell identified by its sample site.
    members = [
        sites.select("site_id", F.lit(0).alias("depth"), F.col("site_id").alias("part"))
    ]
    parts, searches = [], grid.start(sites)
    for level in grid.levels(sites):
        candidates = level.meet(searches).select(
            *searches.drop("cell").columns,
            "inner",
            F.when(F.isnull("inner"), 0).otherwise(level.number + 1).alias("depth"),
            F.col("sample.site_id").alias("part"),
            (F.col("farthest_m") <= radius_m).alias("is_inside"),
        )
        parts.append(
            candidates.where("is_inside").select(*COORDINATES, "depth", "part")
        )
        if not level.is_last:
            cells = level.deeper.groupBy("cell").agg(F.min("site_id").alias("part"))
            cells = cells.withColumn("depth", F.lit(level.number + 1))
            members.append(
                lookup_join(level.deeper, cells, ["cell"]).select(
                    "site_id", "depth", "part"
                )
            )
            searches = stage(
                _next_level_searches(candidates.where("NOT is_inside"), searches)
            )
            if searches.isEmpty():
                break

    sum_exprs = [
        F.sum(name).alias(name)
        for name in amounts.columns
        if name not in ("point_id", *by)
    ]
    point_sites = lookup_join(
        points, sites.select(*COORDINATES, "site_id"), COORDINATES
    ).select("point_id", "site_id")
    memberships = lookup_join(
        point_sites, reduce(DataFrame.unionByName, members), ["site_id"]
    ).drop("site_id")
    subtotals = (
        amounts.join(with_join_hint(memberships), "point_id")
        .groupBy("depth", "part", *by)
        .agg(*sum_exprs)
    )
    parts_in_radius = reduce(DataFrame.unionByName, parts)
    return (
        lookup_join(parts_in_radius, subtotals, ["depth", "part"])
        .groupBy(*COORDINATES, *by)
        .agg(*sum_exprs)
    )


def connectivity_edges(
    points: DataFrame,
    radius_m: int,
    within: Sequence[str] = (),
    leaf_sites: int = LEAF_SITES,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within the radius.

    Only points with equal values in the ``within`` columns are connected. There are a few edges per point regardless
    of density: a second-level cell is small enough that all its points are within the radius of each other, so it
    forms a *clique*, and the search between two cliques stops at the first pair that connects them.
    """
    grid = _Grid(radius_m, leaf_sites, within)
    binned = _with_cartesian_coordinates(
        points.select("point_id", *within, *COORDINATES)
    ).withColumn("cell", grid.cell(1))
    cliques = binned.groupBy("cell").agg(F.min("point_id").alias("site_id"))
    members = materialize(lookup_join(binned, cliques, ["cell"]).drop("cell"))
    edges = [members.select(F.col("point_id").alias("a"), F.col("site_id").alias("b"))]

    sites = materialize(members.drop("point_id").distinct())
    searches = grid.start(sites)
    for level in grid.levels(sites):
        pairs = level.meet(searches).withColumns(
            {"a": F.col("site_id"), "b": F.col("sample.site_id")}
        )
        pairs = pairs.where(F.col("a") < F.col("b"))
        new_edges = materialize(
            pairs.where(F.col("distance_m") <= radius_m).select("a", "b").distinct()
        )
        edges.append(new_edges)
        if not level.is_last:
            searches = materialize(
                _next_level_searches(
                    lookup_join(pairs, new_edges, ["a", "b"], "left_anti"), searches
                )
            )
            if searches.isEmpty():
                break
    return reduce(DataFrame.unionByName, edges)


@dataclass(frozen=True)
class _Level:
    """One grid level: individual sites for sparse cells, and child cell (``inner``) summaries for dense ones."""

    number: int
    radius_m: int
    contents: DataFrame
    deeper: DataFrame | None

    @property
    def is_last(self) -> bool:
        return self.deeper is None

    def meet(self, searches: DataFrame) -> DataFrame:
        """Join each query site to the sites and child cells in its ``cell`` that may be within the radius.

        Adds the ``sample`` site and its ``distance_m``, the child cell ``inner`` (null for a single site), and the
        bounds ``nearest_m`` and ``farthest_m`` on the distance to any site the row represents.
        """
        offsets = [
            (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
            for axis in _AXES
        ]
        min_distance = (
            _arc_distance(
                [F.greatest(below, above, F.lit(0.0)) for below, above in offsets]
            )
            - _TOLERANCE_M
        )
        max_distance = (
            _arc_distance([F.least(below, above) for below, above in offsets])
            + _TOLERANCE_M
        )
        bounds = {
            name: F.when(F.isnull("inner"), F.col("distance_m")).otherwise(
                round_to_metres(bound)
            )
            for name, bound in (
                ("nearest_m", min_distance),
                ("farthest_m", max_distance),
            )
        }
        pairs = lookup_join(
            searches,
            self.contents,
            ["cell"],
            condition=min_distance <= self.radius_m + 0.5,
        )
        pairs = pairs.withColumn(
            "distance_m", distance_to("sample.latitude", "sample.longitude")
        ).withColumns(bounds)
        return pairs.select(
            *searches.drop("cell").columns, "sample", "inner", "distance_m", *bounds
        )


@dataclass(frozen=True)
class _Grid:
    """Hierarchical grid whose top-level cells are one search diameter wide, so a search overlaps at most eight."""

    radius_m: int
    leaf_sites: int
    within: Sequence[str] = ()

    def width(self, level: int) -> float:
        return 2 * (self.radius_m + 0.5 + _TOLERANCE_M) / _SPLIT_PER_AXIS**level

    def cell(self, level: int) -> Column:
        return F.struct(
            *self.within,
            *(
                F.floor(F.col(axis) / self.width(level)).alias(f"i{axis}")
                for axis in _AXES
            ),
        )

    def start(self, sites: DataFrame) -> DataFrame:
        """Explode each site into one row per top-level ``cell`` that its search radius may overlap."""
        sites = repartition_if_small(sites, *COORDINATES)
        for axis in _AXES:
            scaled = F.col(axis) / self.width(0)
            sites = sites.withColumn(
                f"i{axis}",
                F.explode(F.sequence(F.floor(scaled - 0.5), F.floor(scaled + 0.5))),
            )
        index_cols = [f"i{axis}" for axis in _AXES]
        return sites.withColumn("cell", F.struct(*self.within, *index_cols)).drop(
            *self.within, *index_cols
        )

    def levels(self, sites: DataFrame) -> Iterator[_Level]:
        """Lazily yield levels from coarsest to finest, until no cell needs splitting."""
        sample = F.struct(*sites.drop(*self.within, *_AXES).columns)
        sites = sites.withColumn("cell", self.cell(0))
        bbox_cols = [
            F.col(axis).alias(f"{side}_{axis}")
            for side in ("low", "high")
            for axis in _AXES
        ]
        null_cell = F.lit(None).cast(sites.schema["cell"].dataType)
        leaf_cols = [
            "cell",
            null_cell.alias("inner"),
            sample.alias("sample"),
            *bbox_cols,
        ]
        for level in count():
            dense_cells = (
                sites.groupBy("cell").count().where(F.col("count") > self.leaf_sites)
            )
            dense_cells, n_dense = materialize_with_metric(dense_cells, F.count("*"))
            if n_dense == 0 or self.width(level) < _TOLERANCE_M:
                yield _Level(level, self.radius_m, sites.select(*leaf_cols), None)
                return
            sites = lookup_join(sites, dense_cells, ["cell"], "left")
            dense_sites = sites.where(F.isnotnull("count")).drop("count")
            dense_sites = materialize(
                dense_sites.withColumn("inner", self.cell(level + 1))
            )
            summaries = dense_sites.groupBy("cell", "inner").agg(
                F.min_by(sample, F.struct("site_id", *COORDINATES)).alias("sample"),
                *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
                *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
            )
            contents = (
                sites.where(F.isnull("count")).select(*leaf_cols).unionByName(summaries)
            )
            sites = dense_sites.drop("cell").withColumnRenamed("inner", "cell")
            yield _Level(level, self.radius_m, contents, sites)


def _next_level_searches(candidates: DataFrame, searches: DataFrame) -> DataFrame:
    """Build the next level's searches from the ``candidates`` that refer to a child cell."""
    return (
        candidates.where(F.isnotnull("inner"))
        .withColumnRenamed("inner", "cell")
        .select(*searches.columns)
    )


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z``, in metres from the Earth's centre."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return points.withColumns(
        {axis: EARTH_RADIUS_M * value for axis, value in unit_vector.items()}
    )


def _arc_distance(offsets: Sequence[Column]) -> Column:
    """Return the great-circle distance between two points, given their Cartesian ``offsets``."""
    chord = F.sqrt(sum(offset * offset for offset in offsets))
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )


def _neighbor_struct(distance_col: str, id_col: str) -> Column:
    return F.struct(F.col(distance_col).alias("distance"), F.col(id_col).alias("id"))
