"""Dashboard jobs that evaluate all saved selections in one fact table scan, or one selection from a stored layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import datasets
from tallymap.dashboard import filters, options, results, viewports
from tallymap.dashboard.filters import FILTERS, PLACE_FILTERS, VOTE_FILTERS, Selection
from tallymap.dashboard.view import DashboardView
from tallymap.functions.geo import COORDINATES, has_valid_coordinates, is_mappable
from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import strip
from tallymap.model import COMPACT_TREE, RESULT_LINE
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize, output_folder
from tallymap.publishing import audits
from tallymap.sinks.tables import Table
from tallymap.sources import trees
from tallymap.star import facts, layout

DEFAULT_SELECTION = Selection(
    year=2018, municipality="PORTO ZAVELÚ", office="DEPUTADO FEDERAL"
)
ZONE_SELECTION = DEFAULT_SELECTION.choose("office", "DEPUTADO ESTADUAL").choose(
    "zone", "9"
)


def dashboard_from_layout(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return the ranked results, total and markers for one selection, from the table optimized for filtering.

    The table is written only if it is missing from ``target`` or the star schema in ``data_dir`` has changed.
    """
    table = layout.detail_table(spark, output_folder(spark, target))
    fingerprint = datasets.star_fingerprint(spark, data_dir)
    if not layout.is_current(table, fingerprint):
        layout.store_detail(
            facts.trimmed_rows(*datasets.read_star_schema(spark, data_dir)),
            table,
            source=fingerprint,
        )
    return DashboardView(table.read(), selection).page()


def dashboard_page(
    spark: SparkSession, data_dir: str, selection: Selection = ZONE_SELECTION
) -> DataFrame:
    """Return the full page for one selection: seven option lists, results, total, markers and map focus."""
    places, votes = datasets.read_star_schema(spark, data_dir)
    detail = facts.trimmed_rows(
        places.drop("address").withColumn("marker_order", results.marker_order()), votes
    )
    return DashboardView(detail, selection).whole_page()


def filter_vote_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section-level vote totals matching each saved selection."""
    rows = _load_selected_votes(spark, data_dir, *PLACE_FILTERS)
    group_keys = ("selection_id", "place_id", *PLACE_FILTERS, "section", *RESULT_LINE)
    return rows.groupBy(*group_keys).agg(sum_or_zero("votes").alias("votes"))


def selection_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates by descending votes for each saved selection, across all its places."""
    return results.result_table(
        _load_selected_votes(spark, data_dir), ["selection_id"]
    ).drop("total")


def selection_place_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates per saved selection and place, as shown when a marker is clicked."""
    return results.result_table(
        _load_selected_votes(spark, data_dir), ["selection_id", "place_id"]
    ).drop("total")


def selection_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the votes for each saved selection, returning zeros for selections that match no rows."""
    totals = results.grand_total(
        _load_selected_votes(spark, data_dir), ["selection_id"]
    )
    return (
        datasets.read_selections(spark, data_dir)
        .select("selection_id")
        .join(totals, "selection_id", "left")
        .fillna(0)
    )


def drill_down_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates at each saved selection's chosen place, ignoring its place filters."""
    places, votes = datasets.read_star_schema(spark, data_dir)
    selections = filters.get_active_selections(
        datasets.read_selections(spark, data_dir)
    ).dropna(subset="place_id")
    parsed_selections = filters.parse_filter_values(
        selections, VOTE_FILTERS, "place_id"
    )
    selected_places = lookup_join(
        places.select("place_id", strip("place_name").alias("place_name")),
        parsed_selections,
        ["place_id"],
    )
    rows = filters.match_votes(
        votes.where(
            filters.build_pushdown_predicate(
                filters.collect_if_small(parsed_selections)
            )
        ),
        selected_places,
        "place_name",
    )
    rankings = results.result_table(rows, ["selection_id", "place_name"])
    return rankings.select(
        "selection_id", "position", "place_name", *RESULT_LINE, "votes", "total"
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labelled markers for each saved selection: places with coordinates and a matching vote row."""
    label = results.marker_label().alias("label")
    return _build_markers(spark, data_dir).select(
        "selection_id", "place_id", *COORDINATES, label
    )


def places_in_viewport(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the visible places and their filtered votes around each saved selection's chosen place, at both zoom levels.

    Places are read from the table laid out by location, which is written only if it is missing or stale.
    """
    table = layout.location_table(spark, output_folder(spark, target))
    if not layout.is_current(
        table, fingerprint := datasets.star_fingerprint(spark, data_dir, ("places",))
    ):
        layout.store_by_location(
            datasets.places(spark, data_dir), table, source=fingerprint
        )
    places = table.read()
    selections = datasets.read_selections(spark, data_dir)
    selected_ids = selections.select("selection_id", "place_id").dropna()
    prefiltered_places = places.where(
        has_valid_coordinates()
        & filters.build_pushdown_predicate(filters.collect_if_small(selected_ids))
    )
    centres = lookup_join(prefiltered_places, selected_ids, ["place_id"]).select(
        "selection_id", *COORDINATES
    )
    visible_places = materialize(
        viewports.find_places_in_boxes(places, viewports.build_viewports(centres))
    )

    join_keys = ["selection_id", "place_id"]
    selection_places = lookup_join(
        visible_places.select(*join_keys).distinct(),
        filters.parse_filter_values(selections, VOTE_FILTERS),
        ["selection_id"],
    )
    rows = filters.match_votes(datasets.votes(spark, data_dir), selection_places)
    totals = rows.groupBy(*join_keys).agg(
        F.count("*").alias("vote_rows"), F.sum("votes").alias("votes")
    )
    places_with_totals = visible_places.join(totals, join_keys, "left").fillna(
        0, ["vote_rows", "votes"]
    )
    return places_with_totals.select(
        "selection_id", "zoom", "place_id", *COORDINATES, "vote_rows", "votes"
    )


def map_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map centre and zoom level for each saved selection."""
    markers = _build_markers(spark, data_dir).withColumn(
        "marker_order", results.marker_order()
    )
    zoom = F.when(F.col("municipality") == filters.ALL, results.REGION_ZOOM).otherwise(
        results.MUNICIPALITY_ZOOM
    )
    zoom_levels = datasets.read_selections(spark, data_dir).select(
        "selection_id", zoom.alias("zoom")
    )
    return results.first_marker(markers, ["selection_id"]).join(
        zoom_levels, "selection_id"
    )


def initial_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dashboard's initial year, municipality and office options."""
    return options.initial_options(*datasets.read_star_schema(spark, data_dir))


def zone_neighborhood_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zone and neighborhood options for each municipality, and with no municipality selected."""
    return options.area_options(*datasets.read_star_schema(spark, data_dir))


def section_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the section options for each saved selection, given its municipality, zone and neighborhood."""
    return options.saved_options(
        *datasets.read_star_schema(spark, data_dir),
        datasets.read_selections(spark, data_dir),
        "section",
    )


def candidate_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate options for each saved selection, given its municipality, year and office."""
    return options.saved_options(
        *datasets.read_star_schema(spark, data_dir),
        datasets.read_selections(spark, data_dir),
        "candidate",
    )


def check_saved_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved filter values that are no longer in their option list, so their selection cannot be restored."""
    return options.lost_choices(
        *datasets.read_star_schema(spark, data_dir),
        datasets.read_selections(spark, data_dir),
    )


def dashboard_from_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each saved selection's results from the published compact shards, exactly as a browser would see them.

    Shards that are declared in a manifest but are missing or invalid are written to the ``shard_faults`` table.
    """
    files = datasets.files(spark, data_dir, "json_files")
    Table(spark, output_folder(spark, target), "shard_faults").replace(
        audits.shard_faults(audits.inventory(files))
    )
    selections = filters.parse_filter_values(
        filters.get_active_selections(datasets.read_selections(spark, data_dir)),
        FILTERS,
        numbers=["year"],
    )
    documents = filters.join_on_filters(
        trees.read_shard_documents(files), selections, PLACE_FILTERS
    )
    rows = trees.flatten(documents, COMPACT_TREE).where(
        filters.matches_filters(VOTE_FILTERS)
    )
    return results.result_table(rows, ["selection_id"])


def _load_selected_votes(
    spark: SparkSession, data_dir: str, *place_columns: str
) -> DataFrame:
    return filters.match_saved_selections(
        *datasets.read_star_schema(spark, data_dir),
        datasets.read_selections(spark, data_dir),
        *place_columns,
    )


def _build_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved selection's mappable places. Attributes are joined only after deduplicating the fact rows."""
    places, votes = datasets.read_star_schema(spark, data_dir)
    mappable_places = places.where(is_mappable()).drop("address")
    rows = filters.match_saved_selections(
        mappable_places, votes, datasets.read_selections(spark, data_dir)
    )
    return (
        rows.select("selection_id", "place_id")
        .distinct()
        .join(mappable_places, "place_id")
    )
