"""Apply dashboard filters: a single selection as a predicate, or a table of saved selections as a join.

Filters use exact equality, so they are case- and accent-sensitive and never match null. A selection with all seven
filters disabled matches no rows, because the map cannot render everything at once.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymap.functions.text import strip_columns
from tallymap.operators.bitmaps import (
    explode_bits,
    has_bits,
    intersection,
    build_filter_bitmap,
)
from tallymap.operators.joins import lookup_join
from tallymap.star.facts import VOTE_TEXT_COLUMNS

# Sentinel value that disables a saved filter.
ALL = "TODOS"
PLACE_FILTERS = ("municipality", "zone", "neighborhood")
VOTE_FILTERS = ("year", "office", "section", "candidate")
FILTERS = (*PLACE_FILTERS, *VOTE_FILTERS)
# Maximum number of saved selections to inline as plan literals. Larger sets use a join, with the same result.
MAX_INLINE_STATES = 1000

# The parent filters that narrow each option list. Changing a parent clears the dependent filter's value.
FILTER_DEPENDENCIES = {
    "year": (),
    "municipality": (),
    "office": (),
    "zone": ("municipality",),
    "neighborhood": ("municipality",),
    "section": ("municipality", "zone", "neighborhood"),
    "candidate": ("municipality", "year", "office"),
}


@dataclass(frozen=True)
class Selection:
    """The dashboard's filter values (None disables a filter) and the place selected on the map."""

    year: int | None = None
    municipality: str | None = None
    zone: str | None = None
    neighborhood: str | None = None
    office: str | None = None
    section: int | None = None
    candidate: str | None = None
    place_id: int | None = None

    def choose(self, name: str, value: int | str | None) -> "Selection":
        """Return a copy with one filter set and the values that depend on it cleared."""
        dependents = [
            child for child, parents in FILTER_DEPENDENCIES.items() if name in parents
        ]
        if name == "municipality":
            dependents.append("place_id")
        return replace(self, **dict.fromkeys(dependents), **{name: value})

    def is_active(self, names: Sequence[str] = FILTERS) -> bool:
        return any(getattr(self, name) is not None for name in names)

    def predicate(self, names: Sequence[str] = FILTERS) -> Column:
        """Combine the active filters in ``names`` as simple equalities that can be pushed down to the scan."""
        conditions = [
            F.col(name) == getattr(self, name)
            for name in names
            if getattr(self, name) is not None
        ]
        return _all_of(conditions)


def get_active_selections(selections: DataFrame) -> DataFrame:
    """Return the saved selections that have at least one active filter."""
    return selections.where(~_all_of([F.col(name) == ALL for name in FILTERS]))


def parse_filter_values(
    selections: DataFrame,
    names: Sequence[str],
    *extra_columns: str,
    numbers: Sequence[str] = ("year", "section"),
) -> DataFrame:
    """Return ``selection_id``, each filter in ``names`` as ``wanted_<name>`` (null if disabled), and ``extra_columns``.

    Filters are saved as strings. Those in ``numbers`` are cast to integers once here, to avoid casting every data row
    to a string. A selection with a value that is not a canonical integer, such as ``02020``, matches nothing and is
    dropped.
    """
    values = {
        name: F.nullif(name, F.lit(ALL)).try_cast(
            "int" if name in numbers else "string"
        )
        for name in names
    }
    round_trips = [
        F.coalesce(value.cast("string"), F.lit(ALL)) == F.col(name)
        for name, value in values.items()
    ]
    filter_columns = (value.alias(f"wanted_{name}") for name, value in values.items())
    return selections.where(_all_of(round_trips)).select(
        "selection_id", *filter_columns, *extra_columns
    )


def matches_filters(names: Sequence[str]) -> Column:
    """Return a predicate that checks a row against the ``wanted_<name>`` value of each active filter in ``names``."""
    return _all_of(
        [
            F.isnull(f"wanted_{name}") | (F.col(f"wanted_{name}") == F.col(name))
            for name in names
        ]
    )


def join_on_filters(
    df: DataFrame, selections: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Join each row to the selections (from ``parse_filter_values``) that it matches on the filters in ``names``.

    Each row is exploded into two join key values per filter: its own value and null (disabled). This allows an
    equi-join, whose cost does not grow with the number of saved selections.
    """
    join_keys = [f"wanted_{name}" for name in names]
    for name, key in zip(names, join_keys):
        df = df.withColumn(key, F.explode(F.array_distinct(F.array(name, F.lit(None)))))
    return lookup_join(df, selections, join_keys, null_safe=True).drop(*join_keys)


def collect_if_small(selections: DataFrame) -> list[Row] | None:
    """Collect ``selections`` if there are few enough to inline in a query plan; otherwise return None."""
    rows = selections.limit(MAX_INLINE_STATES + 1).collect()
    return rows if len(rows) <= MAX_INLINE_STATES else None


def build_pushdown_predicate(selections: list[Row] | None) -> Column:
    """Build a pushdown prefilter for the fact table that keeps every row matching any of the parsed ``selections``."""
    columns = {
        "place_id": "place_id",
        "year": "wanted_year",
        "section": "wanted_section",
    }
    value_sets = {
        name: {row.asDict().get(field) for row in selections or ()}
        for name, field in columns.items()
    }
    return _all_of(
        [
            F.col(name).isin(values)
            for name, values in value_sets.items()
            if values and None not in values
        ]
    )


def match_saved_selections(
    places: DataFrame, votes: DataFrame, selections: DataFrame, *place_columns: str
) -> DataFrame:
    """Return the trimmed vote rows matching each saved selection, with ``selection_id`` and ``place_columns``.

    Each filter value maps to a bitmap of the selections it matches. The place filter bitmaps are intersected on the
    dimension table, which is joined to the fact table once for all selections. Each vote row intersects the result
    with its own four bitmaps, and is then exploded only for the selections that still match.
    """
    places = places.withColumns(strip_columns(*PLACE_FILTERS))
    parsed_selections = parse_filter_values(get_active_selections(selections), FILTERS)
    if (inlined_rows := collect_if_small(parsed_selections)) is None:
        return match_votes(
            votes,
            join_on_filters(places, parsed_selections, PLACE_FILTERS),
            *place_columns,
        )

    bitmaps = {
        name: build_filter_bitmap(
            F.col(name), [row[f"wanted_{name}"] for row in inlined_rows]
        )
        for name in FILTERS
    }
    place_bitmap = intersection(*map(bitmaps.get, PLACE_FILTERS))
    bitmap_words = {f"_states_{index}": word for index, word in enumerate(place_bitmap)}
    matched_places = (
        places.where(has_bits(place_bitmap))
        .withColumns(bitmap_words)
        .select("place_id", *place_columns, *bitmap_words)
    )
    rows = lookup_join(
        votes.where(build_pushdown_predicate(inlined_rows)).withColumns(
            strip_columns(*VOTE_TEXT_COLUMNS)
        ),
        matched_places,
        ["place_id"],
    )
    matched_votes = explode_bits(
        rows,
        intersection(list(map(F.col, bitmap_words)), *map(bitmaps.get, VOTE_FILTERS)),
        "_number",
    )
    selection_ids = F.from_json(
        F.lit(json.dumps([row.selection_id for row in inlined_rows])), "array<bigint>"
    )
    return matched_votes.select(
        *votes.columns,
        F.get(selection_ids, "_number").alias("selection_id"),
        *place_columns,
    )


def match_votes(
    votes: DataFrame, selection_places: DataFrame, *place_columns: str
) -> DataFrame:
    """Return the trimmed vote rows matching the place and vote filters of each (parsed selection, place) pair."""
    filter_columns = [f"wanted_{name}" for name in VOTE_FILTERS]
    selection_places = selection_places.select(
        "selection_id", "place_id", *place_columns, *filter_columns
    )
    trimmed_votes = votes.withColumns(strip_columns(*VOTE_TEXT_COLUMNS))
    return lookup_join(
        trimmed_votes,
        selection_places,
        ["place_id"],
        condition=matches_filters(VOTE_FILTERS),
    ).drop(*filter_columns)


def _all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, F.lit(True))
