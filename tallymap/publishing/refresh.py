"""Incremental refresh of the per-municipality export after one election year's data is reissued."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.text import file_name, match_key
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize, staged
from tallymap.publishing.documents import Totals
from tallymap.publishing.exports import (
    municipality_file,
    write_municipalities,
    write_municipality_list,
)
from tallymap.publishing.site import Site
from tallymap.star.facts import ENTRY_KEY, municipality_keys
from tallymap.star.linking import link_votes, place_index

_COLUMNS = ("municipality_key", *ENTRY_KEY, "votes")


def refresh_municipalities(
    places: DataFrame,
    votes: DataFrame,
    incoming_votes: DataFrame,
    year: int,
    site: Site,
) -> DataFrame:
    """Republish the files of municipalities whose results changed in the reissued data for ``year``.

    Incoming rows for that year that match a place replace all of their municipality's existing rows for the year.
    Returns one row per municipality with counts of added, removed and changed entries. Only that year is compared,
    and the files of other municipalities remain in earlier versions of the site.
    """
    is_year = F.col("year").eqNullSafe(year)
    keys = municipality_keys(places)
    with staged(
        link_votes(incoming_votes.where(is_year), place_index(places)).select(*_COLUMNS)
    ) as updates:
        update_keys = updates.select(
            "municipality_key", F.lit(True).alias("is_covered")
        ).distinct()
        existing = lookup_join(
            votes,
            lookup_join(keys, update_keys, ["municipality_key"], "left"),
            ["place_id"],
        )
        is_replaced = is_year & F.isnotnull("is_covered")
        replaced, retained = (
            existing.where(condition).select(*_COLUMNS)
            for condition in (is_replaced, ~is_replaced)
        )

        published_keys = (
            votes.select("place_id")
            .distinct()
            .join(keys, "place_id")
            .select("municipality_key")
            .distinct()
        )
        report = materialize(
            published_keys.join(
                _compare_entries(replaced, updates), "municipality_key", "full"
            )
            .where(F.col("municipality_key") != "")
            .fillna(0)
            .withColumn(
                "rewritten", F.greatest("n_added", "n_removed", "n_changed") > 0
            )
        )
        _rewrite_municipality_files(places, retained.unionByName(updates), report, site)
    return report


def _compare_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the entries added, removed and changed between ``old`` and ``new`` for each municipality."""
    combined = old.withColumn("old", F.zeroifnull("votes")).unionByName(
        new.withColumn("new", F.zeroifnull("votes")), allowMissingColumns=True
    )
    entries = combined.groupBy("municipality_key", *ENTRY_KEY).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    return entries.groupBy("municipality_key").agg(
        F.count_if(F.isnull("old")).alias("n_added"),
        F.count_if(F.isnull("new")).alias("n_removed"),
        F.count_if(F.col("old") != F.col("new")).alias("n_changed"),
    )


def _rewrite_municipality_files(
    places: DataFrame, votes: DataFrame, report: DataFrame, site: Site
) -> None:
    """Rewrite the files of changed municipalities and release a new site version.

    Municipalities whose names differ only in punctuation share a file, so they are rewritten together.
    """
    files = report.groupBy(
        municipality_file("municipality_key").alias("file_name")
    ).agg(
        F.min("municipality_key").alias("municipality"),
        F.bool_or("rewritten").alias("rewritten"),
    )
    places_with_file = places.withColumn(
        "file_name", municipality_file(match_key("municipality"))
    )
    affected = lookup_join(
        places_with_file,
        files.where("rewritten").select("file_name"),
        ["file_name"],
        "left_semi",
    )
    votes = lookup_join(votes, affected.select("place_id"), ["place_id"], "left_semi")
    draft = site.versions.draft()
    unchanged_files = None
    tree_files, _ = write_municipalities(Totals.of_star(affected, votes), draft)
    written_files = tree_files.unionByName(write_municipality_list(files, draft))
    if site.is_released():
        current_index = site.index().withColumn("file_name", file_name("path"))
        unchanged_files = materialize(
            current_index.join(written_files, ["shape", "file_name"], "left_anti").drop(
                "file_name"
            )
        )
    site.release(draft, written_files, unchanged_files)
