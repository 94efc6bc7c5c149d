"""Read-only data quality reports on the raw inputs and the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tallymap import datasets
from tallymap.functions.geo import COORDINATES, has_coordinates, is_mappable
from tallymap.model import LINEAGE_COLUMNS
from tallymap.quality import duplicates, links


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a place or municipality name to the normalized key used to join votes to places."""
    return links.spelling_dictionary(*datasets.read_deliveries(spark, data_dir))


def parse_place_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed place's parsed coordinates, with flags for whether they are present and mappable."""
    places = datasets.read_listed_places(spark, data_dir)
    return places.select(
        *LINEAGE_COLUMNS,
        *COORDINATES,
        has_coordinates().alias("has_point"),
        is_mappable().alias("mappable")
    )


def link_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw votes by year and municipality, counting those matched to a place and those dropped."""
    return links.reconcile(*datasets.read_deliveries(spark, data_dir))


def unmatched_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the place names in vote files that match no listed place, ranked by dropped votes in descending order."""
    return links.unmatched_place_keys(*datasets.read_deliveries(spark, data_dir))


def fuzzy_link_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest listed name in the same municipality for each unmatched place name."""
    return links.suggest_by_spelling(*datasets.read_deliveries(spark, data_dir))


def link_losses_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many votes each candidate loses to unmatched place names, and how many fuzzy matching recovers."""
    return links.recoverable_votes(*datasets.read_deliveries(spark, data_dir))


def merged_place_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that are merged in the dimension table despite conflicting addresses or zones."""
    return duplicates.place_conflicts(datasets.read_listed_places(spark, data_dir))


def repeated_vote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vote files that were delivered under different names and are therefore double-counted."""
    return duplicates.find_duplicate_files(
        datasets.read_delivered_votes(spark, data_dir)
    )


def repair_misdecoded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge candidate totals that are split across spellings because some files were decoded as cp1250."""
    return duplicates.merge_misdecoded_candidates(
        datasets.read_delivered_votes(spark, data_dir)
    )


def candidate_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct candidates whose votes are combined in result tables because they share a name."""
    return duplicates.find_namesakes(*datasets.read_star_schema(spark, data_dir))


def section_office_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ballot boxes whose vote totals differ between offices, a sign of missing or duplicate rows."""
    return duplicates.office_mismatches(datasets.votes(spark, data_dir))
