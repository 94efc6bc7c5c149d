"""Data quality checks for duplicates and for distinct entities that are incorrectly merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import match_key, repair_misdecoded, strip, strip_columns
from tallymap.model import PLACE_KEY, PLACE_SPELLING, RESULT_LINE, VOTE_COLUMNS
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize
from tallymap.star.facts import VOTE_TEXT_COLUMNS
from tallymap.star.linking import with_place_key


def place_conflicts(raw_places: DataFrame) -> DataFrame:
    """Return the place keys that are listed with more than one address or zone.

    ``same_file`` is true when a single file has conflicting addresses, which suggests two buildings, not a relocation.
    """
    keyed = (
        with_place_key(raw_places)
        .withColumn("address", match_key("address"))
        .replace("", None, "address")
    )
    per_file = keyed.groupBy(*PLACE_KEY, "source_file").agg(
        (F.min("address") != F.max("address")).alias("differ")
    )
    same_file = per_file.groupBy(*PLACE_KEY).agg(
        (F.count_if("differ") > 0).alias("same_file")
    )
    place_counts = keyed.groupBy(*PLACE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("address").alias("n_addresses"),
        F.count_distinct("zone").alias("n_zones"),
    )
    return place_counts.where(F.greatest("n_addresses", "n_zones") > 1).join(
        same_file, list(PLACE_KEY)
    )


def find_duplicate_files(raw_votes: DataFrame) -> DataFrame:
    """Return one row per vote file. For duplicates, ``copy_of`` names the first file with the same multiset of records.

    Files are fingerprinted by row count, vote total and two independent sums of 64-bit record hashes. The sums are
    order-independent and partially aggregated before the shuffle, so the records themselves are never shuffled.
    """
    fields = (*VOTE_COLUMNS, *PLACE_SPELLING)
    # xxhash64 skips nulls, so also hash a bitmask of the null fields.
    null_mask = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(fields)
    )
    hashes = {
        "forward": F.xxhash64(null_mask, *fields),
        "backward": F.xxhash64(F.lit(1), *reversed(fields), null_mask),
    }
    file_stats = materialize(
        raw_votes.groupBy("source_file").agg(
            F.count("*").alias("vote_rows"),
            sum_or_zero("votes").alias("votes"),
            *(
                F.sum(value.cast("decimal(28,0)")).alias(name)
                for name, value in hashes.items()
            ),
        )
    )
    fingerprint_columns = ["vote_rows", "votes", *hashes]
    originals = file_stats.groupBy(*fingerprint_columns).agg(
        F.min("source_file").alias("original")
    )
    return lookup_join(file_stats, originals, fingerprint_columns).select(
        "source_file",
        "vote_rows",
        "votes",
        F.nullif("original", "source_file").alias("copy_of"),
    )


def merge_misdecoded_candidates(raw_votes: DataFrame) -> DataFrame:
    """Sum votes per candidate after repairing misdecoded names, with counts of merged spellings and repaired rows."""
    by_spelling = raw_votes.groupBy(*RESULT_LINE).agg(
        F.count("*").alias("n_rows"), F.sum("votes").alias("votes")
    )
    repaired = by_spelling.withColumns(
        {
            "office": strip("office"),
            "spelling": strip("candidate"),
            "candidate": repair_misdecoded(strip("candidate")),
        }
    )
    return repaired.groupBy(*RESULT_LINE).agg(
        F.count_distinct("spelling").alias("n_spellings"),
        sum_or_zero(
            F.when(F.col("spelling") != F.col("candidate"), F.col("n_rows"))
        ).alias("repaired_rows"),
        sum_or_zero("votes").alias("votes"),
    )


def find_namesakes(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Find candidate names that map to multiple ballot numbers within a municipality, year and office."""
    municipalities = places.select(
        "place_id", strip("municipality").alias("municipality")
    ).dropna()
    name_key = ("municipality", *RESULT_LINE)
    votes_by_number = (
        lookup_join(
            votes.dropna(subset=[*RESULT_LINE, "candidate_number"]),
            municipalities,
            ["place_id"],
        )
        .withColumns(strip_columns(*VOTE_TEXT_COLUMNS))
        .groupBy(*name_key, "candidate_number")
        .agg(sum_or_zero("votes").alias("votes"))
    )
    window = Window.partitionBy(*name_key)
    totals = {
        "name_votes": F.sum("votes").over(window),
        "n_numbers": F.count_if(F.col("candidate") != "").over(window),
    }
    return votes_by_number.withColumns(totals).where(F.col("n_numbers") > 1)


def office_mismatches(votes: DataFrame) -> DataFrame:
    """Return the ballot boxes whose vote totals differ between offices, with the lowest and highest totals."""
    box_key = ("place_id", "year", "round", "section")
    office_totals = (
        votes.dropna(subset=[*box_key, "office"])
        .groupBy(*box_key, strip("office").alias("office"))
        .agg(sum_or_zero("votes").alias("votes"))
    )
    box_stats = office_totals.groupBy(*box_key).agg(
        F.count("*").alias("n_offices"),
        F.min_by("office", F.struct("votes", "office")).alias("min_office"),
        F.min("votes").alias("min_votes"),
        F.min_by("office", F.struct(-F.col("votes"), "office")).alias("max_office"),
        F.max("votes").alias("max_votes"),
    )
    return box_stats.where(F.col("min_votes") != F.col("max_votes"))
