"""Approximate aggregations using sketches and sampling, each with a stated error."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import party
from tallymap.functions.numbers import sum_or_zero
from tallymap.functions.text import strip, strip_columns
from tallymap.model import CONTEST, RESULT_LINE
from tallymap.operators.heavy_hitters import heavy_hitters
from tallymap.operators.joins import lookup_join
from tallymap.operators.ordering import with_rank
from tallymap.star.facts import VOTE_TEXT_COLUMNS, valid_votes

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
SAMPLE_RATE_DENOMINATOR = 20
MIN_SAMPLE_SIZE = 100
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 512
_BOX_KEYS = (*CONTEST, "place_id", "section")


def estimate_distinct_counts(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Estimate distinct counts of municipalities, places, sections and candidates per year and office, in one pass.

    The theta sketches are exact up to 16,384 values and have a standard error of 0.8% beyond that. They are merged
    in two stages, so that no single task has to merge the sketches from every partition.
    """
    count_exprs = {
        "n_municipalities": F.when(
            F.col("municipality") != "", F.xxhash64("municipality")
        ),
        "n_places": F.col("place_id"),
        "n_sections": F.when(F.isnotnull("section"), F.xxhash64("place_id", "section")),
        "n_candidates": F.when(F.col("candidate") != "", F.xxhash64("candidate")),
    }
    sketches = (
        F.theta_sketch_agg(expr, _SKETCH_BITS).alias(name)
        for name, expr in count_exprs.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in count_exprs
    )
    municipalities = places.select(
        "place_id", strip("municipality").alias("municipality")
    )
    return (
        lookup_join(
            votes.dropna(subset=["year", "office"]), municipalities, ["place_id"]
        )
        .withColumns(
            {
                **strip_columns(*VOTE_TEXT_COLUMNS),
                "merger": F.spark_partition_id() % _SKETCH_MERGE_GROUPS,
            }
        )
        .groupBy("year", "office", "merger")
        .agg(F.count("*").alias("vote_rows"), *sketches)
        .groupBy("year", "office")
        .agg(F.sum("vote_rows").alias("vote_rows"), *estimates)
    )


def estimate_box_size_quantiles(votes: DataFrame) -> DataFrame:
    """Estimate the distribution of votes per ballot box in each contest. Quantile rank error is at most 0.1%."""
    complete_rows = votes.dropna(subset=list(_BOX_KEYS)).withColumns(
        strip_columns("office")
    )
    box_sizes = complete_rows.groupBy(*_BOX_KEYS).agg(
        sum_or_zero("votes").alias("size")
    )
    quantiles = F.percentile_approx("size", list(QUANTILES.values()), accuracy=1000)
    return box_sizes.groupBy(*CONTEST).agg(
        F.count("*").alias("n_boxes"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_leading_candidates(raw_votes: DataFrame) -> DataFrame:
    """Find the heavy hitters among candidate names, using a threshold of 1% of the votes per year and office."""
    rows = (
        raw_votes.where(F.col("votes") > 0)
        .dropna(subset=list(RESULT_LINE))
        .withColumns(strip_columns(*VOTE_TEXT_COLUMNS))
    )
    leading_candidates = heavy_hitters(
        rows, ["year", "office"], "candidate", "votes", share=0.01
    )
    return leading_candidates.withColumnsRenamed(
        {"amount": "est_votes", "total": "total_votes"}
    )


def sample_ballot_boxes(votes: DataFrame, seed: int = 0) -> DataFrame:
    """Draw a simple random sample of each contest's ballot boxes, with ``n_boxes`` and ``n_sampled``.

    Boxes are ranked by a seeded hash, so the sample is deterministic for the same data and seed.
    """
    boxes = (
        valid_votes(votes)
        .select(*_BOX_KEYS)
        .distinct()
        .withColumn("lot", F.xxhash64(F.lit(seed), *_BOX_KEYS))
    )
    n_boxes = F.col("group_rows")
    n_sampled = F.least(
        n_boxes,
        F.greatest(F.ceil(n_boxes / SAMPLE_RATE_DENOMINATOR), F.lit(MIN_SAMPLE_SIZE)),
    )
    sampled_boxes = with_rank(boxes, ["lot", "place_id", "section"], CONTEST).where(
        F.col("position") <= n_sampled
    )
    return sampled_boxes.select(
        *_BOX_KEYS, n_boxes.alias("n_boxes"), n_sampled.alias("n_sampled")
    )


def estimate_party_shares(votes: DataFrame, sample: DataFrame) -> DataFrame:
    """Estimate each party's vote share from the boxes in ``sample``. A party with votes only outside it gets 0."""
    vote_rows = lookup_join(
        valid_votes(votes), sample, _BOX_KEYS, "left", null_safe=True
    )
    size_columns = ("n_boxes", "n_sampled")
    party_totals = vote_rows.groupBy(*CONTEST, party().alias("party")).agg(
        sum_or_zero(F.when(F.isnotnull("n_sampled"), F.col("votes"))).alias("votes"),
        *(F.max(name).alias(name) for name in size_columns),
    )
    contest_window = Window.partitionBy(*CONTEST)
    return party_totals.select(
        *CONTEST,
        "party",
        *(F.max(name).over(contest_window).alias(name) for name in size_columns),
        (F.col("votes") / F.sum("votes").over(contest_window)).alias("est_share"),
    )
