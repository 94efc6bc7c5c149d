"""Model training and inference jobs. All jobs are seeded for reproducibility."""

from pyspark.sql import DataFrame, SparkSession

from tallymap import datasets, storage
from tallymap.learning import matcher, profiles, runoffs
from tallymap.learning.matcher import Matcher
from tallymap.operators.scratch import output_folder


def learn_link_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return out-of-fold scores for labelled name pairs, and save a model trained on all pairs as ``matcher``."""
    examples = matcher.build_training_examples(datasets.link_labels(spark, data_dir))
    Matcher.fit(examples).save(storage.uri(output_folder(spark, target), "matcher"))
    return matcher.score_out_of_fold(examples)


def learn_place_links(
    spark: SparkSession, data_dir: str, saved_matcher: str | None = None
) -> DataFrame:
    """Link abbreviated and misspelled place names with a trained matcher to recover votes dropped during loading."""
    if saved_matcher:
        model = Matcher.load(saved_matcher)
    else:
        model = Matcher.fit(
            matcher.build_training_examples(datasets.link_labels(spark, data_dir))
        )
    return matcher.suggest_links(*datasets.read_deliveries(spark, data_dir), model)


def cluster_voting_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group polling places into five clusters by party vote share."""
    return profiles.cluster_places(datasets.votes(spark, data_dir))


def predict_runoff_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ballot box's runoff shares out of sample from its first-round results."""
    return runoffs.predict_shares(datasets.votes(spark, data_dir))


def estimate_vote_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote transfer rates between first-round and runoff choices from ballot box results."""
    return runoffs.estimate_transfer_rates(datasets.votes(spark, data_dir))
