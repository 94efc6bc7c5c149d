"""Cluster polling places by first-round party vote share."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import party
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize, materialize_with_metric
from tallymap.star.facts import valid_votes, votes_by_party

# k-means|| initialization samples centroids in a few steps, but needs more when most profiles are alike.
_KMEANS_INIT_STEPS = (2, 8, 32)
_PLACES_PER_TASK = 20_000
MAX_ITERATIONS = 1000


def cluster_places(votes: DataFrame, n_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Run k-means and return ``(place_id, votes, cluster, distance)``, with distance to the cluster's mean profile."""
    party_votes = (
        valid_votes(votes)
        .where(F.col("round") == 1)
        .groupBy("place_id", party().alias("party"))
        .agg(F.sum("votes").alias("votes"))
    )
    places = party_votes.groupBy("place_id").agg(
        votes_by_party().alias("parties"), F.sum("votes").alias("votes")
    )
    places, n_places = materialize_with_metric(places, F.count("*"))
    parties = sorted(
        row[0]
        for row in places.select(F.explode(F.map_keys("parties"))).distinct().collect()
    )
    if not parties:
        return places.select(
            "place_id", "votes", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    shares = F.array(
        *(
            F.zeroifnull(F.try_element_at("parties", F.lit(number))) / F.col("votes")
            for number in parties
        )
    )
    # Centroid initialization depends on partitioning and row order, so make both deterministic.
    profiles = materialize(
        places.repartition(n_places // _PLACES_PER_TASK + 1, "place_id")
        .sortWithinPartitions("place_id")
        .select("place_id", "votes", shares.alias("profile"))
        .withColumn("features", array_to_vector(F.col("profile")))
    )
    clustered = _fit_kmeans(profiles, n_clusters, seed).transform(profiles)
    centroid = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(len(parties)))
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.round(
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)), 12
    )
    with_centroids = lookup_join(
        clustered, clustered.groupBy("cluster").agg(centroid.alias("mean")), ["cluster"]
    )
    return with_centroids.select(
        "place_id", "votes", "cluster", distance.alias("distance")
    )


def _fit_kmeans(profiles: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
        predictionCol="cluster",
    )
    for init_steps in _KMEANS_INIT_STEPS:
        model = kmeans.setInitSteps(init_steps).fit(profiles)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            n_nonempty == n_clusters
            or n_nonempty == profiles.select("profile").distinct().count()
        ):
            break
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The clusters did not converge in {MAX_ITERATIONS} iterations."
        )
    return model
