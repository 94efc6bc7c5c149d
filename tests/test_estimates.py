"""Check that the approximate jobs match exact results within their documented error bounds."""

import math

import pytest

from tallymap.analysis import estimates
from tallymap.sinks.tables import Table
from tallymap.specs import expand
from tests.expectations import connect_duckdb, rows


def query_exact_results(folder, query, n_keys):
    return {
        row[:n_keys]: row[n_keys:]
        for row in connect_duckdb(folder).sql(expand(query)).fetchall()
    }


def test_high_cardinality_distinct_estimates_ignore_duplicates(spark):
    places = spark.range(100_000).selectExpr(
        "id AS place_id", "string(id % 50) AS municipality"
    )
    votes = places.selectExpr(
        "place_id",
        "2020 AS year",
        "'X' AS office",
        "1 AS section",
        "'ANA' AS candidate",
    )
    baseline = estimates.estimate_distinct_counts(places, votes.coalesce(1)).first()
    with_duplicates = estimates.estimate_distinct_counts(
        places, votes.union(votes.repartition(5))
    ).first()
    assert (
        baseline[3:]
        == with_duplicates[3:]
        == pytest.approx((50, 100_000, 100_000, 1), rel=0.05)
    )
