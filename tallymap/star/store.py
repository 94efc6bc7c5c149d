"""A star schema stored in a folder and optionally registered in the Spark catalog."""

import uuid
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession

from tallymap import storage
from tallymap.model import VOTE_COLUMNS
from tallymap.sinks.buckets import Buckets, sql_literal
from tallymap.sinks.tables import Table
from tallymap.star.constraints import require_keys
from tallymap.star.dimension import build_dimension
from tallymap.star.facts import VOTE_DETAIL_SQL
from tallymap.star.linking import link_votes, place_index

DETAIL_VIEW = "vote_detail"


class Star:
    """The ``places`` and ``votes`` tables in ``folder``. The fact table is partitioned by year, bucketed by place."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = storage.uri(folder)
        self.places = Table(spark, folder, "places")
        self.votes = Table(spark, folder, "votes", partition_by="year")

    def exists(self) -> bool:
        return self.places.exists() and self.votes.exists()

    def load_id(self) -> str | None:
        """Return the load id shared by both tables, or None if no load ran or it stopped between the two writes."""
        load_id = self.places.noted("load_id")
        return load_id if load_id == self.votes.noted("load_id") else None

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Read the dimension and fact tables. Raise if their load ids differ, since each load reassigns place ids."""
        if self.places.noted("load_id") != self.votes.noted("load_id"):
            raise RuntimeError(
                f"The two tables of {self.folder} come from different loads; load both again."
            )
        return self.places.read(), self.votes.read()

    def replace(
        self, places: DataFrame, votes: DataFrame, n_rows: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite both tables with rows that already have ids. An upper bound ``n_rows`` avoids counting votes."""
        load_id = uuid.uuid4().hex
        return self.places.replace(places, load_id=load_id), self.replace_votes(
            votes, n_rows, load_id=load_id
        )

    def replace_votes(
        self, votes: DataFrame, n_rows: int | None = None, **options: Any
    ) -> DataFrame:
        """Overwrite the fact table. Bucketing shuffles it once here, so later aggregations by place need no shuffle."""
        buckets = Buckets.for_rows(
            self.spark, "place_id", votes.count() if n_rows is None else n_rows
        )
        return self.votes.replace(votes, buckets=buckets, **options)

    def load(
        self,
        listings: DataFrame,
        incoming_votes: DataFrame,
        *,
        keep: tuple[str, ...] = (),
        load_id: str | None = None,
        namespace: str | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite both tables: build the dimension from ``listings``, then link ``incoming_votes`` to it.

        Unmatched votes are dropped and duplicates are retained. ``keep`` lists extra columns for the fact table.
        """
        load_id = load_id or uuid.uuid4().hex
        places_name, votes_name = (
            namespace and _name(namespace, table) for table in ("places", "votes")
        )
        places = self.places.replace(
            build_dimension(listings), catalog_name=places_name, load_id=load_id
        )
        observation = Observation()
        fact = link_votes(
            incoming_votes, place_index(places), counter=observation
        ).select(*keep, "place_id", *VOTE_COLUMNS)
        return places, self.replace_votes(
            fact, observation.get["n_linked"], catalog_name=votes_name, load_id=load_id
        )

    def reload(
        self, listings: DataFrame, incoming_votes: DataFrame, namespace: str
    ) -> tuple[DataFrame, DataFrame]:
        """Drop the star schema from the catalog ``namespace``, reload and validate it, and recreate its detail view.

        No step depends on state from an earlier run, so an interrupted run can safely be retried.
        """
        self.create_namespace(namespace)
        drop_star(self.spark, namespace)
        places, votes = self.load(listings, incoming_votes, namespace=namespace)
        require_keys(places, votes)
        create_detail_view(self.spark, namespace)
        return places, votes

    def create_namespace(self, namespace: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_name(namespace)} LOCATION {sql_literal(self.folder)}"
        )


def create_detail_view(spark: SparkSession, namespace: str) -> None:
    query = VOTE_DETAIL_SQL.format(
        places=_name(namespace, "places"), votes=_name(namespace, "votes")
    )
    spark.sql(f"CREATE OR REPLACE VIEW {_name(namespace, DETAIL_VIEW)} AS {query}")


def drop_star(spark: SparkSession, namespace: str) -> None:
    """Drop the fact and dimension tables and their dependent views in ``namespace``, if they exist.

    Spark has no ``DROP ... CASCADE``, so a view is treated as dependent if it fails to resolve because a dropped
    relation is missing. Other views are kept. The tables are external, so their data files are not deleted.
    """
    dropped = {
        _name(namespace, relation).lower()
        for relation in (DETAIL_VIEW, "votes", "places")
    }
    spark.sql(f"DROP VIEW IF EXISTS {_name(namespace, DETAIL_VIEW)}")
    for table in ("votes", "places"):
        spark.sql(f"DROP TABLE IF EXISTS {_name(namespace, table)}")
    views = (
        spark.sql(f"SHOW VIEWS IN {_name(namespace)}")
        .where("NOT isTemporary")
        .collect()
    )
    missing_by_view = {
        name: _missing_relation(spark, name)
        for name in (_name(namespace, row.viewName) for row in views)
    }
    while dependent_views := [
        view
        for view, relation in missing_by_view.items()
        if relation in dropped and view.lower() not in dropped
    ]:
        for view in dependent_views:
            spark.sql(f"DROP VIEW {view}")
            dropped.add(view.lower())


def _missing_relation(spark: SparkSession, view: str) -> str | None:
    """Return the namespace-qualified name of the missing relation that ``view`` references, if any."""
    try:
        spark.table(view)
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            parts = [
                view.rpartition(".")[0],
                *error.getMessageParameters()["relationName"].split("."),
            ]
            return ".".join(parts[-2:]).lower()
    return None


def _name(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)
