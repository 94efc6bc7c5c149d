"""Versioned Parquet tables with atomic writes: an interrupted job never leaves a table partially updated."""

import posixpath
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymap import storage
from tallymap.operators.scratch import resolve_shared_uri
from tallymap.sinks.buckets import Buckets, unused_table_name
from tallymap.sinks.versions import Versions


class Table:
    """A table stored as ``name`` under ``folder``. Each write commits a version listing the active Parquet folders.

    Write methods accept JSON-serializable ``metadata``, which ``noted`` returns until a later write overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._versions = Versions(storage.uri(resolve_shared_uri(spark, folder), name))

    def exists(self) -> bool:
        return self._versions.current() is not None

    def noted(self, name: str) -> Any:
        return self._versions.noted(name)

    def parts(self) -> list[str]:
        """Return the Parquet folders that make up the table, relative to its root."""
        return self.noted("parts") or []

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not change the returned DataFrame."""
        root = self._versions.root
        version = self._versions.current()
        if version is None:
            raise FileNotFoundError(f"No table has been written to {root}")
        schema = StructType.fromJson(version.note["schema"])
        parts = sorted(storage.uri(root, part) for part in version.note["parts"]) or [
            version.folder
        ]
        columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
        if version.note.get("bucketed_as"):
            buckets = Buckets(*version.note["buckets"])
            return buckets.read(
                self.spark, version.note["bucketed_as"], schema, parts
            ).select(*columns)
        scans = []
        for parent, folders in groupby(parts, posixpath.dirname):
            options = {} if parent == root else {"basePath": parent}
            scans.append(
                self.spark.read.schema(schema).options(**options).parquet(*folders)
            )
        return reduce(DataFrame.unionByName, scans).select(*columns)

    def replace(
        self,
        df: DataFrame,
        *,
        buckets: Buckets | None = None,
        bloom_filters: Sequence[str] = (),
        page_rows: int | None = None,
        catalog_name: str | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read back the new version.

        ``buckets`` applies to partitioned tables. ``bloom_filters`` lists columns whose equality filters should skip
        row groups regardless of sort order. ``page_rows`` caps the rows per Parquet page, the smallest skippable unit.
        ``catalog_name`` also registers the new version as an external table; the name must not already be in use.
        """
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom_filters
        }
        options |= {"parquet.page.row.count.limit": str(page_rows)} if page_rows else {}
        version_dir, new_parts = self._write(df, buckets, options, catalog_name)
        self._commit(version_dir, df, new_parts, metadata, buckets)
        return self.read()

    def replace_partitions(self, df: DataFrame, **metadata: Any) -> None:
        """Atomically overwrite the partitions present in ``df`` without rewriting the others."""
        if not self.partition_by:
            raise ValueError("The table is not partitioned.")
        buckets = self.noted("buckets") and Buckets(*self.noted("buckets"))
        version_dir, new_parts = self._write(df, buckets)
        replaced_partitions = {posixpath.basename(part) for part in new_parts}
        unchanged_parts = [
            part
            for part in self.parts()
            if posixpath.basename(part) not in replaced_partitions
        ]
        self._commit(version_dir, df, unchanged_parts + new_parts, metadata, buckets)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        version_dir, new_parts = self._write(df)
        self._commit(version_dir, df, self.parts() + new_parts, metadata)

    def _write(
        self,
        df: DataFrame,
        buckets: Buckets | None = None,
        options: dict[str, str] | None = None,
        catalog_name: str | None = None,
    ) -> tuple[str, list[str]]:
        version_dir = self._versions.draft()
        writer = buckets.writer(df) if buckets else df.write
        writer = writer.format("parquet").options(path=version_dir, **options or {})
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        if catalog_name:
            writer.saveAsTable(catalog_name)
        elif buckets:
            writer.saveAsTable(name := unused_table_name())
            self.spark.sql(f"DROP TABLE {name}")
        else:
            writer.save()
        version = posixpath.basename(version_dir)
        if not self.partition_by:
            return version_dir, [version]
        return version_dir, [
            f"{version}/{name}"
            for name in storage.list_folder(version_dir)
            if "=" in name
        ]

    def _commit(
        self,
        version_dir: str,
        df: DataFrame,
        parts: list[str],
        metadata: dict[str, Any],
        buckets: Buckets | None = None,
    ) -> None:
        previous = self._versions.current()
        metadata = {
            **(previous.note if previous else {}),
            **metadata,
            "schema": df.schema.jsonValue(),
            "parts": parts,
        }
        is_balanced = (
            buckets
            and parts
            and buckets.are_even(
                [storage.uri(self._versions.root, part) for part in parts]
            )
        )
        metadata |= {
            "buckets": buckets,
            "bucketed_as": unused_table_name() if is_balanced else None,
        }
        self._versions.commit(version_dir, **metadata)
