"""Migrating results that exist only as verbose trees to the compact format that the dashboard loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap import model, storage
from tallymap.functions.text import folder_name, strip_columns
from tallymap.model import COMPACT_TREE, VERBOSE_TREE
from tallymap.operators.ordering import with_rank
from tallymap.operators.scratch import materialize, staged
from tallymap.publishing.documents import Totals, compact_tree
from tallymap.publishing.exports import MANIFEST
from tallymap.publishing.site import Site
from tallymap.sinks.files import write_whole_files
from tallymap.sinks.tables import Table
from tallymap.sinks.trees import Tree
from tallymap.sources import trees
from tallymap.sources.files import FileSet
from tallymap.star.facts import ENTRY_KEY


def migrate_trees(
    published_files: FileSet, target: str, places_per_file: int = model.PLACES_PER_FILE
) -> FileSet:
    """Convert each folder's verbose trees to compact shards and a manifest, and return the shards.

    All folders are released together in the ``site`` subfolder of ``target``. Each entry becomes one tuple, without
    aggregation. Files that are not a single valid JSON array are skipped and listed in the table ``invalid_files``.
    """
    site = Site(published_files.spark, storage.uri(target, "site"))
    draft = site.versions.draft()
    with staged(
        trees.read_runs(
            published_files.where(trees.is_named(model.VERBOSE_FILE)), VERBOSE_TREE
        )
    ) as runs:
        Table(site.spark, target, "invalid_files").replace(
            runs.where(F.isnull("elements")).select("file_path")
        )
        tree = _compact_tree(runs)
        documents = with_rank(
            tree.documents().withColumn("folder", F.col("identity.folder")),
            ["identity"],
            ["folder"],
        )
        shard_name = F.format_string(
            model.SHARD_FILE, F.expr(f"(position - 1) div {places_per_file} + 1")
        )
        sharded_docs = documents.withColumn("file_name", _in_folder(shard_name)).drop(
            "position", "group_rows"
        )
        shards = tree.write(sharded_docs, ["identity"], F.col("file_name"), draft)
        manifests = _write_manifests(
            runs.select(folder_name("file_path").alias("folder")), shards, draft
        )
    written_files = shards.withColumn("shape", F.lit(COMPACT_TREE.name)).unionByName(
        manifests, allowMissingColumns=True
    )
    return site.open(
        site.release(draft, written_files).where(F.col("shape") == COMPACT_TREE.name)
    )


def _compact_tree(runs: DataFrame) -> Tree:
    """Build a compact tree, treating each verbose document as a place.

    The place id is the file path and position, so merged places take their attributes from the first document.
    """
    documents = trees.documents_of(runs, VERBOSE_TREE).withColumn(
        "place_id", F.struct("file_path", "place_pos")
    )
    places = materialize(
        documents.drop("sections").withColumn("folder", folder_name("file_path"))
    )
    entries = trees.flatten(documents, VERBOSE_TREE, number_entries=True).withColumns(
        strip_columns("section")
    )
    votes = entries.select(*ENTRY_KEY, "votes", "section_pos", "entry_pos")
    return compact_tree(Totals.of_rows(places, votes), "folder")


def _write_manifests(folders: DataFrame, shards: DataFrame, draft: str) -> DataFrame:
    shard_counts = shards.groupBy(folder_name("file_name").alias("folder")).count()
    payload = F.format_string(
        f'{{"{model.MANIFEST_KEY}": %d}}', F.zeroifnull("count")
    ).cast("binary")
    manifests = folders.distinct().join(shard_counts, "folder", "left")
    files = manifests.select(
        F.lit(MANIFEST),
        _in_folder(F.lit(model.MANIFEST_FILE)),
        payload,
        F.lit(None).cast("string"),
    )
    return write_whole_files(
        files.toDF("shape", "file_name", "data", "error"), draft, report_errors=False
    )


def _in_folder(file_name: Column) -> Column:
    return F.concat_ws("/", F.nullif("folder", F.lit("")), file_name)
