"""Loading CSV files into the star schema, publishing it as a site, and restoring it from published shards."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import datasets, storage
from tallymap.functions.geo import COORDINATES
from tallymap.functions.numbers import parse_integer
from tallymap.ingest.conversion import load_decoded_files
from tallymap.ingest.records import PLACES, VOTES, FileKind, is_csv_in
from tallymap.model import COMPACT_TREE, PLACE_COLUMNS, PLACE_KEY, VOTE_COLUMNS
from tallymap.operators.joins import lookup_join
from tallymap.operators.ordering import with_rank
from tallymap.operators.parallel import run_concurrently
from tallymap.operators.scratch import materialize, staged
from tallymap.publishing import audits
from tallymap.publishing.documents import Totals, compact_tree
from tallymap.publishing.exports import publish_tree
from tallymap.publishing.site import Site, superseded_folders, version_folder
from tallymap.sinks.tables import Table
from tallymap.sources import trees
from tallymap.sources.csv_files import get_scan_errors
from tallymap.sources.files import FileSet
from tallymap.star.constraints import require_keys
from tallymap.star.linking import listed_keys, totals_by_place_key
from tallymap.star.store import Star

SITE = "site"
_DOCUMENT_KEY = ("municipality", "place_name", "neighborhood", "zone")
_LINEAGE_RENAMES = {"file_path": "source_file", "record_no": "line_no"}


def load_folders(
    spark: SparkSession, places_folder: str, votes_folder: str, target: str
) -> Star:
    """Overwrite the star schema in ``target`` from the ``*.csv`` files in the place and vote folders."""
    places, votes = (
        datasets.folder(spark, path).where(is_csv_in())
        for path in (places_folder, votes_folder)
    )
    return load_files(places, votes, target)


def load_files(place_files: FileSet, vote_files: FileSet, target: str) -> Star:
    """Overwrite the star schema in ``target`` from UTF-8 CSV files, parsing each file once.

    Unreadable files and oversized records are skipped and listed in the table ``rejected_files``. If there are no
    place files or no vote files, the load fails before anything is overwritten.
    """

    def parse_files(kind: FileKind, files: FileSet) -> tuple[DataFrame, DataFrame]:
        scan = stack.enter_context(staged(kind.scan(files)))
        if scan.isEmpty():
            raise FileNotFoundError(f"There is no CSV file of {kind.name} to load.")
        return kind.records(scan), get_scan_errors(scan).withColumn(
            "kind", F.lit(kind.name)
        )

    star = Star(place_files.spark, target)
    with ExitStack() as stack:
        parsed = run_concurrently(
            star.spark,
            partial(parse_files, PLACES, place_files),
            partial(parse_files, VOTES, vote_files),
        )
        (raw_places, place_errors), (raw_votes, vote_errors) = parsed
        write_errors = partial(
            Table(star.spark, target, "rejected_files").replace,
            place_errors.unionByName(vote_errors),
        )
        run_concurrently(
            star.spark,
            write_errors,
            partial(
                star.load, raw_places.withColumnsRenamed(_LINEAGE_RENAMES), raw_votes
            ),
        )
    return star


def load_downloads(
    place_files: FileSet, vote_sources: Mapping[str, FileSet], target: str
) -> Star:
    """Load the star schema from CSV files in any encoding, rerunning only the steps whose input changed.

    Each file set is decoded into a table, named by its key in ``vote_sources``, that stores the files' fingerprint.
    The star schema's load id combines all fingerprints, so an interrupted run resumes at the unfinished step.
    The table ``unlinked_votes`` aggregates the unmatched vote rows by place key.
    """

    def decode(files: FileSet, kind: FileKind, name: str) -> Table:
        table = Table(files.spark, target, name)
        fingerprint = files.fingerprint()
        if table.noted("fingerprint") != fingerprint:
            load_decoded_files(
                files, kind, target, name, guess=True, fingerprint=fingerprint
            )
        return table

    star = Star(place_files.spark, target)
    vote_tasks = [
        partial(decode, files, VOTES, name) for name, files in vote_sources.items()
    ]
    place_table, *vote_tables = run_concurrently(
        star.spark, partial(decode, place_files, PLACES, "place_lists"), *vote_tasks
    )
    load_id = " ".join(
        table.noted("fingerprint") for table in (place_table, *vote_tables)
    )
    if star.load_id() != load_id:
        raw_votes = reduce(
            DataFrame.unionByName, (table.read() for table in vote_tables)
        )
        unlinked = totals_by_place_key(raw_votes).join(
            listed_keys(place_table.read()), list(PLACE_KEY), "left_anti"
        )
        Table(star.spark, target, "unlinked_votes").replace(unlinked)
        star.load(
            place_table.read().withColumnsRenamed(_LINEAGE_RENAMES),
            raw_votes,
            load_id=load_id,
        )
    return star


def restore_star(published_files: FileSet, target: str) -> Star:
    """Overwrite the star schema in ``target`` from the declared compact shards, using a site's current version.

    Creates one place per published municipality, name, neighborhood and zone, with attributes from its first document.
    Shards have no addresses, rounds or ballot numbers, so those are null. The table ``shard_faults`` lists the
    declared shards that are missing or invalid; their votes are not restored.
    """
    star = Star(published_files.spark, target)
    superseded = materialize(superseded_folders(published_files))

    def drop_superseded(rows: DataFrame) -> DataFrame:
        versioned = rows.withColumn(
            "version", version_folder(F.concat("folder", F.lit("/")))
        )
        return lookup_join(versioned, superseded, ["version"], "left_anti").drop(
            "version"
        )

    Table(star.spark, target, "shard_faults").replace(
        audits.shard_faults(drop_superseded(audits.inventory(published_files)))
    )
    with staged(
        drop_superseded(trees.read_shard_documents(published_files))
    ) as documents:
        star.replace(*_documents_to_star(documents))
    return star


def publish_star(star: Star) -> FileSet:
    """Validate the star schema's keys and publish its compact shards unless already published; return the shards."""
    site = Site(star.spark, storage.uri(star.folder, SITE))
    content_version = [star.load_id(), star.places.parts(), star.votes.parts()]
    if site.holds(content=content_version):
        return site.open(
            materialize(site.index().where(F.col("shape") == COMPACT_TREE.name))
        )
    places, votes = star.read()
    require_keys(places, votes)
    return publish_tree(
        compact_tree(Totals.of_star(places, votes)),
        site.versions.root,
        content=content_version,
    )


def _documents_to_star(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    first_document = F.min(
        F.struct("folder", "shard", "place_pos", *COORDINATES)
    ).alias("first")
    places = with_rank(
        documents.groupBy(*_DOCUMENT_KEY).agg(first_document), ["first"]
    ).select(
        F.col("position").alias("place_id"),
        *_DOCUMENT_KEY,
        "first.*",
        F.lit(None).cast("string").alias("address"),
    )
    keyed_docs = lookup_join(
        documents,
        places.select("place_id", *_DOCUMENT_KEY),
        _DOCUMENT_KEY,
        null_safe=True,
    )
    null_cols = dict.fromkeys(("round", "candidate_number"), F.lit(None).cast("int"))
    votes = trees.flatten(keyed_docs, COMPACT_TREE).withColumns(
        {**null_cols, "section": parse_integer("section")}
    )
    return places.select("place_id", *PLACE_COLUMNS), votes.select(
        "place_id", *VOTE_COLUMNS
    )
