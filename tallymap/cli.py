"""Command-line interface. Run with ``python -m tallymap COMMAND ...`` or through ``spark-submit``."""

import argparse
import inspect
import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import catalog, datasets, storage
from tallymap.dashboard.filters import FILTERS, Selection
from tallymap.ingest.conversion import convert_folder
from tallymap.model import COMPACT_TREE
from tallymap.operators.scratch import resolve_shared_uri
from tallymap.plans.loading import load_folders, publish_star
from tallymap.session import build_session
from tallymap.sinks.tables import Table
from tallymap.sinks.versions import Versions
from tallymap.sources import trees
from tallymap.star.store import Star
from tallymap.streaming.runtime import Pace


def convert(
    spark: SparkSession, input_folder: str, output_folder: str, guess: bool = False
) -> DataFrame:
    """Write a UTF-8 copy of every file under a folder, and report each file's conversion status.

    Files are assumed to be UTF-8, UTF-16 or cp1252. Use --guess to detect other encodings.
    """
    return convert_folder(spark, input_folder, output_folder, guess)


def load(
    spark: SparkSession, places_folder: str, votes_folder: str, star_folder: str
) -> DataFrame:
    """Overwrite a star schema with a full load from two folders of CSV files, and list the rejected files."""
    load_folders(spark, places_folder, votes_folder, star_folder)
    return Table(spark, star_folder, "rejected_files").read()


def publish(spark: SparkSession, star_folder: str) -> DataFrame:
    """Validate a star schema's keys, publish its compact shards to its ``site`` subfolder, and list the files."""
    return publish_star(Star(spark, star_folder)).listing().drop("stamp")


def read_bundle(spark: SparkSession, file: str) -> DataFrame:
    """Flatten a single compact file of any size back into vote rows, without a manifest."""
    folder, file_name = posixpath.split(storage.uri(file))
    if not storage.exists(file):
        raise FileNotFoundError(file)
    bundle_file = datasets.folder(spark, folder).where(F.col("file_path") == file_name)
    return trees.flatten(
        trees.read_documents(bundle_file, COMPACT_TREE), COMPACT_TREE
    ).drop("file_path")


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """List the current and superseded versions of a table or export. Superseded versions are safe to delete."""
    version_store = Versions(folder)
    current = (
        [(version_store.current().folder, "current")] if version_store.current() else []
    )
    superseded = [(path, "superseded") for path in version_store.superseded()]
    return spark.createDataFrame(current + superseded, "folder string, status string")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    result = options.run(build_session(), options)
    if options.output:
        result.write.parquet(resolve_shared_uri(result.sparkSession, options.output))
    else:
        result.show(options.show, truncate=200)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymap",
        description="Election results by polling place on Apache Spark.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for function in (
        convert,
        load,
        publish,
        read_bundle,
        versions,
        *catalog.jobs().values(),
    ):
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        readers = {
            parameter.name: _add_parameter_arguments(subparser, parameter)
            for parameter in list(inspect.signature(function).parameters.values())[1:]
        }
        subparser.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many rows to print when there is no --output",
        )
        subparser.set_defaults(run=partial(_call, function, readers))
    return parser


def _add_parameter_arguments(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> Callable[[argparse.Namespace], Any]:
    """Add the CLI arguments for a job parameter, and return a function that reads its value from the parsed options."""
    name, default = parameter.name, parameter.default
    if name == "selection":
        for field in FILTERS:
            parser.add_argument(
                f"--{field}",
                type=int if field in ("year", "section") else str,
                help="a filter",
            )
        parser.add_argument(
            "--place-id", type=int, help="the place that is picked on the map"
        )
        parser.add_argument(
            "--unfiltered",
            action="store_true",
            help="switch off the job's default filters",
        )
        return partial(_selection, default)
    if name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files that one batch takes"
        )
        parser.add_argument(
            "--interval",
            help="keep watching, and look for new files this often, as in '30 seconds'",
        )
        return lambda options: Pace(options.files_per_batch, options.interval)
    if name == "jdbc":
        parser.add_argument(
            "--jdbc",
            type=Path,
            help="a JSON file of JDBC options, such as url, user and password",
        )
        return lambda options: options.jdbc and json.loads(
            options.jdbc.read_text("utf-8")
        )
    if default is parameter.empty:
        parser.add_argument(name)
    elif name == "target":
        parser.add_argument(
            "--target", required=True, help="the folder that the job writes to"
        )
    elif default is False:
        parser.add_argument(f"--{name}", action="store_true")
    else:
        value_type = str if default is None else type(default)
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, type=value_type
        )
    return lambda options: getattr(options, name)


def _selection(default: Selection, options: argparse.Namespace) -> Selection:
    selection = Selection(**{name: getattr(options, name) for name in FILTERS})
    return replace(
        selection if selection.is_active() or options.unfiltered else default,
        place_id=options.place_id,
    )


def _call(
    function: Callable,
    readers: dict[str, Callable],
    spark: SparkSession,
    options: argparse.Namespace,
) -> DataFrame:
    return function(
        spark, **{name: reader(options) for name, reader in readers.items()}
    )
