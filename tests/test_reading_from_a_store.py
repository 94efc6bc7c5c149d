"""Tests for reading from storage that only Spark can access, simulated by a ViewFS mount of a local folder."""

import uuid

import pytest

from tallymap import datasets, storage
from tallymap.star.store import Star
from tests import samples
from tests.expectations import rows


def mount_viewfs(spark, local_dir):
    mount_table = f"store{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", f"file://{local_dir}"
    )
    return f"viewfs://{mount_table}/data"


def test_reads_star_schema_from_hadoop_filesystem(spark, awkward_dir, tmp_path):
    star = Star(spark, str(tmp_path))
    tables = datasets.read_star_schema(spark, awkward_dir)
    star.replace(*tables)
    # The catalog registers the fact table by its local path, which a job with only the ViewFS URI would not know.
    spark.sql(f"DROP TABLE {star.votes.noted('bucketed_as')}")
    for actual, expected in zip(
        datasets.read_star_schema(spark, mount_viewfs(spark, tmp_path)), tables
    ):
        assert sorted(map(repr, rows(actual))) == sorted(map(repr, rows(expected)))


def test_finds_lists_and_reads_files_on_hadoop_filesystem(spark, tmp_path):
    root = mount_viewfs(spark, samples.write_files(tmp_path, {"a b/note.txt": "açaí"}))
    folder_uri, file_uri, missing_uri = (
        storage.uri(root, name) for name in ("a b", "a b/note.txt", "missing")
    )
    assert [
        storage.exists(location) for location in (folder_uri, file_uri, missing_uri)
    ] == [True, True, False]
    assert [
        storage.is_folder(location) for location in (folder_uri, file_uri, missing_uri)
    ] == [True, False, False]
    assert {
        name: entry.size for name, entry in storage.list_folder(folder_uri).items()
    } == {"note.txt": 6}
    assert storage.list_folder(missing_uri) == {}
    assert (storage.read_text(file_uri), storage.read_text(file_uri, 3)) == (
        "açaí",
        "aç",
    )
