import json

import pytest
from pyarrow import fs

from tallymap import storage
from tallymap.sinks.tables import Table
from tallymap.sinks.versions import Versions
from tests.expectations import assert_same_rows, rows

SCHEMA = "year int, name string"


def test_interrupted_write_preserves_table_and_rerun_replaces_it(
    spark, tmp_path, stopping_before_commit
):
    table = Table(spark, tmp_path, "t")
    old_df = table.replace(spark.createDataFrame([(1, "old")], SCHEMA))
    new_df = spark.createDataFrame([(2, "new")], SCHEMA)
    with stopping_before_commit("t"):
        table.replace(new_df)
    assert rows(table.read()) == [(1, "old")]
    assert rows(table.replace(new_df)) == [(2, "new")]
    assert rows(old_df) == [(1, "old")]


def test_partition_overwrite_reuses_files_of_unchanged_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, "t", partition_by="year")
    old_df = table.replace(
        spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA)
    )
    for _ in range(2):
        table.replace_partitions(
            spark.createDataFrame([(2, "B"), (3, "D"), (None, "")], SCHEMA)
        )
    new_df = table.read()
    assert Versions(tmp_path / "t").superseded() == [
        storage.uri(tmp_path, "t", "v000002")
    ]
    assert_same_rows(rows(new_df), [(1, "a"), (2, "B"), (3, "D"), (None, "")])
    reused_files = set(old_df.inputFiles()) & set(new_df.inputFiles())
    assert reused_files == {path for path in old_df.inputFiles() if "year=1" in path}


def test_empty_table_preserves_schema_and_missing_table_raises(spark, tmp_path):
    table = Table(spark, tmp_path, "t", partition_by="year")
    empty_df = spark.createDataFrame([], SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(empty_df).dtypes == empty_df.dtypes
    assert table.read().isEmpty()


def test_failed_file_write_preserves_content_and_removes_temp_file(tmp_path):
    storage.write_text(tmp_path / "a.txt", "old")
    with pytest.raises(ZeroDivisionError), storage.replacing(
        tmp_path / "a.txt"
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a.txt": "old"
    }


@pytest.mark.parametrize(
    ("location", "expected"),
    [
        ("/a/b/", "file:/a/b/c"),
        ("file:///a b", "file:/a b/c"),
        ("s3a://bucket/a", "s3a://bucket/a/c"),
    ],
)
def test_uri_has_explicit_scheme(location, expected):
    assert storage.uri(location, "c") == expected


def test_version_store_commits_to_object_storage(tmp_path, monkeypatch):
    # Simulate the object store with a local folder. Object store paths start with the bucket name.
    bucket = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "bucket"
    monkeypatch.setitem(storage._FILESYSTEM_CACHE, "s3://bucket/", bucket)
    versions = Versions("s3a://bucket/site")
    for edition in (1, 2):
        versions.commit(versions.draft(), edition=edition)
    assert versions.current() == ("s3a://bucket/site/v000002", {"edition": 2})
    assert versions.superseded() == ["s3a://bucket/site/v000001"]
    assert (tmp_path / "bucket/site/v000002/_COMMITTED").exists()
