"""Tests that Python worker memory stays bounded while reading input files. All files are synthetic."""

import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tallymap.sources.csv_files import _ChunkReader
from tallymap.sources.files import Archive, Folder

FILE_JOBS = [
    "load_star_from_csv",
    "publish_site_from_downloads",
    "quarantine_bad_records",
    "stream_vote_files",
    "convert_guessed_encodings",
    "scan_vote_files",
]


def test_archive_arrow_batch_size_is_bounded(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    content = F.repeat(F.format_string("%d\n", F.col("id") % 10), 2**17)
    files = Archive(
        spark.newSession()
        .range(800)
        .select(F.col("id").cast("string"), content)
        .toDF("file_path", "data")
    )
    assert (
        max(
            files.small().mapInArrow(get_batch_sizes, "n_bytes bigint").collect()
        ).n_bytes
        < 6 * 2**20
    )


def test_folder_streams_files_without_buffering_entire_partition(spark, monkeypatch):
    class TrackedBuffer(bytearray):
        pass

    def fake_read_range(root, report_errors, path, start, end):
        """Return synthetic data, using the error field to report how many bytes read so far are still in memory."""
        data = TrackedBuffer(path.encode().ljust(end - start))
        buffer_refs.append(weakref.ref(data))
        return data, str(sum(len(ref() or b"") for ref in buffer_refs))

    buffer_refs = []
    monkeypatch.setattr("tallymap.sources.files._read_range", fake_read_range)
    listing = (
        spark.range(400)
        .select(F.col("id").cast("string"), F.lit(2**18), "id")
        .toDF("file_path", "size", "stamp")
    )
    files = Folder("/unused", listing).small()
    data_matches_path = F.trim(F.col("data").cast("string")) == F.col("file_path")
    n_files, peak_bytes = files.agg(
        F.count_if(data_matches_path), F.max(F.col("error").cast("int"))
    ).first()
    assert n_files == 400 and peak_bytes < 2 * 2**20


def test_chunk_reader_streams_records_without_buffering_entire_batch():
    data = b"A\n" + b"made up\n" * 20_000
    file_row = {
        "file_path": "a.csv",
        "size": len(data),
        "data": data,
        "error": None,
        "fault": None,
        "first_record": 0,
    }
    batch = pa.RecordBatch.from_pylist([file_row] * 100)
    baseline = pa.total_allocated_bytes()
    reader = _ChunkReader(("A",), ",", headers_only=False)
    n_rows, allocated = zip(
        *(
            (len(records), pa.total_allocated_bytes() - baseline)
            for records in reader.read([batch])
        )
    )
    assert sum(n_rows) == 100 * 20_001 and max(allocated) < 2 * batch.nbytes
