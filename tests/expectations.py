"""Helpers for comparing a job's result with its SQL spec or brute-force reference implementation."""

import math
from pathlib import Path

import duckdb

from tallymap import specs
from tests import brute_force

SQL_STATEMENTS = specs.load_statements()
BRUTE_FORCE_JOBS = {job.__name__: job for job in brute_force.JOBS}
EXACT_JOBS = sorted({*SQL_STATEMENTS, *BRUTE_FORCE_JOBS})
TABLES = (
    "raw_places",
    "raw_votes",
    "stored_places",
    "stored_votes",
    "selections",
    "link_labels",
)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df):
    """Collect a DataFrame as a list of row tuples."""
    return to_tuples(df.toArrow())


def assert_same_rows(actual, expected):
    """Assert that both contain the same rows, including duplicates, in any order. Floats may differ by rounding."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        return left == right and type(left) is type(right)

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(job_name, result_df, data_dir):
    """Assert that ``result_df`` matches the expected output of ``job_name`` for ``data_dir``."""
    actual = result_df.toArrow()
    if job_name in BRUTE_FORCE_JOBS:
        assert_same_rows(to_tuples(actual), BRUTE_FORCE_JOBS[job_name](data_dir))
        return
    expected = connect_duckdb(data_dir).sql(SQL_STATEMENTS[job_name]).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))
