"""Helpers for comparing Spark DataFrames with expected rows and DuckDB query results."""

import math
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa

from tiercast.storage.scratch import get_checkpoint_dir

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def collect_sorted_rows(df):
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_rows_equal(df, expected):
    """Assert that ``df`` has the expected rows, ignoring order and comparing doubles with a tolerance of 1e-9."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    with _connect_database(data_dir) as conn:
        result = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types, strict=True))
        assert_rows_equal(df, result.fetchall())


def query_to_pandas(sql, data_dir):
    with _connect_database(data_dir) as conn:
        return pa.table(conn.sql(sql)).to_pandas()


def get_latest_output_path(spark, prefix):
    """Return the most recently modified output directory that a built-in job wrote with the given prefix."""
    output_dirs = Path(urlparse(get_checkpoint_dir(spark)).path).glob(
        f"tiercast/{prefix}-{'?' * 16}"
    )
    return str(max(output_dirs, key=lambda path: path.stat().st_mtime_ns))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _connect_database(data_dir):
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return conn


def _values_equal(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return "list", [_sort_key(item) for item in value]
    if isinstance(value, (int, float)):
        return ("number", round(value, 6)) if value == value else ("nan", 0)
    return type(value).__name__, 0 if value is None else value
