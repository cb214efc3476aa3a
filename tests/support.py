"""Test helpers for building input tables and comparing results."""

import csv
import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.schemas import TABLE_SCHEMAS
from marketlens.session import BROADCAST_BYTES, ROWS_PER_TASK
from marketlens.sources.tables import Table

# Force small inputs through the large-data code paths: sliced windows and salted joins.
LARGE_DATA_SETTINGS = {ROWS_PER_TASK: "5", BROADCAST_BYTES: "0"}


def collect_dicts(data):
    """Collect a DataFrame as a list of dicts, or convert any other iterable to a list."""
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else list(data)


def read_rows(data_dir, table_name):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_rows(export_dir):
    """Read all CSV files under a directory as a list of dicts, in file path order."""
    files = sorted(Path(export_dir).rglob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def _arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with the schema of ``table_name``, filling omitted columns with null."""
    return spark.createDataFrame(_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write input tables to ``data_dir`` as Parquet and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _sort_key(row, float_columns):
    exact_values = [
        repr(value) for name, value in row.items() if name not in float_columns
    ]
    float_values = [row[name] for name in row if name in float_columns]
    return exact_values, [
        (value is not None, float(f"{value or 0:.7g}")) for value in float_values
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order. Floats use ``tolerance``."""
    actual, expected = collect_dicts(actual), collect_dicts(expected)
    assert len(actual) == len(expected)
    if actual:
        assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    for rows in (actual, expected):
        rows.sort(key=lambda row: _sort_key(row, float_columns))
    for row, expected_row in zip(actual, expected):
        mismatched = [
            col
            for col in row
            if not _values_match(row[col], expected_row[col], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ:\n{row}\n{expected_row}"


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted ascending with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def group_rows(rows, *keys):
    """Group rows into a dict keyed by one column's value, or by a tuple for multiple columns."""
    groups = {}
    for row in rows:
        key = row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys)
        groups.setdefault(key, []).append(row)
    return groups


@contextmanager
def stop_at_commit(number, after=False):
    """Inject a failure before (or ``after``) the n-th table commit and assert the job raises it."""
    original_commit = Table._commit
    counter = itertools.count(1)

    def failing_commit(*args):
        should_fail = next(counter) == number
        if after or not should_fail:
            original_commit(*args)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with mock.patch.object(Table, "_commit", failing_commit):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
