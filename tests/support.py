"""Test helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(data_dir, name, rows):
    """Write dict rows to the named input table as Parquet. Missing keys become nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), f"{data_dir}/{name}.parquet"
    )


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def to_sorted_tuples(data):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that columns, types and rows match, in any row order and within a float tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _columns(table):
    def normalize_type(arrow_type):
        return (
            [normalize_type(arrow_type.value_type)]
            if pa.types.is_list(arrow_type)
            else str(arrow_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _row_sort_key(row):
    def to_sort_key(value):
        if isinstance(value, float):
            return f"{round(value, 9) + 0.0:.5e}"
        return repr(
            [to_sort_key(entry) for entry in value]
            if isinstance(value, list)
            else value
        )

    return [
        to_sort_key(value)
        for value in sorted(row, key=lambda value: isinstance(value, float))
    ]


def _close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-9
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in pairs
        )
    return actual == expected
