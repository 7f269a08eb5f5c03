"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from datetime import datetime, timezone
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run ``query`` in an in-process DuckDB, with a view for each table in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows. Floats use a tolerance; other values must match exactly."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, got, wanted)
        ), f"{actual.column_names}\n{got}\n{wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = [tuple(map(_to_utc, row)) for row in zip(*table.to_pydict().values())]
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _to_utc(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
