"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows = _sorted_rows(actual, sort_columns)
    expected_rows = _sorted_rows(expected, sort_columns)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{sort_columns}\n     got {got}\nexpected {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(value):
        if value is None or _is_nan(value):
            return 0, repr(value)
        return 1, repr(value) if isinstance(value, list) else value

    rows = zip(*(table[column].to_pylist() for column in columns))
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _values_match(got, wanted) -> bool:
    if _is_nan(got):
        return _is_nan(wanted)
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
