"""Helpers for applying named SQL expressions to a DataFrame.

This library writes expressions as SQL strings: window and array expressions are more readable that way,
and each expression is sent to the JVM in a single call.
"""

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def literal(value: str | bool | float | date | None) -> str:
    """Format a Python value as a SQL literal. Floats map to DOUBLE and datetimes to TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def is_in(column: str, values: Iterable) -> str:
    """Build an IN predicate for the column, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct of the columns. Structs compare field by field; nulls sort first and compare as equal."""
    return f"struct({', '.join(columns)})"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def present(values: Iterable[str]) -> str:
    """Build an array of the non-null values, preserving their order."""
    return f"filter(array({', '.join(values)}), item -> item IS NOT NULL)"


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns followed by the computed ones."""
    return df.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def aggregate(df: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. A key may be written ``expression AS name``."""
    grouped = df.groupBy(*(F.expr(key) for key in keys))
    return grouped.agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
