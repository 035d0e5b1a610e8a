"""Registry of built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable, Collection
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import (
    analytics,
    digests,
    loading,
    marts,
    quality,
    raw_layer,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        loading,
        raw_layer,
        signals,
        marts,
        quality,
        digests,
        analytics,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = files("barloom.plans") / "sql"


def has_reference_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str, shadowed_tables: Collection[str] = ()) -> str:
    """Build a query's reference SQL as a single DuckDB statement over views named after the input tables.

    The files in ``sql/`` favor clarity over scalability, and the tests compare each query against its file.
    A file may select from another by name. A ``{{other}}`` placeholder instead inlines that file as a subquery,
    so it sees any tables that the enclosing file shadows with its own CTEs (``shadowed_tables``).
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if (
                dependency not in ctes
                and dependency not in shadowed_tables
                and has_reference_sql(dependency)
            ):
                add_cte(dependency)
        local_ctes = re.findall(r"WITH (\w+) AS", sql)
        ctes[cte_name] = re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"({load_reference_sql(match[1], local_ctes)})",
            sql,
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
