"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import literal
from barloom.schemas import INPUT_TABLES, SchemaError, TableSpec
from barloom.sources.literals import literal_frame
from barloom.sources.warehouse import Draft, Warehouse

# Name of the partition that references an external input file not managed by the warehouse.
LINKED_PART = "linked"


class Inputs:
    """A directory of read-only input tables, stored as ``<table>.parquet`` files or directories, or as a warehouse."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._store = Warehouse(spark, folder)

    def has(self, table: TableSpec) -> bool:
        return self._store.has(table.name) or self._store.folder.exists(
            f"{table.name}.parquet"
        )

    def read(self, table: TableSpec) -> DataFrame:
        return self._store.preview(self._located(table))

    def read_or_empty(self, table: TableSpec) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else literal_frame(self.spark, table.ddl)
        )

    def read_strictly(self, table: TableSpec) -> DataFrame:
        """Read a table with schema validation.

        Missing columns and type mismatches raise immediately. Nulls in required columns raise when rows are read.
        """
        paths = self._located(table).parts.values()
        actual_types = dict(
            self.spark.read.option("mergeSchema", True).parquet(*paths).dtypes
        )
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in table.types.items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")
        # Apply the null checks as a filter so they run on every row regardless of column pruning.
        null_checks = (
            f"if({column} IS NULL, raise_error({literal(f'{table.name}.{column} holds a null')}), true)"
            for column in table.required
        )
        return self.read(table).filter(" AND ".join(null_checks) or "true")

    def link_into(self, warehouse: Warehouse) -> None:
        """Register the input tables in a warehouse without copying them, skipping tables where it has its own data."""
        drafts = []
        for table in filter(self.has, INPUT_TABLES):
            source = self._located(table)
            existing_parts = warehouse.parts(table.name)
            if (
                existing_parts.keys() <= {LINKED_PART}
                and existing_parts != source.parts
            ):
                drafts.append(
                    Draft(table.name, source.ddl, source.parts, existing_parts)
                )
        if drafts:
            warehouse.publish(*drafts)

    def _located(self, table: TableSpec) -> Draft:
        if self._store.has(table.name):
            return self._store.published(table.name)
        return Draft(
            table.name,
            table.ddl,
            {LINKED_PART: self._store.folder / f"{table.name}.parquet"},
        )
