"""Parquet tables with atomic commits, following the write-audit-publish pattern.

A table is a set of named partitions (``parts``), such as one per month or load, each an immutable Parquet
directory. A job writes new directories, optionally validates them, and publishes them atomically by adding a small
JSON index of the current directories. A job that fails before publishing changes no table and is safe to rerun.
"""

import json
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import derive
from barloom.schemas import SchemaError, TableSpec
from barloom.sources.files import COMPRESSION, Folder
from barloom.sources.literals import literal_frame

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


class WriteConflict(RuntimeError):
    """A concurrent job modified the same table partition first. Nothing was published; rerun the job."""


@dataclass(frozen=True)
class Draft:
    """A table snapshot: Parquet paths by partition name, and the published partitions it is based on."""

    table: str
    ddl: str
    parts: dict[str, str]
    base: dict[str, str] = field(default_factory=dict)

    def applied_to(self, published: dict[str, str]) -> dict[str, str]:
        """Merge this draft's changes into the published partitions, preserving non-conflicting concurrent changes."""
        ours, theirs = (
            {part for part, _ in parts.items() ^ self.base.items()}
            for parts in (self.parts, published)
        )
        if ours & theirs:
            raise WriteConflict(
                f"{self.table}: parts {sorted(ours & theirs)} have changed since they were read"
            )
        retained_parts = {
            part: path for part, path in published.items() if part not in ours
        }
        return retained_parts | {
            part: path for part, path in self.parts.items() if part in ours
        }


class Warehouse:
    """A collection of tables under one root directory.

    By default, Spark sorts each task's rows by partition before writing, which spills to disk on large tables.
    To avoid this, creating a warehouse enables concurrent output file writers for the rest of the session, unless
    the setting is already configured.
    """

    def __init__(self, spark: SparkSession, root: str):
        # Never restore this setting: another thread may rely on it for a write already planned without a sort.
        if spark.conf.get(_MAX_OPEN_FILES_KEY, None) is None:
            spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
        self.spark = spark
        self.folder = Folder(spark, root)
        self._lock = RLock()
        self._index: dict = {"tables": {}, "progress": {}}
        latest_index = self.folder.find_last("index-*.json")
        self._next = (
            int(latest_index.removeprefix("index-").removesuffix(".json"))
            if latest_index
            else 1
        )

    def has(self, table: str) -> bool:
        return table in self._current()["tables"]

    def tables(self) -> list[str]:
        return sorted(self._current()["tables"])

    def published(self, table: str) -> Draft:
        if not self.has(table):
            raise LookupError(f"{self.folder.uri} has no table {table}")
        return Draft(table, **self._index["tables"][table])

    def parts(self, table: str) -> dict[str, str]:
        """Return the table's Parquet paths by partition name, or an empty dict if the table does not exist."""
        return dict(self._current()["tables"].get(table, {}).get("parts", {}))

    def progress(self, name: str) -> int | dict | None:
        """Return the last progress marker committed by a stream or job, if any."""
        return self._current()["progress"].get(name)

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a published table, optionally limited to the given partitions."""
        return self.preview(self.published(table), parts)

    def read_or_empty(self, table: TableSpec) -> DataFrame:
        return (
            self.read(table.name)
            if self.has(table.name)
            else literal_frame(self.spark, table.ddl)
        )

    def preview(self, draft: Draft, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the table as it will be once the draft is published."""
        part_names = draft.parts if parts is None else draft.parts.keys() & set(parts)
        if not part_names:
            return literal_frame(self.spark, draft.ddl)
        return self.spark.read.schema(draft.ddl).parquet(
            *(draft.parts[name] for name in sorted(part_names))
        )

    def draft_table(
        self, table: str, df: DataFrame, partition_expr: str | None = None
    ) -> Draft:
        """Stage a full overwrite of the table, optionally partitioned by a SQL expression."""
        base_parts = self.parts(table)
        parts = (
            self._write_parts(table, df, partition_expr)
            if partition_expr
            else {"all": self._write(table, df)}
        )
        return Draft(table, _ddl(df), parts, base_parts)

    def draft_part(
        self, table: str, part: str, df: DataFrame, replaced: Iterable[str] = ()
    ) -> Draft:
        """Stage a write that adds or overwrites one partition and drops any ``replaced`` partitions."""
        base_parts, retained_parts = self._parts_beside(table, df, replaced)
        return Draft(
            table, _ddl(df), retained_parts | {part: self._write(table, df)}, base_parts
        )

    def draft_parts(
        self, table: str, replaced: Iterable[str], df: DataFrame, partition_expr: str
    ) -> Draft:
        """Stage an overwrite of the ``replaced`` partitions with those in ``df``. Other partitions are unchanged."""
        base_parts, retained_parts = self._parts_beside(table, df, replaced)
        return Draft(
            table,
            _ddl(df),
            retained_parts | self._write_parts(table, df, partition_expr),
            base_parts,
        )

    def publish(
        self, *drafts: Draft, progress: Mapping[str, int | dict] | None = None
    ) -> None:
        """Commit all drafts and progress markers atomically."""
        while True:
            with self._lock, suppress(FileExistsError):
                current_index = self._current()
                tables = dict(current_index["tables"])
                for draft in drafts:
                    parts = draft.applied_to(
                        tables.get(draft.table, {}).get("parts", {})
                    )
                    tables[draft.table] = {"ddl": draft.ddl, "parts": parts}
                new_index = {
                    "tables": tables,
                    "progress": {**current_index["progress"], **(progress or {})},
                }
                # Optimistic concurrency: if another application commits this version first, retry against its index.
                self.folder.create_text(
                    _index_name(self._next), json.dumps(new_index, indent=1)
                )
                self._index, self._next = new_index, self._next + 1
                return

    def superseded_folders(self) -> list[str]:
        """List directories that no current table references.

        A retention job may delete them, but only while no writer is running.
        """
        referenced = {
            path.split("/part=")[0]
            for table in self.tables()
            for path in self.parts(table).values()
        }
        return [
            self.folder / name
            for name in self.folder.find("tables/*/*")
            if self.folder / name not in referenced
        ]

    def _current(self) -> dict:
        with self._lock:
            while self.folder.exists(_index_name(self._next)):
                self._index = json.loads(self.folder.read_text(_index_name(self._next)))
                self._next += 1
            return self._index

    def _parts_beside(
        self, table: str, df: DataFrame, replaced: Iterable[str]
    ) -> tuple[dict, dict]:
        """Validate the schema of ``df``, then return all published partitions and the subset to retain."""
        metadata = self._current()["tables"].get(table, {"ddl": _ddl(df), "parts": {}})
        if metadata["ddl"] != _ddl(df):
            raise SchemaError(
                f"{table} holds ({metadata['ddl']}), not ({_ddl(df)}); rebuild it in full"
            )
        return metadata["parts"], {
            part: metadata["parts"][part]
            for part in metadata["parts"].keys() - set(replaced)
        }

    def _write(self, table: str, df: DataFrame) -> str:
        path = self.folder / f"tables/{table}/{uuid4().hex}"
        df.write.parquet(path, compression=COMPRESSION)
        return path

    def _write_parts(
        self, table: str, df: DataFrame, partition_expr: str
    ) -> dict[str, str]:
        name = f"tables/{table}/{uuid4().hex}"
        derive(df, part=partition_expr).write.partitionBy("part").parquet(
            self.folder / name, compression=COMPRESSION
        )
        return {
            part_dir.rpartition("=")[2]: self.folder / part_dir
            for part_dir in self.folder.find(f"{name}/part=*")
        }


def _index_name(version: int) -> str:
    return f"index-{version:010d}.json"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{_quote_identifier(name)} {dtype}" for name, dtype in df.dtypes)


def _quote_identifier(name: str) -> str:
    return (
        name
        if name.isascii() and name.isidentifier()
        else f"`{name.replace('`', '``')}`"
    )
