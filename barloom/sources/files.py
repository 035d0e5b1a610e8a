"""Small-file and directory operations using the Hadoop FileSystem API, so they work wherever Spark can write."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# Parquet compression codec for tables and intermediate results.
COMPRESSION = "zstd"


class Folder:
    """A directory on any Hadoop-compatible file system. All names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._hadoop("Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(root).toString()
        if is_instance_of(self._gateway, self._fs, self._hadoop("ChecksumFileSystem")):
            # Use the raw file system to avoid writing checksum files next to reports.
            self._fs = self._fs.getRawFileSystem()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._name(match) for match in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        matches = self._glob(pattern)
        return self._name(matches[-1]) if matches else None

    def count(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def signature(self) -> str:
        """Return a directory fingerprint that changes when files are added, removed or replaced."""
        root = self._path_class(self.uri)
        summary = self._fs.getContentSummary(root)
        modified_at = self._fs.getFileStatus(root).getModificationTime()
        return (
            f"{self.uri} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            self._path(temp_name), self._path(name)
        ):
            self._fs.delete(self._path(temp_name), False)
            raise (FileExistsError if self.exists(name) else OSError)(
                f"cannot create {self / name}"
            )

    def move(self, source: str, target: str) -> None:
        """Rename a file, overwriting the target if it exists."""
        src, dst = self._path(source), self._path(target)
        if not self._fs.rename(src, dst):
            # Distributed file systems require an explicit OVERWRITE option to rename onto an existing file.
            overwrite = self._gateway.new_array(self._hadoop("Options$Rename"), 1)
            overwrite[0] = self._hadoop("Options$Rename").OVERWRITE
            self._hadoop("FileContext").getFileContext(
                dst.toUri(), self._fs.getConf()
            ).rename(src, dst, overwrite)

    def make_session_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its URI."""
        name = f"{prefix}-{uuid4().hex}"
        path = self._path(name)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return self / name

    @contextmanager
    def staging_area(self) -> Iterator[str]:
        """Yield the name of a unique hidden subdirectory that is deleted when the context exits."""
        name = f"_staging-{uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._path(name), True)

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _glob(self, pattern: str):
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        return self._fs.globStatus(self._path_class(f"{escaped_root}/{pattern}")) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(self / "")

    def _path(self, name: str):
        return self._path_class(self / name)
