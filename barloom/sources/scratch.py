"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.files import COMPRESSION, Folder

_temp_root: ContextVar[str | None] = ContextVar("short_lived_root", default=None)


def _checkpoint_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every node can reach"
            )
        # Local mode runs on a single machine, so shared storage is not required.
        root = f"file:{tempfile.gettempdir()}"
    return Folder(spark, root)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which lasts at most until the application ends."""
    if root := _temp_root.get():
        return f"{root}/{label}-{uuid4().hex}"
    return _checkpoint_folder(spark).make_session_folder(f"barloom-{label}")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context when it exits.

    DataFrames backed by those directories must not be used afterwards.
    """
    checkpoint_dir = _checkpoint_folder(spark)
    with checkpoint_dir.staging_area() as name:
        token = _temp_root.set(checkpoint_dir / name)
        try:
            yield
        finally:
            _temp_root.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once by writing it to temporary Parquet files and reading it back.

    This enables column pruning, truncates the lineage and gives the optimizer accurate sizes for join planning.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
