"""Parquet streaming sources that read a landing directory or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import project
from barloom.schemas import TableSpec
from barloom.sources.files import COMPRESSION, Folder
from barloom.sources.scratch import scratch_folder


def read_landing(
    spark: SparkSession, path: str, table: TableSpec, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def replay(df: DataFrame, table: TableSpec, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of approximately ``num_batches`` micro-batches, in no particular order."""
    spark = df.sparkSession
    folder = Folder(spark, scratch_folder(spark, "replay"))
    bucketed_df = project(df, "*", lot=f"pmod(xxhash64(*), {num_batches})")
    bucketed_df.write.partitionBy("lot").parquet(
        folder / "landing", compression=COMPRESSION
    )
    num_files = folder.count("landing/lot=*/part-*")
    if not num_files:
        # Write an empty file so the stream still runs one micro-batch and creates its output tables.
        df.write.parquet(folder / "landing/empty")
    return read_landing(
        spark, folder / "landing", table, max(1, math.ceil(num_files / num_batches))
    )
