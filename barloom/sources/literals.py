"""Create small DataFrames from Python values."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame via Arrow, so its size is known and it needs no Python worker. Omitted fields are null."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
