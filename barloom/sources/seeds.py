"""CSV seeds for the raw tables and the benchmark map, used for builds without a provider."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import derive, literal
from barloom.schemas import (
    BENCHMARK_MAP,
    GROUP_SEPARATOR,
    RAW_PRICES,
    RAW_TICKERS,
    TableSpec,
)

SEED_TICKERS = replace(RAW_TICKERS, types=RAW_TICKERS.types | {"groups": "string"})
SEED_TABLES = (RAW_PRICES, SEED_TICKERS, BENCHMARK_MAP)

# Use RFC 4180 quoting and preserve whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_seed(df: DataFrame, path: str) -> None:
    """Write a new CSV dataset, serializing array columns as delimited strings."""
    array_columns = [column for column, dtype in df.dtypes if dtype.startswith("array")]
    flat_df = derive(
        df,
        **{
            column: f"array_join({column}, {literal(GROUP_SEPARATOR)})"
            for column in array_columns
        },
    )
    # Multiline CSV files are not splittable on read, so cap the number of records per file.
    flat_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, lineSep="\n", maxRecordsPerFile=1_000_000
    ).csv(path)


def read_seed(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read a CSV file or directory. Empty strings become null; a header or type mismatch fails the read."""
    reader = spark.read.schema(table.ddl).options(**_CSV_OPTIONS)
    return reader.options(multiLine=True, mode="FAILFAST", enforceSchema=False).csv(
        path
    )
