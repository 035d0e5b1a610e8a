"""SQL expressions for partitioning warehouse tables, so that a job rewrites only the affected partitions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from barloom.functions.expressions import derive
from barloom.settings import MartSettings


def month_partition_expr(date_expr: str) -> str:
    return f"(year({date_expr}) * 100 + month({date_expr}))"


MONTH_PARTITION_EXPR = month_partition_expr("date")


def month_partition_value(day: date) -> str:
    return str(day.year * 100 + day.month)


def ticker_bucket_expr(
    existing_partitions: Iterable[str], settings: MartSettings
) -> str:
    """Build the expression for a ticker's hash bucket, such as '2of4'. Existing tables keep their bucket count."""
    num_buckets = next(
        (partition.rpartition("of")[2] for partition in existing_partitions),
        settings.ticker_buckets,
    )
    return f"concat(pmod(xxhash64(ticker), {int(num_buckets)}) + 1, 'of{num_buckets}')"


def list_partitions(df: DataFrame, partition_expr: str) -> list[str]:
    """Collect the distinct partition values. The result size is bounded by the number of months and buckets."""
    return [str(row[0]) for row in df.selectExpr(partition_expr).distinct().collect()]


def repartition_for_write(df: DataFrame, partition_expr: str) -> DataFrame:
    """Rebalance rows by partition to produce well-sized files. Large partitions are split across tasks."""
    return derive(df, _part=partition_expr).hint("rebalance", "_part").drop("_part")
