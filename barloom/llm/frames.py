"""DataFrame helpers shared by the corpus operators."""

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.expressions import project


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def share(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return df.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def wrap_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Nest the input columns in the ``original`` struct to avoid name collisions, and add the given columns."""
    return project(df, original="struct(*)", **columns)


def unwrap_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Flatten the ``original`` struct and add the given columns, replacing any with the same name."""
    result_columns = {name: F.expr(sql).alias(name) for name, sql in columns.items()}

    def resolve_column(name: str) -> Column:
        return result_columns.pop(
            name.lower(), F.col("original").getField(name).alias(name)
        )

    base_columns = [
        resolve_column(name) for name in df.schema["original"].dataType.names
    ]
    return df.select(*base_columns, *result_columns.values())


def deterministic_uniform(*values: str | int) -> str:
    """Return SQL that hashes the values to a number strictly between 0 and 1, stable across task retries."""
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, values))}), 12) + 0.5D) / {2**52}D)"


def exclusive_prefix_sum(value: str, window: str) -> str:
    """Return SQL for the running sum of ``value`` over ``window``, excluding the current row."""
    return f"(sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {value})"
