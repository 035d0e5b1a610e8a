"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.sources.scratch import short_lived_scratch
from barloom.sources.warehouse import Draft, Warehouse

# Takes a micro-batch and its batch ID, stages the table updates and returns the drafts to publish.
BatchHandler = Callable[[DataFrame, int], Sequence[Draft]]


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that triggers at an interval (``every="5 minutes"``) or, by default, runs until caught up.

    Each micro-batch's table updates and batch ID are committed atomically. If Spark replays the batch after a
    restart, the committed ID prevents it from being applied twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.progress(name)
        if last_committed_id is None or batch_id > last_committed_id:
            with short_lived_scratch(warehouse.spark):
                warehouse.publish(
                    *handler(batch_df, batch_id), progress={name: batch_id}
                )
        elif batch_id == last_committed_id:
            # Consume the replayed batch anyway: stateful operators only commit state for data that has been read.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of stream {name} is older than its tables"
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", warehouse.folder / f"streams/{name}"
    ).start()


def read_stream_table(
    warehouse: Warehouse, table: str, parts: Iterable[str] | None, schema_df: DataFrame
) -> DataFrame:
    """Read the given partitions of a stream's table.

    If the table does not exist yet, return an empty DataFrame with the schema of ``schema_df``.
    """
    return warehouse.read(table, parts) if warehouse.has(table) else schema_df.limit(0)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override shuffle partitions so streams started in this context use ``count`` state partitions."""
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, str(count))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
