"""Maintain the full history of instrument metadata (SCD Type 2) from a stream of ticker versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.jobs.partitions import (
    repartition_for_write,
    list_partitions,
    ticker_bucket_expr,
)
from barloom.operators.history import build_full_history
from barloom.operators.sizing import broadcast_if_small
from barloom.operators.staging import TICKER_VERSION_ORDER, latest_versions
from barloom.settings import Settings
from barloom.sources.scratch import materialize
from barloom.sources.warehouse import Draft, Warehouse
from barloom.streaming.runner import start_stream, read_stream_table

TICKER_HISTORY = "ticker_history"

_STATE_TABLE = "ticker_history_versions"


def _deduplicate_by_load_time(versions: DataFrame) -> DataFrame:
    load_time_column, *tiebreakers = TICKER_VERSION_ORDER
    return latest_versions(versions, ["ticker", load_time_column], tiebreakers)


def follow_ticker_history(
    warehouse: Warehouse,
    versions: DataFrame,
    settings: Settings = Settings(),
    *,
    every: str | None = None
) -> StreamingQuery:
    """Start a stream that records a validity period for every change, including those that snapshots miss.

    A late-arriving version may split an existing period. Each micro-batch recomputes the affected tickers and
    rewrites their buckets.
    """

    def process_batch(batch_df: DataFrame, _: int) -> list[Draft]:
        incoming = materialize(_deduplicate_by_load_time(batch_df), "arrived")
        bucket_expr = ticker_bucket_expr(warehouse.parts(_STATE_TABLE), settings.marts)
        buckets = list_partitions(incoming, bucket_expr)
        tickers = broadcast_if_small(incoming.select("ticker").distinct())
        merged = _deduplicate_by_load_time(
            incoming.unionByName(
                read_stream_table(warehouse, _STATE_TABLE, buckets, incoming)
            )
        )
        state_draft = warehouse.draft_parts(
            _STATE_TABLE,
            buckets,
            repartition_for_write(merged, bucket_expr),
            bucket_expr,
        )
        recomputed = build_full_history(
            warehouse.preview(state_draft, buckets).join(tickers, "ticker", "left_semi")
        )
        unchanged = read_stream_table(
            warehouse, TICKER_HISTORY, buckets, recomputed
        ).join(tickers, "ticker", "left_anti")
        history = repartition_for_write(recomputed.unionByName(unchanged), bucket_expr)
        return [
            state_draft,
            warehouse.draft_parts(TICKER_HISTORY, buckets, history, bucket_expr),
        ]

    return start_stream(warehouse, TICKER_HISTORY, versions, process_batch, every=every)
