"""Queries that replay a stored table through a streaming job and return the final output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.plans.context import NOW, read, read_tickers, create_trial_warehouse
from barloom.schemas import (
    LOAD_OUTCOMES,
    PROVIDER_RESPONSES,
    RAW_PRICES,
    RAW_TICKERS,
    TableSpec,
)
from barloom.settings import Settings
from barloom.streaming import prices, responses, tickers
from barloom.streaming.landing import replay


def _replay_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    return replay(read(spark, data_dir, table), table)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW
) -> DataFrame:
    """Ingest provider responses in micro-batches and return each response's validation result and row counts."""
    warehouse = create_trial_warehouse(spark, data_dir)
    stream = _replay_table(spark, data_dir, PROVIDER_RESPONSES)
    responses.follow_responses(
        warehouse, stream, lambda: now, settings
    ).awaitTermination()
    return warehouse.read(LOAD_OUTCOMES.name).select(
        "ticker", "verdict", "rows_new", "rows_restated", "rows_unchanged"
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned bars, updated incrementally from the stream of price versions."""
    warehouse = create_trial_warehouse(spark)
    prices.follow_latest_prices(
        warehouse, _replay_table(spark, data_dir, RAW_PRICES)
    ).awaitTermination()
    return warehouse.read(prices.LATEST_PRICES)


def stream_signal_board(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each ticker's latest trend, momentum, volatility and volume signals, updated from the stream."""
    warehouse = create_trial_warehouse(spark)
    prices.follow_signal_board(
        warehouse, _replay_table(spark, data_dir, RAW_PRICES), settings
    ).awaitTermination()
    return warehouse.read(prices.SIGNAL_BOARD)


def stream_market_breadth(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return daily breadth, updated from the stream with past dates corrected as new versions arrive."""
    warehouse = create_trial_warehouse(spark)
    prices.follow_market_breadth(
        warehouse, _replay_table(spark, data_dir, RAW_PRICES), settings
    ).awaitTermination()
    return warehouse.read(prices.LIVE_BREADTH)


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the volume-spike alerts that remain valid after all streamed corrections are applied."""
    warehouse = create_trial_warehouse(spark)
    versions = _replay_table(spark, data_dir, RAW_PRICES)
    prices.follow_volume_alerts(
        warehouse, versions, read_tickers(spark, data_dir), settings
    ).awaitTermination()
    return warehouse.read(prices.VOLUME_ALERTS)


def stream_ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's metadata history by validity period, updated from the stream of metadata versions."""
    warehouse = create_trial_warehouse(spark)
    tickers.follow_ticker_history(
        warehouse, _replay_table(spark, data_dir, RAW_TICKERS)
    ).awaitTermination()
    return warehouse.read(tickers.TICKER_HISTORY)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count late, future-dated, empty and negative price versions per load day and source as they arrive."""
    warehouse = create_trial_warehouse(spark)
    prices.follow_load_faults(
        warehouse, _replay_table(spark, data_dir, RAW_PRICES), settings
    ).awaitTermination()
    return warehouse.read(prices.LOAD_MONITOR)
