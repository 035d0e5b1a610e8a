"""Shared helpers for the built-in queries: input readers, trial warehouses and fixed run timestamps."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.market import Market
from barloom.operators.staging import versions_as_of, stage_prices, stage_tickers
from barloom.schemas import (
    BAR_VALUES,
    BENCHMARK_MAP,
    RAW_PRICES,
    RAW_TICKERS,
    TableSpec,
)
from barloom.settings import Settings
from barloom.sources.inputs import Inputs
from barloom.sources.scratch import scratch_folder
from barloom.sources.warehouse import Warehouse

# For reproducible results, queries take these as keyword arguments and never read the system clock.
NOW = datetime(2025, 6, 27, 22)
START_OF_TODAY = datetime(2025, 6, 27)
BACKFILL_SINCE = date(2025, 5, 19)
AS_OF_TIME = datetime(2025, 4, 1)
EARLIER_RUNS = (datetime(2025, 6, 1), datetime(2025, 6, 15))
SNAPSHOT_TIMES = (
    datetime(2024, 7, 2),
    datetime(2024, 11, 1),
    datetime(2025, 3, 1),
    START_OF_TODAY,
)


def trial_settings(settings: Settings) -> Settings:
    """Return trial-run settings, which report data quality failures without aborting and retry without delay."""
    return replace(
        settings, run=replace(settings.run, strict=False, retry_delay_seconds=0.0)
    )


def read(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    return Inputs(spark, data_dir).read(table)


def read_bars(
    spark: SparkSession, data_dir: str, up_to: str = BAR_VALUES[-1]
) -> DataFrame:
    return stage_prices(read(spark, data_dir, RAW_PRICES), up_to)


def read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_tickers(read(spark, data_dir, RAW_TICKERS))


def read_market(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    as_of: datetime | None = None,
) -> Market:
    """Read market data as of a timestamp (all versions by default). A missing benchmark map is treated as empty."""
    inputs = Inputs(spark, data_dir)
    return Market(
        versions_as_of(inputs.read(RAW_PRICES), as_of),
        inputs.read_or_empty(BENCHMARK_MAP),
        settings.signals,
    )


def create_trial_warehouse(
    spark: SparkSession, data_dir: str | None = None
) -> Warehouse:
    """Create a warehouse in scratch space, optionally initialized with the tables in ``data_dir``."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    if data_dir:
        Inputs(spark, data_dir).link_into(warehouse)
    return warehouse
