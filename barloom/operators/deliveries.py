"""Ingestion metrics for the raw layer: row counts, coverage, data quality and freshness."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from barloom.functions.expressions import (
    aggregate,
    any_of,
    derive,
    literal,
    project,
    union_all,
)
from barloom.functions.times import seconds_between
from barloom.operators.staging import HAS_PRICES, nan_to_null
from barloom.settings import MartSettings, QualitySettings

NON_NEGATIVE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
HAS_NEGATIVE_VALUE = any_of(f"{column} < 0" for column in NON_NEGATIVE_COLUMNS)

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_PRECISION = 14


def summarize_monthly_deliveries(
    df: DataFrame, relation: str, origin: str, time_col: str, keys: Sequence[str]
) -> DataFrame:
    """Count a raw table's rows, distinct keys and rows with nulls by origin and load month."""
    has_nulls = any_of(f"{column} IS NULL" for column in df.columns)
    return aggregate(
        nan_to_null(df),
        [
            f"{literal(relation)} AS relation",
            f"{origin} AS origin",
            f"trunc(CAST({time_col} AS DATE), 'MM') AS load_month",
        ],
        row_count="count(*)",
        key_count=f"count(DISTINCT {', '.join(keys)})",
        rows_with_nulls=f"count_if({has_nulls})",
        first_at=f"min({time_col})",
        last_at=f"max({time_col})",
    )


def estimate_coverage(raw_prices: DataFrame) -> DataFrame:
    """Estimate distinct ticker and bar counts by source and load month, with totals labelled 'all'.

    HyperLogLog sketches are built in one pass without shuffling the row keys, then merged to compute the totals.
    """
    sketches = aggregate(
        raw_prices,
        ["_source", "trunc(CAST(_loaded_at AS DATE), 'MM') AS month"],
        versions="count(*)",
        tickers=f"hll_sketch_agg(xxhash64(ticker), {_SKETCH_PRECISION})",
        bars=f"hll_sketch_agg(xxhash64(ticker, date), {_SKETCH_PRECISION})",
    )
    estimates = {
        "versions": "coalesce(sum(versions), 0)",
        "approx_tickers": "hll_sketch_estimate(hll_union_agg(tickers, true))",
        "approx_bars": "hll_sketch_estimate(hll_union_agg(bars, true))",
    }
    rollups = union_all(
        aggregate(sketches, keys, **estimates)
        for keys in (["_source", "month"], ["_source"], [])
    )
    return rollups.selectExpr(
        "coalesce(_source, 'all') AS _source",
        "coalesce(left(string(month), 7), 'all') AS load_month",
        *estimates,
    )


def count_daily_quality_issues(
    raw_prices: DataFrame, settings: MartSettings = MartSettings()
) -> DataFrame:
    """Count late, future-dated, empty and negative-valued rows by load date and source. Supports streaming input.

    A row is late if it is older than the marts' merge lookback window when loaded.
    """
    return aggregate(
        derive(nan_to_null(raw_prices), load_date="CAST(_loaded_at AS DATE)"),
        ["load_date", "_source"],
        versions="count(*)",
        late_rows=f"count_if(datediff(load_date, date) > {settings.lookback_days})",
        future_rows="count_if(date > load_date)",
        empty_rows=f"count_if(NOT ({HAS_PRICES}))",
        negative_rows=f"count_if({HAS_NEGATIVE_VALUE})",
        last_loaded_at="max(_loaded_at)",
    )


def freshness(
    raw_prices: DataFrame, now: datetime, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the age and freshness status of the latest load, for the whole table and for each ticker."""
    ticker_loads = aggregate(raw_prices, ["ticker"], last_loaded_at="max(_loaded_at)")
    table_load = project(
        ticker_loads,
        scope="'table'",
        subject="'raw_prices'",
        last_loaded_at="max(last_loaded_at)",
    )
    loads = table_load.union(
        ticker_loads.selectExpr("'ticker'", "ticker", "last_loaded_at")
    )
    load_ages = derive(
        loads,
        age_hours=f"CAST({seconds_between('last_loaded_at', literal(now))} AS DOUBLE) / 3600",
    )
    status = f"""CASE
        WHEN age_hours IS NULL OR age_hours > {literal(settings.error_after_hours)} THEN 'error'
        WHEN age_hours > {literal(settings.warn_after_hours)} THEN 'warn'
        ELSE 'pass' END"""
    return derive(load_ages, status=status)
