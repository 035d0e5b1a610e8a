"""Queries for cleaned bars and their signals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import smoothing
from barloom.operators.layers import get_signal_groups
from barloom.operators.market import approximate_ranks, signal_names
from barloom.operators.marts import to_numeric_signals
from barloom.operators.point_in_time import compute_point_in_time_signals
from barloom.operators.staging import versions_as_of, stage_prices
from barloom.operators.summaries import monthly_quantiles
from barloom.plans.context import AS_OF_TIME, read, read_bars, read_market, read_tickers
from barloom.schemas import RAW_PRICES
from barloom.settings import Settings


def _signal_group(
    spark: SparkSession, data_dir: str, settings: Settings, group: str
) -> DataFrame:
    return read_market(spark, data_dir, settings).signals(
        get_signal_groups(settings.signals)[group]
    )


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned bar for each date and ticker."""
    return read_bars(spark, data_dir)


def stg_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current metadata for each ticker."""
    return read_tickers(spark, data_dir)


def prices_as_known_at(
    spark: SparkSession, data_dir: str, *, moment: datetime = AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the cleaned bars as of ``moment``."""
    return stage_prices(versions_as_of(read(spark, data_dir, RAW_PRICES), moment))


def returns_multi_horizon(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute simple returns over 1, 5, 21, 63 and 252 bars."""
    return _signal_group(spark, data_dir, settings, "returns_multi_horizon")


def momentum_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute daily cross-sectional return ranks from 0 to 1 for four horizons."""
    return _signal_group(spark, data_dir, settings, "momentum_ranks")


def moving_averages(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the 50- and 200-bar moving averages, the trend state, and golden and death crosses."""
    return _signal_group(spark, data_dir, settings, "moving_averages")


def rsi_zscore(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the simple-average relative strength index and the 20-bar rolling price z-score."""
    return _signal_group(spark, data_dir, settings, "rsi_zscore")


def realized_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute annualized 20-bar volatility and its trailing one-year percentile per ticker."""
    return _signal_group(spark, data_dir, settings, "realized_volatility")


def volume_stats(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare each bar's volume with the average of the previous 20 bars and flag spikes."""
    return _signal_group(spark, data_dir, settings, "volume_stats")


def relative_strength(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute each ticker's 21- and 63-bar excess returns over its benchmark."""
    return _signal_group(spark, data_dir, settings, "relative_strength")


def signals_wide(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the signal fact table in wide format for screening: one row per bar and one column per signal."""
    names = signal_names(settings.signals)
    return to_numeric_signals(
        read_market(spark, data_dir, settings).signals(names), names
    )


def point_in_time_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each date's return and z-score using only data available by noon the next day."""
    return compute_point_in_time_signals(read(spark, data_dir, RAW_PRICES))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index with Wilder's smoothing over each ticker's full history."""
    return smoothing.smoothed_rsi(read_bars(spark, data_dir, up_to="adj_close"))


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trend strength with the 14-bar average directional index and its two directional indicators."""
    return smoothing.directional_index(read_bars(spark, data_dir, up_to="adj_close"))


def approx_momentum_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate 21-bar momentum ranks from quantile sketches, for universes where exact ranking is too expensive."""
    return approximate_ranks(
        read_market(spark, data_dir, settings).signals(["return_21d"]), "return_21d"
    )


def approx_signal_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate each signal's monthly quantiles across all tickers, for tuning the digest thresholds."""
    names = signal_names(settings.signals)
    return monthly_quantiles(
        read_market(spark, data_dir, settings).signals(names), names
    )
