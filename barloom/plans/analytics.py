"""Market structure queries: sectors, trend periods, correlated peers and common factors."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import clustering, factors, peers, runs, sector_model, sectors
from barloom.operators.bars import aggregate_monthly_bars
from barloom.operators.baskets import compute_basket_levels
from barloom.operators.marts import BREADTH_SIGNALS
from barloom.operators.series import recent_return_series
from barloom.operators.universe import group_members, tracked_tickers
from barloom.plans.context import read, read_bars, read_market, read_tickers
from barloom.schemas import BENCHMARK_MAP, UNIVERSE_GROUPS
from barloom.settings import Settings
from barloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def sector_breadth(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare each sector's daily breadth with overall market breadth."""
    signals = read_market(spark, data_dir, settings).signals(BREADTH_SIGNALS)
    return sectors.breadth_by_sector(signals, read_tickers(spark, data_dir))


def sector_rotation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Rank sectors by month-end momentum and report changes in rank."""
    market = read_market(spark, data_dir, settings)
    return sectors.monthly_sector_ranks(
        market.signals(["return_21d"]), read_tickers(spark, data_dir), market.slices
    )


def group_performance(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Track each configured group as an equal-weighted basket, with drawdown and market-relative performance."""
    members = group_members(
        read(spark, data_dir, UNIVERSE_GROUPS), settings.load.local_overlay
    )
    return compute_basket_levels(
        read_bars(spark, data_dir, up_to="adj_close"),
        members,
        settings.signals.default_benchmark,
    )


def trend_spells(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """List each ticker's uptrends and downtrends between moving-average crossovers, with length and return."""
    columns = ["adj_close", "ma_fast", "ma_slow", "bar_no", "bar_count"]
    return runs.trend_runs(read_market(spark, data_dir, settings).signals(columns))


def monthly_ticker_summary(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Aggregate daily bars and volume spikes to one row per ticker and month."""
    return aggregate_monthly_bars(
        read_bars(spark, data_dir, up_to="volume"), settings.signals
    )


def backfill_plan(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find the ranges of missing trading days to backfill for each tracked ticker."""
    tracked = tracked_tickers(
        read(spark, data_dir, UNIVERSE_GROUPS), settings.load.local_overlay
    )
    return runs.missing_runs(
        read_bars(spark, data_dir, up_to="adj_close"),
        tracked,
        settings.signals.default_benchmark,
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top five peers with the same benchmark, by correlation of recent daily returns."""
    series = recent_return_series(read_bars(spark, data_dir, up_to="adj_close"))
    return peers.find_benchmark_peers(series, read(spark, data_dir, BENCHMARK_MAP))


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers across the universe using approximate search."""
    return peers.find_approximate_peers(
        recent_return_series(read_bars(spark, data_dir, up_to="adj_close"))
    )


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster directly or transitively correlated tickers, so a shared move is not read as independent flags."""
    series = recent_return_series(read_bars(spark, data_dir, up_to="adj_close"))
    return peers.find_comovement_groups(series, read(spark, data_dir, BENCHMARK_MAP))


def benchmark_fit(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate each ticker's alpha, beta and explained variance against its benchmark."""
    return factors.fit_benchmark_regressions(read_market(spark, data_dir, settings))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three factors that explain the most variance in recent returns, and each ticker's exposures."""
    return factors.compute_factor_exposures(
        recent_return_series(read_bars(spark, data_dir, up_to="adj_close"))
    )


def ticker_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Group instruments into five clusters by momentum, volatility and liquidity."""
    profiles = clustering.build_ticker_profiles(
        read_bars(spark, data_dir, up_to="volume"), settings.signals
    )
    return clustering.with_cluster(profiles)


def sector_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each stock's sector from its price moves and log the accuracy on held-out labels."""
    inferred = sector_model.infer_sectors(
        read_bars(spark, data_dir, up_to="adj_close"), read_tickers(spark, data_dir)
    )
    inferred = materialize(inferred, "inferred-sectors")
    label_count, accuracy = sector_model.held_out_accuracy(inferred).first()
    log.info(
        "sector inference: accuracy %s on %d held-out labels", accuracy, label_count
    )
    return inferred


def sector_inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out accuracy per known sector, as a measure of how reliable the inferred sectors are."""
    return sector_model.held_out_accuracy(
        sector_inference(spark, data_dir), "known_sector"
    )
