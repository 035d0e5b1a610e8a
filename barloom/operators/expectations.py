"""Data quality checks for each layer, from staging to the marts."""

from datetime import date

from barloom.operators import quality
from barloom.operators.deliveries import HAS_NEGATIVE_VALUE
from barloom.operators.market import signal_names
from barloom.operators.quality import (
    Check,
    accepted_range,
    accepted_values,
    ticker_relationship_check,
    not_null,
    unique,
)
from barloom.schemas import BAR_KEY, PROVENANCE
from barloom.settings import Settings

ASSET_TYPES = ("stock", "etf", "index", "mutualfund", "unknown")

BENCHMARK_MAP_CHECKS = (
    not_null("sector_etf_map", "ticker"),
    not_null("sector_etf_map", "benchmark"),
    unique("sector_etf_map", "ticker"),
)

# Informational only: these show how much raw data staging has to clean up.
RAW_PRICE_CHECKS = (
    not_null("raw_prices", "close"),
    not_null("raw_prices", "adj_close"),
    unique("raw_prices", *BAR_KEY, *PROVENANCE),
)


def get_declared_checks(today: date, settings: Settings = Settings()) -> list[Check]:
    """Return the 44 data quality checks that validate a build."""
    signals = signal_names(settings.signals)
    return [
        *BENCHMARK_MAP_CHECKS,
        *(
            not_null("stg_prices", column)
            for column in (*BAR_KEY, "close", "adj_close")
        ),
        unique("stg_prices", *BAR_KEY),
        accepted_range("stg_prices", "volume", 0),
        not_null("stg_tickers", "ticker"),
        unique("stg_tickers", "ticker"),
        *(not_null("returns_multi_horizon", column) for column in BAR_KEY),
        unique("returns_multi_horizon", *BAR_KEY),
        accepted_range("momentum_ranks", "momentum_rank_21d", 0, 1),
        unique("moving_averages", *BAR_KEY),
        accepted_range("rsi_zscore", "rsi", 0, 100),
        accepted_range("realized_volatility", "realized_vol", 0),
        accepted_range("realized_volatility", "vol_percentile", 0, 1),
        accepted_range("volume_stats", "volume_ratio", 0),
        not_null("relative_strength", "benchmark"),
        *(not_null("dim_tickers", column) for column in ("ticker", "benchmark")),
        unique("dim_tickers", "ticker"),
        accepted_values("dim_tickers", "asset_type", ASSET_TYPES),
        ticker_relationship_check("dim_tickers", "benchmark", "dim_tickers"),
        *(not_null("fct_daily_prices", column) for column in (*BAR_KEY, "adj_close")),
        unique("fct_daily_prices", *BAR_KEY),
        ticker_relationship_check("fct_daily_prices", "ticker", "dim_tickers"),
        Check("negative_values", "fct_daily_prices", "*", HAS_NEGATIVE_VALUE),
        Check(
            "future_dated",
            "fct_daily_prices",
            "*",
            lambda relations: quality.future_dated(
                relations, ["raw_prices", "fct_daily_prices"], today
            ),
        ),
        Check(
            "calendar_gaps",
            "fct_daily_prices",
            "*",
            lambda relations: quality.calendar_gaps(
                relations["fct_daily_prices"], settings.quality.max_gap_days
            ),
        ),
        unique("fct_returns", *BAR_KEY),
        ticker_relationship_check("fct_returns", "ticker", "dim_tickers"),
        *(not_null("fct_daily_signals", column) for column in ("signal_name", "value")),
        unique("fct_daily_signals", *BAR_KEY, "signal_name", usual_endings=signals),
        accepted_values("fct_daily_signals", "signal_name", signals),
        ticker_relationship_check("fct_daily_signals", "ticker", "dim_tickers"),
        not_null("fct_market_breadth", "date"),
        unique("fct_market_breadth", "date"),
        accepted_range("fct_market_breadth", "pct_above_slow_ma", 0, 1),
    ]
