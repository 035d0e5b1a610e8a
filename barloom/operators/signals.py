"""Signals computed from a single ticker's bars, with no look-ahead and no partial windows.

A ticker has at most one bar per date, so every window is bounded by the calendar regardless of how often the ticker
was reloaded. Each signal family is a list of steps, and each step is a set of column expressions. Corresponding steps
of all families are applied together, so they share one shuffle, one sort and one window operator per step.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame

from barloom.functions.expressions import derive, literal, project
from barloom.functions.rolling import (
    TICKER_WINDOW,
    CUMULATIVE_TICKER_WINDOW,
    FULL_TICKER_WINDOW,
    RollingWindow,
    lag_expr,
)
from barloom.operators.trailing_percentile import with_trailing_percentile
from barloom.schemas import BAR_KEY, BAR_VALUES
from barloom.settings import SignalSettings

Steps = list[dict[str, str]]

_BARS_PER_YEAR = 252
_BAR_NO = f"row_number() OVER ({TICKER_WINDOW})"
_BAR_COUNT = f"count(*) OVER ({FULL_TICKER_WINDOW})"


def relative_strength_index(gain: str, loss: str) -> str:
    """Build SQL for the relative strength index (RSI) of accumulated gains and losses; 100 if the loss is zero."""
    return f"if({loss} = 0, 100D, 100 - 100 / (1 + {gain} / {loss}))"


def _bar_count(_: SignalSettings) -> Steps:
    return [{"bar_count": _BAR_COUNT}]


def _returns(settings: SignalSettings) -> Steps:
    horizons = (1, *settings.horizons)
    return [
        {
            f"return_{lag}d": f"try_divide(adj_close, {lag_expr('adj_close', lag)}) - 1"
            for lag in horizons
        }
    ]


def _trend(settings: SignalSettings) -> Steps:
    fast = RollingWindow("adj_close", settings.fast_ma)
    slow = RollingWindow("adj_close", settings.slow_ma)
    last_change_bar = (
        f"max(if(_change = 0, NULL, bar_no)) OVER ({CUMULATIVE_TICKER_WINDOW})"
    )
    return [
        {"_change": f"adj_close - {lag_expr('adj_close')}"},
        fast.sum_blocks
        | slow.sum_blocks
        | {"_flat_bars": f"bar_no - {last_change_bar} + 1"},
        # Use the price as the mean of a constant window; rounding error in the sum could cause a false crossover.
        {
            "ma_fast": f"if(_flat_bars >= {fast.size}, adj_close, {fast.mean})",
            "ma_slow": f"if(_flat_bars >= {slow.size}, adj_close, {slow.mean})",
        },
        {
            "above_slow_ma": "adj_close > ma_slow",
            "_last_lead": lag_expr("ma_fast - ma_slow"),
        },
        {
            "golden_cross": "if(_last_lead IS NULL, NULL, ma_fast > ma_slow AND _last_lead <= 0)",
            "death_cross": "if(_last_lead IS NULL, NULL, ma_fast < ma_slow AND _last_lead >= 0)",
        },
    ]


def _rsi(settings: SignalSettings) -> Steps:
    gains = RollingWindow("_rise", settings.rsi_period)
    losses = RollingWindow("_fall", settings.rsi_period)
    prev_close = lag_expr("adj_close")
    return [
        {
            "_rise": f"greatest(adj_close, {prev_close}) - {prev_close}",
            "_fall": f"{prev_close} - least(adj_close, {prev_close})",
        },
        gains.sum_blocks | losses.sum_blocks,
        {"_risen": gains.sum, "_fallen": losses.sum},
        {"rsi": relative_strength_index("_risen", "_fallen")},
    ]


def _zscore(settings: SignalSettings) -> Steps:
    prices = RollingWindow("adj_close", settings.zscore_window)
    return [
        {},
        prices.stddev_blocks,
        {"zscore": f"try_divide(adj_close - {prices.mean}, {prices.stddev})"},
    ]


def _volatility(settings: SignalSettings) -> Steps:
    log_returns = RollingWindow("_log_return", settings.volatility_window)
    return [
        {"_log_return": f"ln(try_divide(adj_close, {lag_expr('adj_close')}))"},
        log_returns.stddev_blocks,
        {
            "realized_vol": f"{log_returns.stddev} * {literal(math.sqrt(_BARS_PER_YEAR))}"
        },
    ]


def _volume(settings: SignalSettings) -> Steps:
    prior_volumes = RollingWindow("_prior_volume", settings.volume_window)
    return [
        {"_prior_volume": f"CAST({lag_expr('volume')} AS DOUBLE)"},
        prior_volumes.sum_blocks,
        {"avg_volume_prior": prior_volumes.mean},
        {
            "volume_ratio": "try_divide(volume, avg_volume_prior)",
            "volume_spike": f"volume >= {literal(settings.volume_spike_multiple)} * avg_volume_prior",
        },
    ]


_SIGNAL_FAMILIES = (_bar_count, _returns, _trend, _rsi, _zscore, _volatility, _volume)


def last_required_value_column(columns: Iterable[str]) -> str:
    """Return the last column in ``BAR_VALUES`` that any of the requested columns depends on."""
    volume_columns = set().union(*_volume(SignalSettings()))
    source_columns = {
        "adj_close",
        *("volume" if column in volume_columns else column for column in columns),
    }
    return [column for column in BAR_VALUES if column in source_columns][-1]


def ticker_signals(
    bars: DataFrame, columns: Iterable[str], settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Return one row per bar with its date, ticker and the requested columns; only those are computed.

    Each must be a column of ``bars`` or one of: bar_no, bar_count, return_<n>d, ma_fast, ma_slow, above_slow_ma,
    golden_cross, death_cross, rsi, zscore, realized_vol, vol_percentile, avg_volume_prior, volume_ratio and
    volume_spike.
    """
    columns = list(dict.fromkeys(columns))
    if "vol_percentile" in columns:
        other_columns = [column for column in columns if column != "vol_percentile"]
        signals = ticker_signals(
            bars, [*other_columns, "realized_vol", "bar_no"], settings
        )
        size = settings.volatility_percentile_window
        return with_trailing_percentile(
            signals, "realized_vol", size, "vol_percentile"
        ).selectExpr(*BAR_KEY, *columns)

    missing_columns = set(columns) - set(bars.columns)
    selected_families = [[{"bar_no": _BAR_NO}]]
    for steps in (family(settings) for family in _SIGNAL_FAMILIES):
        provided_columns = missing_columns & set().union(*steps)
        if provided_columns:
            selected_families.append(steps)
            missing_columns -= provided_columns
    for step in zip_longest(*selected_families, fillvalue={}):
        bars = project(
            bars,
            "*",
            **{column: sql for exprs in step for column, sql in exprs.items()},
        )
    return bars.selectExpr(*BAR_KEY, *columns)


def prune_bars_for_signals_since(
    bars: DataFrame, since: date, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Drop bars older than the warm-up period for ``since``, and tickers with no bars on or after that date."""
    numbered = derive(
        bars,
        _number=_BAR_NO,
        _earlier=f"count(if(date < {literal(since)}, 1, NULL)) OVER ({FULL_TICKER_WINDOW})",
        _last_date=f"max(date) OVER ({FULL_TICKER_WINDOW})",
    )
    is_required = f"_earlier - _number < {settings.warmup_bars} AND _last_date >= {literal(since)}"
    return numbered.filter(is_required).selectExpr(*bars.columns)


def prune_bars_for_latest_signals(
    bars: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Keep only each ticker's latest bar and its warm-up bars, adding ``bar_count`` and ``bars_left``."""
    with_counts = derive(
        bars, bar_count=_BAR_COUNT, bars_left=f"{_BAR_COUNT} - {_BAR_NO}"
    )
    return with_counts.filter(f"bars_left <= {settings.warmup_bars}")


def latest_ticker_signals(
    bars: DataFrame, columns: Sequence[str], settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Return the requested columns for each ticker's latest bar."""
    signals = ticker_signals(
        prune_bars_for_latest_signals(bars, settings), [*columns, "bars_left"], settings
    )
    return signals.filter("bars_left = 0").selectExpr("ticker", "date", *columns)
