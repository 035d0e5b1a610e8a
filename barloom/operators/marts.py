"""Mart definitions: the return and long-format signal fact tables, market breadth and the ticker dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, literal, project
from barloom.operators.market import (
    RELATIVE_RETURNS,
    has_signal,
    rank_names,
    return_names,
    with_benchmark,
)
from barloom.schemas import BAR_KEY, TICKER_ATTRIBUTES
from barloom.settings import DEFAULT_BENCHMARK, SignalSettings

BREADTH_SIGNALS = ("above_slow_ma", "return_21d", "volume_spike")
_BREADTH_CONDITIONS = {
    "above_slow_ma": "above_slow_ma",
    "positive_21d": "return_21d > 0",
    "volume_spike": "volume_spike",
}
BREADTH_COUNT_COLUMNS = (
    "tickers_observed",
    *(
        f"{metric}_{suffix}"
        for metric in _BREADTH_CONDITIONS
        for suffix in ("yes", "known")
    ),
)


def return_fact_columns(settings: SignalSettings = SignalSettings()) -> list[str]:
    return [
        "return_1d",
        *return_names(settings),
        *rank_names(settings),
        "benchmark",
        *RELATIVE_RETURNS,
    ]


def to_numeric_signals(signals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the signal fact in wide format: bars with any non-null signal, cast to double (booleans as 1 and 0)."""
    cast_exprs = {name: f"CAST({name} AS DOUBLE)" for name in names}
    return project(signals.filter(has_signal(names)), *BAR_KEY, **cast_exprs)


def unpivot_signals(signals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot to one row per bar and signal, dropping null values."""
    numeric_signals = project(
        signals, *BAR_KEY, **{name: f"CAST({name} AS DOUBLE)" for name in names}
    )
    return numeric_signals.unpivot(list(BAR_KEY), None, "signal_name", "value").filter(
        "value IS NOT NULL"
    )


def pivot_signals(long_signals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot long-format signals to one row per bar, with a column for each named signal."""
    pivot_exprs = {
        name: f"max(value) FILTER (WHERE signal_name = {literal(name)})"
        for name in names
    }
    return aggregate(long_signals, BAR_KEY, **pivot_exprs)


def compute_breadth_counts(
    signals: DataFrame, keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Compute the counts underlying market breadth. Unlike ratios, they can be added and subtracted."""
    count_exprs = {"tickers_observed": "count(*)"}
    for metric, condition in _BREADTH_CONDITIONS.items():
        count_exprs[f"{metric}_yes"] = f"count_if({condition})"
        count_exprs[f"{metric}_known"] = f"count({condition})"
    return aggregate(signals, keys, **count_exprs)


def compute_breadth_ratios(
    counts: DataFrame, keys: Sequence[str] = ("date",), **extra_exprs: str
) -> DataFrame:
    """Compute each ratio over the bars where its signal is non-null. The ratio is null if there are none."""
    ratio_exprs = {
        f"pct_{metric}": f"try_divide({metric}_yes, {metric}_known)"
        for metric in _BREADTH_CONDITIONS
    }
    return project(counts, *keys, "tickers_observed", **ratio_exprs, **extra_exprs)


def compute_market_breadth(signals: DataFrame) -> DataFrame:
    """Compute the daily fractions of tickers in an uptrend, with positive momentum and with a volume spike."""
    return compute_breadth_ratios(compute_breadth_counts(signals))


def build_ticker_dimension(
    history: DataFrame, benchmark_map: DataFrame, default: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Return the current records of the metadata history, with each ticker's benchmark."""
    current = history.filter("valid_to IS NULL").selectExpr(
        "ticker", *TICKER_ATTRIBUTES
    )
    return with_benchmark(current, benchmark_map, default)
