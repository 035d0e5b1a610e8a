"""Indicators based on Wilder's recursive smoothing, which cannot be expressed with a window frame."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.expressions import aggregate, derive, project, struct_of
from barloom.functions.rolling import lag_expr
from barloom.operators.signals import relative_strength_index


def _wilder_smoother(period: int) -> Callable[[Column], Column]:
    """Build a UDF that applies Wilder's smoothing to an array, seeded with the mean of its first ``period`` values.

    The UDF is vectorized across all arrays in a batch, so the Python loop runs once per date rather than once per bar.
    """

    @F.arrow_udf("array<double>")
    def smooth(series: pa.Array) -> pa.Array:
        values = series.flatten().to_numpy(zero_copy_only=False)
        lengths = series.value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths
        output_lengths = np.maximum(lengths - period + 1, 0)
        offsets = np.concatenate([[0], output_lengths.cumsum()])
        smoothed = np.empty(offsets[-1])
        active = np.flatnonzero(output_lengths)
        smoothed[offsets[active]] = (
            sum(values[starts[active] + i] for i in range(period)) / period
        )
        for step in range(1, output_lengths.max(initial=0)):
            active = active[output_lengths[active] > step]
            idx = offsets[active] + step
            smoothed[idx] = (
                (period - 1) * smoothed[idx - 1]
                + values[starts[active] + period - 1 + step]
            ) / period
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), smoothed)

    return smooth


def _smoothed_moves(changes: DataFrame, columns: list[str], period: int) -> DataFrame:
    """Return one row per ticker with its ``dates`` and a smoothed array per column, starting at ``dates[period]``."""
    series = aggregate(
        changes,
        ["ticker"],
        bars=f"sort_array(collect_list({struct_of(['date', *columns])}))",
    )
    smooth = _wilder_smoother(period)
    smoothed = {
        column: smooth(F.expr(f"slice(bars.{column}, 2, size(bars))"))
        for column in columns
    }
    return series.withColumns(smoothed).selectExpr(
        "ticker", "bars.date AS dates", *columns
    )


def _explode_to_bars(series: DataFrame, **start_offsets: int) -> DataFrame:
    """Explode the arrays to one row per bar, given the index in ``dates`` at which each array starts."""
    bars = series.selectExpr("*", "posexplode(dates) AS (bar, date)")
    value_exprs = {
        column: f"get({column}, bar - {offset})"
        for column, offset in start_offsets.items()
    }
    return project(bars, "date", "ticker", **value_exprs)


def smoothed_rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute each bar's smoothed gain, smoothed loss and Wilder's RSI over the ticker's full history."""
    change = f"adj_close - {lag_expr('adj_close')}"
    changes = derive(
        bars,
        avg_gain=f"greatest({change}, 0D)",
        avg_loss=f"greatest(0D, 0D - ({change}))",
    )
    averages = _explode_to_bars(
        _smoothed_moves(changes, ["avg_gain", "avg_loss"], period),
        avg_gain=period,
        avg_loss=period,
    )
    return derive(averages, wilder_rsi=relative_strength_index("avg_gain", "avg_loss"))


def directional_index(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the directional indicators (+DI, -DI) and average directional index (ADX) from adjusted prices."""
    valid_bars = bars.filter("high IS NOT NULL AND low IS NOT NULL AND close > 0")
    adjusted = derive(
        valid_bars, high="high * (adj_close / close)", low="low * (adj_close / close)"
    )
    changes = derive(
        adjusted,
        up=f"high - {lag_expr('high')}",
        down=f"{lag_expr('low')} - low",
        previous=lag_expr("adj_close"),
    )
    directional_movement = derive(
        changes,
        plus="if(up > down AND up > 0, up, 0D)",
        minus="if(down > up AND down > 0, down, 0D)",
        span="greatest(high - low, abs(high - previous), abs(low - previous))",
    )
    indicators = derive(
        _smoothed_moves(directional_movement, ["plus", "minus", "span"], period),
        plus_di="zip_with(plus, span, (move, whole) -> coalesce(try_divide(100 * move, whole), 0D))",
        minus_di="zip_with(minus, span, (move, whole) -> coalesce(try_divide(100 * move, whole), 0D))",
    )
    dx_expr = "zip_with(plus_di, minus_di, (up, down) -> coalesce(try_divide(100 * abs(up - down), up + down), 0D))"
    with_adx = indicators.withColumn("adx", _wilder_smoother(period)(F.expr(dx_expr)))
    return _explode_to_bars(
        with_adx, plus_di=period, minus_di=period, adx=2 * period - 1
    )
