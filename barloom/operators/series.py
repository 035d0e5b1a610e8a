"""Per-ticker vectors of recent daily returns, aligned to a common set of dates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, literal, project
from barloom.operators.signals import ticker_signals
from barloom.sources.scratch import materialize


def clip_return(daily_return: str, limit: float = 0.2) -> str:
    """Build SQL that clips a return to ``[-limit, limit]``, so that a single bad price cannot dominate a model."""
    return f"greatest({literal(-limit)}, least({literal(limit)}, {daily_return}))"


def recent_return_series(
    bars: DataFrame, length: int = 63, min_returns: int = 50
) -> DataFrame:
    """Build each ticker's ``series`` of returns over the latest market dates, filling missing values with 0.

    Tickers with too few returns or a constant series are excluded. Each of the latest dates is within some ticker's
    last ``length`` bars, so only those bars are retained after a single scan of the history.
    """
    returns = ticker_signals(bars, ["return_1d", "bar_no", "bar_count"]).filter(
        f"bar_count - bar_no < {length}"
    )
    by_ticker = aggregate(
        returns,
        ["ticker"],
        dates="collect_list(date)",
        returns="map_from_entries(collect_list(if(abs(return_1d) < double('inf'), struct(date, return_1d), NULL)))",
    )
    by_ticker = materialize(by_ticker, "recent-returns")
    date_rows = (
        by_ticker.selectExpr("explode(dates) AS date")
        .distinct()
        .orderBy("date", ascending=False)
        .take(length)
    )
    dates_expr = f"CAST(array({', '.join(literal(row.date) for row in reversed(date_rows))}) AS ARRAY<DATE>)"
    aligned = project(
        by_ticker,
        "ticker",
        series=f"transform({dates_expr}, day -> try_element_at(returns, day))",
    )
    filled = project(
        aligned.filter(f"size(array_compact(series)) >= {min_returns}"),
        "ticker",
        series="transform(series, value -> coalesce(value, 0D))",
    )
    return materialize(
        filled.filter("size(array_distinct(series)) > 1"), "return-series"
    )


def as_matrix(series: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    list_array = (
        series.combine_chunks() if isinstance(series, pa.ChunkedArray) else series
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_centred_matrix(series: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a matrix with one row per series and subtract each row's mean."""
    matrix = as_matrix(series)
    return matrix - matrix.mean(axis=1, keepdims=True)
