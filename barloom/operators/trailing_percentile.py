"""Percentile rank of a value within a trailing window per ticker."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.expressions import aggregate, project, struct_of

_TIE_TOLERANCE = 1e-12
# An Arrow batch holds thousands of full series, so limit the working arrays to roughly this many values.
_VALUES_PER_CHUNK = 2**15


def with_trailing_percentile(
    series: DataFrame, column: str, window_size: int, output_column: str
) -> DataFrame:
    """Add the fraction of the last ``window_size`` values at or below the current one, or null if any is missing.

    ``series`` must have a per-ticker ``bar_no`` that starts at 1 and has no gaps. A window aggregate cannot compare
    against the current row, and collecting ``window_size`` values per row costs ten times as much as comparing
    shifted views of the full series. Only the values and bar numbers are sent to Python, and ticker filters can
    still be pushed down.
    """

    @F.arrow_udf("array<double>")
    def percentiles(bar_numbers: pa.Array, values: pa.Array) -> pa.Array:
        end_offsets = bar_numbers.value_lengths().to_numpy().cumsum()
        bounds = [
            0,
            *np.flatnonzero(np.diff(end_offsets // _VALUES_PER_CHUNK)) + 1,
            len(bar_numbers),
        ]
        chunks = [slice(start, end) for start, end in pairwise(bounds)]
        return pa.concat_arrays(
            [
                _percentiles(bar_numbers[chunk], values[chunk], window_size)
                for chunk in chunks
            ]
        )

    bar_struct = struct_of(name for name in series.columns if name != "ticker")
    grouped = aggregate(series, ["ticker"], bars=f"collect_list({bar_struct})")
    ranked = grouped.withColumn("shares", percentiles("bars.bar_no", f"bars.{column}"))
    bars = ranked.selectExpr("ticker", "shares", "posexplode(bars) AS (place, bar)")
    return project(bars, "ticker", "bar.*", **{output_column: "shares[place]"})


def _percentiles(
    bar_numbers: pa.ListArray, values: pa.ListArray, window_size: int
) -> pa.ListArray:
    lengths = bar_numbers.value_lengths().to_numpy()
    flat_bar_numbers = bar_numbers.flatten().to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    positions = np.repeat(offsets[:-1], lengths) + flat_bar_numbers - 1
    ordered = np.full(window_size - 1 + len(positions), np.nan)
    ordered[window_size - 1 + positions] = values.flatten().to_numpy(
        zero_copy_only=False
    )
    thresholds = ordered[window_size - 1 :] + _TIE_TOLERANCE
    counts_at_or_below = np.zeros(len(positions), np.int32)
    for start in range(window_size):
        counts_at_or_below += ordered[start : start + len(positions)] <= thresholds
    cumulative_nans = np.concatenate([[0], np.isnan(ordered).cumsum()])
    incomplete = (cumulative_nans[window_size:] > cumulative_nans[:-window_size])[
        positions
    ] | (flat_bar_numbers < window_size)
    percentile_ranks = pa.array(
        counts_at_or_below[positions] / window_size, mask=incomplete
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), percentile_ranks)
