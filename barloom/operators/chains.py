"""Skew-aware lag over record versions, for tickers that have been reloaded many times."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive
from barloom.functions.times import time_slot
from barloom.operators import sizing
from barloom.sources.scratch import materialize

_SEGMENT_SECONDS = 3600


@dataclass(frozen=True)
class VersionChain:
    """Record versions partitioned by ``keys`` (which include the ticker), ordered by a timestamp and tie-breakers."""

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    newest_first: bool = False

    def with_preceding(
        self, versions: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        """Add the preceding version's ``value_expr`` as ``output_col``, dropping exact duplicates.

        Tickers with too many versions to sort in one task are split into time segments; all others shuffle once.
        """
        if sizing.fits_one_task(versions):
            return self._in_one_piece(versions, value_expr, output_col)
        counts = aggregate(versions, ["ticker"], versions="count(*)")
        hot_tickers = materialize(
            counts.filter(f"versions > {sizing.ROWS_PER_TASK}"), "crowded-tickers"
        )
        if hot_tickers.isEmpty():
            return self._in_one_piece(versions, value_expr, output_col)
        hot_tickers = sizing.broadcast_if_small(hot_tickers)
        non_skewed = self._in_one_piece(
            versions.join(hot_tickers, "ticker", "left_anti"), value_expr, output_col
        )
        skewed = self._in_segments(
            versions.join(hot_tickers, "ticker", "left_semi").distinct(),
            value_expr,
            output_col,
        )
        return non_skewed.unionByName(skewed)

    def _in_one_piece(
        self, versions: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        window = self._window(self.keys, [self.time, *self.ties])
        is_duplicate = f"row_number() OVER ({window}) > rank() OVER ({window})"
        lagged = derive(
            versions,
            **{output_col: f"lag({value_expr}) OVER ({window})"},
            _repeat=is_duplicate,
        )
        return lagged.filter("NOT _repeat").drop("_repeat")

    def _in_segments(
        self, versions: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        """Compute the lag within hourly segments, then across boundaries using only each segment's first row."""
        segment_window = self._window([*self.keys, "_segment"], [self.time, *self.ties])
        lagged = derive(
            derive(versions, _segment=time_slot(self.time, _SEGMENT_SECONDS)),
            _opens=f"row_number() OVER ({segment_window}) = 1",
            _inside=f"lag({value_expr}) OVER ({segment_window})",
            _closing=f"last({value_expr}) OVER ({segment_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        )
        boundary_window = self._window(
            [*self.keys, "if(_opens, NULL, _segment)"], ["_segment"]
        )
        filled = derive(
            lagged,
            **{
                output_col: f"if(_opens, lag(_closing) OVER ({boundary_window}), _inside)"
            },
        )
        return filled.drop("_segment", "_opens", "_inside", "_closing")

    def _window(self, keys: Sequence[str], order_by: Sequence[str]) -> str:
        direction = " DESC" if self.newest_first else ""
        return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(column + direction for column in order_by)}"
