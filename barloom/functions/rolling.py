"""Rolling window statistics over a ticker's bars.

Spark recomputes a sliding frame for every row, so a 200-bar sum costs 200 operations per bar. This module splits
a window into about sqrt(n) equal blocks: one short frame aggregates the block that ends at each bar, and lags
fetch the other blocks. Unlike differences of cumulative sums, the result depends only on the bars inside the
window, so one extreme outlier cannot corrupt the rest of a series.
"""

from dataclasses import dataclass

TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"
CUMULATIVE_TICKER_WINDOW = (
    f"{TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
)
FULL_TICKER_WINDOW = (
    f"{TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def lag_expr(column: str, offset: int = 1) -> str:
    """Build an expression that lags the column by ``offset`` bars; null if the series is too short."""
    return f"lag({column}, {offset}) OVER ({TICKER_WINDOW})" if offset else column


@dataclass(frozen=True)
class RollingWindow:
    """Statistics over a column's last ``size`` values, including the current row. Null if any value is missing.

    Requires a ``bar_no`` column. Derive ``sum_blocks`` (or ``stddev_blocks``) first, then ``sum`` (or ``stddev``).
    """

    column: str
    size: int

    @property
    def sum_blocks(self) -> dict[str, str]:
        # sum() skips nulls but propagates NaN, which detects incomplete blocks without a separate count.
        block_sum = f"sum(coalesce({self.column}, double('NaN'))) {self._over_block}"
        return {
            self._name(
                "sum"
            ): f"if(bar_no >= {self._block}, nanvl({block_sum}, NULL), NULL)"
        }

    @property
    def stddev_blocks(self) -> dict[str, str]:
        return self.sum_blocks | {
            self._name("variance"): f"var_pop({self.column}) {self._over_block}"
        }

    @property
    def sum(self) -> str:
        return f"({' + '.join(self._blocks('sum'))})"

    @property
    def mean(self) -> str:
        return f"({self.sum} / {self.size})"

    @property
    def stddev(self) -> str:
        """Sample standard deviation from within- and between-block sums of squares; exactly 0 for constant values."""
        ss_within = f"({' + '.join(self._blocks('variance'))}) * {self._block}"
        deltas = [
            f"({block_sum} - {self._name('sum')})" for block_sum in self._blocks("sum")
        ]
        sum_of_squares = " + ".join(f"power({delta}, 2)" for delta in deltas)
        ss_between = f"({sum_of_squares} - power({' + '.join(deltas)}, 2) / {len(deltas)}) / {self._block}"
        return f"sqrt(({ss_within} + {ss_between}) / {self.size - 1})"

    @property
    def _block(self) -> int:
        return next(
            n
            for n in range(1, self.size + 1)
            if n * n >= self.size and self.size % n == 0
        )

    @property
    def _over_block(self) -> str:
        return f"OVER ({TICKER_WINDOW} ROWS {self._block - 1} PRECEDING)"

    def _name(self, statistic: str) -> str:
        return f"_{self.column}_{statistic}_{self._block}"

    def _blocks(self, statistic: str) -> list[str]:
        return [
            lag_expr(self._name(statistic), offset)
            for offset in range(0, self.size, self._block)
        ]
