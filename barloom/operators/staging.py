"""From append-only versions to one current row per bar and per ticker."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, is_in, struct_of
from barloom.operators.sizing import (
    sorted_rows_per_task,
    sort_partition_count,
    repartition_if_small,
)
from barloom.schemas import BAR_KEY, BAR_VALUES, PROVENANCE, TICKER_ATTRIBUTES

# Versions from oldest to newest. The source, and after it the content, only make ties independent of row order.
LOAD_ORDER = ("_loaded_at", "_source")
TICKER_VERSION_ORDER = (*LOAD_ORDER, *TICKER_ATTRIBUTES, "benchmark")

HAS_PRICES = "close IS NOT NULL AND adj_close IS NOT NULL"
_CLEANING_EXPRS = {
    "dividend": "coalesce(dividend, 0D)",
    "split_ratio": "if(split_ratio <> 0, split_ratio, 1D)",
}
# More versions than a ticker can have bars in a century.
_HOT_VERSION_THRESHOLD = 40_000
_MAX_LISTED_TICKERS = 1000
_SALT_COLUMN = "_lot"


def latest_versions(
    versions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The keys and ``order`` columns of each key's greatest version.

    As an aggregate, this thins out a much-reloaded key in every map task before anything is shuffled.
    """
    return aggregate(versions, keys, _newest=f"max({struct_of(order)})").selectExpr(
        *keys, "_newest.*"
    )


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Turn NaN, which feeds use for a missing number, into null."""
    return rows.selectExpr(
        *(
            f"nanvl({column}, NULL) AS {column}" if kind == "double" else column
            for column, kind in rows.dtypes
        )
    )


def versions_as_of(versions: DataFrame, moment: datetime | None) -> DataFrame:
    """The versions that had been loaded by a moment; all of them without one."""
    return versions.filter(f"_loaded_at <= {literal(moment)}") if moment else versions


def value_columns_up_to(last: str) -> tuple[str, ...]:
    """A bar's values up to the given one. Later ones only break ties among versions that agree in these."""
    return BAR_VALUES[: BAR_VALUES.index(last) + 1]


def newest_prices(raw_prices: DataFrame, up_to: str = BAR_VALUES[-1]) -> DataFrame:
    """The newest version of each bar across sources, uncleaned."""
    if _SALT_COLUMN in raw_prices.columns:
        return _latest_bar_versions(raw_prices, up_to, _SALT_COLUMN)
    return _latest_bar_versions(repartition_if_small(raw_prices), up_to)


def _latest_bar_versions(versions: DataFrame, up_to: str, *dealt_by: str) -> DataFrame:
    values = value_columns_up_to(up_to)
    chosen = latest_versions(
        nan_to_null(versions), ["ticker", "date", *dealt_by], [*LOAD_ORDER, *values]
    )
    return chosen.selectExpr(*BAR_KEY, *values, *PROVENANCE)


@dataclass(frozen=True)
class Census:
    """How many ``tickers`` some versions have, which are ``reloaded`` all the time, and the ``rows`` to reckon with.

    With it, versions are shuffled just once, straight to where their bars are needed.
    """

    versions: DataFrame
    rows: int
    tickers: int
    reloaded: list[str]

    @classmethod
    def of(cls, versions: DataFrame) -> "Census":
        """This costs a job over the ticker column."""
        totals = aggregate(versions, ["ticker"], versions="count(*)").selectExpr(
            f"coalesce(sum(least(versions, {_HOT_VERSION_THRESHOLD})), 0)",
            "count(*)",
            f"slice(collect_list(if(versions > {_HOT_VERSION_THRESHOLD}, ticker, NULL)), 1, {_MAX_LISTED_TICKERS + 1})",
        )
        return cls(versions, *totals.collect()[0])

    def bars_by_ticker(self, up_to: str, tasks: int) -> DataFrame:
        """The rows of ``stage_prices``, with each ticker's in one of so many tasks."""
        return clean_bars(
            _latest_bar_versions(
                self._thinned(up_to).repartition(tasks, "ticker"), up_to
            )
        )

    def by_part(self, part: str) -> DataFrame:
        """The versions for ``newest_prices``, in lots that each lie within one month's ``part`` and fit a task."""
        columns = len(self.versions.columns)
        lots = max(1, math.ceil(31 * self.tickers / sorted_rows_per_task(columns)))
        versions = derive(
            self._thinned(BAR_VALUES[-1]),
            **{_SALT_COLUMN: f"xxhash64({part}, pmod(hash(ticker), {lots}))"},
        )
        return versions.repartition(
            sort_partition_count(versions, self.rows, columns), _SALT_COLUMN
        )

    def _thinned(self, up_to: str) -> DataFrame:
        """The reloaded tickers' superseded versions are dropped first, so that they overload no task."""
        if not self.reloaded:
            return self.versions
        if len(self.reloaded) > _MAX_LISTED_TICKERS:
            return newest_prices(self.versions, up_to)
        listed = is_in("ticker", self.reloaded)
        few = newest_prices(self.versions.filter(listed), up_to)
        return (
            self.versions.filter(f"ticker IS NULL OR NOT {listed}")
            .select(few.columns)
            .union(few)
        )


def stage_prices(raw_prices: DataFrame, up_to: str = BAR_VALUES[-1]) -> DataFrame:
    """One clean bar per date and ticker. Values after ``up_to`` are neither read nor shuffled.

    Cleaning follows the choice of version: a newest version without prices withdraws the bar instead of
    letting an older one return.
    """
    return clean_bars(newest_prices(raw_prices, up_to))


def clean_bars(newest_versions: DataFrame) -> DataFrame:
    priced = newest_versions.filter(HAS_PRICES)
    return priced.selectExpr(
        *(
            f"{_CLEANING_EXPRS.get(column, column)} AS {column}"
            for column in priced.columns
        )
    )


def latest_ticker_versions(raw_tickers: DataFrame) -> DataFrame:
    return latest_versions(raw_tickers, ["ticker"], TICKER_VERSION_ORDER)


def stage_tickers(raw_tickers: DataFrame) -> DataFrame:
    """Each ticker's current metadata. The loader's benchmark is left behind: signals use the benchmark map."""
    return latest_ticker_versions(raw_tickers).selectExpr(
        "ticker", *TICKER_ATTRIBUTES, *PROVENANCE
    )
