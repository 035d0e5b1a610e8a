"""Cross-sectional signals, and the single entry point for computing any signal."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from barloom.functions.expressions import derive, literal, is_in, project
from barloom.operators.ranking import with_quantile_buckets, with_rank_counts
from barloom.operators.signals import (
    prune_bars_for_latest_signals,
    prune_bars_for_signals_since,
    last_required_value_column,
    ticker_signals,
)
from barloom.operators.sizing import (
    broadcast_if_small,
    fixed_row_bytes,
    is_large,
    choose_join_strategy,
    slices_per_date,
    sort_partition_count,
    repartition_if_small,
)
from barloom.operators.staging import Census, stage_prices
from barloom.schemas import BAR_KEY, BAR_VALUES
from barloom.settings import DEFAULT_BENCHMARK, SignalSettings
from barloom.sources.scratch import materialize

RELATIVE_RETURNS = ("relative_return_21d", "relative_return_63d")

_LISTED_BENCHMARKS = 1000


def return_names(settings: SignalSettings = SignalSettings()) -> list[str]:
    return [f"return_{horizon}d" for horizon in settings.horizons]


def rank_names(settings: SignalSettings = SignalSettings()) -> list[str]:
    return [f"momentum_rank_{horizon}d" for horizon in settings.horizons]


def signal_names(settings: SignalSettings = SignalSettings()) -> list[str]:
    """Return the signal names in the long-format fact table: 19 with the default horizons."""
    return [
        *return_names(settings),
        *rank_names(settings),
        *("above_slow_ma", "golden_cross", "death_cross", "rsi", "zscore"),
        *("realized_vol", "vol_percentile", "volume_ratio", "volume_spike"),
        *RELATIVE_RETURNS,
    ]


def has_signal(names: Iterable[str]) -> str:
    return " OR ".join(f"{name} IS NOT NULL" for name in names)


def with_benchmark(
    df: DataFrame, benchmark_map: DataFrame, default: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Add each ticker's benchmark; unmapped tickers get the default."""
    joined = df.join(benchmark_map, "ticker", "left")
    return derive(joined, benchmark=f"coalesce(benchmark, {literal(default)})")


@dataclass(frozen=True)
class Market:
    """Prices and the context needed to compute any signal from them.

    ``prices`` holds raw versions, or clean bars if ``staged`` is set. Only the benchmark and relative returns need
    ``benchmark_map``. ``recent`` optionally returns a subset of prices sufficient for signals from a date onward.
    ``few_tickers`` skips the row count used to size a large market's partitions.
    ``lighten`` is applied to the per-ticker signals before they are shuffled by date; it must preserve the returns.
    """

    prices: DataFrame
    benchmark_map: DataFrame | None = None
    settings: SignalSettings = SignalSettings()
    staged: bool = False
    recent: Callable[[date], DataFrame] | None = None
    few_tickers: bool = False
    lighten: Callable[[DataFrame], DataFrame] | None = None

    def bars(self, up_to: str = BAR_VALUES[-1]) -> DataFrame:
        """Return the clean bars, with at least the value columns through ``up_to``."""
        if self.staged:
            return repartition_if_small(self.prices)
        if not self._census:
            return stage_prices(self.prices, up_to)
        # Deduplication sorts, and a compressed input split has more rows than a task can sort in memory.
        num_partitions = sort_partition_count(
            self.prices, self._census.rows, len(self.prices.columns)
        )
        return self._census.bars_by_ticker(up_to, num_partitions)

    @cached_property
    def slices(self) -> int:
        """The number of tasks used to rank a single date."""
        return slices_per_date(self.prices)

    def signals(self, names: Sequence[str], since: date | None = None) -> DataFrame:
        """Return one row per bar with its date, ticker and the named columns.

        Supports every ``ticker_signals`` column, plus momentum_rank_<n>d, benchmark and the two
        relative returns. ``since`` limits the computation to rows from that date onward without changing values.
        """
        if since and self.recent:
            return replace(self, prices=self.recent(since), recent=None).signals(
                names, since
            )
        num_partitions = (
            sort_partition_count(self.prices, self._census.rows, len(names))
            if self._census
            else None
        )
        bars = self._bars_by_ticker(last_required_value_column(names), num_partitions)
        per_ticker = self._own(
            prune_bars_for_signals_since(bars, since, self.settings) if since else bars,
            names,
        )
        per_ticker = (
            per_ticker.filter(f"date >= {literal(since)}") if since else per_ticker
        )
        return self._compared(
            self.lighten(per_ticker) if self.lighten else per_ticker,
            names,
            num_partitions,
        )

    def latest_signals(self, names: Sequence[str]) -> DataFrame:
        """Return ``signals`` for the latest date that has any signal, computed from each ticker's trailing bars.

        Only a series too short for an RSI can end in a bar without signals, so only those keep their earlier rows.
        """
        base_names = [
            name
            for name in signal_names(self.settings)
            if name == _get_base_signal(name)
        ]
        trailing_bars = prune_bars_for_latest_signals(self.bars(), self.settings)
        df = self._own(trailing_bars, [*base_names, *names, "bars_left", "bar_count"])
        candidates = materialize(
            df.filter(f"bars_left = 0 OR bar_count <= {self.settings.rsi_period}"),
            "final-signals",
        )
        latest_date = (
            candidates.filter(has_signal(base_names)).selectExpr("max(date)").first()[0]
        )
        return self._compared(
            candidates.filter(f"date = {literal(latest_date)}"), names
        )

    def benchmark_returns(self, returns: Sequence[str]) -> DataFrame:
        """Return one row per date and ``benchmark`` with its returns as ``benchmark_<return>``.

        The few benchmarks are staged separately, so the other tickers can join to them without a shuffle.
        """
        aliases = {f"benchmark_{name}": name for name in returns}
        return project(
            self._funds[0].signals(returns), "date", benchmark="ticker", **aliases
        )

    @cached_property
    def _census(self) -> Census | None:
        return (
            Census.of(self.prices)
            if not self.few_tickers and is_large(self.prices)
            else None
        )

    def _bars_by_ticker(self, up_to: str, num_partitions: int | None) -> DataFrame:
        """Return the bars, with a large market's partitions sized for the wider rows that signals produce."""
        if not num_partitions:
            return self.bars(up_to)
        return (
            self.prices.repartition(num_partitions, "ticker")
            if self.staged
            else self._census.bars_by_ticker(up_to, num_partitions)
        )

    @cached_property
    def _funds(self) -> tuple["Market", list[str] | None]:
        """The market restricted to benchmarks, and their names if there are few enough to use as a scan filter."""
        mapped = self.benchmark_map.selectExpr("benchmark AS ticker")
        fallback = self.prices.sparkSession.sql(
            f"VALUES ({literal(self.settings.default_benchmark)})"
        )
        benchmarks = mapped.union(fallback).dropna().distinct()
        names = [row.ticker for row in benchmarks.take(_LISTED_BENCHMARKS + 1)]
        if len(names) <= _LISTED_BENCHMARKS:
            return (
                replace(
                    self,
                    prices=self.prices.filter(is_in("ticker", names)),
                    few_tickers=True,
                ),
                names,
            )
        return (
            replace(
                self,
                prices=self.prices.join(
                    broadcast_if_small(benchmarks), "ticker", "left_semi"
                ),
            ),
            None,
        )

    def _sized_benchmark_returns(
        self, returns: Sequence[str]
    ) -> tuple[DataFrame, bool]:
        """Choose a join strategy. A bound of one row per benchmark and day may avoid computing the returns for it."""
        returns_df, (benchmarks, names) = self.benchmark_returns(returns), self._funds
        if not names:
            return choose_join_strategy(returns_df)
        days = benchmarks.prices.selectExpr(
            "coalesce(datediff(max(date), min(date)) + 1, 0)"
        ).collect()[0][0]
        return choose_join_strategy(
            returns_df,
            at_most=days
            * sum(fixed_row_bytes(returns_df) + len(name.encode()) for name in names),
        )

    def _own(self, bars: DataFrame, names: Sequence[str]) -> DataFrame:
        """Compute the per-ticker inputs of the named signals while the rows are partitioned by ticker."""
        inputs = [_get_base_signal(name) for name in names]
        if {"benchmark", *RELATIVE_RETURNS} & set(names):
            bars = with_benchmark(
                bars, self.benchmark_map, self.settings.default_benchmark
            )
            inputs.append("benchmark")
        return ticker_signals(bars, inputs, self.settings)

    def _compared(
        self, df: DataFrame, names: Sequence[str], num_partitions: int | None = None
    ) -> DataFrame:
        rank_inputs = {
            name: _get_base_signal(name)
            for name in names
            if name in rank_names(self.settings)
        }
        relative_inputs = {
            name: _get_base_signal(name) for name in names if name in RELATIVE_RETURNS
        }
        date_key = (
            "_day" if rank_inputs and num_partitions and self.slices == 1 else "date"
        )

        def repartition_by_date(rows: DataFrame) -> DataFrame:
            # Dates are few and large, so assign them round-robin to avoid the skew of hash partitioning.
            return (
                rows
                if date_key == "date"
                else derive(rows, _day="unix_date(date)").repartitionById(
                    num_partitions, date_key
                )
            )

        def add_rank_counts(rows: DataFrame) -> DataFrame:
            return (
                with_rank_counts(
                    rows, [date_key], list(rank_inputs.values()), self.slices
                )
                if rank_inputs
                else rows
            )

        df = repartition_by_date(df)
        if relative_inputs:
            benchmarks, is_small = self._sized_benchmark_returns(
                list(relative_inputs.values())
            )
            # A shuffle join runs before ranking, so that ranked output always stays partitioned by date.
            if is_small:
                df = add_rank_counts(df).join(benchmarks, ["date", "benchmark"], "left")
            else:
                # Co-partition the benchmarks with the wide rows to avoid shuffling those rows again.
                benchmarks = repartition_by_date(benchmarks).select(
                    date_key, *benchmarks.drop("date").columns
                )
                df = add_rank_counts(
                    df.join(benchmarks, [date_key, "benchmark"], "left")
                )
        else:
            df = add_rank_counts(df)
        exprs = {
            name: f"{base}_below / greatest({base}_count - 1, 1)"
            for name, base in rank_inputs.items()
        }
        exprs |= {
            name: f"{base} - benchmark_{base}" for name, base in relative_inputs.items()
        }
        return project(df, *BAR_KEY, **{name: exprs.get(name, name) for name in names})


def _get_base_signal(name: str) -> str:
    """Return the name of the per-ticker signal that ``name`` is derived from."""
    return name.replace("momentum_rank_", "return_").removeprefix("relative_")


def approximate_ranks(signals: DataFrame, column: str) -> DataFrame:
    """Estimate each non-null value's percent rank on its date to within 0.005, without sorting or shuffling by date."""
    num_bisections = 8
    values = materialize(
        signals.selectExpr(*BAR_KEY, column).filter(f"{column} IS NOT NULL"), "unranked"
    )
    bucketed = with_quantile_buckets(values, ["date"], [column], num_bisections)
    return project(
        bucketed,
        *BAR_KEY,
        column,
        approx_rank=f"{column}_cuts_below / {2**num_bisections}",
    )
