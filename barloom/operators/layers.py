"""Named relations from the raw tables to the marts, derived lazily and only as far as their consumers need."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from barloom.functions.expressions import any_of
from barloom.operators.history import create_initial_snapshot
from barloom.operators.market import (
    RELATIVE_RETURNS,
    Market,
    rank_names,
    return_names,
    signal_names,
)
from barloom.operators.marts import (
    BREADTH_SIGNALS,
    compute_market_breadth,
    return_fact_columns,
    build_ticker_dimension,
    unpivot_signals,
)
from barloom.operators.quality import Check, Relations
from barloom.operators.screening import in_any_cell, screened
from barloom.operators.signals import last_required_value_column
from barloom.operators.sizing import choose_join_strategy
from barloom.operators.staging import stage_tickers
from barloom.schemas import BAR_KEY, PRICE_COLUMNS
from barloom.settings import SignalSettings
from barloom.sources.scratch import materialize

BREADTH = "fct_market_breadth"

_LONG_SIGNALS = "fct_daily_signals"
_BAR_RELATIONS = ("stg_prices", "fct_daily_prices")
# Relations where computing any one column computes all the others too.
_ALL_OR_NOTHING = ("volume_stats",)
_ROW_LEVEL_CHECKS = ("not_null", "accepted_values", "accepted_range")
_ORPHAN_TICKER_CHECK = ("orphans", "ticker", "dim_tickers")
_UNIQUE_BAR_CHECKS = (("unique", *BAR_KEY), ("unique", *BAR_KEY, "signal_name"))


def get_signal_groups(
    settings: SignalSettings = SignalSettings(),
) -> dict[str, list[str]]:
    """Return the columns of each intermediate relation, excluding date and ticker."""
    return {
        "returns_multi_horizon": ["return_1d", *return_names(settings)],
        "momentum_ranks": rank_names(settings),
        "moving_averages": [
            "adj_close",
            "ma_fast",
            "ma_slow",
            "above_slow_ma",
            "golden_cross",
            "death_cross",
        ],
        "rsi_zscore": ["rsi", "zscore"],
        "realized_volatility": ["realized_vol", "vol_percentile"],
        "volume_stats": ["volume", "avg_volume_prior", "volume_ratio", "volume_spike"],
        "relative_strength": ["benchmark", *RELATIVE_RETURNS],
    }


class Layers(dict[str, DataFrame]):
    """Relations by name. ``base_relations`` includes the raw tables; the rest are derived on first access."""

    def __init__(self, market: Market, now: datetime, base_relations: Relations):
        super().__init__(base_relations)
        self.market = market
        self._now = now
        self._selections = get_signal_groups(market.settings) | {
            "fct_returns": return_fact_columns(market.settings)
        }
        self._signals = self._selections | {
            _LONG_SIGNALS: signal_names(market.settings),
            BREADTH: BREADTH_SIGNALS,
        }

    def __missing__(self, relation: str) -> DataFrame:
        return self.setdefault(relation, self.derive(relation))

    def derive(self, relation: str) -> DataFrame:
        """Recompute the relation from its upstream relations, with exactly its own columns."""
        if relation in _BAR_RELATIONS:
            return self.market.prices if self.market.staged else self.market.bars()
        if relation == "stg_tickers":
            return stage_tickers(self["raw_tickers"])
        if relation == "tickers_snapshot":
            return create_initial_snapshot(self["stg_tickers"], self._now)
        if relation == "dim_tickers":
            default = self.market.settings.default_benchmark
            return build_ticker_dimension(
                self["tickers_snapshot"], self.market.benchmark_map, default
            )
        return self._shaped(relation, self.market.signals(self._signals[relation]))

    def prepare(
        self,
        checks: Sequence[Check],
        wanted: Sequence[str] = (),
        dimension: DataFrame | None = None,
    ) -> DataFrame | None:
        """Compute the columns that the checks read and the ``wanted`` signals together, and return the signals.

        Checked relations that are plain projections then share one bars DataFrame and one signals DataFrame, each
        materialized if it has several consumers. Signals that are not ``wanted`` may be reduced to their signs in
        rows that pass these checks. With an orphan ticker check, that reduction requires the final ``dimension``.
        """
        pending_checks = [check for check in checks if check.relation not in self]
        bar_checks = [
            check for check in pending_checks if check.relation in _BAR_RELATIONS
        ]
        signal_checks = [
            check for check in pending_checks if check.relation in self._signals
        ]
        names = list(
            dict.fromkeys(
                [
                    *wanted,
                    *(name for check in signal_checks for name in self._read_by(check)),
                ]
            )
        )
        market = (
            self._with_shared_bars(bar_checks, names)
            if bar_checks and not self.market.staged
            else self.market
        )
        if not (signal_checks or wanted):
            return None
        screen = self._screen(market, signal_checks, dimension)
        check_only = set(names) - set(wanted)
        # Cross-sectional signals only use returns, so the other signals are screened before that shuffle.
        return_columns = set(self._selections["fct_returns"])
        signals = replace(
            market, lighten=lambda df: screen(df, check_only - return_columns)
        ).signals(names)
        if wanted or len(signal_checks) > 1:
            signals = materialize(
                screen(signals, check_only & return_columns), "signals"
            )
        self.update(
            {
                relation: self._shaped(relation, signals)
                for relation in {c.relation for c in signal_checks}
            }
        )
        return signals

    def prepare_dimension(self, checks: Sequence[Check]) -> DataFrame:
        """Return the ticker dimension, materializing it if it is not stored and several checks join against it."""
        if (
            "dim_tickers" not in self
            and sum(check.kind == "relationships" for check in checks) > 1
        ):
            self["dim_tickers"] = materialize(self.derive("dim_tickers"), "dimension")
        return self["dim_tickers"]

    def in_full(self, relation: str) -> DataFrame:
        """Return the relation with exactly its own columns, even if it is backed by a shared DataFrame.

        Rows that fail a prepared check keep their exact values; use ``derive`` for exact values in every row.
        """
        df, columns = self[relation], list(PRICE_COLUMNS)
        if relation not in _BAR_RELATIONS:
            columns = (
                [*BAR_KEY, *self._selections[relation]]
                if relation in self._selections
                else df.columns
            )
        if df.columns == columns:
            return df
        return (
            df.select(columns)
            if set(columns) <= set(df.columns)
            else self.derive(relation)
        )

    def _with_shared_bars(
        self, checks: Sequence[Check], signals: Sequence[str]
    ) -> Market:
        required_columns = {*BAR_KEY, "adj_close", last_required_value_column(signals)}
        required_columns.update(*(check.columns or PRICE_COLUMNS for check in checks))
        columns = [column for column in PRICE_COLUMNS if column in required_columns]
        bars = materialize(
            self.market.bars(last_required_value_column(columns)).select(columns),
            "bars",
        )
        self.update({check.relation: bars for check in checks})
        market = replace(self.market, prices=bars, staged=True)
        if len(columns) == len(PRICE_COLUMNS):
            self.market = market
        return market

    def _screen(
        self, market: Market, checks: Sequence[Check], dimension: DataFrame | None
    ) -> Callable[[DataFrame, set[str]], DataFrame]:
        """Build a function that screens signals for these checks, a no-op if any check's requirements are unknown."""
        checks = [
            check
            for check in checks
            if check.relation != BREADTH and check.search not in _UNIQUE_BAR_CHECKS
        ]
        row_checks = [
            check
            for check in checks
            if check.kind in _ROW_LEVEL_CHECKS and not callable(check.test)
        ]
        searches = {check.search for check in checks if check not in row_checks}
        orphan_tickers, can_screen = None, not searches
        if searches == {_ORPHAN_TICKER_CHECK} and dimension is not None:
            unmatched = (
                market.prices.select("ticker")
                .distinct()
                .join(dimension, "ticker", "left_anti")
            )
            orphan_tickers, can_screen = choose_join_strategy(
                materialize(unmatched, "unknown-tickers")
            )

        def screen(signals: DataFrame, names: set[str]) -> DataFrame:
            relevant_checks = [
                check
                for check in row_checks
                if names & set(self._signals[check.relation])
            ]
            predicates = [
                check.test
                for check in relevant_checks
                if check.relation != _LONG_SIGNALS
            ]
            if cell_tests := [
                check.test
                for check in relevant_checks
                if check.relation == _LONG_SIGNALS
            ]:
                predicates.append(
                    in_any_cell(
                        any_of(cell_tests),
                        sorted(names & set(self._signals[_LONG_SIGNALS])),
                    )
                )
            return (
                screened(signals, names, predicates, orphan_tickers)
                if can_screen
                else signals
            )

        return screen

    def _read_by(self, check: Check) -> Sequence[str]:
        signals = self._signals[check.relation]
        # Orphan tickers are common and their rows are reported in full, so a missing column would force a re-rank.
        if (
            check.columns
            and check.relation in self._selections
            and check.kind != "relationships"
        ):
            referenced = [name for name in signals if name in check.columns]
            return (
                signals
                if referenced and check.relation in _ALL_OR_NOTHING
                else referenced
            )
        return signals

    def _shaped(self, relation: str, signals: DataFrame) -> DataFrame:
        if relation == _LONG_SIGNALS:
            return unpivot_signals(signals, self._signals[relation])
        return compute_market_breadth(signals) if relation == BREADTH else signals
