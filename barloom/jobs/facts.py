"""Daily fact tables, partitioned by month and merged incrementally over a lookback window."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from barloom.functions.expressions import literal, project, struct_of
from barloom.jobs.partitions import (
    MONTH_PARTITION_EXPR,
    repartition_for_write,
    month_partition_value,
)
from barloom.operators.market import Market, signal_names
from barloom.operators.marts import return_fact_columns, unpivot_signals
from barloom.schemas import BAR_KEY
from barloom.settings import MartSettings, SignalSettings
from barloom.sources.scratch import materialize
from barloom.sources.warehouse import Draft, Warehouse


@dataclass(frozen=True)
class Fact:
    """A daily fact table. ``columns`` lists its signals (None for price bars); ``is_long`` unpivots them."""

    name: str
    columns: Callable[[SignalSettings], list[str]] | None = None
    is_long: bool = False

    @property
    def key(self) -> list[str]:
        return [*BAR_KEY, "signal_name"] if self.is_long else list(BAR_KEY)

    def last_date(self, warehouse: Warehouse) -> date | None:
        """Return the latest stored date, scanning only the last month; None if the table is missing or empty."""
        months = warehouse.parts(self.name)
        if not months:
            return None
        return (
            warehouse.read(self.name, [max(months, key=int)])
            .selectExpr("max(date)")
            .first()[0]
        )

    def merge_start(
        self, warehouse: Warehouse, settings: MartSettings = MartSettings()
    ) -> date | None:
        """Return the start date of the next incremental merge, or None if the table needs a full load."""
        latest_date = self.last_date(warehouse)
        return latest_date and latest_date - timedelta(days=settings.lookback_days)

    def rows(self, source_df: DataFrame, settings: SignalSettings) -> DataFrame:
        """Build the fact rows from a DataFrame with one row per bar."""
        if self.is_long:
            return unpivot_signals(source_df, self.columns(settings))
        return (
            source_df.selectExpr(*BAR_KEY, *self.columns(settings))
            if self.columns
            else source_df
        )

    def draft(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        since: date | None,
        settings: SignalSettings,
        *,
        by_month: bool = False,
    ) -> Draft:
        """Write a draft from a DataFrame with one row per bar, as a full load or a merge from ``since`` onward.

        A merge upserts rows by key and never deletes. It rewrites only the month partitions from ``since`` onward
        and reads the source twice. Set ``by_month`` if each source file already holds a single month.
        """
        fact_df = self.rows(
            source_df.filter(f"date >= {literal(since)}") if since else source_df,
            settings,
        )
        if since is None:
            # Signals are already partitioned by date for ranking; only unpartitioned bars need a shuffle to avoid small files.
            is_partitioned = self.columns or by_month
            return warehouse.draft_table(
                self.name,
                (
                    fact_df
                    if is_partitioned
                    else repartition_for_write(fact_df, MONTH_PARTITION_EXPR)
                ),
                MONTH_PARTITION_EXPR,
            )
        months = [
            month
            for month in warehouse.parts(self.name)
            if int(month) >= int(month_partition_value(since))
        ]
        existing_df = warehouse.read(self.name, months)
        max_date = literal(self.last_date(warehouse) or since)
        # Rows after the latest stored date are insert-only, so they skip the join and its shuffle.
        upserted_df = _upsert(
            existing_df.filter(f"date >= {literal(since)}"),
            fact_df.filter(f"date <= {max_date}"),
            self.key,
        )
        merged_df = (
            existing_df.filter(f"date < {literal(since)}")
            .unionByName(upserted_df)
            .unionByName(fact_df.filter(f"date > {max_date}"))
        )
        return warehouse.draft_parts(self.name, months, merged_df, MONTH_PARTITION_EXPR)


DAILY_PRICES = Fact("fct_daily_prices")
RETURNS = Fact("fct_returns", return_fact_columns)
DAILY_SIGNALS = Fact("fct_daily_signals", signal_names, is_long=True)


def _upsert(
    existing_df: DataFrame, updates_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``. A single full outer join evaluates each side only once."""
    value_struct = struct_of(
        column for column in updates_df.columns if column not in join_keys
    )
    joined_df = project(existing_df, *join_keys, stored=value_struct).join(
        project(updates_df, *join_keys, fresh=value_struct), join_keys, "full"
    )
    return project(joined_df, *join_keys, kept="coalesce(fresh, stored)").selectExpr(
        *join_keys, "kept.*"
    )


def update_fact(
    warehouse: Warehouse,
    fact: Fact,
    market: Market,
    settings: MartSettings = MartSettings(),
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Update a fact table and return it. Signals are computed only for the dates being merged.

    An incremental merge misses restatements and late-arriving data before its lookback window;
    a full refresh picks them up.
    """
    since = None if full_refresh else fact.merge_start(warehouse, settings)
    source_df = (
        market.signals(fact.columns(market.settings), since)
        if fact.columns
        else market.bars()
    )
    if since and fact.columns:
        source_df = materialize(source_df, "recent-signals")
    warehouse.publish(fact.draft(warehouse, source_df, since, market.settings))
    return warehouse.read(fact.name)
