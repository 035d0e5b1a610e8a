"""Transform the raw tables into validated marts through the staging and signal layers."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from barloom.jobs.checks import ChecksFailed, run_checks
from barloom.jobs.concurrency import side_by_side
from barloom.jobs.current_bars import STAGED, stage_market
from barloom.jobs.facts import DAILY_PRICES, DAILY_SIGNALS, RETURNS
from barloom.jobs.retries import with_retries
from barloom.jobs.snapshot import DIMENSION, SNAPSHOT, draft_snapshot
from barloom.operators.expectations import get_declared_checks
from barloom.operators.layers import BREADTH, Layers, get_signal_groups
from barloom.operators.market import Market
from barloom.operators.marts import BREADTH_SIGNALS, compute_market_breadth
from barloom.operators.quality import Check
from barloom.schemas import BENCHMARK_MAP, RAW_PRICES, RAW_TICKERS
from barloom.settings import Settings
from barloom.sources.scratch import materialize, short_lived_scratch
from barloom.sources.warehouse import Draft, Warehouse

# Each table's upstream relations that have data quality checks.
_TABLE_DEPENDENCIES = {
    SNAPSHOT: {"stg_tickers"},
    DIMENSION: {"stg_tickers", SNAPSHOT, "sector_etf_map"},
    DAILY_PRICES.name: {"stg_prices"},
    RETURNS.name: {
        "stg_prices",
        "sector_etf_map",
        "returns_multi_horizon",
        "momentum_ranks",
        "relative_strength",
    },
    DAILY_SIGNALS.name: {"stg_prices", "sector_etf_map", *get_signal_groups()},
    BREADTH: {"stg_prices", "returns_multi_horizon", "moving_averages", "volume_stats"},
}
MART_TABLES = tuple(_TABLE_DEPENDENCIES)


def load_warehouse_layers(
    warehouse: Warehouse, now: datetime, settings: Settings, *, staged: bool = False
) -> Layers:
    """Load the stored marts, with all other relations derived from the raw or ``staged`` prices."""
    raw_tables = {
        table.name: warehouse.read_or_empty(table)
        for table in (RAW_PRICES, RAW_TICKERS, BENCHMARK_MAP)
    }
    marts = {
        table: warehouse.read(table) for table in MART_TABLES if warehouse.has(table)
    }
    if staged:
        return Layers(stage_market(warehouse, settings), now, raw_tables | marts)
    return Layers(
        Market(
            raw_tables[RAW_PRICES.name],
            raw_tables[BENCHMARK_MAP.name],
            settings.signals,
        ),
        now,
        raw_tables | marts,
    )


def run_transform(
    warehouse: Warehouse,
    now: datetime,
    settings: Settings = Settings(),
    *,
    tables: Collection[str] = MART_TABLES,
    full_refresh: bool = False,
    checks: Sequence[Check] | None = None,
) -> list[Check]:
    """Merge the daily facts, take a snapshot, rebuild the dimension and breadth tables, and return failed checks.

    Follows write-audit-publish, with the tables published together. In strict mode, a failed check blocks its own
    table and its downstream tables from publishing, and raises ``ChecksFailed``. A full refresh rebuilds the facts
    but keeps the snapshot, whose history cannot be recomputed.
    """
    checks = get_declared_checks(now.date(), settings) if checks is None else checks
    with short_lived_scratch(warehouse.spark):
        layers = load_warehouse_layers(
            warehouse, now, settings, staged=bool(set(tables) - {SNAPSHOT, DIMENSION})
        )
        upstream_checks = [check for check in checks if check.relation not in tables]
        price_drafts, ticker_drafts = side_by_side(
            warehouse.spark,
            partial(
                _draft_from_prices,
                warehouse,
                layers,
                tables,
                upstream_checks,
                settings,
                full_refresh,
            ),
            partial(_draft_from_tickers, warehouse, layers, tables, now),
        )
        drafts = price_drafts + ticker_drafts
        layers.update({draft.table: warehouse.preview(draft) for draft in drafts})
        failed_checks = (
            run_checks(warehouse, layers, checks, layers.in_full) if checks else []
        )

    failed_relations = (
        {check.relation for check in failed_checks} if settings.run.strict else set()
    )
    blocked_tables = [
        table
        for table in tables
        if table in failed_relations or _TABLE_DEPENDENCIES[table] & failed_relations
    ]
    warehouse.publish(*(draft for draft in drafts if draft.table not in blocked_tables))
    if failed_relations:
        raise ChecksFailed(failed_checks, blocked_tables)
    return failed_checks


def rebuild_tables(
    warehouse: Warehouse,
    tables: Collection[str],
    now: datetime,
    settings: Settings = Settings(),
    *,
    full_refresh: bool = False,
) -> list[Check]:
    """Update only the selected tables, sequentially, each with its own checks and retries."""
    if unknown_tables := set(tables) - set(MART_TABLES):
        raise ValueError(
            f"cannot build {', '.join(sorted(unknown_tables))}; the tables are {', '.join(MART_TABLES)}"
        )
    failed_checks = []
    for table in sorted(set(tables), key=MART_TABLES.index):
        table_checks = [
            check
            for check in get_declared_checks(now.date(), settings)
            if check.relation == table
        ]
        build_table = partial(
            run_transform,
            warehouse,
            now,
            settings,
            tables=[table],
            full_refresh=full_refresh,
            checks=table_checks,
        )
        failed_checks += with_retries(table, build_table, settings.run)
    return failed_checks


def check_warehouse(
    warehouse: Warehouse, now: datetime, settings: Settings = Settings()
) -> list[Check]:
    """Run the declared checks without modifying the checked tables. Marts not yet stored are computed on the fly."""
    checks = get_declared_checks(now.date(), settings)
    with short_lived_scratch(warehouse.spark):
        layers = load_warehouse_layers(
            warehouse, now, settings, staged=bool(warehouse.progress(STAGED))
        )
        layers.prepare(checks, dimension=layers.prepare_dimension(checks))
        return run_checks(warehouse, layers, checks, layers.in_full)


def _draft_from_prices(
    warehouse: Warehouse,
    layers: Layers,
    tables: Collection[str],
    checks: Sequence[Check],
    settings: Settings,
    full_refresh: bool,
) -> list[Draft]:
    """Draft the price-based marts. Full history is computed only for signals used by breadth, checks or a full load."""
    facts = [
        fact for fact in (DAILY_SIGNALS, RETURNS, DAILY_PRICES) if fact.name in tables
    ]
    start_dates = {
        fact: None if full_refresh else fact.merge_start(warehouse, settings.marts)
        for fact in facts
    }
    signals_by_fact = {
        fact: fact.columns(settings.signals) for fact in facts if fact.columns
    }
    incremental_facts = [fact for fact in signals_by_fact if start_dates[fact]]

    full_load_signals = [
        name
        for fact, names in signals_by_fact.items()
        if fact not in incremental_facts
        for name in names
    ]
    history_df = layers.prepare(
        checks, [*full_load_signals, *(BREADTH_SIGNALS if BREADTH in tables else ())]
    )
    sources = {
        fact: history_df if fact.columns else layers["stg_prices"] for fact in facts
    }
    if incremental_facts:
        names = list(
            dict.fromkeys(
                name for fact in incremental_facts for name in signals_by_fact[fact]
            )
        )
        recent_signals_df = layers.market.signals(
            names, min(start_dates[fact] for fact in incremental_facts)
        )
        sources |= dict.fromkeys(
            incremental_facts, materialize(recent_signals_df, "recent-signals")
        )

    write_tasks = [
        partial(
            fact.draft,
            warehouse,
            sources[fact],
            start_dates[fact],
            settings.signals,
            by_month=not fact.columns,
        )
        for fact in facts
    ]
    if BREADTH in tables:
        write_tasks.append(
            lambda: warehouse.draft_table(BREADTH, compute_market_breadth(history_df))
        )
    return side_by_side(warehouse.spark, *write_tasks) if write_tasks else []


def _draft_from_tickers(
    warehouse: Warehouse, layers: Layers, tables: Collection[str], now: datetime
) -> list[Draft]:
    drafts = []
    if SNAPSHOT in tables:
        drafts.append(draft_snapshot(warehouse, layers["stg_tickers"], now))
        layers[SNAPSHOT] = warehouse.preview(drafts[0])
    if DIMENSION in tables:
        drafts.append(warehouse.draft_table(DIMENSION, layers.derive(DIMENSION)))
    return drafts
