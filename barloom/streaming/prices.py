"""Tables maintained incrementally from the stream of raw price versions.

Each micro-batch recomputes only the affected tickers, starting at their earliest affected date, using the same
operators as the batch jobs. Results therefore match the batch jobs exactly, even for late, restated or withdrawn bars.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.expressions import aggregate, derive, literal, project, struct_of
from barloom.jobs.current_bars import CurrentBars, get_buckets
from barloom.jobs.partitions import (
    repartition_for_write,
    month_partition_expr,
    list_partitions,
)
from barloom.operators.deliveries import count_daily_quality_issues
from barloom.operators.marts import (
    BREADTH_SIGNALS,
    BREADTH_COUNT_COLUMNS,
    compute_breadth_ratios,
    compute_breadth_counts,
)
from barloom.operators.signals import latest_ticker_signals, ticker_signals
from barloom.operators.sizing import repartition_by_ticker
from barloom.schemas import BAR_KEY
from barloom.settings import Settings
from barloom.sources.scratch import materialize
from barloom.sources.warehouse import Draft, Warehouse
from barloom.streaming.runner import start_stream, state_partitions, read_stream_table
from barloom.streaming.versions import merge_batch_into_state

LATEST_PRICES = "latest_prices"
SIGNAL_BOARD = "signal_board"
LIVE_BREADTH = "live_breadth"
VOLUME_ALERTS = "volume_alerts"
VOLUME_ALERT_LOG = "volume_alert_log"
LOAD_MONITOR = "load_monitor"

_BREADTH_COUNTS = "live_breadth_tallies"
_MONITOR_STATE_PARTITIONS = 4
_BOARD_SIGNALS = (
    "ma_fast",
    "ma_slow",
    "rsi",
    "zscore",
    "realized_vol",
    "vol_percentile",
    "volume_ratio",
)
_ALERT_METRICS = ("volume", "avg_volume_prior", "volume_ratio")
_ALERT_DETAILS = (*_ALERT_METRICS, "name", "sector")


def follow_latest_prices(
    warehouse: Warehouse,
    versions: DataFrame,
    settings: Settings = Settings(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the table of current clean bars."""

    def process_batch(batch_df: DataFrame, _: int) -> list[Draft]:
        update = merge_batch_into_state(
            warehouse, LATEST_PRICES, batch_df, settings.marts
        )
        bars = update.after.bars(update.parts)
        return [
            *update.memory,
            warehouse.draft_parts(
                LATEST_PRICES, update.parts, bars, update.after.part()
            ),
        ]

    return start_stream(warehouse, LATEST_PRICES, versions, process_batch, every=every)


def follow_signal_board(
    warehouse: Warehouse,
    versions: DataFrame,
    settings: Settings = Settings(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one row per ticker with the signals for its latest bar.

    Signals are computed from only the months that cover the lookback window.
    """
    signals = [
        "return_21d",
        f"return_{max(settings.signals.horizons)}d",
        *_BOARD_SIGNALS,
    ]

    def process_batch(batch_df: DataFrame, _: int) -> list[Draft]:
        update = merge_batch_into_state(
            warehouse, SIGNAL_BOARD, batch_df, settings.marts
        )
        state = update.after
        buckets = get_buckets(update.parts)
        end_anchored_months = derive(
            update.months, since=f"nvl2(since, {literal(date.max)}, NULL)"
        )
        recent_bars = state.bars_within(
            state.reach(end_anchored_months, settings.signals.warmup_bars + 1)
        )
        bar_counts = aggregate(
            update.months.filter("since IS NOT NULL"), ["ticker"], all_bars="sum(bars)"
        )
        columns = ["adj_close", "all_bars", *signals]
        recomputed = latest_ticker_signals(
            recent_bars.join(bar_counts, "ticker"), columns, settings.signals
        )
        recomputed = recomputed.withColumnRenamed("all_bars", "bar_count")
        unchanged = read_stream_table(
            warehouse, SIGNAL_BOARD, buckets, recomputed
        ).join(update.tickers, "ticker", "left_anti")
        board = repartition_for_write(recomputed.unionByName(unchanged), state.bucket)
        return [
            *update.memory,
            warehouse.draft_parts(SIGNAL_BOARD, buckets, board, state.bucket),
        ]

    return start_stream(warehouse, SIGNAL_BOARD, versions, process_batch, every=every)


def follow_market_breadth(
    warehouse: Warehouse,
    versions: DataFrame,
    settings: Settings = Settings(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains daily market breadth.

    Each micro-batch subtracts the affected bars' old counts from each date and adds their new counts. If most bars
    are affected, it does a full recompute instead, which is cheaper than counting the affected bars twice.
    """

    def process_batch(batch_df: DataFrame, _: int) -> list[Draft]:
        update = merge_batch_into_state(
            warehouse, LIVE_BREADTH, batch_df, settings.marts
        )
        scan_range = update.after.reach(update.months, settings.signals.warmup_bars)

        def compute_affected_counts(state: CurrentBars) -> DataFrame:
            columns = [*BREADTH_SIGNALS, "since"]
            bars = repartition_by_ticker(
                state.bars_within(scan_range).join(update.tickers, "ticker"),
                scan_range.bars,
                len(columns),
            )
            return compute_breadth_counts(
                ticker_signals(bars, columns, settings.signals).filter("date >= since")
            )

        if 2 * scan_range.bars > (total_bars := update.after.bar_count()):
            bars = repartition_by_ticker(
                update.after.bars(), total_bars, len(BREADTH_SIGNALS)
            )
            counts = compute_breadth_counts(
                ticker_signals(bars, BREADTH_SIGNALS, settings.signals)
            )
        else:
            counts = compute_affected_counts(update.after)
            if warehouse.has(_BREADTH_COUNTS):
                negated = {column: f"-{column}" for column in BREADTH_COUNT_COLUMNS}
                retractions = project(
                    compute_affected_counts(update.before), "date", **negated
                )
                counts = counts.unionByName(retractions).unionByName(
                    warehouse.read(_BREADTH_COUNTS)
                )
        totals = aggregate(
            counts,
            ["date"],
            **{column: f"sum({column})" for column in BREADTH_COUNT_COLUMNS},
        )
        counts_draft = warehouse.draft_table(
            _BREADTH_COUNTS, totals.filter("tickers_observed > 0")
        )
        breadth_draft = warehouse.draft_table(
            LIVE_BREADTH, compute_breadth_ratios(warehouse.preview(counts_draft))
        )
        return [*update.memory, counts_draft, breadth_draft]

    return start_stream(warehouse, LIVE_BREADTH, versions, process_batch, every=every)


def follow_volume_alerts(
    warehouse: Warehouse,
    versions: DataFrame,
    tickers: DataFrame,
    settings: Settings = Settings(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains active volume-spike alerts and logs each one raised, revised or withdrawn."""
    ticker_metadata = tickers.select("ticker", "name", "sector")

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[Draft]:
        update = merge_batch_into_state(
            warehouse, VOLUME_ALERTS, batch_df, settings.marts
        )
        state = update.after
        scan_range = state.reach(update.months, settings.signals.volume_window)
        columns = [*_ALERT_METRICS, "volume_spike", "since"]
        bars = repartition_by_ticker(
            state.bars_within(scan_range).join(update.tickers, "ticker"),
            scan_range.bars,
            len(columns),
        )
        volume_signals = ticker_signals(bars, columns, settings.signals)
        spikes = volume_signals.filter("volume_spike AND date >= since").join(
            ticker_metadata, "ticker", "left"
        )
        new_alerts = materialize(spikes.selectExpr(*BAR_KEY, *_ALERT_DETAILS), "spikes")

        parts = list_partitions(
            update.months.filter(f"month >= {month_partition_expr('since')}"),
            state.part("month"),
        )
        existing_alerts = read_stream_table(
            warehouse, VOLUME_ALERTS, parts, new_alerts
        ).join(update.tickers, "ticker", "left")
        active_alerts = new_alerts.unionByName(
            existing_alerts.filter("since IS NULL OR date < since").drop("since")
        )
        events = _alert_events(
            existing_alerts.filter("date >= since"), new_alerts, batch_id
        )
        return [
            *update.memory,
            warehouse.draft_parts(
                VOLUME_ALERTS,
                parts,
                repartition_for_write(active_alerts, state.part()),
                state.part(),
            ),
            warehouse.draft_part(VOLUME_ALERT_LOG, f"batch-{batch_id}", events),
        ]

    return start_stream(warehouse, VOLUME_ALERTS, versions, process_batch, every=every)


def _alert_events(old_df: DataFrame, new_df: DataFrame, batch_id: int) -> DataFrame:
    details = struct_of(_ALERT_DETAILS)
    joined = project(old_df, *BAR_KEY, old=details).join(
        project(new_df, *BAR_KEY, new=details), list(BAR_KEY), "full"
    )
    events = project(
        joined.filter("NOT (old <=> new)"),
        *BAR_KEY,
        event="CASE WHEN old IS NULL THEN 'raised' WHEN new IS NULL THEN 'withdrawn' ELSE 'revised' END",
        alert="coalesce(new, old)",
    )
    return events.selectExpr(f"{batch_id}L AS batch_id", "event", *BAR_KEY, "alert.*")


def follow_load_faults(
    warehouse: Warehouse,
    versions: DataFrame,
    settings: Settings = Settings(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts price versions with data quality issues by load date and source.

    The aggregates are small enough to keep in Spark's state store.
    """

    def process_batch(counts: DataFrame, _: int) -> list[Draft]:
        return [warehouse.draft_table(LOAD_MONITOR, counts)]

    counts = count_daily_quality_issues(versions, settings.marts)
    with state_partitions(versions.sparkSession, _MONITOR_STATE_PARTITIONS):
        return start_stream(
            warehouse,
            LOAD_MONITOR,
            counts,
            process_batch,
            every=every,
            output_mode="complete",
        )
