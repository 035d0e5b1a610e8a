"""Reports from the loader's audit log.

A load lists its tickers and errors either inline in its log row, as older loads do, or in the ``outcomes`` table.
"""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project, union_all
from barloom.functions.payloads import parse_object, well_formed
from barloom.functions.times import seconds_between, time_slot

_PARSED_METADATA = parse_object(well_formed("metadata"), "tickers array<string>")
_LISTED_TICKERS_EXPR = f"array_distinct(array_compact({_PARSED_METADATA}.tickers))"
_STATUS_COUNTS = {
    "succeeded": "success",
    "partial": "partial",
    "errored": "error",
    "running": "running",
}
_LOGGED_COUNTS = ("rows_appended", "rows_unchanged", "tickers_failed")

# Maximum delay from the _loaded_at timestamp on a load's rows to the load's started_at.
_START_DELAY = "INTERVAL '1' SECOND"
_SLOT_SECONDS = 60


def _explode_load_tickers(
    load_log: DataFrame, outcomes: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per load and listed ticker."""
    outcome_tickers = load_log.join(
        outcomes.select("load_id", "ticker").distinct(), "load_id"
    )
    return _extract_metadata_tickers(load_log, *columns).unionByName(
        outcome_tickers.selectExpr(*columns, "ticker")
    )


def _extract_metadata_tickers(load_log: DataFrame, *columns: str) -> DataFrame:
    # An outer explode keeps the optimizer from parsing the JSON again in an inferred filter.
    exploded = load_log.selectExpr(
        *columns, f"explode_outer({_LISTED_TICKERS_EXPR}) AS ticker"
    )
    return exploded.filter("ticker IS NOT NULL")


def summarize_loads(load_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate status counts, row counts, distinct tickers and maximum duration per day and mode."""
    keys = ["load_date", "mode"]
    loads = derive(load_log, load_date="CAST(started_at AS DATE)")
    totals = aggregate(
        loads,
        keys,
        loads="count(*)",
        **{
            name: f"count_if(status = '{status}')"
            for name, status in _STATUS_COUNTS.items()
        },
        **{name: f"coalesce(sum({name}), 0)" for name in _LOGGED_COUNTS},
        max_seconds=f"CAST(max({seconds_between('started_at', 'finished_at')}) AS DOUBLE)",
    )
    ticker_counts = aggregate(
        _explode_load_tickers(loads, outcomes, *keys),
        keys,
        tickers="count(DISTINCT ticker)",
    )
    return project(
        totals.join(ticker_counts, keys, "left"),
        *keys,
        "loads",
        *_STATUS_COUNTS,
        *_LOGGED_COUNTS,
        distinct_tickers="coalesce(tickers, 0)",
        max_seconds="max_seconds",
    )


def summarize_ticker_failures(load_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Summarize how often and how recently each ticker failed in a partial load.

    Error messages in an inline 'TICKER: error; ...' list may contain the delimiters, so a fragment only
    counts if the row's metadata lists its ticker.
    """
    partial = load_log.filter("status = 'partial'")
    fragments = partial.selectExpr(
        "load_id",
        "started_at",
        "posexplode(split(error_message, '; ')) AS (place, piece)",
    )
    candidates = derive(
        fragments.filter("contains(piece, ': ')"),
        ticker="substring_index(piece, ': ', 1)",
    )
    inline_errors = candidates.join(
        _extract_metadata_tickers(partial, "load_id"),
        ["load_id", "ticker"],
        "left_semi",
    )
    outcome_errors = project(
        outcomes.filter("error IS NOT NULL"), "load_id", "ticker", "error", place="0"
    )
    outcome_errors = outcome_errors.join(
        partial.select("load_id", "started_at"), "load_id"
    )
    failures = aggregate(
        union_all(
            [
                derive(inline_errors, error="substring(piece, length(ticker) + 3)"),
                outcome_errors,
            ]
        ),
        ["ticker"],
        failed_loads="count(DISTINCT load_id)",
        first_failed_at="min(started_at)",
        last_failed_at="max(started_at)",
        last_error="max(struct(started_at, load_id, -place, error)).error",
    )
    load_counts = aggregate(
        _explode_load_tickers(load_log, outcomes), ["ticker"], listed_loads="count(*)"
    )
    return failures.join(load_counts, "ticker").selectExpr(
        "ticker",
        "failed_loads",
        "listed_loads",
        "first_failed_at",
        "last_failed_at",
        "last_error",
    )


def reconcile_loads(
    load_log: DataFrame, outcomes: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Compare each load's logged row count with the stored versions attributed to it."""
    attributed_writes = _attribute_writes_to_loads(load_log, outcomes, raw_prices)
    actual_counts = aggregate(
        attributed_writes,
        ["load_id"],
        found="sum(written)",
        tickers="count(DISTINCT ticker)",
    )
    verdict = """CASE
        WHEN rows_appended IS NULL THEN 'unfinished'
        WHEN rows_appended = coalesce(found, 0) THEN 'match'
        ELSE 'mismatch' END"""
    return project(
        load_log.join(actual_counts, "load_id", "left"),
        "load_id",
        "mode",
        "status",
        rows_logged="rows_appended",
        rows_found="coalesce(found, 0)",
        tickers_found="coalesce(tickers, 0)",
        verdict=verdict,
    )


def _attribute_writes_to_loads(
    load_log: DataFrame, outcomes: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Attribute rows, by ticker and load time, to the first load of that ticker starting within ``_START_DELAY``.

    Writes and load starts are unioned, partitioned by ticker and minute, and scanned newest first, so each write
    matches at most one load. A start is also added to the previous minute if its allowed delay overlaps it.
    """
    slots = ", ".join(
        time_slot(ts, _SLOT_SECONDS)
        for ts in (f"started_at - {_START_DELAY}", "started_at")
    )
    load_slots = load_log.selectExpr("*", f"explode(sequence({slots})) AS slot")
    starts = _explode_load_tickers(
        load_slots, outcomes, "load_id", "started_at AS moment", "slot"
    )
    writes = aggregate(
        raw_prices, ["ticker", "_loaded_at AS moment"], written="count(*)"
    )
    events = union_all(
        [starts, derive(writes, slot=time_slot("moment", _SLOT_SECONDS))]
    )
    window = "PARTITION BY ticker, slot ORDER BY moment DESC, load_id DESC NULLS LAST ROWS UNBOUNDED PRECEDING"
    backfilled = derive(
        events,
        next=f"last(if(load_id IS NULL, NULL, struct(moment, load_id)), true) OVER ({window})",
    )
    attributed_writes = backfilled.filter(
        f"written IS NOT NULL AND next.moment <= moment + {_START_DELAY}"
    )
    return attributed_writes.selectExpr("next.load_id", "ticker", "written")
