"""Instrument metadata history as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.expressions import derive, literal, present, project, struct_of
from barloom.operators.chains import VersionChain
from barloom.operators.staging import (
    TICKER_VERSION_ORDER,
    versions_as_of,
    latest_versions,
)
from barloom.schemas import GROUP_SEPARATOR, TICKER_ATTRIBUTES

HISTORY_COLUMNS = ("ticker", *TICKER_ATTRIBUTES, "valid_from", "valid_to")
_ATTRIBUTES_STRUCT = struct_of(TICKER_ATTRIBUTES)
_OPEN_VALID_TO = "CAST(NULL AS TIMESTAMP_NTZ)"


def create_initial_snapshot(snapshot: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Create a history with an open validity period for each ticker, starting at ``snapshot_time``."""
    return project(
        snapshot,
        "ticker",
        *TICKER_ATTRIBUTES,
        valid_from=literal(snapshot_time),
        valid_to=_OPEN_VALID_TO,
    )


def merge_snapshot(
    history: DataFrame, snapshot: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Merge a snapshot into the history. New or changed tickers get a new period; missing tickers stay open.

    The merge is idempotent. Periods that start after ``snapshot_time`` are unchanged, and a period that starts
    exactly at ``snapshot_time`` is overwritten rather than closed.
    """
    snapshot_ts = literal(snapshot_time)
    existing = project(
        history.filter("valid_to IS NULL"),
        "ticker",
        "valid_from",
        held=_ATTRIBUTES_STRUCT,
    )
    incoming = project(
        align_groups_type(snapshot, history), "ticker", seen=_ATTRIBUTES_STRUCT
    )
    joined = derive(
        existing.join(incoming, "ticker", "full"),
        changed=f"seen IS NOT NULL AND NOT (held <=> seen) AND coalesce(valid_from <= {snapshot_ts}, true)",
    )
    old_period = (
        f"if(held IS NOT NULL AND NOT (changed AND valid_from = {snapshot_ts}),"
        f" struct(held AS attributes, valid_from, if(changed, {snapshot_ts}, NULL) AS valid_to), NULL)"
    )
    new_period = f"if(changed, struct(seen AS attributes, {snapshot_ts} AS valid_from, {_OPEN_VALID_TO} AS valid_to), NULL)"
    periods = joined.selectExpr(
        "ticker", f"inline({present([old_period, new_period])})"
    )
    merged = periods.selectExpr("ticker", "attributes.*", "valid_from", "valid_to")
    return history.filter("valid_to IS NOT NULL").unionByName(merged)


def align_groups_type(source: DataFrame, target: DataFrame) -> DataFrame:
    """Convert ``groups`` to its type in ``target``, since the loader supplies arrays and seeds supply strings."""
    target_type = dict(target.dtypes)["groups"]
    if dict(source.dtypes)["groups"] == target_type:
        return source
    if target_type == "string":
        return derive(
            source, groups=f"nullif(array_join(groups, {literal(GROUP_SEPARATOR)}), '')"
        )
    return derive(
        source,
        groups=f"array_remove(split(groups, {literal(f'[{GROUP_SEPARATOR}]')}), '')",
    )


def build_full_history(raw_tickers: DataFrame) -> DataFrame:
    """Build validity periods starting at the load time of each version that changed an attribute."""
    return _build_validity_periods(derive(raw_tickers, valid_from="_loaded_at"))


def build_snapshot_history(
    raw_tickers: DataFrame, snapshot_times: Iterable[datetime]
) -> DataFrame:
    """Build the history that snapshots at ``snapshot_times`` would produce, in one pass over the raw versions."""
    snapshot_times = sorted(snapshot_times)
    when_clauses = " ".join(
        f"WHEN _loaded_at <= {literal(ts)} THEN {literal(ts)}" for ts in snapshot_times
    )
    return _build_validity_periods(
        derive(
            versions_as_of(raw_tickers, snapshot_times[-1]),
            valid_from=f"CASE {when_clauses} END",
        )
    )


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    deduplicated = latest_versions(
        versions, ["ticker", "valid_from"], TICKER_VERSION_ORDER
    )
    lagged = VersionChain(["ticker"], "valid_from").with_preceding(
        deduplicated, _ATTRIBUTES_STRUCT, "before"
    )
    changes = lagged.filter(f"NOT (before <=> {_ATTRIBUTES_STRUCT})").selectExpr(
        *HISTORY_COLUMNS[:-1]
    )
    periods = VersionChain(["ticker"], "valid_from", newest_first=True).with_preceding(
        changes, "valid_from", "valid_to"
    )
    return periods.selectExpr(*HISTORY_COLUMNS)


def with_metadata_as_of(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Join each row to the metadata valid at the start of its date (a point-in-time join with no look-ahead)."""
    midnight = "CAST(date AS TIMESTAMP_NTZ)"
    join_condition = f"ticker = _ticker AND valid_from <= {midnight} AND (valid_to IS NULL OR {midnight} < valid_to)"
    return facts.join(
        history.withColumnRenamed("ticker", "_ticker"), F.expr(join_condition), "left"
    ).drop("_ticker")
