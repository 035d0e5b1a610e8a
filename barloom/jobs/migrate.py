"""One-time migration of the legacy tables into the raw tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, project
from barloom.jobs.audit import LoadAudit
from barloom.jobs.concurrency import side_by_side
from barloom.operators import legacy
from barloom.operators.history import align_groups_type
from barloom.schemas import (
    LEGACY_PRICES,
    LEGACY_TICKERS,
    RAW_PRICES,
    RAW_TICKERS,
    TableSpec,
)
from barloom.settings import Settings
from barloom.sources.inputs import Inputs
from barloom.sources.scratch import materialize, short_lived_scratch
from barloom.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

MIGRATION_COUNTS = "migration_counts"


@dataclass(frozen=True)
class MigrationReport:
    status: str
    rows_copied: int = 0
    price_rows_missing: int = 0

    @property
    def safe_to_retire(self) -> bool:
        """Whether every legacy price row is confirmed to be in the raw table. Retiring the legacy tables is manual."""
        return self.status == "success"


@dataclass(frozen=True)
class _CopyResult:
    raw: Draft
    quarantine: Draft
    counts: DataFrame


def run_migration(
    warehouse: Warehouse, inputs: Inputs, now: datetime, settings: Settings = Settings()
) -> MigrationReport:
    """Copy legacy rows missing from the raw tables, preserving their source and timestamp, then check parity.

    Rows with an incomplete key go to ``<table>_quarantine``. Reruns copy only the rows that are still missing.
    """
    if not inputs.has(LEGACY_PRICES):
        return MigrationReport("no_legacy")
    audit_params = {
        "legacy_tables": [
            table.name for table in (LEGACY_PRICES, LEGACY_TICKERS) if inputs.has(table)
        ]
    }
    legacy_prices = legacy.as_raw_prices(inputs.read(LEGACY_PRICES))
    legacy_tickers = legacy.as_raw_tickers(
        inputs.read_or_empty(LEGACY_TICKERS), settings.load.source
    )
    legacy_tickers = align_groups_type(
        legacy_tickers, warehouse.read_or_empty(RAW_TICKERS)
    )
    audit = LoadAudit(warehouse, "migration", now, audit_params)
    with short_lived_scratch(warehouse.spark), audit.running():
        prices, tickers = side_by_side(
            warehouse.spark,
            partial(
                _copy_legacy_rows,
                warehouse,
                RAW_PRICES,
                legacy_prices,
                legacy.PRICE_IDENTITY,
                audit.load_id,
            ),
            partial(
                _copy_legacy_rows,
                warehouse,
                RAW_TICKERS,
                legacy_tickers,
                legacy.TICKER_IDENTITY,
                audit.load_id,
            ),
        )
        missing_count = _count_missing_rows(
            legacy_prices, warehouse.preview(prices.raw)
        )
        status = "error" if missing_count else "success"
        counts_df = derive(
            prices.counts.unionByName(tickers.counts), status=literal(status)
        )
        counts_draft = warehouse.draft_table(MIGRATION_COUNTS, counts_df)
        copied_count = (
            warehouse.preview(counts_draft)
            .selectExpr("coalesce(sum(copied_rows), 0)")
            .first()[0]
        )
        message = (
            f"{missing_count} legacy price rows are missing from raw_prices"
            if missing_count
            else None
        )
        audit_draft = audit.draft(
            status,
            rows_appended=copied_count,
            rows_unchanged=0,
            tickers_failed=0,
            error_message=message,
        )
        warehouse.publish(
            prices.raw,
            prices.quarantine,
            tickers.raw,
            tickers.quarantine,
            counts_draft,
            audit_draft,
        )
    report = MigrationReport(status, copied_count, missing_count)
    log.info(
        "%s; the legacy tables are %s to retire",
        report,
        "safe" if report.safe_to_retire else "NOT safe",
    )
    return report


def _copy_legacy_rows(
    warehouse: Warehouse,
    table: TableSpec,
    rows: DataFrame,
    identity: Sequence[str],
    part: str,
) -> _CopyResult:
    existing_df = legacy.filter_to_legacy_load_range(
        warehouse.read_or_empty(table), rows
    )
    classified_df = materialize(
        legacy.with_disposition(rows, existing_df, identity), "legacy-rows"
    )
    raw_draft = warehouse.draft_part(
        table.name,
        part,
        classified_df.filter("disposition = 'copied'").drop("disposition"),
    )
    rejected_df = classified_df.filter("disposition = 'rejected'").drop("disposition")
    count_exprs = {
        f"{kind}_rows": f"count_if(disposition = '{kind}')"
        for kind in ("rejected", "present", "copied")
    }
    legacy_counts_df = aggregate(
        classified_df, ["ticker"], legacy_rows="count(*)", **count_exprs
    )
    raw_counts_df = aggregate(
        warehouse.preview(raw_draft), ["ticker"], stored="count(*)"
    )
    counts_df = project(
        legacy_counts_df.join(raw_counts_df, "ticker", "left"),
        *(f"{literal(table.name)} AS relation", "ticker", "legacy_rows", *count_exprs),
        raw_rows_after="coalesce(stored, 0)",
    )
    return _CopyResult(
        raw_draft,
        warehouse.draft_table(f"{table.name}_quarantine", rejected_df),
        counts_df,
    )


def _count_missing_rows(legacy_prices: DataFrame, raw_prices: DataFrame) -> int:
    classified_df = legacy.with_disposition(
        legacy_prices,
        legacy.filter_to_legacy_load_range(raw_prices, legacy_prices),
        legacy.PRICE_IDENTITY,
    )
    return classified_df.filter("disposition <> 'present'").count()
