"""Raw layer queries: source deliveries, the audit log and bar versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import union_all
from barloom.operators import deliveries, load_log, versions
from barloom.plans.context import NOW, read, create_trial_warehouse
from barloom.schemas import BAR_KEY, LOAD_LOG, LOAD_OUTCOMES, RAW_PRICES, RAW_TICKERS
from barloom.settings import Settings
from barloom.sources.inputs import Inputs


def _read_audit_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read(LOAD_LOG), inputs.read_or_empty(LOAD_OUTCOMES)


def raw_layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries per source and month. Fail if a raw table does not match its declared schema."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        deliveries.summarize_monthly_deliveries(
            inputs.read_strictly(table),
            table.name,
            source_column,
            time_column,
            key_columns,
        )
        for table, source_column, time_column, key_columns in (
            (RAW_PRICES, "_source", "_loaded_at", BAR_KEY),
            (RAW_TICKERS, "_source", "_loaded_at", ["ticker"]),
            (LOAD_LOG, "mode", "started_at", ["load_id"]),
        )
    )


def approx_raw_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts per source and load month, with totals."""
    return deliveries.estimate_coverage(read(spark, data_dir, RAW_PRICES))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW
) -> DataFrame:
    """Report price data freshness for the whole table and for each ticker."""
    return deliveries.freshness(
        read(spark, data_dir, RAW_PRICES), now, settings.quality
    )


def load_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load outcomes, row counts and durations per day and mode."""
    return load_log.summarize_loads(*_read_audit_tables(spark, data_dir))


def load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load failures per ticker: their count, when they occurred and the latest error."""
    return load_log.summarize_ticker_failures(*_read_audit_tables(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's logged row count with the stored versions attributed to it."""
    return load_log.reconcile_loads(
        *_read_audit_tables(spark, data_dir), read(spark, data_dir, RAW_PRICES)
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize restatements per load and ticker, with their date range and magnitude."""
    return versions.restatements(read(spark, data_dir, RAW_PRICES))


def raw_version_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw prices to a new table without duplicate or unchanged versions, and return it."""
    warehouse = create_trial_warehouse(spark)
    compacted = versions.compact_versions(read(spark, data_dir, RAW_PRICES))
    warehouse.publish(warehouse.draft_table("raw_prices_compacted", compacted))
    return warehouse.read("raw_prices_compacted")


def source_disagreement(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    alternative: str = "alt_feed"
) -> DataFrame:
    """Compare coverage and closing prices per ticker between the loader's feed and an alternative feed."""
    return versions.compare_feeds(
        read(spark, data_dir, RAW_PRICES), settings.load.source, alternative
    )
