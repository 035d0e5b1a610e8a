"""Ingestion queries: the ticker universe, provider responses, loads, seeds and legacy migration."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.jobs import audit, ingest, migrate, seeds
from barloom.operators import legacy, loading, provider, summaries, universe
from barloom.plans.context import BACKFILL_SINCE, NOW, read, create_trial_warehouse
from barloom.settings import Settings
from barloom.sources.inputs import Inputs
from barloom.sources.scratch import scratch_folder
from barloom.sources.seeds import SEED_TABLES


def universe_resolve(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the tracked tickers with their groups and loader benchmark, with and without the local overlay."""
    return ingest.read_universe(Inputs(spark, data_dir), settings)


def load_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    today: date = NOW.date(),
    since: date = BACKFILL_SINCE,
) -> DataFrame:
    """Return the date ranges that a daily load and a backfill would request for each tracked ticker."""
    tracked = universe.tracked_tickers(
        read(spark, data_dir, schemas.UNIVERSE_GROUPS), settings.load.local_overlay
    )
    raw_prices = read(spark, data_dir, schemas.RAW_PRICES)
    daily, backfill = (
        loading.plan_requests(tracked, raw_prices, today, start, settings.load)
        for start in (None, since)
    )
    return daily.unionByName(backfill)


def validate_provider_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each provider response and report the reason for any that cannot be loaded."""
    validated = provider.validate_responses(
        read(spark, data_dir, schemas.PROVIDER_RESPONSES)
    )
    return validated.select("ticker", "verdict", "bar_count")


def normalize_provider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bars of all valid responses to the raw price schema without changing their values."""
    return provider.normalize_bars(
        provider.validate_responses(read(spark, data_dir, schemas.PROVIDER_RESPONSES))
    )


def ticker_version_sync(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Append and return metadata versions for new tickers and tickers whose groups have changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_trial_warehouse(spark, data_dir)
    tracked = ingest.read_universe(inputs, settings)
    warehouse.publish(
        ingest.draft_ticker_versions(warehouse, inputs, tracked, "sync", now, settings)
    )
    return warehouse.read(schemas.RAW_TICKERS.name, ["sync"])


def ingest_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Run the daily load and return the outcome for each tracked ticker."""
    warehouse = create_trial_warehouse(spark, data_dir)
    report = ingest.run_ingest(
        warehouse, Inputs(spark, data_dir), now, settings, daily=True
    )
    return ingest.ticker_outcomes(warehouse, report)


def load_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Run the daily load and return a single row with its status, ticker counts and row counts."""
    warehouse = create_trial_warehouse(spark, data_dir)
    ingest.run_ingest(warehouse, Inputs(spark, data_dir), now, settings, daily=True)
    return audit.summarize_outcomes(warehouse.read(schemas.LOAD_OUTCOMES.name))


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW,
    since: date = BACKFILL_SINCE,
) -> DataFrame:
    """Run a backfill and return the price versions it appended."""
    warehouse = create_trial_warehouse(spark, data_dir)
    report = ingest.run_ingest(
        warehouse, Inputs(spark, data_dir), now, settings, since=since
    )
    return warehouse.read(schemas.RAW_PRICES.name, [report.load_id])


def legacy_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy price rows that are missing from the raw table or have mismatched values."""
    inputs = Inputs(spark, data_dir)
    return legacy.find_parity_mismatches(
        inputs.read(schemas.LEGACY_PRICES), inputs.read(schemas.RAW_PRICES)
    )


def migrate_legacy(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Migrate the legacy store to the raw tables and return rejected, existing and copied row counts per ticker."""
    warehouse = create_trial_warehouse(spark, data_dir)
    migrate.run_migration(warehouse, Inputs(spark, data_dir), now, settings)
    return warehouse.read(migrate.MIGRATION_COUNTS)


def seed_csv_build(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Export the inputs as CSV seeds, reload them and summarize the loaded tables per ticker."""
    seed_dir = scratch_folder(spark, "seeds")
    warehouse = create_trial_warehouse(spark)
    seeds.export_seeds(Inputs(spark, data_dir), seed_dir)
    seeds.load_seeds(warehouse, seed_dir)
    loaded_tables = [warehouse.read(table.name) for table in SEED_TABLES]
    return summaries.ticker_inventory(
        *loaded_tables, settings.signals.default_benchmark
    )
