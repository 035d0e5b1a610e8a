"""Data quality queries for each warehouse layer."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import aggregate, project, union_all
from barloom.jobs.checks import CHECK_OFFENDERS, CHECK_RESULTS, run_checks
from barloom.jobs.transform import check_warehouse, load_warehouse_layers
from barloom.operators import anomalies, quality
from barloom.operators.bars import find_adjustment_breaks
from barloom.operators.deliveries import HAS_NEGATIVE_VALUE, NON_NEGATIVE_COLUMNS
from barloom.operators.expectations import RAW_PRICE_CHECKS, get_declared_checks
from barloom.operators.layers import Layers
from barloom.plans.context import NOW, read, read_bars, create_trial_warehouse
from barloom.schemas import BAR_KEY, RAW_PRICES
from barloom.settings import Settings
from barloom.sources.warehouse import Warehouse


def _checks_of_kind(kind: str, settings: Settings) -> list[quality.Check]:
    return [
        check
        for check in (*RAW_PRICE_CHECKS, *get_declared_checks(NOW.date(), settings))
        if check.kind == kind
    ]


def _layers_for_checks(warehouse: Warehouse, kind: str, settings: Settings) -> Layers:
    """Load the relations, pruned to the columns required by checks of the given kind."""
    layers = load_warehouse_layers(warehouse, NOW, settings)
    checks = _checks_of_kind(kind, settings)
    layers.prepare(checks, dimension=layers.prepare_dimension(checks))
    return layers


def _run_checks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    kind: str,
    figures: Sequence[str],
) -> DataFrame:
    """Run checks of the given kind, store their failing rows and return the ``figures`` metrics for each check."""
    warehouse = create_trial_warehouse(spark, data_dir)
    checks = _checks_of_kind(kind, settings)
    layers = _layers_for_checks(warehouse, kind, settings)
    run_checks(warehouse, layers, checks, layers.in_full)
    with_row_counts = warehouse.read(CHECK_RESULTS).join(
        quality.count_relation_rows(layers, checks), "relation"
    )
    return with_row_counts.selectExpr("relation", "target", "rows_checked", *figures)


def _count_invalid_values(
    spark: SparkSession, data_dir: str, settings: Settings, kind: str, name: str
) -> DataFrame:
    """Count the rows for each value that fails a check of the given kind."""
    layers = _layers_for_checks(create_trial_warehouse(spark, data_dir), kind, settings)
    invalid_values = union_all(
        check.offenders(layers).selectExpr(*check.labels, f"{check.target} AS {name}")
        for check in _checks_of_kind(kind, settings)
    )
    return aggregate(invalid_values, ["relation", "target", name], row_count="count(*)")


def data_quality_suite(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Run all 44 declared checks, store their failing rows and return the result of each check."""
    warehouse = create_trial_warehouse(spark, data_dir)
    check_warehouse(warehouse, now, settings)
    return warehouse.read(CHECK_RESULTS).drop("surplus_rows")


def dq_offending_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Return every row that fails a declared check as JSON, for triaging a failed suite."""
    warehouse = create_trial_warehouse(spark, data_dir)
    check_warehouse(warehouse, now, settings)
    return warehouse.read(CHECK_OFFENDERS)


def dq_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count nulls in the required columns of every layer."""
    return _run_checks(spark, data_dir, settings, "not_null", ["violations"])


def dq_unique(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count duplicate keys and surplus rows in every layer."""
    return _run_checks(
        spark, data_dir, settings, "unique", ["violations", "surplus_rows"]
    )


def dq_accepted_values(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find instrument classes and signal names that are not among the accepted values."""
    return _count_invalid_values(
        spark, data_dir, settings, "accepted_values", "bad_value"
    )


def dq_relationships(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Check referential integrity: find fact tickers and benchmarks missing from the instrument dimension."""
    return _count_invalid_values(
        spark, data_dir, settings, "relationships", "missing_ticker"
    )


def dq_accepted_range(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find volumes, signals and breadth ratios outside their valid ranges."""
    layers = _layers_for_checks(
        create_trial_warehouse(spark, data_dir), "accepted_range", settings
    )
    failing_rows = union_all(
        project(
            check.offenders(layers), "*", *check.labels, value=f"double({check.target})"
        )
        for check in _checks_of_kind("accepted_range", settings)
    )
    return failing_rows.selectExpr("relation", "target", *BAR_KEY, "value")


def dq_future_dated(
    spark: SparkSession, data_dir: str, *, today: date = NOW.date()
) -> DataFrame:
    """Find raw versions and cleaned bars dated after ``today``."""
    relations = {
        "raw_prices": read(spark, data_dir, RAW_PRICES),
        "fct_daily_prices": read_bars(spark, data_dir),
    }
    return quality.future_dated(relations, relations, today)


def dq_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned bars with a negative price or volume."""
    return (
        read_bars(spark, data_dir)
        .filter(HAS_NEGATIVE_VALUE)
        .selectExpr(*BAR_KEY, *NON_NEGATIVE_COLUMNS)
    )


def dq_calendar_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find gaps between a ticker's consecutive bars that exceed ``max_gap_days`` (five calendar days by default)."""
    return quality.calendar_gaps(
        read_bars(spark, data_dir, up_to="adj_close"), settings.quality.max_gap_days
    )


def adjustment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discontinuities in adjusted prices where a dividend or split was not applied to earlier bars."""
    return find_adjustment_breaks(read_bars(spark, data_dir))


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's anomaly score against its ticker's baseline and report which feature deviates."""
    return anomalies.score_bars(read_bars(spark, data_dir, up_to="volume"))
