"""Reconcile the legacy store's rows with the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.expressions import any_of, derive, literal, project, struct_of
from barloom.operators.sizing import broadcast_if_small
from barloom.operators.staging import nan_to_null
from barloom.schemas import BAR_KEY, BAR_VALUES, PROVENANCE, RAW_TICKERS

PRICE_IDENTITY = (*BAR_KEY, *PROVENANCE)
TICKER_IDENTITY = ("ticker", "_loaded_at")


def as_raw_prices(legacy_prices: DataFrame) -> DataFrame:
    return project(
        legacy_prices,
        *BAR_KEY,
        *BAR_VALUES,
        _source="data_source",
        _loaded_at="ingested_at",
    )


def as_raw_tickers(legacy_tickers: DataFrame, source: str) -> DataFrame:
    with_provenance = derive(
        legacy_tickers, _source=literal(source), _loaded_at="updated_at"
    )
    return with_provenance.selectExpr(*RAW_TICKERS.columns)


def filter_to_legacy_load_range(raw: DataFrame, legacy: DataFrame) -> DataFrame:
    """Filter raw rows to the legacy load time range. No other rows can match, so the scan can skip them."""
    min_loaded_at, max_loaded_at = legacy.selectExpr(
        "min(_loaded_at)", "max(_loaded_at)"
    ).first()
    return raw.filter(
        f"_loaded_at BETWEEN {literal(min_loaded_at)} AND {literal(max_loaded_at)}"
    )


def with_disposition(
    legacy: DataFrame, raw: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add each row's ``disposition``: rejected (null join key), present in ``raw``, or to be copied."""
    existing_keys = project(raw.selectExpr(*join_keys).distinct(), "*", _held="true")
    has_null_key = any_of(f"{column} IS NULL" for column in join_keys)
    disposition = f"CASE WHEN {has_null_key} THEN 'rejected' WHEN _held THEN 'present' ELSE 'copied' END"
    joined = legacy.join(broadcast_if_small(existing_keys), list(join_keys), "left")
    return project(joined, *legacy.columns, disposition=disposition)


def find_parity_mismatches(
    legacy_prices: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Return legacy price rows that are absent from the raw table ('missing') or match only by key ('differs')."""
    legacy = nan_to_null(as_raw_prices(legacy_prices))
    raw = nan_to_null(filter_to_legacy_load_range(raw_prices, legacy))
    row_struct = struct_of([*PRICE_IDENTITY, *BAR_VALUES])
    raw_rows = broadcast_if_small(project(raw.distinct(), _copy=row_struct))
    unmatched = legacy.join(raw_rows, F.expr(f"{row_struct} = _copy"), "left_anti")
    return project(
        with_disposition(unmatched, raw, PRICE_IDENTITY),
        *BAR_KEY,
        data_source="_source",
        ingested_at="_loaded_at",
        problem="if(disposition = 'present', 'differs', 'missing')",
    )
