"""Compact stored bar versions, summarize restatements and reconcile price feeds."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import (
    aggregate,
    derive,
    literal,
    is_in,
    project,
    struct_of,
)
from barloom.operators.chains import VersionChain
from barloom.operators.sizing import prefilter_if_broadcastable
from barloom.operators.staging import value_columns_up_to, nan_to_null
from barloom.schemas import BAR_VALUES, PRICE_COLUMNS

_BAR_CHAIN = VersionChain(["ticker", "date", "_source"], "_loaded_at", ties=["content"])


def _changed_versions(raw_prices: DataFrame) -> DataFrame:
    """Return each source's first version of a bar and every version that differs from its predecessor."""
    content = struct_of(
        column if column == "volume" else f"nanvl({column}, NULL) AS {column}"
        for column in BAR_VALUES
    )
    with_previous = _BAR_CHAIN.with_preceding(
        derive(raw_prices, content=content), "content", "before"
    )
    return with_previous.filter("NOT (before <=> content)")


def compact_versions(raw_prices: DataFrame) -> DataFrame:
    """Drop duplicate and unchanged price versions, preserving each source's point-in-time values."""
    return _changed_versions(raw_prices).selectExpr(*PRICE_COLUMNS)


def restatements(raw_prices: DataFrame) -> DataFrame:
    """Summarize the count, date range and magnitude of restatements per ticker, source and load."""
    return aggregate(
        _changed_versions(raw_prices).filter("before IS NOT NULL"),
        ["ticker", "_source", "_loaded_at"],
        restatements="count(*)",
        first_date="min(date)",
        last_date="max(date)",
        **{
            f"{column}_changes": f"count_if(NOT (content.{column} <=> before.{column}))"
            for column in ("close", "adj_close", "volume")
        },
        max_adj_shift="max(abs(try_divide(content.adj_close - before.adj_close, before.adj_close)))",
    )


def compare_feeds(
    raw_prices: DataFrame, main_source: str, alt_source: str, tolerance: float = 0.005
) -> DataFrame:
    """Compare two feeds' coverage and closing prices per ticker, within the alternative feed's date range."""
    version = struct_of(["_loaded_at", *value_columns_up_to("close")])
    alt_tickers = (
        raw_prices.filter(f"_source = {literal(alt_source)}")
        .selectExpr("ticker AS covered")
        .distinct()
    )
    closes = aggregate(
        nan_to_null(
            prefilter_if_broadcastable(
                raw_prices.filter(is_in("_source", [main_source, alt_source])),
                alt_tickers,
                "ticker = covered",
            )
        ),
        ["ticker", "date"],
        main=f"max(if(_source = {literal(main_source)}, {version}, NULL)).close",
        alt=f"max(if(_source = {literal(alt_source)}, {version}, NULL)).close",
    )
    quotes = project(
        closes,
        "ticker",
        "date",
        main="if(main > 0, main, NULL)",
        alt="if(alt > 0, alt, NULL)",
    )
    with_date_range = derive(
        quotes,
        first_date="min(if(alt IS NULL, NULL, date)) OVER (PARTITION BY ticker)",
        last_date="max(if(alt IS NULL, NULL, date)) OVER (PARTITION BY ticker)",
        gap="abs(alt - main) / main",
    )
    return aggregate(
        with_date_range.filter("date BETWEEN first_date AND last_date"),
        ["ticker", "first_date", "last_date"],
        both_feeds="count(main, alt)",
        only_main="count_if(main IS NOT NULL AND alt IS NULL)",
        only_alt="count_if(main IS NULL AND alt IS NOT NULL)",
        mismatches=f"count_if(gap > {literal(tolerance)})",
        max_gap="max(gap)",
    )
