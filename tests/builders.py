"""Builders for synthetic test data."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.operators.staging import stage_prices
from barloom.sources.literals import literal_frame

TABLES = {table.name: table for table in schemas.INPUT_TABLES}
FIELDS = (
    "Open",
    "High",
    "Low",
    "Close",
    "Adj Close",
    "Volume",
    "Dividends",
    "Stock Splits",
)

_ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<field:string,symbol:string>>": pa.list_(
        pa.struct({"field": pa.string(), "symbol": pa.string()})
    ),
    "array<struct<stamp:string,cells:array<double>>>": pa.list_(
        pa.struct({"stamp": pa.string(), "cells": pa.list_(pa.float64())})
    ),
}


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def evening(trade_date: date | int) -> datetime:
    return datetime.combine(
        day(trade_date) if isinstance(trade_date, int) else trade_date, time(22)
    )


def price(
    ticker: str, trade_date: date | int, value: float | None = 10.0, **overrides
) -> dict:
    """Build a raw price row with all prices set to ``value``, loaded on the evening of its trade date."""
    trade_date = day(trade_date) if isinstance(trade_date, int) else trade_date
    prices = dict.fromkeys(("open", "high", "low", "close", "adj_close"), value)
    defaults = {
        "volume": 1000,
        "dividend": 0.0,
        "split_ratio": 0.0,
        "_source": "main_feed",
        "_loaded_at": evening(trade_date),
    }
    return {"date": trade_date, "ticker": ticker} | prices | defaults | overrides


def series(ticker: str, values: Iterable[float], first_day: int = 0) -> list[dict]:
    return [
        price(ticker, offset, float(value))
        for offset, value in enumerate(values, first_day)
    ]


def ticker_version(ticker: str, loaded_at: datetime = evening(0), **overrides) -> dict:
    attributes = {
        "name": f"{ticker} Inc",
        "sector": "Tools",
        "industry": "Saws",
        "asset_type": "stock",
    }
    metadata = {
        "groups": ["core"],
        "benchmark": "MKTWIDE",
        "_source": "main_feed",
        "_loaded_at": loaded_at,
    }
    return {"ticker": ticker} | attributes | metadata | overrides


def group(name: str, tickers: list, layer: str = "base") -> dict:
    return {"group_name": name, "layer": layer, "description": "", "tickers": tickers}


def response(
    ticker: str,
    values_by_date: dict,
    fields: Iterable[str | None] = FIELDS,
    **overrides,
) -> dict:
    """Build a provider response from a mapping of day offset or timestamp to a price or a list of cell values."""
    bars = [
        {
            "stamp": (
                day(timestamp).isoformat() if isinstance(timestamp, int) else timestamp
            ),
            "cells": (
                [cells] * 5 + [1000.0, 0.0, 0.0] if isinstance(cells, float) else cells
            ),
        }
        for timestamp, cells in values_by_date.items()
    ]
    headers = [{"field": field, "symbol": None} for field in fields]
    return {
        "ticker": ticker,
        "index_name": "Date",
        "headers": headers,
        "bars": bars,
    } | overrides


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLES[table_name].types.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    for table_name, rows in tables.items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def input_frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return literal_frame(spark, TABLES[table_name].ddl, rows)


def staged_bars(spark: SparkSession, raw_prices: list[dict]) -> DataFrame:
    return stage_prices(input_frame(spark, "raw_prices", raw_prices))


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
