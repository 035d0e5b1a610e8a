"""Schemas of the tables that the library reads. Timestamps are timezone-naive UTC."""

from dataclasses import dataclass

BAR_KEY = ("date", "ticker")
BAR_VALUES = (
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "dividend",
    "split_ratio",
)
PROVENANCE = ("_source", "_loaded_at")
PRICE_COLUMNS = (*BAR_KEY, *BAR_VALUES, *PROVENANCE)
TICKER_ATTRIBUTES = ("name", "sector", "industry", "asset_type", "groups")

# Delimiter used when the ``groups`` array is serialized as a string.
GROUP_SEPARATOR = "|"


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered column types and non-nullable columns."""

    name: str
    types: dict[str, str]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


_BAR_TYPES = {
    "date": "date",
    "ticker": "string",
    **{column: "bigint" if column == "volume" else "double" for column in BAR_VALUES},
}
_INSTRUMENT_TYPES = {
    "ticker": "string",
    "name": "string",
    "sector": "string",
    "industry": "string",
    "asset_type": "string",
    "groups": "array<string>",
    "benchmark": "string",
}
_PROVENANCE_TYPES = {"_source": "string", "_loaded_at": "timestamp_ntz"}

RAW_PRICES = TableSpec(
    "raw_prices", _BAR_TYPES | _PROVENANCE_TYPES, required=(*BAR_KEY, *PROVENANCE)
)
RAW_TICKERS = TableSpec(
    "raw_tickers",
    _INSTRUMENT_TYPES | _PROVENANCE_TYPES,
    required=("ticker", *PROVENANCE),
)
LOAD_LOG = TableSpec(
    "load_log",
    {
        "load_id": "string",
        "mode": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        "universe_size": "int",
        "rows_appended": "int",
        "rows_unchanged": "int",
        "tickers_failed": "int",
        "error_message": "string",
        "metadata": "string",
    },
    required=("load_id", "mode", "started_at", "status"),
)
LOAD_OUTCOMES = TableSpec(
    "load_outcomes",
    {
        "load_id": "string",
        "ticker": "string",
        "start_date": "date",
        "outcome": "string",
        "verdict": "string",
        "error": "string",
        "rows_new": "bigint",
        "rows_restated": "bigint",
        "rows_unchanged": "bigint",
    },
    required=("load_id", "ticker", "outcome"),
)

PROVIDER_RESPONSES = TableSpec(
    "provider_responses",
    {
        "ticker": "string",
        "error_message": "string",
        "index_name": "string",
        "headers": "array<struct<field:string,symbol:string>>",
        "bars": "array<struct<stamp:string,cells:array<double>>>",
    },
    required=("ticker",),
)
PROVIDER_INFO = TableSpec(
    "provider_info",
    dict.fromkeys(
        ("ticker", "long_name", "short_name", "sector", "industry", "quote_type"),
        "string",
    ),
    required=("ticker",),
)
NEWS_ITEMS = TableSpec(
    "news_items",
    {"ticker": "string", "item_no": "int", "payload": "string"},
    required=("ticker", "item_no"),
)

UNIVERSE_GROUPS = TableSpec(
    "universe_groups",
    {
        "group_name": "string",
        "layer": "string",
        "description": "string",
        "tickers": "array<string>",
    },
    required=("group_name", "layer", "description", "tickers"),
)
UNIVERSE_BENCHMARKS = TableSpec(
    "universe_benchmarks",
    {"ticker": "string", "layer": "string", "benchmark": "string"},
    required=("ticker", "layer", "benchmark"),
)
BENCHMARK_MAP = TableSpec(
    "sector_etf_map",
    {"ticker": "string", "benchmark": "string"},
    required=("ticker", "benchmark"),
)

LEGACY_PRICES = TableSpec(
    "legacy_prices",
    _BAR_TYPES | {"data_source": "string", "ingested_at": "timestamp_ntz"},
)
LEGACY_TICKERS = TableSpec(
    "legacy_tickers",
    _INSTRUMENT_TYPES | {"added_at": "timestamp_ntz", "updated_at": "timestamp_ntz"},
)

INPUT_TABLES = (
    RAW_PRICES,
    RAW_TICKERS,
    LOAD_LOG,
    PROVIDER_RESPONSES,
    PROVIDER_INFO,
    NEWS_ITEMS,
    UNIVERSE_GROUPS,
    UNIVERSE_BENCHMARKS,
    BENCHMARK_MAP,
    LEGACY_PRICES,
    LEGACY_TICKERS,
)
