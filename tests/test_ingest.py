import json
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from barloom.jobs.migrate import run_migration
from barloom.operators.load_log import (
    summarize_ticker_failures,
    reconcile_loads,
    summarize_loads,
)
from barloom.sources.inputs import Inputs
from tests.builders import (
    FIELDS,
    ticker_version,
    evening,
    group,
    price,
    response,
    sorted_tuples,
    write_inputs,
)

NOW = evening(3)
_CALLS = Counter()


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    input_dir = write_inputs(
        tmp_path / "inputs",
        universe_groups=[group("core", ["OLD", "NEW", "DONE", "BROKEN", "SILENT"])],
        raw_prices=[price("OLD", 0), price("OLD", 1), price("DONE", 3)],
        raw_tickers=[ticker_version("OLD")],
        provider_info=[
            {"ticker": "NEW", "long_name": "New Ltd", "quote_type": "EQUITY"}
        ],
        provider_responses=[
            response("OLD", {0: 10.0, 1: 9.5, 2: 11.0, 3: 12.0, 4: 13.0}),
            response("NEW", {3: 5.0}),
            response("BROKEN", {}, error_message="timed out"),
            response("UNTRACKED", {3: 1.0}),
        ],
    )
    return Inputs(spark, input_dir)


def made_up_client(ticker: str, start_date: date, end_date: date) -> pd.DataFrame:
    """Simulate a provider that fails the first call for each ticker and returns varying column layouts."""
    _CALLS[ticker] += 1
    if _CALLS[ticker] == 1 or ticker in ("BROKEN", "DONE"):
        raise TimeoutError(f"no answer on attempt {_CALLS[ticker]}")
    if ticker == "SILENT":
        return pd.DataFrame()
    timestamps = pd.date_range(
        end_date if ticker == "NEW" else start_date,
        end_date,
        tz="Asia/Tokyo",
        name="Date",
    )
    bars = pd.DataFrame(
        {field: 7.0 for field in FIELDS[:5]} | {"Volume": pd.NA}, timestamps
    ).astype({"Volume": "Int64"})
    return (
        bars.set_axis(pd.MultiIndex.from_product([bars.columns, [ticker]]), axis=1)
        if ticker == "NEW"
        else bars
    )


def _legacy_price(ticker: str, **overrides) -> dict:
    return (
        price(ticker, 0)
        | {"data_source": "main_feed", "ingested_at": evening(0)}
        | overrides
    )


def test_migration_is_noop_without_legacy_table(warehouse, inputs):
    assert run_migration(warehouse, inputs, NOW).status == "no_legacy"
    assert warehouse.tables() == []


def test_migration_copies_missing_rows_idempotently_and_preserves_provenance(
    spark, warehouse, tmp_path
):
    legacy_prices = [
        _legacy_price("A", volume=1),
        _legacy_price("B", data_source="tape"),
        _legacy_price("B", data_source="tape"),
    ]
    inputs = Inputs(
        spark,
        write_inputs(tmp_path, legacy_prices=legacy_prices, raw_prices=[price("A", 0)]),
    )
    inputs.link_into(warehouse)
    first_run = run_migration(warehouse, inputs, NOW)
    second_run = run_migration(warehouse, inputs, NOW)
    assert (
        first_run.rows_copied,
        first_run.safe_to_retire,
        second_run.rows_copied,
    ) == (2, True, 0)
    stored_rows = sorted_tuples(
        warehouse.read("raw_prices"), "ticker", "volume", "_source", "_loaded_at"
    )
    assert (
        stored_rows
        == [("A", 1000, "main_feed", evening(0))]
        + [("B", 1000, "tape", evening(0))] * 2
    )


def test_row_with_null_key_is_quarantined_and_blocks_retirement(
    spark, warehouse, tmp_path
):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path,
            legacy_prices=[_legacy_price("A"), _legacy_price("B", ingested_at=None)],
        ),
    )
    assert not run_migration(warehouse, inputs, NOW).safe_to_retire
    assert sorted_tuples(warehouse.read("raw_prices_quarantine"), "ticker") == [("B",)]
    (log_entry,) = warehouse.read("load_log").collect()
    assert (log_entry.mode, log_entry.status, log_entry.error_message[:2]) == (
        "migration",
        "error",
        "1 ",
    )
