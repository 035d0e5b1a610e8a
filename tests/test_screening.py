"""Test that checks on derived relations limit computation and storage while finding the same violations as a full scan."""

import pytest
from barloom.jobs.transform import check_warehouse
from barloom.operators import layers, quality
from barloom.operators.market import Market
from barloom.plans.context import NOW, create_trial_warehouse
from barloom.plans.quality import dq_accepted_values, dq_relationships
from barloom.sources.scratch import materialize
from tests.builders import ticker_version, price, series, sorted_tuples, write_inputs


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory) -> str:
    """Write inputs where STRAY is missing from the ticker dimension and A's latest volume is negative."""
    prices = [price("A", 30, 17.0, volume=-5)]
    for step, ticker in enumerate(["A", "MKTWIDE", "STRAY"], 3):
        prices += series(ticker, [20 + step * day % 13 for day in range(30)])
    tickers = [ticker_version("A"), ticker_version("MKTWIDE")]
    return write_inputs(
        tmp_path_factory.mktemp("faulty"), raw_prices=prices, raw_tickers=tickers
    )


@pytest.fixture
def stored(monkeypatch) -> dict:
    """Capture the DataFrames that ``layers`` materializes to scratch storage, keyed by label."""
    dfs_by_label = {}

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        dfs_by_label[label] = materialized_df.localCheckpoint()
        return materialized_df

    monkeypatch.setattr(layers, "materialize", materialize_spy)
    return dfs_by_label


def _bars_with_values(signals_df, column: str) -> dict[str, int]:
    return dict(
        sorted_tuples(
            signals_df.filter(f"{column} <> signum({column})").groupBy("ticker").count()
        )
    )


def test_check_warehouse_materializes_values_only_for_invalid_bars(
    spark, faulty_dir, stored
):
    check_warehouse(create_trial_warehouse(spark, faulty_dir), NOW)
    assert stored["signals"].count() == 91
    assert _bars_with_values(stored["signals"], "zscore") == {"A": 1, "STRAY": 11}


def test_ranking_shuffles_only_return_values_for_valid_bars(
    spark, faulty_dir, monkeypatch
):
    ranking_inputs = []
    original_compared = Market._compared

    def compared_spy(market, signals_df, *args):
        ranking_inputs.append(signals_df)
        return original_compared(market, signals_df, *args)

    monkeypatch.setattr(Market, "_compared", compared_spy)
    assert dq_accepted_values(spark, faulty_dir).isEmpty()
    signals_df = materialize(ranking_inputs[0], "own")
    assert signals_df.filter(
        "zscore IS NOT NULL"
    ).count() == 34 and not _bars_with_values(signals_df, "zscore")
    assert _bars_with_values(signals_df, "return_5d").keys() == {
        "A",
        "MKTWIDE",
        "STRAY",
    }
