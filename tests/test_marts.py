import json
import logging

import pytest
from barloom.jobs import current_bars
from barloom.jobs.current_bars import stage_market
from barloom.jobs.transform import rebuild_tables, run_transform
from barloom.operators.history import merge_snapshot, create_initial_snapshot
from barloom.operators.market import Market
from barloom.operators.quality import (
    find_violations,
    ticker_relationship_check,
    find_duplicate_keys,
)
from barloom.plans.catalog import load_reference_sql
from barloom.plans.quality import dq_accepted_range, dq_offending_rows
from barloom.settings import Settings, SignalSettings
from barloom.sources.literals import literal_frame
from tests.builders import (
    day,
    ticker_version,
    evening,
    input_frame,
    price,
    series,
    sorted_tuples,
    write_inputs,
)

VOLUME_STATS = {"volume", "avg_volume_prior", "volume_ratio"}
CHECKED_SIGNALS = {
    "momentum_rank_21d",
    "rsi",
    "realized_vol",
    "vol_percentile",
    *VOLUME_STATS,
}
BREADTH_SIGNALS = {"above_slow_ma", "return_21d", "volume_spike"}


@pytest.fixture
def whole_histories(monkeypatch) -> set[str]:
    """Record the names of signals computed over the full market history."""
    signal_names = set()
    call_stack = []
    original_signals = Market.signals

    def signals_spy(market: Market, names, since=None):
        if not call_stack and since is None:
            signal_names.update(names)
        call_stack.append(None)
        signals = original_signals(market, names, since)
        call_stack.pop()
        return signals

    monkeypatch.setattr(Market, "signals", signals_spy)
    return signal_names


def test_merge_snapshot_expires_changed_rows_keeps_missing_tickers_and_is_idempotent(
    spark,
):
    def make_snapshot(*rows: dict):
        return input_frame(spark, "raw_tickers", list(rows))

    def collect_periods(history_df) -> list[tuple]:
        return sorted_tuples(history_df, "ticker", "valid_from", "valid_to", "sector")

    before_df = make_snapshot(
        ticker_version("SAME", sector=None),
        ticker_version("MOVED"),
        ticker_version("GONE"),
    )
    after_df = make_snapshot(
        ticker_version("SAME", sector=None, benchmark="X"),
        ticker_version("MOVED", sector=None),
        ticker_version("NEW"),
    )
    history_df = merge_snapshot(
        create_initial_snapshot(before_df, evening(0)), after_df, evening(1)
    )
    assert collect_periods(history_df) == [
        ("GONE", evening(0), None, "Tools"),
        ("MOVED", evening(0), evening(1), "Tools"),
        ("MOVED", evening(1), None, None),
        ("NEW", evening(1), None, "Tools"),
        ("SAME", evening(0), None, None),
    ]
    assert collect_periods(
        merge_snapshot(history_df, after_df, evening(1))
    ) == collect_periods(history_df)
    assert collect_periods(
        merge_snapshot(history_df, before_df, evening(0))
    ) == collect_periods(history_df)
    corrected_df = merge_snapshot(
        history_df, make_snapshot(ticker_version("NEW", sector="Toys")), evening(1)
    )
    assert collect_periods(corrected_df.filter("ticker = 'NEW'")) == [
        ("NEW", evening(1), None, "Toys")
    ]


def test_merge_snapshot_accepts_groups_as_array_or_string(spark):
    array_df = input_frame(
        spark, "raw_tickers", [ticker_version("A", groups=["x", "y"])]
    )
    string_df = array_df.drop("groups").selectExpr("*", "'x|y' AS groups")
    for initial_df, incoming_df in [
        (array_df, string_df),
        (string_df, array_df),
        (string_df, string_df),
    ]:
        assert (
            merge_snapshot(
                create_initial_snapshot(initial_df, evening(0)), incoming_df, evening(1)
            ).count()
            == 1
        )


def test_find_duplicate_keys_returns_same_result_with_common_key_suffixes(spark):
    suffixes = ["a", "a", "a", "b", "odd", "odd", "other", None, None]
    keys = [{"id": 1, "name": name} for name in suffixes] + [{"name": "b"}] * 2
    df = literal_frame(spark, "id int, name string", keys)
    expected = [(None, "b", 2), (1, None, 2), (1, "a", 3), (1, "odd", 2)]
    assert sorted_tuples(find_duplicate_keys(df, ["id", "name"])) == expected
    assert (
        sorted_tuples(find_duplicate_keys(df, ["id", "name"], usual_endings=["a", "b"]))
        == expected
    )


def test_single_check_type_computes_only_required_signals(
    spark, tmp_path, whole_histories
):
    dq_accepted_range(spark, write_inputs(tmp_path, raw_prices=[price("A", 0)]))
    assert whole_histories == CHECKED_SIGNALS | BREADTH_SIGNALS


def test_relationship_checks_against_different_dimensions_are_independent(spark):
    def make_tickers(*names: str):
        return literal_frame(
            spark, "ticker string", [{"ticker": name} for name in names]
        )

    relations = dict.fromkeys(("one", "other"), make_tickers("A", "B")) | {
        "only_a": make_tickers("A"),
        "only_b": make_tickers("B"),
    }
    checks = [
        ticker_relationship_check("one", "ticker", "only_a"),
        ticker_relationship_check("other", "ticker", "only_b"),
    ]
    violations = sorted_tuples(
        find_violations(relations, checks), "relation", "offender"
    )
    assert violations == [("one", '{"ticker":"B"}'), ("other", '{"ticker":"A"}')]


def test_staging_is_incremental_and_merge_reads_only_lookback_partitions(
    spark, warehouse, monkeypatch
):
    def load_and_stage(
        partition: str, rows: list[dict], replaced_partitions=()
    ) -> Market:
        warehouse.publish(
            warehouse.draft_part(
                "raw_prices",
                partition,
                input_frame(spark, "raw_prices", rows),
                replaced_partitions,
            )
        )
        return stage_market(warehouse, settings)

    settings = Settings(
        signals=SignalSettings((5, 21, 63), slow_ma=60, volatility_percentile_window=30)
    )
    dense_rows = [
        price(ticker, n, 10.0 + n * step % 11)
        for step, ticker in enumerate("ABCDEFGH", 1)
        for n in range(330)
    ]
    halted_rows = [price("HALTED", n, 5.0 + n % 3) for n in (*range(70, 140), 328)]
    load_and_stage(
        "history", dense_rows + halted_rows + series("MKTWIDE", range(1, 331))
    )
    partitions_before = warehouse.parts("staged_versions")
    scanned_files = []
    original_newest_prices = current_bars.newest_prices
    monkeypatch.setattr(
        current_bars,
        "newest_prices",
        lambda df: scanned_files.extend(df.inputFiles()) or original_newest_prices(df),
    )

    market = load_and_stage(
        "evening", [price("A", 330), price("A", 320, None, _loaded_at=evening(330))]
    )
    assert (
        len(warehouse.parts("staged_versions").items() - partitions_before.items()) == 1
    )
    assert scanned_files and not any(
        warehouse.parts("raw_prices")["history"].removeprefix("file:") in file
        for file in scanned_files
    )
    recent_df = market.recent(day(325))
    assert not any(
        "part=202402" in file or "raw_prices" in file for file in recent_df.inputFiles()
    )
    names = ["return_63d", "vol_percentile", "momentum_rank_21d", "relative_return_63d"]
    recomputed_df = Market(
        warehouse.read("raw_prices"), market.benchmark_map, settings.signals
    ).signals(names)
    assert sorted_tuples(market.signals(names, day(325))) == sorted_tuples(
        recomputed_df.filter(f"date >= '{day(325)}'")
    )
    assert sorted_tuples(
        load_and_stage("seeds", [price("Z", 0)], ["history", "evening"]).bars(),
        "ticker",
    ) == [("Z",)]
