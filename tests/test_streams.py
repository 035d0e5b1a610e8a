"""Test streaming queries with out-of-order versions and restarts between and during micro-batches."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barloom.settings import Settings, SignalSettings
from barloom.sources.warehouse import Warehouse
from barloom.streaming import prices, responses, tickers
from barloom.streaming.landing import read_landing
from tests.builders import (
    TABLES,
    day,
    ticker_version,
    evening,
    input_frame,
    price,
    response,
    series,
    sorted_tuples,
    write_table,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to a new landing file, restarts the stream and waits for it to finish."""
    file_counter = count()

    def run(start_stream, table: str, rows: list[dict], *args) -> None:
        if rows:
            write_table(
                tmp_path / "landing" / f"{next(file_counter)}.parquet", table, rows
            )
        landing = read_landing(spark, str(tmp_path / "landing"), TABLES[table])
        start_stream(
            Warehouse(spark, warehouse.folder.uri), landing, *args
        ).awaitTermination()

    return run


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Like ``deliver``, but inject one failure just before the stream publishes and another just after."""
    original_publish = Warehouse.publish

    def fail_before_publish(*_, **__):
        raise OSError("node lost")

    def fail_after_publish(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("node lost")

    def run(start_stream, table: str, rows: list[dict], *args) -> None:
        for failing_publish, new_rows in [
            (fail_before_publish, rows),
            (fail_after_publish, []),
        ]:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Warehouse, "publish", failing_publish)
                deliver(start_stream, table, new_rows, *args)
        deliver(start_stream, table, [], *args)

    return run


def test_late_arriving_older_version_does_not_restore_deleted_bar(warehouse, deliver):
    deliver(
        prices.follow_latest_prices,
        "raw_prices",
        [price("A", 0), price("A", 40), price("B", 40)],
    )
    deliver(
        prices.follow_latest_prices,
        "raw_prices",
        [price("A", 0, None, _loaded_at=evening(9))],
    )
    late_rows = [
        price("A", 0, 7.0, _loaded_at=evening(5)),
        price("A", 40, 8.0, _loaded_at=evening(41)),
    ]
    deliver(prices.follow_latest_prices, "raw_prices", late_rows)
    latest = sorted_tuples(
        warehouse.read(prices.LATEST_PRICES), "date", "ticker", "close"
    )
    assert latest == [(day(40), "A", 8), (day(40), "B", 10)]


@pytest.mark.parametrize(
    ("follow", "table"),
    [
        (prices.follow_latest_prices, prices.LATEST_PRICES),
        (prices.follow_signal_board, prices.SIGNAL_BOARD),
        (prices.follow_market_breadth, prices.LIVE_BREADTH),
        (prices.follow_volume_alerts, prices.VOLUME_ALERTS),
    ],
)
def test_single_bar_update_writes_one_partition_and_matches_full_recompute(
    spark, warehouse, deliver, tmp_path, follow, table
):
    settings = Settings(
        signals=SignalSettings((5, 21, 63), slow_ma=60, volatility_percentile_window=30)
    )
    extra_args = [input_frame(spark, "raw_tickers", [])] * (
        table == prices.VOLUME_ALERTS
    )
    history = [
        price(
            ticker,
            day_index,
            10.0 + day_index * step % 7,
            volume=1000 + 9000 * (day_index % 25 == 0),
        )
        for step, ticker in enumerate("ABCDEF", 1)
        for day_index in range(200)
    ]
    deliver(follow, "raw_prices", history, *extra_args, settings)
    partitions_before = {name: warehouse.parts(name) for name in warehouse.tables()}
    assert (
        len(partitions_before[f"{table}_versions"])
        == 7 * len(partitions_before[f"{table}_bar_counts"])
        > 7
    )
    for partition, path in partitions_before[f"{table}_versions"].items():
        if partition < "202403":
            # Corrupt older partitions to verify that the next batch does not read them.
            for file in Path(path.removeprefix("file:")).glob("part-*"):
                file.write_text("garbage")

    deliver(
        follow,
        "raw_prices",
        [price("A", 190, 30.0, volume=50_000, _loaded_at=evening(300))],
        *extra_args,
        settings,
    )
    assert all(
        len(warehouse.parts(name).items() - partitions.items()) == 1
        for name, partitions in partitions_before.items()
    )
    single_batch_warehouse = Warehouse(spark, str(tmp_path / "at-once"))
    landing = read_landing(spark, str(tmp_path / "landing"), TABLES["raw_prices"])
    follow(single_batch_warehouse, landing, *extra_args, settings).awaitTermination()
    assert sorted_tuples(warehouse.read(table)) == sorted_tuples(
        single_batch_warehouse.read(table)
    )


def test_signal_board_drops_ticker_when_all_its_bars_are_deleted(warehouse, deliver):
    deliver(
        prices.follow_signal_board, "raw_prices", [price("A", 0), *series("B", [1, 2])]
    )
    deliver(
        prices.follow_signal_board,
        "raw_prices",
        [price("A", 0, None, _loaded_at=evening(1))],
    )
    assert sorted_tuples(
        warehouse.read(prices.SIGNAL_BOARD), "ticker", "date", "bar_count"
    ) == [("B", day(1), 2)]


def test_breadth_counts_bars_exactly_once_after_crashes_and_drops_empty_dates(
    warehouse, deliver, deliver_with_crash
):
    deliver(
        prices.follow_market_breadth,
        "raw_prices",
        [price("A", 0), price("A", 1), price("B", 1)],
    )
    corrections = [
        price("A", 0, None, _loaded_at=evening(2)),
        price("A", 1, _loaded_at=evening(2)),
        price("C", 1),
    ]
    deliver_with_crash(prices.follow_market_breadth, "raw_prices", corrections)
    assert sorted_tuples(
        warehouse.read(prices.LIVE_BREADTH), "date", "tickers_observed"
    ) == [(day(1), 3)]


def test_alerts_are_raised_revised_and_withdrawn_by_corrections_to_earlier_bars(
    spark, warehouse, deliver
):
    tickers_df = input_frame(spark, "raw_tickers", [ticker_version("A")])
    deliver(
        prices.follow_volume_alerts,
        "raw_prices",
        [*series("A", [1] * 20), price("A", 20, volume=3000)],
        tickers_df,
    )
    for load_day, volume in [(21, 3000), (22, 50_000)]:
        correction = price("A", 0, volume=volume, _loaded_at=evening(load_day))
        deliver(prices.follow_volume_alerts, "raw_prices", [correction], tickers_df)
    alert_log = sorted_tuples(
        warehouse.read(prices.VOLUME_ALERT_LOG),
        "batch_id",
        "event",
        "avg_volume_prior",
        "name",
    )
    assert alert_log == [
        (0, "raised", 1000, "A Inc"),
        (1, "revised", 1100, "A Inc"),
        (2, "withdrawn", 1100, "A Inc"),
    ]
    assert warehouse.read(prices.VOLUME_ALERTS).isEmpty()


def test_late_arriving_version_splits_validity_period(warehouse, deliver):
    deliver(
        tickers.follow_ticker_history,
        "raw_tickers",
        [ticker_version("A", evening(0)), ticker_version("A", evening(9))],
    )
    deliver(
        tickers.follow_ticker_history,
        "raw_tickers",
        [ticker_version("A", evening(4), sector="Toys")],
    )
    assert sorted_tuples(
        warehouse.read(tickers.TICKER_HISTORY), "valid_from", "valid_to", "sector"
    ) == [
        (evening(0), evening(4), "Tools"),
        (evening(4), evening(9), "Toys"),
        (evening(9), None, "Tools"),
    ]


def test_load_monitor_counts_versions_exactly_once_after_crashes(
    warehouse, deliver, deliver_with_crash
):
    deliver_with_crash(
        prices.follow_load_faults,
        "raw_prices",
        [price("A", 0, -1.0, _loaded_at=evening(8))],
    )
    deliver(
        prices.follow_load_faults,
        "raw_prices",
        [price("A", 1, None, _loaded_at=evening(8))],
    )
    counts = sorted_tuples(
        warehouse.read(prices.LOAD_MONITOR),
        "versions",
        "late_rows",
        "empty_rows",
        "negative_rows",
    )
    assert counts == [(2, 1, 1, 1)]


def test_responses_are_ingested_exactly_once_and_deduplicated_across_batches(
    warehouse, deliver, deliver_with_crash
):
    first_batch = [
        response("A", {0: 1.0, 1: 2.0}),
        response("B", {}, error_message="timed out"),
    ]
    deliver_with_crash(
        responses.follow_responses,
        "provider_responses",
        first_batch,
        lambda: evening(1),
    )
    second_batch = [response("A", {0: 1.0, 1: 2.5, 2: 3.0, 3: 4.0})]
    deliver(
        responses.follow_responses,
        "provider_responses",
        second_batch,
        lambda: evening(2),
    )
    assert sorted_tuples(warehouse.read("raw_prices"), "close") == [
        (1.0,),
        (2.0,),
        (2.5,),
        (3.0,),
    ]
    audit_rows = sorted_tuples(
        warehouse.read("load_log"), "status", "rows_appended", "rows_unchanged"
    )
    assert audit_rows == [("partial", 2, 0), ("success", 2, 1)]
