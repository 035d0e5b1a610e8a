import math
import random
import statistics

import pytest

from barloom.operators.market import Market, signal_names
from barloom.operators.marts import to_numeric_signals, pivot_signals, unpivot_signals
from barloom.operators.point_in_time import compute_point_in_time_signals
from barloom.operators.signals import latest_ticker_signals, ticker_signals
from barloom.operators.smoothing import smoothed_rsi
from barloom.plans.signals import realized_volatility
from barloom.settings import SignalSettings
from tests.builders import (
    staged_bars,
    day,
    evening,
    input_frame,
    price,
    series,
    sorted_tuples,
)
from tests.comparison import assert_same_rows

# Cover prime, square and other window lengths, since each is split into blocks differently.
SHORT = SignalSettings(
    horizons=(5, 21, 63),
    fast_ma=7,
    slow_ma=24,
    rsi_period=9,
    zscore_window=12,
    volatility_window=11,
    volatility_percentile_window=58,
    volume_window=6,
)


def _synthetic_prices(seed: int, length: int = 110) -> list[float]:
    rng = random.Random(seed)
    return [100 + 20 * math.sin(bar / 7 + seed) + rng.random() for bar in range(length)]


def _market(spark, rows: list[dict]) -> Market:
    benchmark_map = input_frame(
        spark, "sector_etf_map", [{"ticker": "A", "benchmark": "B"}]
    )
    return Market(input_frame(spark, "raw_prices", rows), benchmark_map, SHORT)


def _reference_signals(prices: list[float], volumes: list[int]) -> dict:
    """Compute the expected signals for the last bar directly from their definitions."""

    def realized_vol_at(end: int) -> float:
        return statistics.stdev(
            math.log(prices[i] / prices[i - 1]) for i in range(end - 11, end)
        ) * math.sqrt(252)

    num_bars = len(prices)
    changes = [current - previous for previous, current in zip(prices, prices[1:])][-9:]
    vols = [realized_vol_at(end) for end in range(max(12, num_bars - 57), num_bars + 1)]
    return {
        "ma_fast": statistics.mean(prices[-7:]) if num_bars >= 7 else None,
        "ma_slow": statistics.mean(prices[-24:]) if num_bars >= 24 else None,
        "rsi": (
            100 * sum(max(change, 0) for change in changes) / sum(map(abs, changes))
            if num_bars > 9
            else None
        ),
        "zscore": (
            (prices[-1] - statistics.mean(prices[-12:]))
            / statistics.stdev(prices[-12:])
            if num_bars >= 12
            else None
        ),
        "realized_vol": vols[-1] if vols else None,
        "vol_percentile": (
            sum(vol <= vols[-1] for vol in vols) / 58 if len(vols) == 58 else None
        ),
        "volume_ratio": (
            volumes[-1] / statistics.mean(volumes[-7:-1]) if num_bars > 6 else None
        ),
    }


def test_signals_match_reference_across_arrow_batches(spark, conf):
    conf("spark.sql.execution.arrow.maxBytesPerBatch", "1000")
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    prices = {"A": _synthetic_prices(1, 85), "B": _synthetic_prices(2, 85)}
    volumes = [1000 + bar**2 % 97 for bar in range(85)]
    rows = [
        price(ticker, bar, closes[bar], volume=volumes[bar])
        for ticker, closes in prices.items()
        for bar in range(85)
    ]
    names = list(_reference_signals(prices["A"], volumes))
    for row in ticker_signals(
        staged_bars(spark, rows), [*names, "bar_no"], SHORT
    ).collect():
        for name, expected in _reference_signals(
            prices[row.ticker][: row.bar_no], volumes[: row.bar_no]
        ).items():
            assert row[name] == (
                None
                if expected is None
                else pytest.approx(expected, rel=1e-9, abs=1e-9)
            ), name


def test_signals_are_null_until_window_is_full(spark):
    first_bars = {
        "return_252d": 253,
        "ma_slow": 200,
        "golden_cross": 201,
        "death_cross": 201,
        "rsi": 15,
        "zscore": 20,
    }
    first_bars |= {"realized_vol": 21, "vol_percentile": 272, "volume_spike": 21}
    signals_df = ticker_signals(
        staged_bars(spark, series("A", _synthetic_prices(3, 280))),
        [*first_bars, "bar_no"],
    )
    actual_df = signals_df.selectExpr(
        *(f"min(if({name} IS NULL, NULL, bar_no)) AS {name}" for name in first_bars)
    )
    assert actual_df.first().asDict() == first_bars


def test_constant_series_has_no_trend_or_volatility(spark):
    rows = [
        version
        for value in (0.1, 0.7, 1234.567)
        for version in series(str(value), [value] * 205)
    ]
    names = [
        "above_slow_ma",
        "golden_cross",
        "death_cross",
        "rsi",
        "zscore",
        "realized_vol",
    ]
    signals_df = ticker_signals(staged_bars(spark, rows), [*names, "bar_no"]).filter(
        "bar_no > 200"
    )
    assert set(sorted_tuples(signals_df, *names)) == {
        (False, False, False, 100.0, None, 0.0)
    }


def test_cross_signals_flag_moving_average_crossover_bars(spark):
    bars_df = staged_bars(spark, series("A", [5, 5, 5, 5, 6, 7, 3, 1, 1, 9]))
    signals_df = ticker_signals(
        bars_df, ["golden_cross", "death_cross"], SignalSettings(fast_ma=2, slow_ma=4)
    )
    crosses = sorted_tuples(
        signals_df.filter("golden_cross OR death_cross"), "date", "golden_cross"
    )
    assert crosses == [(day(4), True), (day(6), False), (day(9), True)]


def test_price_outliers_do_not_affect_signals_after_leaving_all_windows(spark):
    clean_prices = _synthetic_prices(4)
    corrupted_prices = [*clean_prices[:3], 1e300, math.inf, *clean_prices[5:]]
    names = ["ma_slow", "rsi", "zscore", "realized_vol", "vol_percentile"]
    results = [
        sorted_tuples(
            ticker_signals(
                staged_bars(spark, series("A", closes)), names, SHORT
            ).filter(f"date > '{day(75)}'")
        )
        for closes in (clean_prices, corrupted_prices)
    ]
    assert results[0] == results[1]


def test_signals_have_no_lookahead_bias(spark):
    rows = (
        series("A", _synthetic_prices(5))
        + series("B", _synthetic_prices(6))
        + series("MKTWIDE", _synthetic_prices(7))
    )
    full_history_df = (
        _market(spark, rows).signals(signal_names(SHORT)).filter(f"date <= '{day(80)}'")
    )
    truncated_df = _market(
        spark, [row for row in rows if row["date"] <= day(80)]
    ).signals(signal_names(SHORT))
    assert sorted_tuples(full_history_df) == sorted_tuples(truncated_df)


def test_incremental_signals_match_full_recompute(spark):
    market = _market(
        spark,
        series("A", _synthetic_prices(5))
        + series("B", _synthetic_prices(6), 3)
        + series("ENDED", _synthetic_prices(7, 90)),
    )
    names = signal_names(SHORT)
    all_rows = sorted_tuples(market.signals(names))
    assert sorted_tuples(market.signals(names, since=day(100))) == [
        row for row in all_rows if row[0] >= day(100)
    ]
    assert sorted_tuples(market.latest_signals(names)) == [
        row for row in all_rows if row[0] == day(112)
    ]
    latest_percentiles = {
        row[1]: row[2 + names.index("vol_percentile")] for row in all_rows
    }
    latest_df = latest_ticker_signals(market.bars(), ["vol_percentile"], SHORT)
    assert (
        dict(sorted_tuples(latest_df, "ticker", "vol_percentile")) == latest_percentiles
    )


def test_unpivot_pivot_round_trip_preserves_signals(spark):
    names = ["return_5d", "above_slow_ma", "relative_return_63d"]
    signals_df = _market(spark, series("A", _synthetic_prices(8, 30))).signals(names)
    assert_same_rows(
        pivot_signals(unpivot_signals(signals_df, names), names),
        to_numeric_signals(signals_df, names),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_per_ticker_signals_share_one_shuffle_after_staging(spark):
    names = [
        name for name in signal_names() if not name.startswith(("momentum", "relative"))
    ]
    plan = (
        ticker_signals(staged_bars(spark, series("A", [1, 2])), names)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Window [") == 4


@pytest.mark.usefixtures("as_if_huge")
def test_ticker_filter_is_pushed_down_through_volatility_percentile(
    spark, sample_dir, conf
):
    conf("spark.sql.maxMetadataStringLength", "1000")
    filtered_df = realized_volatility(spark, sample_dir).filter("ticker = 'FLAT'")
    assert (
        "EqualTo(ticker,FLAT)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_point_in_time_signals_ignore_restatements_and_include_late_bars_once_loaded(
    spark,
):
    versions = [
        price("A", 0, 10.0),
        price("A", 0, 5.0, _loaded_at=evening(3)),
        price("A", 1, 8.0, _loaded_at=evening(3)),
        price("A", 2, 20.0),
        price("A", 2, None, _loaded_at=evening(3)),
        price("A", 3, 40.0),
    ]
    signals_df = compute_point_in_time_signals(
        input_frame(spark, "raw_prices", versions), horizon=1, zscore_window=2
    )
    assert sorted_tuples(signals_df, "date", "adj_close", "return_1d") == [
        (day(0), 10, None),
        (day(2), 20, 1.0),
        (day(3), 40, 4.0),
    ]


def test_wilder_smoothing_seeds_with_mean_then_applies_recurrence(spark):
    smoothed_df = smoothed_rsi(
        staged_bars(spark, series("A", [10, 12, 11, 15]) + series("SHORT", [1])),
        period=2,
    )
    averages = sorted_tuples(smoothed_df.filter("ticker = 'A'"), "avg_gain", "avg_loss")
    assert averages == [(None, None), (None, None), (1, 0.5), (2.5, 0.25)]
    assert sorted_tuples(smoothed_df.filter("ticker = 'SHORT'"), "wilder_rsi") == [
        (None,)
    ]
