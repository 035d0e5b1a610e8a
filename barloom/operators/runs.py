"""Consecutive runs (gaps and islands) of trends, flags and missing days in a ticker's series."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal
from barloom.functions.rolling import CUMULATIVE_TICKER_WINDOW, lag_expr
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.literals import literal_frame

_DATE_RANGE_AGGS = {"start_date": "min(date)", "end_date": "max(date)"}
_RUN_LENGTH = "int(count(*))"
_REACHES_LAST_BAR = "bool_or(bar_no = bar_count)"


def trend_runs(signals: DataFrame) -> DataFrame:
    """Find runs where the fast moving average stayed above, below or equal to the slow one, with their returns.

    Requires adj_close, ma_fast, ma_slow, bar_no and bar_count.
    """
    trend = "CASE WHEN ma_fast > ma_slow THEN 'up' WHEN ma_fast < ma_slow THEN 'down' ELSE 'flat' END"
    with_trend = derive(signals.filter("ma_slow IS NOT NULL"), trend=trend)
    with_change_flag = derive(with_trend, turns=f"NOT (trend <=> {lag_expr('trend')})")
    runs = aggregate(
        derive(
            with_change_flag, spell=f"sum(int(turns)) OVER ({CUMULATIVE_TICKER_WINDOW})"
        ),
        ["ticker", "spell", "trend"],
        **_DATE_RANGE_AGGS,
        bars=_RUN_LENGTH,
        spell_return="try_divide(max_by(adj_close, date), min_by(adj_close, date)) - 1",
        is_open=_REACHES_LAST_BAR,
    )
    return runs.selectExpr(
        "ticker", *_DATE_RANGE_AGGS, "trend", "bars", "spell_return", "is_open"
    )


def flag_runs(flags: DataFrame) -> DataFrame:
    """Find runs of consecutive bars on which a rule fired. ``flags`` must include bar_no and bar_count."""
    with_run_id = derive(
        flags,
        streak="bar_no - row_number() OVER (PARTITION BY ticker, rule ORDER BY bar_no)",
    )
    runs = aggregate(
        with_run_id,
        ["ticker", "rule", "streak"],
        **_DATE_RANGE_AGGS,
        bars=_RUN_LENGTH,
        last_value="max_by(value, date)",
        is_open=_REACHES_LAST_BAR,
    )
    return runs.drop("streak")


def missing_runs(
    bars: DataFrame, tickers: DataFrame, calendar_ticker: str
) -> DataFrame:
    """Find runs of missing trading days after the first bar of each ticker in ``tickers``.

    The dates of ``calendar_ticker`` define the trading days. That list is bounded by the calendar and is collected
    to the driver first, so each ticker's gaps come from one set difference instead of a ticker-by-day cross join.
    """
    days = sorted(
        row.date
        for row in bars.filter(f"ticker = {literal(calendar_ticker)}")
        .select("date")
        .collect()
    )
    calendar = literal_frame(
        bars.sparkSession,
        "date date, day_no int",
        [{"date": day, "day_no": i} for i, day in enumerate(days, 1)],
    )
    ticker_dates = aggregate(
        bars, ["ticker"], first_date="min(date)", dates="collect_list(date)"
    )
    missing_dates_expr = f"array_except(CAST(array({', '.join(map(literal, days))}) AS ARRAY<DATE>), dates)"
    missing_dates = ticker_dates.join(tickers, "ticker", "left_semi").selectExpr(
        "ticker",
        "first_date",
        f"posexplode({missing_dates_expr}) AS (missing_no, date)",
    )
    runs = aggregate(
        missing_dates.filter("date > first_date").join(
            broadcast_if_small(calendar), "date"
        ),
        ["ticker", "day_no - missing_no AS run"],
        from_date="min(date)",
        to_date="max(date)",
        missing_days=_RUN_LENGTH,
        at_end=f"max(day_no) = {len(days)}",
    )
    return runs.drop("run")
