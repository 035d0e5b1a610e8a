"""Monthly aggregation and price adjustment audits for cleaned bars."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, project
from barloom.functions.rolling import TICKER_WINDOW, FULL_TICKER_WINDOW, lag_expr
from barloom.operators.signals import ticker_signals
from barloom.operators.staging import HAS_PRICES, newest_prices
from barloom.schemas import BAR_KEY
from barloom.settings import SignalSettings


def aggregate_monthly_bars(
    bars: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Aggregate bars by ticker and calendar month, adding the month-over-month return and volume spike count."""
    ohlcv_aggs = {
        "open": "min_by(open, date)",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, date)",
        "adj_close": "max_by(adj_close, date)",
        "volume": "try_sum(volume)",
    }
    monthly_bars = aggregate(
        ticker_signals(bars, [*ohlcv_aggs, "volume_spike"], settings),
        ["ticker", "trunc(date, 'MM') AS month_start"],
        bars="int(count(*))",
        **ohlcv_aggs,
        spikes="int(count_if(volume_spike))",
    )
    window = "OVER (PARTITION BY ticker ORDER BY month_start)"
    prev_close = f"if(add_months(lag(month_start) {window}, 1) = month_start, lag(adj_close) {window}, NULL)"
    return project(
        monthly_bars,
        *("ticker", "month_start", "bars", *ohlcv_aggs),
        monthly_return=f"try_divide(adj_close, {prev_close}) - 1",
        volume_spikes="spikes",
    )


def find_adjustment_breaks(bars: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return bars whose change in adjustment factor is inconsistent with their dividend and split ratio.

    A break means that older bars were never restated, so the ticker needs a backfill.
    """
    lagged = derive(
        bars,
        prev_date=lag_expr("date"),
        prev_close=lag_expr("close"),
        prev_adjusted=lag_expr("adj_close"),
    )
    factor_changes = project(
        lagged.filter(
            "close > 0 AND adj_close > 0 AND prev_close > 0 AND prev_adjusted > 0"
        ),
        *("ticker", "date", "prev_date", "dividend", "split_ratio"),
        observed_step="try_divide(try_divide(prev_adjusted, prev_close), try_divide(adj_close, close))",
        expected_step="try_divide(1 - try_divide(dividend, prev_close), split_ratio)",
        cause="if(dividend <> 0 OR split_ratio <> 1, 'action_not_applied', 'unexplained_step')",
    )
    return factor_changes.filter(
        f"abs(observed_step - expected_step) > {literal(tolerance)}"
    )


def readjust_bars(raw_prices: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Recompute adjusted prices from all later dividends and splits, and compare with the stored adjusted close.

    A corporate action applies even if its date has no prices, unless it falls after the ticker's last bar.
    """
    earlier_window = (
        f"OVER ({TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    lagged = derive(
        newest_prices(raw_prices),
        previous_close=f"last(if({HAS_PRICES} AND close > 0, close, NULL), true) {earlier_window}",
        last_bar=f"max(if({HAS_PRICES}, date, NULL)) OVER ({FULL_TICKER_WINDOW})",
    )
    daily_factor = "(1 - coalesce(dividend, 0D) / previous_close) / if(split_ratio <> 0, split_ratio, 1D)"
    daily_factors = derive(lagged.filter("date <= last_bar"), step=daily_factor)
    later_window = "OVER (PARTITION BY ticker ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cumulative_factors = derive(
        daily_factors,
        factor=f"exp(coalesce(sum(if(step < double('inf'), ln(step), NULL)) {later_window}, 0D))",
    )
    return project(
        cumulative_factors.filter(HAS_PRICES),
        *BAR_KEY,
        "factor",
        **{
            f"adj_{price}": f"{price} * factor"
            for price in ("open", "high", "low", "close")
        },
        stored_adj_close="adj_close",
        is_stale=f"abs(adj_close - close * factor) > {literal(tolerance)} * abs(close * factor)",
    )
