"""Breadth and momentum by sector."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project
from barloom.functions.rolling import TICKER_WINDOW
from barloom.operators.marts import compute_breadth_ratios, compute_breadth_counts
from barloom.operators.ranking import exact_medians
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.scratch import materialize

NO_SECTOR = "(none)"


def breadth_by_sector(signals: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute breadth per date and current sector.

    ``above_vs_market`` is the sector's share of tickers above their slow moving average minus the market-wide share.
    """
    labelled = signals.join(
        tickers.select("ticker", "sector"), "ticker", "left"
    ).fillna({"sector": NO_SECTOR})
    date_window = "OVER (PARTITION BY date)"
    market_ratio = f"try_divide(sum(above_slow_ma_yes) {date_window}, sum(above_slow_ma_known) {date_window})"
    spread = f"try_divide(above_slow_ma_yes, above_slow_ma_known) - {market_ratio}"
    return compute_breadth_ratios(
        compute_breadth_counts(labelled, ["date", "sector"]),
        ["date", "sector"],
        above_vs_market=spread,
    )


def monthly_sector_ranks(
    returns: DataFrame, tickers: DataFrame, slices: int = 1
) -> DataFrame:
    """Rank sectors by median 21-bar return on each month's last trading day, with the month-over-month rank change."""
    is_last_in_month = (
        f"NOT (trunc(date, 'MM') <=> trunc(lead(date) OVER ({TICKER_WINDOW}), 'MM'))"
    )
    last_bars = materialize(
        derive(returns, closing=is_last_in_month).filter("closing"), "closing-bars"
    )
    month_ends = aggregate(
        last_bars, ["trunc(date, 'MM') AS month"], month_end="max(date)"
    )
    month_end_bars = last_bars.join(
        broadcast_if_small(month_ends.selectExpr("month_end AS date")),
        "date",
        "left_semi",
    )
    labelled = month_end_bars.join(
        tickers.filter("sector IS NOT NULL").select("ticker", "sector"), "ticker"
    )
    ranked = project(
        exact_medians(labelled, ["date", "sector"], "return_21d", slices),
        month_end="date",
        sector="sector",
        tickers="size",
        median_return_21d="median",
        sector_rank="rank() OVER (PARTITION BY date ORDER BY median DESC)",
    )
    sector_window = "OVER (PARTITION BY sector ORDER BY month_end)"
    is_consecutive = f"add_months(trunc(lag(month_end) {sector_window}, 'MM'), 1) = trunc(month_end, 'MM')"
    return derive(
        ranked,
        rank_change=f"if({is_consecutive}, lag(sector_rank) {sector_window} - sector_rank, NULL)",
    )
