"""Sector inference based on the correlation of daily returns."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, project
from barloom.operators.series import clip_return
from barloom.operators.signals import ticker_signals
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.scratch import materialize

# A variance below this threshold is floating-point error on a constant series.
_VARIANCE_EPSILON = 1e-16


def infer_sectors(
    bars: DataFrame, tickers: DataFrame, min_returns: int = 63
) -> DataFrame:
    """Return each stock's known sector and the sector whose mean daily return is most correlated with its returns.

    The model is one mean return series per sector. Each stock is excluded from its own sector's mean before scoring
    (leave-one-out), so every prediction is held out and an incorrect label cannot leak into its own prediction.
    """
    stocks = tickers.filter("asset_type = 'stock'").selectExpr(
        "ticker", "sector AS known_sector"
    )
    returns = (
        ticker_signals(bars, ["return_1d"])
        .filter("return_1d IS NOT NULL")
        .join(stocks, "ticker")
    )
    clipped = derive(
        returns,
        own=clip_return("return_1d"),
        returns="count(*) OVER (PARTITION BY ticker)",
    )
    stock_returns = materialize(
        clipped.filter(f"returns >= {min_returns}").select(
            "ticker", "known_sector", "date", "own"
        ),
        "stock-moves",
    )
    eligible_stocks = stock_returns.select("ticker", "known_sector").distinct()
    return project(
        eligible_stocks.join(_most_correlated_sectors(stock_returns), "ticker", "left"),
        "ticker",
        "known_sector",
        inferred_sector=f"coalesce(closest, {_leave_one_out_mode(eligible_stocks)})",
    )


def _most_correlated_sectors(stock_returns: DataFrame) -> DataFrame:
    labelled = stock_returns.filter("known_sector IS NOT NULL")
    sector_totals = aggregate(
        labelled,
        ["date", "known_sector AS sector"],
        total="sum(own)",
        stocks="count(*)",
    )
    return_pairs = derive(
        stock_returns.join(broadcast_if_small(sector_totals), "date"),
        others="if(sector = known_sector, try_divide(total - own, stocks - 1), total / stocks)",
    )
    moments = aggregate(
        return_pairs.filter("others IS NOT NULL"),
        ["ticker", "sector"],
        covariance="avg(own * others) - avg(own) * avg(others)",
        own_variance="avg(own * own) - avg(own) * avg(own)",
        others_variance="avg(others * others) - avg(others) * avg(others)",
    )
    correlation = "round(covariance / sqrt(own_variance * others_variance), 9)"
    non_constant = moments.filter(
        f"least(own_variance, others_variance) > {literal(_VARIANCE_EPSILON)}"
    )
    return aggregate(
        non_constant, ["ticker"], closest=f"min(struct(-{correlation}, sector)).sector"
    )


def _leave_one_out_mode(stocks: DataFrame) -> str:
    """Build the SQL fallback for a stock with no usable correlation: the most common label among the other stocks."""
    label_counts = aggregate(
        stocks.filter("known_sector IS NOT NULL"), ["known_sector"], stocks="count(*)"
    )
    top_labels = label_counts.orderBy(
        ["stocks", "known_sector"], ascending=[False, True]
    ).take(2)
    if not top_labels:
        return "NULL"
    (mode, mode_count), *other_labels = top_labels
    candidates = [
        (-count, label)
        for label, count in [(mode, mode_count - 1), *other_labels]
        if count
    ]
    held_out_mode = min(candidates)[1] if candidates else None
    return (
        f"if(known_sector = {literal(mode)}, {literal(held_out_mode)}, {literal(mode)})"
    )


def held_out_accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return the number of labelled stocks and the fraction predicted correctly, overall or grouped by ``keys``."""
    labelled = predictions.filter("known_sector IS NOT NULL")
    return aggregate(
        labelled,
        keys,
        labelled="count(*)",
        accuracy="avg(int(inferred_sector <=> known_sector))",
    )
