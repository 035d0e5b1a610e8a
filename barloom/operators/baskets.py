"""Performance of configured ticker groups as equal-weighted baskets."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, project
from barloom.operators.signals import ticker_signals
from barloom.operators.sizing import broadcast_if_small
from barloom.settings import DEFAULT_BENCHMARK

# A price that rises or falls fivefold in a day is treated as a provider error.
_IS_PLAUSIBLE_RETURN = "return_1d > -0.8D AND return_1d < 4D"
_CUMULATIVE_GROUP_WINDOW = (
    "OVER (PARTITION BY group_name ORDER BY date ROWS UNBOUNDED PRECEDING)"
)


def compute_basket_levels(
    bars: DataFrame, members: DataFrame, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Compute each group's daily mean return, top mover, index level (base 100), running peak and benchmark level.

    Member returns are pre-aggregated before the shuffle, so each window partition has at most one row per date.
    """
    returns = ticker_signals(bars, ["return_1d"]).filter(_IS_PLAUSIBLE_RETURN)
    basket_returns = aggregate(
        returns.join(members.select("group_name", "ticker"), "ticker"),
        ["group_name", "date"],
        members_observed="count(*)",
        basket_return="avg(return_1d)",
        top_mover="min(struct(-abs(return_1d), ticker)).ticker",
    )
    market_returns = project(
        returns.filter(f"ticker = {literal(benchmark)}"),
        "date",
        market_return="return_1d",
    )
    levels = derive(
        basket_returns.join(broadcast_if_small(market_returns), "date", "left"),
        level=f"100 * exp(sum(log1p(basket_return)) {_CUMULATIVE_GROUP_WINDOW})",
        market_level=f"100 * exp(sum(log1p(coalesce(market_return, 0D))) {_CUMULATIVE_GROUP_WINDOW})",
    )
    running_peak = f"greatest(100D, max(level) {_CUMULATIVE_GROUP_WINDOW})"
    return project(
        levels,
        *basket_returns.columns,
        "level",
        peak_level=running_peak,
        market_level="market_level",
    )
