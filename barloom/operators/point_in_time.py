"""Point-in-time signals, computed as of the morning after each date and unaffected by later restatements."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project
from barloom.functions.rolling import TICKER_WINDOW
from barloom.operators.sizing import repartition_if_small
from barloom.operators.staging import (
    HAS_PRICES,
    LOAD_ORDER,
    latest_versions,
    value_columns_up_to,
    nan_to_null,
)

_VERSION_WINDOW = f"{TICKER_WINDOW}, known_from"


def compute_point_in_time_signals(
    raw_prices: DataFrame,
    horizon: int = 21,
    zscore_window: int = 20,
    cutoff_hours: int = 36,
) -> DataFrame:
    """Compute each date's price, return and z-score using only the versions loaded by its cutoff.

    The cutoff is measured from the start of the date. A bar that arrived after its own cutoff has no output row,
    but is included in later dates' lookbacks once it has been loaded.
    """
    versions = _price_validity_intervals(raw_prices, cutoff_hours)
    history = _as_of_price_history(versions, depth=max(horizon + 1, zscore_window))
    windowed = derive(
        history,
        recent=f"if(size(prices) < {zscore_window}, NULL, slice(prices, 1, {zscore_window}))",
    )
    with_mean = derive(
        windowed,
        mean=f"aggregate(recent, 0D, (total, price) -> total + price) / {zscore_window}",
    )
    sum_of_squares = "aggregate(recent, 0D, (total, price) -> total + (price - mean) * (price - mean))"
    zscore = (
        f"try_divide(prices[0] - mean, sqrt({sum_of_squares} / {zscore_window - 1}))"
    )
    signal_exprs = {
        "adj_close": "prices[0]",
        f"return_{horizon}d": f"try_divide(prices[0], get(prices, {horizon})) - 1",
        "zscore": f"if(array_min(recent) = array_max(recent), NULL, {zscore})",
    }
    return project(with_mean, "date", "ticker", **signal_exprs)


def _price_validity_intervals(raw_prices: DataFrame, cutoff_hours: int) -> DataFrame:
    """Return each bar's price versions with the as-of dates they are valid for: [``known_from``, ``known_until``).

    Only the latest version before a cutoff matters, which leaves at most one per bar and day. A bar is
    ``settled`` if it arrived on time and was never retracted, so it has a price as of every later date.
    """
    shifted_load_time = (
        f"_loaded_at - INTERVAL '{cutoff_hours}' HOUR - INTERVAL '0.000001' SECOND"
    )
    known_from = f"greatest(date, date_add(CAST({shifted_load_time} AS DATE), 1))"
    versions = derive(
        nan_to_null(repartition_if_small(raw_prices)), known_from=known_from
    )
    deduplicated = latest_versions(
        versions,
        ["ticker", "date", "known_from"],
        [*LOAD_ORDER, *value_columns_up_to("adj_close")],
    )
    prices = project(
        deduplicated,
        "ticker",
        "date",
        "known_from",
        price=f"if({HAS_PRICES}, adj_close, NULL)",
    )
    is_retracted = f"bool_or(price IS NULL) OVER ({TICKER_WINDOW} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    intervals = derive(
        prices,
        known_until=f"if(lead(date) OVER ({_VERSION_WINDOW}) = date, lead(known_from) OVER ({_VERSION_WINDOW}), NULL)",
        settled=f"known_from = date AND NOT {is_retracted}",
    )
    return intervals.filter("price IS NOT NULL")


def _as_of_price_history(versions: DataFrame, depth: int) -> DataFrame:
    """Return the ``prices`` known as of each on-time bar, newest first, at least ``depth`` of them if available.

    Every settled bar starts a segment. Since each segment contains a known price, ``depth`` segments always
    cover the lookback, regardless of gaps, late-arriving data and retractions.
    """
    segments = aggregate(
        derive(
            versions,
            stretch=f"sum(int(settled)) OVER ({_VERSION_WINDOW} ROWS UNBOUNDED PRECEDING)",
        ),
        ["ticker", "stretch"],
        first_date="min(date)",
        on_time="collect_list(if(known_from = date, date, NULL))",
        beliefs="sort_array(collect_list(struct(date, known_from, known_until, price)))",
    )
    segment_window = "PARTITION BY ticker ORDER BY stretch"
    bounded = derive(
        segments, out_of_reach=f"lead(first_date, {depth}) OVER ({segment_window})"
    )
    pruned = derive(
        bounded,
        beliefs="filter(beliefs, belief -> coalesce(belief.known_from < out_of_reach, true))",
    )
    lookbacks = derive(
        pruned,
        beliefs=f"collect_list(beliefs) OVER ({segment_window} ROWS {depth - 1} PRECEDING)",
    )
    is_valid_on_date = (
        "belief.known_from <= date AND coalesce(date < belief.known_until, true)"
    )
    return project(
        lookbacks.selectExpr("ticker", "beliefs", "explode(on_time) AS date"),
        "date",
        "ticker",
        prices=f"reverse(filter(flatten(beliefs), belief -> {is_valid_on_date}).price)",
    )
