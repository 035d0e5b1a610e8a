"""Anomaly scoring for provider errors, such as wrong units, that rule-based checks miss."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.expressions import derive, literal, project
from barloom.functions.rolling import TICKER_WINDOW, lag_expr
from barloom.schemas import BAR_KEY

_CENTRED_WINDOW = f"{TICKER_WINDOW} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING"
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _safe_log(column: str) -> str:
    """Return a log expression that maps zero and negative prices to an extreme value instead of null."""
    return f"ln(if({column} <= 0, 1e-6D, {column}))"


@dataclass(frozen=True)
class _AnomalyMetric:
    """A log-scale bar metric. Level metrics drift, so they are compared with nearby bars; others are compared with 0.

    ``floor`` is a lower bound on the estimated standard deviation, for tickers with very little variation.
    """

    name: str
    measure: str
    floor: float
    is_level: bool = False


_ANOMALY_METRICS = (
    _AnomalyMetric("price_level", _safe_log("close"), 0.01, is_level=True),
    _AnomalyMetric(
        "adjustment_factor",
        f"{_safe_log('adj_close')} - {_safe_log('close')}",
        0.02,
        is_level=True,
    ),
    _AnomalyMetric(
        "volume_level", "ln(if(volume < 0, 1, nullif(volume, 0)))", 0.25, is_level=True
    ),
    _AnomalyMetric("trading_range", f"{_safe_log('high')} - {_safe_log('low')}", 0.01),
    _AnomalyMetric(
        "open_to_close", f"{_safe_log('open')} - {_safe_log('close')}", 0.01
    ),
    _AnomalyMetric(
        "outside_range",
        f"greatest({_safe_log('close')} - {_safe_log('high')}, {_safe_log('low')} - {_safe_log('close')}, 0D)",
        0.01,
    ),
)


def score_bars(bars: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return each bar's anomaly ``score``, its highest-scoring metric (``symptom``) and a ``suspect`` flag.

    Baselines are estimated per ticker from medians, which are robust to outliers. The score is the bar's largest
    absolute robust z-score. Level metrics are compared with a centred rolling median, so spikes of up to three
    bars are detected while persistent level shifts are not. This audit looks ahead to later bars and must not
    be used as a signal.
    """
    levels = [metric.name for metric in _ANOMALY_METRICS if metric.is_level]
    metrics = project(
        bars, *BAR_KEY, **{metric.name: metric.measure for metric in _ANOMALY_METRICS}
    )
    windowed = derive(
        metrics,
        **{
            f"{name}_nearby": f"sort_array(collect_list({name}) OVER ({_CENTRED_WINDOW}))"
            for name in levels
        },
        **{f"{name}_step": f"{name} - {lag_expr(name)}" for name in levels},
    )
    deviations = derive(
        windowed,
        **{
            name: f"{name} - {_sorted_array_median(f'{name}_nearby')}"
            for name in levels
        },
    )
    scores = []
    for metric in _ANOMALY_METRICS:
        mad = f"median(abs({metric.name}{'_step' if metric.is_level else ''})) OVER (PARTITION BY ticker)"
        score = f"abs({metric.name}) / greatest({_MAD_TO_SIGMA}D * {mad}, {literal(metric.floor)})"
        scores.append(
            f"struct(coalesce({score}, 0D) AS score, '{metric.name}' AS symptom)"
        )
    scored = derive(deviations, worst=f"greatest({', '.join(scores)})")
    return project(
        scored,
        *BAR_KEY,
        "worst.score",
        "worst.symptom",
        suspect=f"worst.score >= {literal(threshold)}",
    )


def _sorted_array_median(values: str) -> str:
    return f"(get({values}, int((size({values}) - 1) / 2)) + get({values}, int(size({values}) / 2))) / 2"
