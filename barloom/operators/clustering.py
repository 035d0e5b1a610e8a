"""Cluster instruments by momentum, volatility and liquidity.

Multiple k-means++ restarts share one pass over the tickers per iteration, and higher-cost runs are progressively
pruned. Results do not depend on partitioning, so reruns produce the same clusters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from barloom.functions.expressions import aggregate, derive, literal, project
from barloom.operators.signals import ticker_signals
from barloom.settings import SignalSettings
from barloom.sources.scratch import materialize

PROFILE_FEATURES = ("momentum", "volatility", "liquidity")
MAX_PASSES = 300

_NUM_RESTARTS = 24
_WARMUP_ITERATIONS = 3
_CONVERGENCE_THRESHOLD = 0.01
# Floating-point sums depend on summation order; rounding keeps the results deterministic.
_DECIMALS = 10
_SQUARED_DISTANCE_TOLERANCE = 10.0 ** (2 - 2 * _DECIMALS)

Centroids = Sequence[Sequence[float]]


class ConvergenceError(RuntimeError):
    """Raised when too many points are still changing clusters at the iteration limit."""


@dataclass(frozen=True)
class _KMeansRun:
    """The state of one k-means run.

    ``centres`` holds the current centroids and ``before`` those of the previous iteration. ``cost`` is the sum of
    squared distances to the previous centroids.
    """

    centres: Centroids = ()
    before: Centroids = ()
    cost: float = 0.0
    settled: bool = False


def build_ticker_profiles(
    bars: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Compute each ticker's median 21-bar return, median realized volatility and log median volume.

    Tickers with a missing or non-finite feature are dropped.
    """
    profiles = aggregate(
        ticker_signals(bars, ["return_21d", "realized_vol", "volume"], settings),
        ["ticker"],
        momentum="median(return_21d)",
        volatility="median(realized_vol)",
        liquidity="log10(1 + median(if(volume >= 0, volume, NULL)))",
    )
    return profiles.filter(
        " AND ".join(f"abs({feature}) < double('inf')" for feature in PROFILE_FEATURES)
    )


def with_cluster(
    profiles: DataFrame,
    features: Sequence[str] = PROFILE_FEATURES,
    num_clusters: int = 5,
) -> DataFrame:
    """Add each row's k-means ``cluster`` over the standardized features, or raise ``ConvergenceError``."""
    points = _standardize_features(materialize(profiles, "profiles"), features)
    runs = _init_centroids(points, num_clusters)
    if not runs[0].centres:
        return project(points, *profiles.columns, cluster="0")
    for iteration in range(1, MAX_PASSES + 1):
        runs = sorted(
            _run_lloyd_iteration(points, runs, num_clusters, len(features)),
            key=lambda run: run.cost,
        )
        if iteration >= _WARMUP_ITERATIONS:
            runs = runs[: (len(runs) + 1) // 2]
        if all(run.settled for run in runs):
            return project(
                points,
                *profiles.columns,
                cluster=f"{_nearest_centroid(_centroids_literal(runs[0].centres))}.cluster",
            )
    raise ConvergenceError(f"the clusters have not settled after {MAX_PASSES} passes")


def _standardize_features(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    moments = profiles.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in features
        )
    ).first()
    z_scores = (
        f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in zip(features, moments)
    )
    return derive(
        profiles,
        point=f"array({', '.join(z_scores)})",
        lot=f"xxhash64({', '.join(profiles.columns)})",
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> list[_KMeansRun]:
    """Initialize each run with k-means++, sampling centroids with probability proportional to squared distance."""
    runs = [_KMeansRun()] * _NUM_RESTARTS
    uniform = f"(pmod(xxhash64(lot, run, size(centres)), {2**52}) + 0.5D) / {2**52}"
    for _ in range(num_clusters):
        weighted = derive(
            _assign_points_per_run(points, dict(enumerate(runs))),
            pull="coalesce(nearest.distance, 1D)",
        )
        sampled = aggregate(
            weighted.filter(f"pull > {_SQUARED_DISTANCE_TOLERANCE}D"),
            ["run"],
            point=f"max_by(point, ln({uniform}) / pull)",
        )
        for run_id, point in sampled.collect():
            runs[run_id] = _KMeansRun(sorted([*runs[run_id].centres, point]))
    return runs


def _run_lloyd_iteration(
    points: DataFrame, runs: list[_KMeansRun], num_clusters: int, num_features: int
) -> list[_KMeansRun]:
    """Perform one iteration of Lloyd's algorithm for every run that has not converged."""
    active_runs = {run_id: run for run_id, run in enumerate(runs) if not run.settled}
    clusters = aggregate(
        _assign_points_per_run(points, active_runs),
        ["run", "nearest.cluster AS cluster"],
        size="count(*)",
        moved=f"count_if(NOT nearest.cluster <=> {_nearest_centroid('before')}.cluster)",
        cost="sum(nearest.distance)",
        mean=f"array({', '.join(f'round(avg(point[{axis}]), {_DECIMALS})' for axis in range(num_features))})",
        farthest="max(struct(nearest.distance, point))",
    ).collect()
    return [
        (
            run
            if run.settled
            else _next(
                run, sorted(row for row in clusters if row.run == run_id), num_clusters
            )
        )
        for run_id, run in enumerate(runs)
    ]


def _next(run: _KMeansRun, clusters: list[Row], num_clusters: int) -> _KMeansRun:
    """Return the run's next state, reseeding an empty cluster at the point farthest from its centroid.

    A run converges when the fraction of reassigned points is at most ``_CONVERGENCE_THRESHOLD``.
    """
    means = [cluster.mean for cluster in clusters]
    cost = float(f"{sum(cluster.cost for cluster in clusters):.8g}")
    distance, farthest_point = max(cluster.farthest for cluster in clusters)
    if len(clusters) < num_clusters and distance > _SQUARED_DISTANCE_TOLERANCE:
        return _KMeansRun([*means, farthest_point], cost=cost)
    if sum(cluster.moved for cluster in clusters) <= _CONVERGENCE_THRESHOLD * sum(
        cluster.size for cluster in clusters
    ):
        return _KMeansRun(run.before, cost=cost, settled=True)
    return _KMeansRun(
        means, run.centres if len(means) == len(run.centres) else (), cost
    )


def _assign_points_per_run(
    points: DataFrame, runs: Mapping[int, _KMeansRun]
) -> DataFrame:
    run_structs = (
        f"struct({run_id} AS run, {_centroids_literal(run.centres)} AS centres, {_centroids_literal(run.before)} AS before)"
        for run_id, run in runs.items()
    )
    return derive(
        points.selectExpr("point", "lot", f"inline(array({', '.join(run_structs)}))"),
        nearest=_nearest_centroid("centres"),
    )


def _centroids_literal(centroids: Centroids) -> str:
    return f"from_json('{list(centroids)}', 'array<array<double>>')"


def _nearest_centroid(centroids: str) -> str:
    """Return SQL for the nearest centroid's squared ``distance`` and ``cluster`` index (null if there is none)."""
    distance = "aggregate(zip_with(point, centre, (x, at) -> (x - at) * (x - at)), 0D, (total, term) -> total + term)"
    return f"array_min(transform({centroids}, (centre, no) -> named_struct('distance', {distance}, 'cluster', no)))"
