"""Test peers, clusters, factors, sectors and anomaly scores against brute-force results or held-out labels."""

import numpy as np
import pytest

from barloom.operators import clustering, peers
from barloom.operators.anomalies import score_bars
from barloom.operators.clustering import PROFILE_FEATURES, with_cluster
from barloom.operators.factors import compute_factor_exposures
from barloom.operators.sector_model import infer_sectors
from barloom.plans import analytics, quality
from barloom.plans.catalog import load_reference_sql
from barloom.sources.literals import literal_frame
from tests.builders import (
    staged_bars,
    day,
    ticker_version,
    input_frame,
    price,
    series,
    sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql


def _series_frame(spark, matrix: np.ndarray):
    rows = [
        {"ticker": f"T{index:04}", "series": values.tolist()}
        for index, values in enumerate(matrix)
    ]
    return literal_frame(spark, "ticker string, series array<double>", rows)


def _factor_returns(num_tickers: int, num_factors: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(num_tickers)
    common_returns = rng.normal(size=(num_factors, 63))[
        np.arange(num_tickers) % num_factors
    ]
    return 0.01 * (common_returns + noise * rng.normal(size=(num_tickers, 63)))


def _correlations(matrix: np.ndarray) -> np.ndarray:
    correlations = np.corrcoef(matrix)
    np.fill_diagonal(correlations, -np.inf)
    return correlations


def _recent_series(data_dir: str):
    long_pdf = run_sql(load_reference_sql("recent_series"), data_dir).to_pandas()
    return long_pdf.pivot(index="ticker", columns="date", values="value")


def test_peers_and_clusters_are_independent_of_tile_size(spark):
    matrix = _factor_returns(60, 4, noise=0.55)
    matrix[50:57] = matrix[0]
    returns_df = _series_frame(spark, matrix)
    benchmark_rows = [
        {"ticker": f"T{index:04}", "benchmark": "HOT" if index < 58 else "ALONE"}
        for index in range(59)
    ]
    benchmark_map = input_frame(spark, "sector_etf_map", benchmark_rows)

    top_peer_indices = np.argsort(
        -_correlations(matrix[:58]).round(9), axis=1, kind="stable"
    )[:, :5]
    actual = sorted_tuples(
        peers.find_benchmark_peers(returns_df, benchmark_map, tile_size=7),
        "ticker",
        "position",
        "peer",
    )
    assert actual == [
        (f"T{row:04}", rank + 1, f"T{top_peer_indices[row, rank]:04}")
        for row in range(58)
        for rank in range(5)
    ]

    tiled_df = peers.find_comovement_groups(returns_df, benchmark_map, tile_size=7)
    assert_same_rows(tiled_df, peers.find_comovement_groups(returns_df, benchmark_map))
    degrees = (_correlations(matrix[:58]) >= 0.8).sum(axis=1)
    assert [links for _, links in sorted_tuples(tiled_df, "ticker", "links")] == [
        *degrees,
        0,
        0,
    ]


def _approx_peer_precision(peers_df, tickers: list[str], matrix: np.ndarray) -> float:
    peers_df = peers_df.toPandas()
    correlations = _correlations(matrix)
    index_by_ticker = {ticker: index for index, ticker in enumerate(tickers)}
    rows = peers_df.ticker.map(index_by_ticker)
    columns = peers_df.peer.map(index_by_ticker)
    assert peers_df.groupby("ticker").peer.nunique().tolist() == [5] * len(
        tickers
    ) and len(peers_df) == 5 * len(tickers)
    assert np.allclose(peers_df.correlation, correlations[rows, columns])
    return (peers_df.correlation >= np.sort(correlations)[rows, -5] - 0.02).mean()


@pytest.mark.parametrize(("themes", "least_share"), [(30, 0.95), (1500, 0.85)])
def test_approximate_peers_meet_precision_threshold_even_for_uncorrelated_series(
    spark, themes, least_share
):
    matrix = _factor_returns(1500, themes, noise=1.0)
    peers_df = peers.find_approximate_peers(_series_frame(spark, matrix))
    assert (
        _approx_peer_precision(
            peers_df, [f"T{index:04}" for index in range(1500)], matrix
        )
        > least_share
    )


@pytest.mark.parametrize("tickers", [0, 1, 3])
def test_approximate_peers_include_all_other_tickers_in_small_universe(spark, tickers):
    peers_df = peers.find_approximate_peers(
        _series_frame(spark, _factor_returns(tickers, 3, noise=1.0))
    )
    assert peers_df.count() == tickers * (tickers - 1)


@pytest.mark.parametrize("tickers", [0, 4])
def test_factor_count_is_capped_at_matrix_rank(spark, tickers):
    exposures_df = compute_factor_exposures(
        _series_frame(spark, _factor_returns(tickers, 2, noise=0))
    )
    assert [factor for factor, in sorted_tuples(exposures_df, "factor")] == [
        1
    ] * tickers + [2] * tickers


def _inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def _nearest_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def _assert_as_good_as_restarted_k_means(clustered_pdf) -> None:
    features = clustered_pdf[list(PROFILE_FEATURES)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = clustered_pdf.cluster.to_numpy()
    baseline_inertias = []
    for seed in range(10):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        baseline_labels = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(60):
            baseline_labels = _nearest_centroids(points, baseline_labels)
        baseline_inertias.append(_inertia(points, baseline_labels))
    assert set(labels) == set(range(5))
    assert (_nearest_centroids(points, labels) == labels).mean() >= 0.99
    assert _inertia(points, labels) <= 1.05 * min(baseline_inertias)


def _profiles(spark, points):
    rows = [
        {"ticker": str(n)} | dict(zip(PROFILE_FEATURES, map(float, point)))
        for n, point in enumerate(points)
    ]
    return literal_frame(
        spark,
        "ticker string, momentum double, volatility double, liquidity double",
        rows,
    )


def test_clustering_heavy_tailed_data_meets_k_means_baseline_regardless_of_partitioning(
    spark,
):
    profiles_df = _profiles(
        spark, np.random.default_rng(0).standard_t(2, size=(2000, 3))
    )
    clustered_df = with_cluster(profiles_df)
    _assert_as_good_as_restarted_k_means(clustered_df.toPandas())
    assert sorted_tuples(with_cluster(profiles_df.repartition(5))) == sorted_tuples(
        clustered_df
    )


def test_clustering_sample_market_meets_k_means_baseline(spark, market_dir):
    _assert_as_good_as_restarted_k_means(
        analytics.ticker_clusters(spark, market_dir).toPandas()
    )


@pytest.mark.parametrize(
    ("momenta", "clusters"),
    [([], 0), ([1, 1, 2, 2, 3, 3], 3), ([0, 1e-4, 2e-4, 3e-4, 50, 50], 5)],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, momenta, clusters
):
    clustered_df = with_cluster(
        _profiles(spark, [(momentum, 0.1, 7) for momentum in momenta])
    )
    assert {cluster for cluster, in sorted_tuples(clustered_df, "cluster")} == set(
        range(clusters)
    )


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(clustering.ConvergenceError):
        with_cluster(_profiles(spark, np.random.default_rng(0).random((50, 3))))


def test_sector_inference_meets_accuracy_threshold_on_held_out_labels(
    spark, market_dir
):
    accuracy_pdf = analytics.sector_inference_accuracy(spark, market_dir).toPandas()
    assert (
        accuracy_pdf.labelled.sum() >= 50
        and np.average(accuracy_pdf.accuracy, weights=accuracy_pdf.labelled) > 0.7
    )


def test_sector_inference_has_no_label_leakage(spark):
    matrix = _factor_returns(8, 2, noise=0.2)
    labels = ["Even", "Odd", "Even", "Odd", "Odd", "Odd", None, "Unique"]
    prices = [
        row
        for n, returns in enumerate(matrix)
        for row in series(f"T{n}", np.cumprod([100, *(1 + returns)]))
    ]
    stocks = [
        ticker_version(f"T{n}", sector=label) for n, label in enumerate(labels)
    ] + [ticker_version("FLAT", sector="Even")]
    inferred_df = infer_sectors(
        staged_bars(spark, prices + series("FLAT", [5] * 64)),
        input_frame(spark, "raw_tickers", stocks),
    )
    sectors = dict(sorted_tuples(inferred_df, "ticker", "inferred_sector"))
    assert (sectors["T4"], sectors["T6"], sectors["T7"], sectors["FLAT"]) == (
        "Even",
        "Even",
        "Odd",
        "Odd",
    )


def test_score_bars_flags_injected_errors_but_not_persistent_level_shift(spark):
    rng = np.random.default_rng(5)
    levels = (
        50
        * np.exp(rng.normal(0, 0.015, 200).cumsum())
        * np.where(np.arange(200) < 150, 1, 0.6)
    )
    rows = [
        price(
            "A",
            n,
            float(level),
            high=level * 1.01,
            low=level * 0.99,
            volume=int(1e6 * rng.lognormal(0, 0.2)),
        )
        for n, level in enumerate(levels)
    ]
    # Inject errors: prices in cents instead of dollars on two consecutive days, then individual bad fields.
    for index in (20, 21):
        rows[index] |= {
            column: rows[index][column] * 100
            for column in ("open", "high", "low", "close", "adj_close")
        }
    rows[50]["volume"] *= 1000
    rows[80]["adj_close"] /= 2
    rows[110]["low"] = 0.0
    rows[130] |= {"open": None, "volume": None}
    assert sorted_tuples(
        score_bars(staged_bars(spark, rows)).where("suspect"), "date", "symptom"
    ) == [
        (day(20), "price_level"),
        (day(21), "price_level"),
        (day(50), "volume_level"),
        (day(80), "adjustment_factor"),
        (day(110), "trading_range"),
    ]
