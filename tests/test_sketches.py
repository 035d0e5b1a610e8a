"""Test that approximate results match exact results within their error bounds."""

import numpy as np

from barloom.functions.expressions import project
from barloom.operators.market import approximate_ranks
from barloom.plans import raw_layer, signals
from barloom.plans.catalog import load_reference_sql
from tests.comparison import run_sql


def _wide_market(spark):
    """Build 20,000 tickers on each of two dates: a third tied at 0, some null, and the rest heavy-tailed."""
    value_expr = "CASE WHEN id % 3 = 0 THEN 0D WHEN id % 50 = 1 THEN NULL ELSE tan(xxhash64(id) / 6e18) END"
    return project(
        spark.range(40_000),
        date="DATE '2024-01-31' + int(id % 2)",
        ticker="string(id)",
        x=value_expr,
    )


def _assert_ranks_are_close(ranked_df, column: str) -> None:
    for _, group in ranked_df.toPandas().sort_values(column).groupby("date"):
        exact_ranks = (group[column].rank(method="min") - 1) / max(len(group) - 1, 1)
        assert (group.approx_rank - exact_ranks).abs().max() <= 0.005 + 1 / len(group)
        assert (
            group.approx_rank.is_monotonic_increasing
            and group.approx_rank.between(0, 1).all()
        )
        assert (
            len(group[[column, "approx_rank"]].drop_duplicates())
            == group[column].nunique()
        )


def _assert_quantiles_are_close(summary, values: np.ndarray) -> None:
    count = len(values)
    assert summary.value_count == count
    assert np.allclose(
        [summary.min_value, summary.max_value], [values.min(), values.max()]
    )
    for quantile, estimate in [
        (0.05, summary.p05),
        (0.5, summary.p50),
        (0.95, summary.p95),
    ]:
        assert np.isclose(values, estimate).any()
        assert (values < estimate - 1e-9).sum() <= (quantile + 0.01) * count + 1
        assert (values <= estimate + 1e-9).sum() >= (quantile - 0.01) * count - 1


def test_approximate_ranks_on_wide_market(spark):
    ranked_df = approximate_ranks(_wide_market(spark), "x")
    assert ranked_df.count() == _wide_market(spark).where("x IS NOT NULL").count()
    _assert_ranks_are_close(ranked_df, "x")


def test_approximate_ranks_on_sample_data(spark, sample_dir):
    _assert_ranks_are_close(
        signals.approx_momentum_ranks(spark, sample_dir), "return_21d"
    )


def test_coverage_estimates_and_rollups_are_within_tolerance(spark, market_dir):
    exact_counts = run_sql(
        """SELECT coalesce(_source, 'all'), coalesce(month, 'all'), count(*), count(DISTINCT ticker),
            count(DISTINCT (date, ticker))
        FROM (SELECT *, strftime(_loaded_at, '%Y-%m') AS month FROM raw_prices) GROUP BY ROLLUP (_source, month)""",
        market_dir,
    )
    estimates = sorted(raw_layer.approx_raw_coverage(spark, market_dir).collect())
    for approx_row, exact_row in zip(
        estimates,
        sorted(tuple(row.values()) for row in exact_counts.to_pylist()),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(approx_row[3:], exact_row[3:])
        )
