"""Linear factor models of returns: benchmark regression and principal component analysis."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, project
from barloom.operators.market import Market
from barloom.operators.series import to_centred_matrix, clip_return
from barloom.operators.sizing import broadcast_if_small

# Eigenvalues below this fraction of the largest are rounding noise and do not count towards the matrix rank.
_RANK_TOLERANCE = 1e-12


def fit_benchmark_regressions(market: Market, min_observations: int = 63) -> DataFrame:
    """Regress each ticker's daily returns on its benchmark's, returning the OLS alpha, beta and R-squared."""
    benchmark_returns = broadcast_if_small(market.benchmark_returns(["return_1d"]))
    joined = market.signals(["return_1d", "benchmark"]).join(
        benchmark_returns, ["date", "benchmark"]
    )
    observations = joined.selectExpr(
        "ticker", "benchmark", "return_1d AS y", "benchmark_return_1d AS x"
    )
    moments = aggregate(
        observations.filter("ticker <> benchmark AND x IS NOT NULL AND y IS NOT NULL"),
        ["ticker", "benchmark"],
        observations="count(*)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        beta="if(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL)",
        reverse_beta="if(min(y) < max(y), try_divide(covar_pop(x, y), var_pop(y)), NULL)",
    )
    return project(
        moments.filter(f"observations >= {min_observations}"),
        *("ticker", "benchmark", "observations"),
        alpha="mean_y - beta * mean_x",
        beta="beta",
        r_squared="if(beta * reverse_beta > 1, 1D, beta * reverse_beta)",
    )


def compute_factor_exposures(series: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each ticker's exposure to the top principal components, with their explained variance ratios.

    The date-by-date Gram matrix is summed across tasks. Its size does not depend on the number of tickers, so it
    can be decomposed on the driver. Its eigenvectors are the right singular vectors of the full returns matrix.
    """
    clipped = project(
        series, "ticker", series=f"transform(series, value -> {clip_return('value')})"
    )
    gram = _compute_gram_matrix(clipped)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factors = []
    for factor_id, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1][:num_factors], eigenvectors.T[::-1]), 1
    ):
        if eigenvalue > max(eigenvalues[-1], _RANK_TOLERANCE) * _RANK_TOLERANCE:
            # Centring the weights has the same effect on a dot product as centring each series.
            weights = (eigenvector - eigenvector.mean()) * np.sign(
                eigenvector[np.abs(eigenvector).argmax()]
            )
            weights_sql = ", ".join(map(literal, weights))
            factors.append(
                f"struct({factor_id}, array({weights_sql}), {literal(eigenvalue / gram.trace())})"
            )
    factors_schema = (
        "ARRAY<STRUCT<factor: INT, weights: ARRAY<DOUBLE>, explained_share: DOUBLE>>"
    )
    with_weights = clipped.selectExpr(
        "*", f"inline(CAST(array({', '.join(factors)}) AS {factors_schema}))"
    )
    products = "zip_with(series, weights, (value, weight) -> value * weight)"
    exposures = derive(
        with_weights,
        exposure=f"aggregate({products}, 0D, (total, product) -> total + product)",
    )
    return exposures.selectExpr("ticker", "factor", "exposure", "explained_share")


def _compute_gram_matrix(series: DataFrame) -> np.ndarray:
    """Return the sum of each centred series' outer product with itself."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_centred_matrix(batch["series"])
            products = (matrix.T @ matrix).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    partial_sums = series.select("series").mapInArrow(
        compute_partial_sums, "cell bigint, product double"
    )
    entries = sorted(aggregate(partial_sums, ["cell"], total="sum(product)").collect())
    num_dates = round(len(entries) ** 0.5)
    return np.array([entry.total for entry in entries]).reshape(num_dates, num_dates)
