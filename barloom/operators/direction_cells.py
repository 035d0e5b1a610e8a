"""Locality-sensitive hashing of series with spherical filters (Becker, Ducas, Gama and Laarhoven, SODA 2016).

Each cell has a random direction, and a series is assigned to the cells with its largest projections. Nothing is
fitted, so the collision probability of two series depends only on their correlation, not on the other series.
"""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.operators.series import to_centred_matrix

_SCORES_AT_ONCE = 2**22
_INTEGRATION_POINTS = 64


def assign_nearest_cells(series_col: str, num_cells: int, top_k: int) -> Column:
    """Return each series' ``top_k`` cell IDs. Tasks generate directions from a fixed seed to avoid a broadcast."""

    @F.arrow_udf("array<bigint>")
    def assign_cells(values: pa.Array) -> pa.Array:
        matrix = to_centred_matrix(values)
        directions = np.random.default_rng(0).standard_normal(
            (matrix.shape[1], num_cells)
        )
        chunks = np.array_split(
            matrix, math.ceil(len(matrix) * num_cells / _SCORES_AT_ONCE)
        )
        cell_ids = [
            (chunk @ directions).argpartition(-top_k)[:, -top_k:].flatten()
            for chunk in chunks
        ]
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * top_k
        return pa.ListArray.from_arrays(offsets, np.concatenate(cell_ids))

    return assign_cells(series_col)


def collision_probability(correlation: float, num_cells: int, top_k: int) -> float:
    """Estimate the probability that two series with the given correlation share at least one cell."""
    if top_k >= num_cells or correlation >= 1:
        return 1.0
    normal = NormalDist()
    tail_prob = top_k / num_cells
    threshold = normal.inv_cdf(1 - tail_prob)
    stddev = math.sqrt(max(1 - correlation**2, 1e-12))
    projections = [
        normal.inv_cdf(1 - tail_prob * (i + 0.5) / _INTEGRATION_POINTS)
        for i in range(_INTEGRATION_POINTS)
    ]
    miss_prob = sum(
        normal.cdf((threshold - correlation * x) / stddev) for x in projections
    ) / len(projections)
    return 1 - miss_prob**top_k
