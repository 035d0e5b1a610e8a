"""Tickers that move together, judged by the correlation of their return series.

Pairs never become rows. Tickers are compared within a *pool* (a benchmark, or a cell of similar series), and a
pool is cut into blocks of a fixed size. One task multiplies two blocks, a *tile*, and emits a few rows per ticker of
both, so each pair is computed once, memory per task is constant and a huge pool spreads over the cluster. The
arithmetic of an exact search still grows with the square of a pool; ``approximate_peers`` keeps pools small.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project
from barloom.operators.components import connected_components
from barloom.operators.direction_cells import (
    collision_probability,
    assign_nearest_cells,
)
from barloom.operators.series import to_centred_matrix
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.scratch import materialize

TILE_SIZE = 2048
_RANKED_DECIMALS = 9
_CELLS_PER_ROOT = 4
_INITIAL_MEMBERSHIPS = 4
_MEMBERSHIP_GROWTH = 6
_RANDOM_POOL_SIZE_PER_PEER = 12


class _TileBlock(NamedTuple):
    """One block of a tile: its sorted names, and their series centred and scaled to length 1."""

    tickers: pa.Array
    directions: np.ndarray


def find_benchmark_peers(
    series: DataFrame,
    benchmark_map: DataFrame,
    count: int = 5,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Each mapped ticker's exact best peers among those with the same benchmark."""
    best = _top_correlated_peers(
        _with_benchmark_pool(series, benchmark_map), count, tile_size
    )
    return best.join(benchmark_map, "ticker").selectExpr(
        "ticker", "peer", "benchmark", "position", "correlation"
    )


def find_approximate_peers(
    series: DataFrame, count: int = 5, recall: float = 0.8
) -> DataFrame:
    """Each ticker's nearly best peers in the whole universe, with their true correlations.

    Tickers are compared within cells of random directions, and within a small random pool that guarantees enough
    peers. No true peer is weaker than the one found at its position, which bounds the share of true peers that the
    cells can be expected to hold. Each ticker joins more cells until that bound reaches ``recall``.
    """
    tickers = series.count()
    cells = max(_INITIAL_MEMBERSHIPS, math.ceil(_CELLS_PER_ROOT * math.sqrt(tickers)))
    random_pool = f"{cells} + pmod(hash(ticker), {max(1, tickers // (_RANDOM_POOL_SIZE_PER_PEER * count))})"
    memberships = _INITIAL_MEMBERSHIPS
    while True:
        placed = materialize(
            series.withColumn(
                "cells", assign_nearest_cells("series", cells, memberships)
            ),
            "cells",
        )
        members = project(
            placed,
            "ticker",
            "series",
            pool=f"explode(array_append(cells, bigint({random_pool})))",
        )
        found = materialize(_top_correlated_peers(members, count, TILE_SIZE), "peers")
        strengths = aggregate(
            found, ["floor(correlation * 200) / 200"], peers="count(*)"
        ).collect()
        tried = memberships
        while (
            memberships < tried * _MEMBERSHIP_GROWTH
            and _estimate_recall(strengths, cells, memberships) < recall
        ):
            memberships += 1
        if memberships == tried:
            return found.select("ticker", "position", "peer", "correlation")


def _estimate_recall(
    strengths: list[tuple[float, int]], cells: int, memberships: int
) -> float:
    missed = sum(
        peers * (1 - collision_probability(correlation, cells, memberships))
        for correlation, peers in strengths
    )
    return 1 - missed / max(1, sum(peers for _, peers in strengths))


def find_comovement_groups(
    series: DataFrame,
    benchmark_map: DataFrame,
    threshold: float = 0.8,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Clusters of tickers joined by chains of strong correlation within a benchmark.

    A tile reports each ticker's number of links, and in place of the links one anchor that it is connected to.
    """

    def link(
        seekers: _TileBlock, candidates: _TileBlock, correlations: np.ndarray
    ) -> pa.Table:
        linked = correlations >= threshold
        anchors = np.concatenate(
            _connected_component_labels(linked | np.isneginf(correlations))
        )
        links = np.concatenate(
            [linked.sum(axis=1), np.zeros(len(candidates.tickers), np.int64)]
        )
        members = pa.concat_arrays([seekers.tickers, candidates.tickers])
        found = {
            "ticker": members,
            "anchor": seekers.tickers.take(np.maximum(anchors, 0)),
            "links": links,
        }
        return pa.table(found).filter(anchors >= 0)

    members = _with_benchmark_pool(series, benchmark_map)
    ties = _compare_tiles(
        members, link, "ticker string, anchor string, links bigint", tile_size
    )
    ties = materialize(ties, "ties")
    anchors = connected_components(ties, "ticker", "anchor")
    clustered = derive(
        series.select("ticker").join(
            anchors.withColumnRenamed("node", "ticker"), "ticker", "left"
        ),
        cluster="coalesce(anchor, ticker)",
    )
    followers = broadcast_if_small(
        aggregate(anchors, ["anchor AS cluster"], followers="count(*)")
    )
    degrees = aggregate(ties, ["ticker"], degree="sum(links)")
    return project(
        clustered.join(degrees, "ticker", "left").join(followers, "cluster", "left"),
        "ticker",
        "cluster",
        cluster_size="coalesce(followers, 0) + 1",
        links="coalesce(degree, 0)",
    )


def _with_benchmark_pool(series: DataFrame, benchmark_map: DataFrame) -> DataFrame:
    return series.join(
        benchmark_map.selectExpr("ticker", "benchmark AS pool"), "ticker"
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare_tiles(
    members: DataFrame,
    summarize: Callable[[_TileBlock, _TileBlock, np.ndarray], pa.Table],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Apply ``summarize`` to each tile from both its sides, with correlations in which a ticker's own is -inf."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches)).sort_by("ticker")
        blocks = [
            tile.filter(pc.equal(tile["block"], tile[end])) for end in ("low", "high")
        ]
        if not all(map(len, blocks)):
            return
        one, other = (
            _TileBlock(
                block["ticker"].combine_chunks(),
                _l2_normalize(to_centred_matrix(block["series"])),
            )
            for block in blocks
        )
        correlations = one.directions @ other.directions.T
        if tile["low"][0] == tile["high"][0]:
            np.fill_diagonal(correlations, -np.inf)
        else:
            yield from summarize(
                other, one, np.ascontiguousarray(correlations.T)
            ).to_batches()
        yield from summarize(one, other, correlations).to_batches()

    grids = aggregate(members, ["pool"], blocks=f"ceil(count(*) / {tile_size})")
    spread = members.join(broadcast_if_small(grids), "pool").selectExpr(
        "*",
        "pmod(xxhash64(ticker), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    ends = {"low": "least(block, other)", "high": "greatest(block, other)"}
    tiles = project(spread, "pool", "ticker", "series", "block", **ends)
    return tiles.groupBy("pool", *ends).applyInArrow(compare, schema)


def _top_correlated_peers(members: DataFrame, count: int, tile_size: int) -> DataFrame:
    def best(
        asking: _TileBlock, offered: _TileBlock, correlations: np.ndarray
    ) -> pa.Table:
        rows = np.arange(len(correlations))
        remaining = correlations.round(_RANKED_DECIMALS)
        picks = []
        for _ in range(count):
            # The first of equal values wins, and the peers are sorted by name.
            columns = remaining.argmax(axis=1)
            # Unlike a matrix product, this sum has the same last digits in both directions and in any tile.
            correlation = (
                (asking.directions * offered.directions[columns])
                .sum(axis=1)
                .clip(-1, 1)
            )
            pick = {
                "ticker": asking.tickers,
                "peer": offered.tickers.take(columns),
                "correlation": correlation,
            }
            picks.append(pa.table(pick).filter(np.isfinite(remaining[rows, columns])))
            remaining[rows, columns] = -np.inf
        return pa.concat_tables(picks)

    found = _compare_tiles(
        members, best, "ticker string, peer string, correlation double", tile_size
    )
    order = f"round(correlation, {_RANKED_DECIMALS}) DESC, peer"
    # A pair that meets in several pools has the same position each time.
    ranked = derive(
        found, position=f"dense_rank() OVER (PARTITION BY ticker ORDER BY {order})"
    )
    leading = ranked.filter(f"position <= {count}")
    return aggregate(
        leading, ["ticker", "peer", "position"], correlation="max(correlation)"
    )


def _connected_component_labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a link matrix, the first row connected to it; -1 if it has no link."""
    row_anchors = np.full(linked.shape[0], -1)
    column_anchors = np.full(linked.shape[1], -1)
    for anchor in np.flatnonzero(linked.any(axis=1)):
        rows = [anchor] if row_anchors[anchor] < 0 else []
        while len(rows):
            row_anchors[rows] = anchor
            columns = np.flatnonzero(linked[rows].any(axis=0) & (column_anchors < 0))
            column_anchors[columns] = anchor
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & (row_anchors < 0))
    return row_anchors, column_anchors
