"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Vectors are hash-partitioned into shards by ID, so clusters of similar vectors cannot cause skew. Each task indexes
one shard and searches it for one block of queries: it retrieves all codes within a Hamming radius, reranks them by
exact cosine similarity, and expands the radius until a better match is unlikely to lie outside it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project
from barloom.llm.multi_index import CODE_BITS, BinaryCoder, MultiIndex
from barloom.sources.literals import literal_frame
from barloom.sources.scratch import materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CANDIDATES_AT_ONCE = 2**20
_VALUES_PER_BATCH = 2**18
_RADIUS_STEP = 8
# Cap on query blocks created purely for parallelism, since each block needs its own copy of the shards.
_SPARE_BLOCKS = 4


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    confidence: float = 0.95,
    sample_rows: int = 8192,
    tile_values: int = 2**23,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both DataFrames need ``vec_id`` and ``embedding`` columns; others are ignored. The coder is trained on at most
    ``sample_rows`` vectors, but all vectors are indexed. A true neighbour is found with a probability of roughly
    ``confidence`` or higher; at 1 the search is exact. Each shard and query block holds up to about ``tile_values``
    vector components. Every block is paired with every shard, so a larger value reduces shuffle volume.

    Matches on the query's own ID are excluded, and ties go to the smaller ID. If there are fewer than ``k``
    candidates, all are returned. Rows are dropped if the ID or vector is null, or if the vector is zero, has a null
    or non-finite component, or differs from the most common dimension. Duplicate IDs keep only their best score.
    """
    vectors = materialize(_filter_valid_vectors(vectors), "vectors")
    dim_counts = aggregate(vectors, ["size(embedding) AS dimensions"], rows="count(*)")
    most_common = dim_counts.orderBy(dim_counts.rows.desc(), "dimensions").first()
    if most_common is None:
        return literal_frame(vectors.sparkSession, _RESULT_SCHEMA)
    dim_filter = f"size(embedding) = {most_common.dimensions}"
    vectors = vectors.filter(dim_filter)
    queries = materialize(_filter_valid_vectors(queries).filter(dim_filter), "queries")

    sample = (
        derive(vectors, lot="xxhash64(vec_id, 'sample')")
        .orderBy("lot")
        .limit(sample_rows)
        .toArrow()
    )
    coder = BinaryCoder.fit(_l2_normalize(_matrix(sample)))
    num_shards = math.ceil(most_common.rows * most_common.dimensions / tile_values)
    num_blocks = math.ceil(
        max(
            queries.count() * most_common.dimensions / tile_values,
            _SPARE_BLOCKS / num_shards,
        )
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(block) and len(shard):
            index = _ShardIndex(shard, coder)
            batch_size = max(1, _CANDIDATES_AT_ONCE // len(shard))
            results += [
                index.search(block.slice(start, batch_size), k, confidence)
                for start in range(0, len(block), batch_size)
            ]
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    query_blocks = derive(
        queries,
        block=f"pmod(hash(vec_id), {num_blocks})",
        shard=f"explode(sequence(0, {num_shards - 1}))",
    )
    vector_shards = derive(
        vectors,
        shard=f"pmod(hash(vec_id), {num_shards})",
        block=f"explode(sequence(0, {num_blocks - 1}))",
    )
    tiles = query_blocks.groupBy("shard", "block").cogroup(
        vector_shards.groupBy("shard", "block")
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    deduplicated = aggregate(candidates, ["query_id", "vec_id"], score="max(score)")
    ranked = derive(
        deduplicated,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` pairs (e.g. from a search with confidence 1) present in ``results``."""
    hits = project(results, "query_id", "vec_id", hit="1D")
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .selectExpr("coalesce(avg(nvl(hit, 0D)), 1D)")
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.selectExpr("cast(vec_id AS bigint) AS vec_id", "embedding")


class _ShardIndex:
    def __init__(self, shard: pa.Table, coder: BinaryCoder):
        self._coder = coder
        self._ids = shard["vec_id"].to_numpy()
        self._vectors = _matrix(shard)
        batches = np.array_split(
            self._vectors, math.ceil(self._vectors.size / _VALUES_PER_BATCH)
        )
        self._norms = np.concatenate(
            [np.linalg.norm(batch, axis=1) for batch in batches]
        )
        self._index = MultiIndex(
            np.concatenate([coder.encode(_l2_normalize(batch)) for batch in batches])
        )

    def search(
        self, queries: pa.Table, k: int, confidence: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query IDs, vector IDs and cosine similarities of each query's top ``k`` matches in this shard."""
        query_ids = queries["vec_id"].to_numpy()
        vectors = _matrix(queries)
        unit_vectors = _l2_normalize(vectors)
        codes = self._coder.encode(unit_vectors)
        prev_radii = np.full(len(codes), -1)
        radii = np.full(len(codes), _RADIUS_STEP - 1)
        kth_scores = np.full(len(codes), -np.inf)
        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        while len(active_queries := np.flatnonzero(radii > prev_radii)):
            query_idx, rows, distances = self._index.within(
                codes[active_queries], radii[active_queries]
            )
            query_idx = active_queries[query_idx]
            is_new = (distances > prev_radii[query_idx]) & (
                self._ids[rows] != query_ids[query_idx]
            )
            query_idx, rows = query_idx[is_new], rows[is_new]
            scores = self._cosines(vectors, query_idx, rows)
            mask = scores >= kth_scores[query_idx]
            *top_k, ranks = _select_top_k(
                *map(
                    np.concatenate,
                    zip(top_k, (query_idx[mask], self._ids[rows[mask]], scores[mask])),
                ),
                k,
            )
            kth_scores[top_k[0][ranks == k - 1]] = top_k[2][ranks == k - 1]
            required_radii = _binomial_quantile(
                self._coder.flip_chance(unit_vectors, kth_scores), confidence
            )
            prev_radii = radii
            radii = np.clip(required_radii, radii, radii + _RADIUS_STEP)
        return query_ids[top_k[0]], top_k[1], top_k[2]

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        dot_products = np.empty(len(rows))
        batch_size = max(1, _VALUES_PER_BATCH // queries.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self._vectors[rows[batch]]
            )
        return dot_products / (
            np.linalg.norm(queries, axis=1)[query_idx] * self._norms[rows]
        )


def _select_top_k(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` distinct IDs per query, with their scores and 0-based ranks."""
    order = np.lexsort((-scores, ids, query_idx))
    order = order[
        (np.diff(query_idx[order], prepend=-1) != 0)
        | (ids[order] != np.roll(ids[order], 1))
    ]
    order = order[np.lexsort((-scores[order], query_idx[order]))]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    order = order[ranks < k]
    return query_idx[order], ids[order], scores[order], ranks[ranks < k]


def _binomial_quantile(flip_probs: np.ndarray, confidence: float) -> np.ndarray:
    """Return the Hamming radius that contains a code with the given confidence, for each bit-flip probability."""
    if confidence >= 1:
        return np.full(len(flip_probs), CODE_BITS)
    flips = np.arange(CODE_BITS)
    flip_probs = flip_probs[:, None]
    coeffs = np.array([math.comb(CODE_BITS, count) for count in flips], float)
    return (
        np.cumsum(
            coeffs * flip_probs**flips * (1 - flip_probs) ** (CODE_BITS - flips), axis=1
        )
        < confidence
    ).sum(axis=1)


def _matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as a float64 matrix. Power-of-two scaling keeps cosines exact and stops squares overflowing."""
    values = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    _, exponents = np.frexp(np.maximum(values.max(axis=1), -values.min(axis=1)))
    return np.ldexp(values, -exponents[:, None], out=values)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
