import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries
from barloom.llm.multi_index import MultiIndex
from barloom.llm.neighbours import find_nearest_neighbours, compute_recall
from barloom.sources.literals import literal_frame
from tests.builders import sorted_tuples
from tests.llm.corpora import with_colliding_columns


def _vectors(spark, rows):
    records = [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in rows]
    return literal_frame(spark, "vec_id bigint, embedding array<double>", records)


def _recall_against_brute_force(
    neighbours_df, matrix: np.ndarray, query_stride: int
) -> float:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    rows = sorted_tuples(neighbours_df)
    assert [row[:2] for row in rows] == [
        (query_id, rank)
        for query_id in range(0, len(matrix), query_stride)
        for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(similarities[query_id, vec_id], abs=1e-12)
        for query_id, _, vec_id, score in rows
    )
    exact_top_k = np.argsort(-similarities.round(12), axis=1, kind="stable")[:, :5]
    return np.mean([vec_id in exact_top_k[query_id] for query_id, _, vec_id, _ in rows])


@pytest.mark.parametrize("size", [3000, 70_000])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(size):
    rng = np.random.default_rng(0)
    flip_masks = (
        np.packbits(rng.random((size, 64)) < rng.random((size, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    codes = flip_masks ^ np.uint64(12345)
    query_codes = flip_masks[:65] >> np.uint64(58)
    radii = np.arange(65)
    distances = np.bitwise_count(query_codes[:, None] ^ codes)
    query_indices, code_indices, actual_distances = MultiIndex(codes).within(
        query_codes, radii
    )
    assert np.array_equal(
        np.sort(query_indices * size + code_indices),
        np.flatnonzero(distances <= radii[:, None]),
    )
    assert np.array_equal(actual_distances, distances[query_indices, code_indices])


def test_recall_on_sample_embeddings(spark, market_dir):
    matrix = np.array(
        pq.read_table(f"{market_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        _recall_against_brute_force(
            queries.similar_vectors(spark, market_dir), matrix, 50
        )
        >= 0.9
    )


@pytest.mark.parametrize(("dimensions", "offset"), [(8, 0), (64, 3), (300, 0)])
def test_recall_across_shards_and_blocks_with_duplicate_vectors(
    spark, dimensions, offset
):
    rng = np.random.default_rng(dimensions)
    centroids = offset + rng.normal(size=(20, dimensions))
    matrix = centroids[np.arange(1500) % 20] + rng.normal(size=(1500, dimensions))
    matrix[1000:] = matrix[0]
    vectors_df = _vectors(spark, enumerate(matrix.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, tile_values=600 * dimensions
    )
    assert _recall_against_brute_force(neighbours_df, matrix, 7) >= 0.9


def test_full_confidence_gives_exact_baseline_for_recall(spark):
    matrix = np.random.default_rng(1).normal(size=(400, 32))
    vectors_df = _vectors(spark, enumerate(matrix.tolist()))
    exact_df, approx_df = (
        find_nearest_neighbours(vectors_df, vectors_df, confidence=confidence)
        for confidence in (1, 0.001)
    )
    assert _recall_against_brute_force(exact_df, matrix, 1) == 1
    assert (
        1
        > compute_recall(approx_df, exact_df)
        == pytest.approx(_recall_against_brute_force(approx_df, matrix, 1))
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [0.0, 1e300]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (4, [-2.0, 0.0]),
    ]
    vectors_df = with_colliding_columns(
        _vectors(spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)])
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT BETWEEN 2 AND 4"), vectors_df
    )
    assert sorted_tuples(neighbours_df) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize(
    ("rows", "asking"), [([], "true"), ([(0, [1.0])], "true"), ([(0, [1.0])], "false")]
)
def test_returns_no_rows_without_candidates_or_queries(spark, rows, asking):
    vectors_df = _vectors(spark, rows)
    neighbours_df = find_nearest_neighbours(vectors_df.filter(asking), vectors_df)
    assert neighbours_df.collect() == [] and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
