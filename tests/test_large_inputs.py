"""Test that operator code paths for large or skewed inputs give the same results as the small-input paths."""

import random
import statistics
from datetime import timedelta

import pytest

from barloom.operators import sizing
from barloom.operators.components import connected_components
from barloom.operators.quality import orphans
from barloom.operators.ranking import exact_medians, top_tickers, with_rank_counts
from barloom.operators.versions import compact_versions
from barloom.plans.catalog import load_reference_sql
from barloom.sources.literals import literal_frame
from barloom.sources.scratch import materialize
from tests.builders import evening, input_frame, price, sorted_tuples


@pytest.fixture(scope="module")
def skewed_rows() -> list[dict]:
    """Return skewed data: one group has nearly all rows, and about a third of those share one value."""
    rng = random.Random(1)
    values = [
        rng.choice([0.0, 0.0, None, rng.random(), -rng.random(), rng.random()])
        for _ in range(900)
    ]
    rows = [
        {"pool": "hot", "ticker": f"T{i}", "x": value} for i, value in enumerate(values)
    ]
    return rows + [
        {"pool": "single", "ticker": "S", "x": 1.0},
        {"pool": "blank", "ticker": "N", "x": None},
    ]


def _pool_values(rows: list[dict], pool: str) -> list[float]:
    return [row["x"] for row in rows if row["pool"] == pool and row["x"] is not None]


def _frame(spark, rows: list[dict]):
    return literal_frame(spark, "pool string, ticker string, x double", rows)


@pytest.mark.parametrize("slices", [1, 2, 13])
def test_rank_counts_match_number_of_smaller_values(spark, skewed_rows, slices):
    ranked_rows = with_rank_counts(
        _frame(spark, skewed_rows), ["pool"], ["x"], slices
    ).collect()
    assert len(ranked_rows) == len(skewed_rows)
    for row in ranked_rows:
        values = _pool_values(skewed_rows, row.pool)
        assert row.x_count == len(values)
        assert row.x_below == (
            None if row.x is None else sum(value < row.x for value in values)
        )


def test_slicing_spreads_skewed_value_across_partitions(spark, skewed_rows, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conf("spark.sql.shuffle.partitions", "32")
    ranked_df = with_rank_counts(_frame(spark, skewed_rows), ["pool"], ["x"], slices=32)
    partition_ids = [
        row.task
        for row in ranked_df.selectExpr(
            "x_below", "spark_partition_id() AS task"
        ).collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(skewed_rows) / 6


@pytest.mark.parametrize("slices", [1, 4])
def test_medians_are_exact(spark, skewed_rows, slices):
    rows = skewed_rows + [
        {"pool": "even", "ticker": str(x), "x": x} for x in (1.0, 2.0, 4.0, 9.0)
    ]
    expected = [
        (pool, statistics.median(_pool_values(rows, pool)))
        for pool in ("even", "hot", "single")
    ]
    assert (
        sorted_tuples(
            exact_medians(_frame(spark, rows), ["pool"], "x", slices), "pool", "median"
        )
        == expected
    )


def test_top_tickers_returns_global_top_n_and_total_count(spark, skewed_rows):
    hot_rows = [row for row in skewed_rows if row["pool"] == "hot"]
    top_values = sorted(_pool_values(hot_rows, "hot"), reverse=True)[:5]
    top_df = top_tickers(
        _frame(spark, hot_rows), ["pool"], "x DESC, ticker", 5, "total"
    )
    assert sorted_tuples(top_df, "position", "x", "total") == [
        (rank, x, len(hot_rows)) for rank, x in enumerate(top_values, 1)
    ]


def test_segmented_compaction_of_hot_key_matches_unsegmented_result(spark, request):
    rng = random.Random(2)
    load_times = [
        evening(0) + timedelta(minutes=rng.randrange(0, 900, 7)) for _ in range(300)
    ]
    reloads = [
        price("HOT", 0, rng.choice([1.0, 1.0, 2.0, None]), _loaded_at=loaded_at)
        for loaded_at in load_times
    ]
    raw_df = input_frame(spark, "raw_prices", reloads + [price("CALM", 0)] * 2)
    expected = sorted_tuples(compact_versions(raw_df))
    request.getfixturevalue("as_if_huge")
    assert sorted_tuples(compact_versions(raw_df)) == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(1, 41), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (7, 7),
        (500, 500),
    ]
    edges_df = literal_frame(
        spark, "a int, b int", [{"a": a, "b": b} for a, b in edges]
    )
    expected = dict.fromkeys(range(2, 41), 1) | dict.fromkeys(
        [*range(101, 140), 999], 100
    )
    assert (
        dict(sorted_tuples(connected_components(edges_df, "a", "b"), "node", "anchor"))
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_finds_orphans_when_dimension_is_too_large_to_broadcast(spark):
    funds_df = literal_frame(
        spark, "fund string", [{"fund": fund} for fund in ("A", "a", "a", None)]
    )
    assert sorted_tuples(
        orphans(
            funds_df, "fund", literal_frame(spark, "ticker string", [{"ticker": "A"}])
        )
    ) == [("a",), ("a",)]


def test_broadcast_hint_is_added_only_within_size_threshold(spark, monkeypatch):
    def has_broadcast_hint(df) -> bool:
        return (
            "broadcast"
            in sizing.broadcast_if_small(df)._jdf.queryExecution().analyzed().toString()
        )

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 20_000)
    large_df = spark.range(50_000).selectExpr("xxhash64(id) AS id")
    assert has_broadcast_hint(large_df.filter("id % 1000 = 0"))
    assert not has_broadcast_hint(large_df)
    assert not has_broadcast_hint(
        spark.range(3).selectExpr("repeat('x', 10000) AS wide")
    )


def test_large_table_that_compresses_well_is_not_broadcast(spark):
    compressible_df = materialize(
        spark.range(3_000_000).selectExpr("'T' || id DIV 100000 AS ticker"),
        "repetitive",
    )
    assert sizing.estimated_bytes(compressible_df) < 2**20
    joined_df = (
        spark.range(10**9)
        .selectExpr("string(id) AS ticker")
        .join(sizing.broadcast_if_small(compressible_df), "ticker")
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
