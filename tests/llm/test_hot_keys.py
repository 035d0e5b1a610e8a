import pytest

from barloom.functions.expressions import aggregate
from barloom.llm.hot_keys import HotKeys
from tests.builders import sorted_tuples


@pytest.fixture
def rows(spark):
    """Skewed input: a third of the rows share one join key, and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 997 END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 1200, 2).selectExpr("id AS key", "-id AS value")


def _hot_keys(df) -> HotKeys:
    return HotKeys(aggregate(df, ["key"], rows="count(*)"), ["key"], "rows")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, how):
    salted_df = _hot_keys(rows).join(rows, table, "id", how)
    unsalted_df = rows.join(table, "key", how)
    assert salted_df.columns == unsalted_df.columns and sorted_tuples(
        salted_df
    ) == sorted_tuples(unsalted_df)


def test_spreads_hot_key_across_partitions_without_aqe(rows, table, conf):
    conf("spark.sql.adaptive.enabled", "false")
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.shuffle.partitions", "48")
    joined_df = (
        _hot_keys(rows)
        .join(rows, table, "id", "left")
        .selectExpr("spark_partition_id() AS task")
    )
    partition_sizes = [
        row_count
        for _, row_count in aggregate(joined_df, ["task"], rows="count(*)").collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 750


@pytest.mark.parametrize("kept", ["true", "key > 0"])
def test_repeated_join_does_not_shuffle_or_sort_cached_rows(rows, table, kept):
    rows = rows.filter(kept)
    with _hot_keys(rows).repeated_join(rows, "id") as join:
        for lookup_df in (table, table.filter("key < 100")):
            assert sorted_tuples(join(lookup_df)) == sorted_tuples(
                rows.join(lookup_df, "key")
            )
        plan = join(table)._jdf.queryExecution().executedPlan().toString()
    plan_above_scan, cache_scan, _ = plan.partition("InMemoryTableScan")
    assert (
        cache_scan
        and "Exchange" not in plan_above_scan
        and "Sort " not in plan_above_scan
    )


def test_repeated_join_recovers_from_cache_loss_and_unpersists_on_exit(
    spark, rows, table
):
    jsc = spark.sparkContext._jsc
    existing_rdd_ids = set(jsc.getPersistentRDDs())
    with _hot_keys(rows).repeated_join(rows, "id") as join:
        (cached_rdd_id,) = set(jsc.getPersistentRDDs()) - existing_rdd_ids
        jsc.env().blockManager().master().removeRdd(cached_rdd_id, True)
        assert sorted_tuples(join(table)) == sorted_tuples(rows.join(table, "key"))
    assert cached_rdd_id not in set(jsc.getPersistentRDDs())


def test_join_with_empty_input_returns_no_rows(rows, table):
    assert _hot_keys(rows.limit(0)).join(rows.limit(0), table, "id").collect() == []
