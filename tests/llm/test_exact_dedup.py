import hashlib
import random

import pytest

from barloom.llm import queries
from barloom.llm.exact_dedup import build_index, find_exact_duplicates
from tests.builders import sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_colliding_columns,
)


def _brute_force(ids: list[int], texts: list[str | None]) -> list[tuple]:
    texts = [text or "" for text in texts]
    rows = []
    for doc_id, text in zip(ids, texts):
        group = [
            other_id for other_id, other_text in zip(ids, texts) if other_text == text
        ]
        rows.append(
            (
                doc_id,
                max(group),
                len(group),
                doc_id == max(group),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def _texts_with_hot_key() -> list[str]:
    rng = random.Random(0)
    distinct_texts = [random_text(rng, 8) for _ in range(300)]
    return distinct_texts + distinct_texts[:40] + ["the same old text"] * 400


def test_query_matches_reference_sql(spark, market_dir):
    assert_same_rows(
        queries.exact_dedup(spark, market_dir),
        run_sql(queries.read_reference_sql("exact_dedup"), market_dir),
    )


def test_handles_edge_case_texts_duplicate_rows_and_colliding_columns(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one ", "One", "twice", "twice"]
    ids = [*range(len(texts) - 2), -7, -7]
    assert sorted_tuples(
        find_exact_duplicates(with_colliding_columns(corpus(spark, texts, doc_id=ids)))
    ) == _brute_force(ids, texts)


@pytest.mark.parametrize("key_bits", [2, 62])
def test_hash_collisions_and_overflow_pages_do_not_change_groups(spark, key_bits):
    texts = _texts_with_hot_key()
    index = build_index(corpus(spark, texts), bucket_bytes=800, key_bits=key_bits)
    assert sorted_tuples(index.duplicate_groups()) == _brute_force(
        list(range(len(texts))), texts
    )
    assert (index.entries.selectExpr("max(link)").first()[0] > 1) == (key_bits == 2)


def test_splits_only_oversized_buckets_and_spreads_hot_key_across_pages(
    spark, tmp_path
):
    index = build_index(
        corpus(spark, _texts_with_hot_key()),
        path=str(tmp_path / "index"),
        bucket_bytes=800,
    )
    directory = spark.read.parquet(str(tmp_path / "index" / "directory")).collect()
    assert len({slot.local_depth for slot in directory}) > 1
    assert len({slot.slot for slot in directory}) == len(directory) <= 2**index.depth
    for slot in directory:
        unused_bits = index.depth - slot.local_depth
        assert slot.bucket == slot.slot >> unused_bits << unused_bits
    assert (
        index.entries.groupBy("bucket", "page")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 50
    )


def test_normalization_expression_merges_groups(spark):
    groups_df = find_exact_duplicates(
        corpus(spark, ["A b", "a B", "c"]), text="lower(text)"
    )
    assert sorted_tuples(groups_df, "doc_id", "keep_id") == [(0, 1), (1, 1), (2, 2)]


def test_empty_corpus_has_no_groups(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []
