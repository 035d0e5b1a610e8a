import random
import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries
from barloom.llm.sharding import assign_shards, write_shards
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    corpus,
    random_text,
    uses_python_worker,
    with_colliding_columns,
)


def _assert_contiguous_slots(assignments_pdf: pd.DataFrame) -> None:
    for _, shard in assignments_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_sample_documents_are_balanced_across_shards(spark, market_dir):
    layout_df = queries.shard_layout(spark, market_dir)
    assignments_pdf = layout_df.toPandas().sort_values("doc_id")
    texts = (
        pq.read_table(f"{market_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert assignments_pdf["size"].tolist() == [
        len(text.encode()) + 8 for text in texts
    ]
    assert assignments_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in texts
    ]
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(24))
    assert (
        shard_sizes - shard_sizes.mean()
    ).abs().max() <= 0.05 * shard_sizes.mean() + assignments_pdf["size"].max()
    _assert_contiguous_slots(assignments_pdf)
    assert not uses_python_worker(layout_df)


def test_splits_skewed_key_and_preserves_key_order(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.choice([2, 30])) for _ in range(4000)] + [
        "li " * 30
    ] * 2000
    assignments_pdf = (
        assign_shards(corpus(spark, texts), 8, key="text")
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert list(zip(assignments_pdf.text, assignments_pdf.doc_id)) == sorted(
        (text, doc_id) for doc_id, text in enumerate(texts)
    )
    shard_sizes = (
        (assignments_pdf.text.str.len() + 8).groupby(assignments_pdf.shard).sum()
    )
    assert len(shard_sizes) == 8 and shard_sizes.max() < 1.06 * shard_sizes.min()
    _assert_contiguous_slots(assignments_pdf)


def test_assigns_slots_to_edge_case_and_duplicate_rows_regardless_of_partitioning(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, *["again"] * 300]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) - 1), None, *[99] * 300]
    docs_df = with_colliding_columns(corpus(spark, texts, doc_id=doc_ids)).selectExpr(
        "*", "'old' AS shard"
    )
    sharded_df = assign_shards(docs_df, 5)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert_colliding_columns_preserved(sharded_df)
    assignments_df = sharded_df.select("doc_id", "shard", "slot")
    _assert_contiguous_slots(assignments_df.toPandas())
    assert len(sorted_tuples(assignments_df)) == len(texts)
    assert sorted_tuples(
        assign_shards(docs_df.repartition(3), 5), *assignments_df.columns
    ) == sorted_tuples(assignments_df)


def test_written_shards_contain_every_record_in_slot_order(spark, tmp_path):
    texts = [random_text(random.Random(seed), 5) for seed in range(60)]
    write_shards(
        assign_shards(corpus(spark, texts), 3, key="source"), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards").glob("shard=*/part-*"))
    assert [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ] == texts


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_fewer_records_than_shards(spark, texts):
    assert sorted_tuples(assign_shards(corpus(spark, texts), 4), "slot") == [
        (0,)
    ] * len(texts)
