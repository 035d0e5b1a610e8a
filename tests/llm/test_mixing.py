import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.llm import mixing, queries
from barloom.llm.mixing import MixSettings, mix_sources
from barloom.llm.splitting_tree import split_quotas
from barloom.sources.literals import literal_frame
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    corpus,
    random_text,
    uses_python_worker,
    with_colliding_columns,
)

SMALL_SETTINGS = MixSettings(block_words=20, min_shards=3)


def _redistribute_capped_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Cap targets at three epochs and redistribute the excess until no target exceeds its cap."""
    capped: set[int] = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[source] for source in capped)
        scale = remaining_budget / sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            3 * size if source in capped else scale * weights[source]
            for source, size in enumerate(sizes)
        ]
        over_cap = {
            source for source, size in enumerate(sizes) if targets[source] > 3 * size
        }
        if not over_cap:
            return targets
        capped |= over_cap


def _split(spark, quotas: list[int], num_shards: int):
    rows = [
        {"source_no": source_no, "quota": quota}
        for source_no, quota in enumerate(quotas)
    ]
    return split_quotas(
        literal_frame(spark, "source_no int, quota bigint", rows), num_shards
    ).toPandas()


@pytest.mark.parametrize(
    ("quotas", "shards"),
    [
        ([5, 0, 1, 94], 7),
        ([2, 1], 5),
        ([3], 1),
        ([10**9, 3 * 10**9], 3),
        ([3, 0] * 64, 5),
        ([1, 7, 2] * 100, 6),
    ],
)
def test_allocates_quotas_exactly_across_balanced_shards(spark, quotas, shards):
    allocations = _split(spark, quotas, shards).sort_values("first_draw")
    totals = (
        allocations.groupby("shard").blocks.sum().reindex(range(shards), fill_value=0)
    )
    assert totals.sum() == sum(quotas) and totals.max() - totals.min() <= 1
    for source_no, quota in enumerate(quotas):
        source_allocations = allocations[allocations.source_no == source_no]
        assert [*source_allocations.first_draw, quota] == [
            0,
            *source_allocations.blocks.cumsum(),
        ]


def test_per_shard_source_counts_have_hypergeometric_covariance(spark):
    quotas = [30_000, 60_000, 10_000]
    num_shards = 2000
    counts = (
        _split(spark, quotas, num_shards)
        .pivot(index="shard", columns="source_no", values="blocks")
        .fillna(0)
    )
    proportions = np.array(quotas) / sum(quotas)
    assert np.allclose(
        np.cov(counts.T),
        50 * (np.diag(proportions) - np.outer(proportions, proportions)),
        rtol=0.1,
        atol=0.3,
    )


def test_sources_with_distant_indices_have_hypergeometric_covariance(spark):
    quotas = [30_000, *[0] * 63, 60_000, 10_000]
    counts = (
        _split(spark, quotas, 2000)
        .pivot(index="shard", columns="source_no", values="blocks")
        .fillna(0)
    )
    proportions = np.array([0.3, 0.6, 0.1])
    assert np.allclose(
        np.cov(counts.T),
        50 * (np.diag(proportions) - np.outer(proportions, proportions)),
        rtol=0.1,
        atol=0.3,
    )


def test_redistributes_excess_from_capped_sources_and_approximates_targets(spark, conf):
    rng = random.Random(0)
    sources = ["Z"] * 300 + ["a"] * 4 + ["b"] * 60 + ["é"] * 200 + [None] * 90
    texts = [random_text(rng, rng.randint(1, 30)) for _ in sources]
    docs_df = corpus(spark, texts, source=sources)
    mix = mix_sources(docs_df, (1, 2, 3), SMALL_SETTINGS)
    usage = sorted(mix.usage().collect())
    assert [row.size for row in usage] == [len(text.split()) for text in texts]

    groups = [
        [row for row in usage if row.source == source]
        for source in dict.fromkeys(sources)
    ]
    sizes = [sum(row.size for row in group) for group in groups]
    for group, size, target in zip(
        groups, sizes, _redistribute_capped_targets(sizes, [1, 2, 3, 1, 2])
    ):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in group
        )
        assert abs(sum(row.taken for row in group) - target) <= 15
        copy_counts = {row.taken / row.size for row in group}
        assert copy_counts <= {0, 1, 2, 3} and max(copy_counts) - min(copy_counts) <= 1

    mixed_rows = mix.documents().collect()
    assert Counter((row.doc_id, row.shard) for row in mixed_rows) == Counter(
        (r.doc_id, s) for r in usage for s in r.shards
    )
    assert all(row.text == texts[row.doc_id] for row in mixed_rows)
    assert (
        sum(
            prev.source != curr.source for prev, curr in zip(mixed_rows, mixed_rows[1:])
        )
        > len(mixed_rows) / 2
    )
    conf("spark.sql.shuffle.partitions", "3")
    assert (
        sorted(
            mix_sources(docs_df.repartition(5), (1, 2, 3), SMALL_SETTINGS)
            .usage()
            .collect()
        )
        == usage
    )


def test_handles_named_weights_edge_case_texts_duplicate_rows_and_colliding_columns(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, "said twice", "said twice", "left out", None]
    sources = [None] * len(EDGE_CASE_TEXTS) + ["echo", "echo", "unnamed", "wordless"]
    docs_df = with_colliding_columns(
        corpus(
            spark,
            texts,
            source=sources,
            doc_id=[*range(len(EDGE_CASE_TEXTS)), 50, 50, 51, 52],
        )
    )
    mix = mix_sources(
        docs_df,
        {None: 1, "echo": 1, "wordless": 5},
        MixSettings(budget=9.0, max_epochs=2, min_shards=2),
    )
    non_blank_ids = [
        index for index, text in enumerate(EDGE_CASE_TEXTS) if (text or "").strip()
    ]
    mixed_df = mix.documents(labelled=False)
    assert [doc_id for doc_id, in sorted_tuples(mixed_df, "doc_id")] == sorted(
        non_blank_ids * 2
    ) + [50] * 4
    assert sorted_tuples(mix.usage().where("doc_id >= 50"), "doc_id", "taken") == [
        (50, 4),
        (50, 4),
        (51, 0),
        (52, 0),
    ]
    assert mixed_df.dtypes == docs_df.dtypes and not uses_python_worker(mixed_df)
    assert_colliding_columns_preserved(mixed_df)


def test_heavily_duplicated_row_is_sampled_as_separate_documents(spark, monkeypatch):
    doc_ids = [*range(400), *[400] * 200]
    texts = [f"text {doc_id}" for doc_id in doc_ids]
    sources = ["ab"[doc_id % 2] for doc_id in doc_ids]
    docs_df = corpus(spark, texts, doc_id=doc_ids, source=sources)
    baseline_usage = sorted(
        mix_sources(docs_df, (1, 2), SMALL_SETTINGS).usage().collect()
    )
    monkeypatch.setattr(mixing, "_REPEATS_PER_RUN", 7)
    mix = mix_sources(docs_df, (1, 2), SMALL_SETTINGS)
    usage = sorted(mix.usage().collect())
    assert usage == baseline_usage and [row.doc_id for row in usage] == doc_ids
    assert sum(row.taken for row in usage if row.source == "a") == 400
    assert 70 < sum(row.taken > 0 for row in usage if row.doc_id == 400) < 130
    assert sorted_tuples(mix.documents(), "doc_id", "shard") == sorted(
        (r.doc_id, s) for r in usage for s in r.shards
    )


def test_sample_mix_size_matches_corpus_size(spark, market_dir):
    usage = queries.source_mix(spark, market_dir).toPandas()
    assert len(usage) == pq.read_metadata(f"{market_dir}/documents.parquet").num_rows
    source_stats = usage.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), largest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(usage["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.largest / 2
    ).all()


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    mix = mix_sources(corpus(spark, texts), (1,), SMALL_SETTINGS)
    assert sorted_tuples(mix.usage(), "target", "taken") == [(0.0, 0)] * len(texts)
    assert mix.documents().collect() == []


def test_rejects_invalid_weights_and_too_many_sources(spark, monkeypatch):
    docs_df = corpus(spark, ["a", "b"], source=["x", "y"])
    with pytest.raises(ValueError, match="weights"):
        mix_sources(docs_df, {"x": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(docs_df, (1,))
