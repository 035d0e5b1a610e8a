import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from barloom.llm import queries
from barloom.llm.gray_index import find_spanning_edges
from barloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from barloom.sources.literals import literal_frame
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    corpus,
    random_text,
    with_colliding_columns,
)


def _fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _min_reachable_labels(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        labels[labels == max(labels[src], labels[dst])] = min(labels[src], labels[dst])
    return labels.tolist()


def _components(fingerprints: list[int], max_distance: int) -> list[int]:
    codes = np.array(fingerprints, np.uint64)
    return _min_reachable_labels(
        len(codes),
        np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= max_distance),
    )


def _brute_force(texts: list[str | None]) -> list[tuple]:
    fingerprints = [_fingerprint(text) for text in texts]
    return list(
        zip(
            range(len(texts)),
            (f"{bits:016x}" for bits in fingerprints),
            _components(fingerprints, 2),
        )
    )


@pytest.mark.parametrize(("max_distance", "page_size"), [(2, 16384), (2, 12), (5, 100)])
def test_spanning_edges_give_same_components_as_all_pairs_comparison(
    spark, max_distance, page_size
):
    rng = random.Random(page_size)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for i in range(900):
        # Cluster a third of the variants around one fingerprint; the rest form chains.
        base = fingerprints[5] if i % 3 == 0 else rng.choice(fingerprints)
        fingerprints.append(
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
            )
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    rows = [
        {"node": node, "fingerprint": bits - (bits >> 63 << 64)}
        for node, bits in enumerate(fingerprints)
    ]
    edges_df = find_spanning_edges(
        literal_frame(spark, "fingerprint bigint, node bigint", rows),
        max_distance,
        page_size,
    )
    assert _min_reachable_labels(len(fingerprints), edges_df.collect()) == _components(
        fingerprints, max_distance
    )


def test_sample_document_components_match_brute_force(spark, market_dir):
    texts = (
        pq.read_table(f"{market_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert sorted_tuples(queries.near_dedup(spark, market_dir)) == _brute_force(texts)


def test_handles_edge_case_texts_and_exact_and_near_duplicates(spark):
    long_text = random_text(random.Random(0), 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        *[long_text] * 30,
        *(f"{long_text} edition {i}" for i in range(10)),
    ]
    docs_df = with_colliding_columns(corpus(spark, texts))
    expected = _brute_force(texts)
    assert len({fingerprint for _, fingerprint, _ in expected}) > len(
        {component for _, _, component in expected}
    )
    assert sorted_tuples(find_near_duplicates(docs_df.union(docs_df))) == sorted(
        expected * 2
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert sorted_tuples(deduped_df, "doc_id") == sorted(
        {(component,) for _, _, component in expected}
    )
    assert_colliding_columns_preserved(deduped_df)


def test_deduplicates_repeated_rows_deterministically(spark):
    texts = ["first", "first", "first", "second", "second", "third", "no id", "no id"]
    docs_df = corpus(
        spark, texts, doc_id=[1, 1, 2, 3, 3, 4, None, None], source=[*"aabcdeff"]
    )
    docs_df = with_colliding_columns(docs_df).selectExpr(
        "*", "map('source', source) AS tags"
    )
    deduped_df = drop_near_duplicates(docs_df)
    repartitioned_df = drop_near_duplicates(docs_df.repartition(3))
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted_tuples(deduped_df, "doc_id", "text") == [(None, "no id")] * 2 + [
        (1, "first"),
        (3, "second"),
        (4, "third"),
    ]
    assert sorted_tuples(deduped_df, "doc_id", "source") == sorted_tuples(
        repartitioned_df, "doc_id", "source"
    )


def test_handles_null_ids_and_empty_corpus(spark):
    components_df = find_near_duplicates(
        corpus(spark, ["same", "same", "other"], doc_id=[None, 4, None])
    )
    assert sorted_tuples(components_df, "doc_id", "component_id") == [
        (None, None),
        (None, 4),
        (4, 4),
    ]
    assert find_near_duplicates(corpus(spark, [])).collect() == []
