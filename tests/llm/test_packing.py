import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barloom.llm import bm25, packing, queries, retrieval, tokens
from barloom.llm.bm25 import CorpusStatistics, InvertedIndex, Terms
from barloom.llm.packing import PackSettings, pack_documents, to_sequences
from barloom.llm.recipe import get_tokenizer_path
from barloom.llm.tokens import TokenEncoder
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_colliding_columns,
)


def _token_ids(texts: list[str | None], path: str | Path) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def _sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def _long_texts(count: int) -> list[str]:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    weights = [1 / (rank + 10) for rank in range(len(words))]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(80, 300)))
        for _ in range(count)
    ]


def _reference_bm25_scores(texts: list[str]) -> np.ndarray:
    """Return pairwise BM25 scores, using each full text as a query (row) and as a document (column)."""
    term_counts = [Counter(text.split()) for text in texts]
    vocabulary = sorted(set().union(*term_counts))
    tf = np.array([[counts[word] for word in vocabulary] for counts in term_counts])
    doc_freqs = (tf > 0).sum(axis=0)
    lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(term_counts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (tf > 0) @ (
        idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    ).T


def _local_shards(
    texts: list[str], shard_size: int, copies: np.ndarray | int = 0
) -> list[retrieval.Shard]:
    full_index = InvertedIndex.of(pa.array(texts))
    shards = []
    for start in range(0, len(texts), shard_size):
        index = InvertedIndex.of(pa.array(texts[start : start + shard_size]))
        statistics = CorpusStatistics(
            len(texts),
            full_index.lengths.sum(),
            full_index.sizes[np.isin(full_index.terms, index.terms)],
        )
        doc_ids = start + np.arange(shard_size)
        shards.append(
            retrieval.Shard(
                start,
                index,
                statistics,
                doc_ids,
                np.full(shard_size, copies),
                index.lengths,
            )
        )
    return shards


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50)
    path = Path(get_tokenizer_path()).with_name(name)
    encoder = TokenEncoder(path)
    for texts in (
        EDGE_CASE_TEXTS,
        ["it 's ~ a~ <|endoftext|> ΟΔΟΣ ́a\x1cb\x85c", *EDGE_CASE_TEXTS[::-1]],
        [],
    ):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == _token_ids(
            texts, path
        )


def test_index_scores_match_bm25_formula():
    rng = random.Random(0)
    texts = [random_text(rng, rng.randint(0, 40), "ba ké li2") for _ in range(30)]
    term_counts = [Counter(text.split()) for text in texts]
    avg_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def score_term(word: str, counts: Counter) -> float:
        doc_freq = sum(word in doc_counts for doc_counts in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[word]
            * 2.2
            / (counts[word] + 1.2 * (0.25 + 0.75 * counts.total() / avg_length))
        )

    raw_texts = pa.array(
        [
            text.replace("ba", "BA").replace(" ", ", ") if i % 2 else text
            for i, text in enumerate(texts)
        ]
    )
    terms, doc_freqs = np.unique(Terms.of(raw_texts).counted()[1], return_counts=True)
    index = InvertedIndex.of(raw_texts[:20])
    doc_freqs = doc_freqs[np.isin(terms, index.terms)]
    index = index.weighted(
        CorpusStatistics(
            len(term_counts), round(avg_length * len(term_counts)), doc_freqs
        )
    )
    [(_, scores)] = index.scores(
        InvertedIndex.invert(index.terms_of(np.arange(20))), np.arange(20)
    )
    for row in range(20):
        expected = [
            sum(score_term(word, counts) for word in term_counts[row])
            for counts in term_counts[:20]
        ]
        assert np.allclose(scores[row], expected)


def test_long_seed_ranks_neighbours_using_all_terms(spark):
    texts = _long_texts(60)
    sequence = (
        to_sequences(pack_documents(corpus(spark, texts), get_tokenizer_path()))
        .orderBy("sequence_id")
        .first()
    )
    ranked_ids = [0, *1 + np.argsort(-_reference_bm25_scores(texts)[0, 1:])]
    assert (
        len(sequence.doc_ids) > 2
        and sequence.doc_ids == ranked_ids[: len(sequence.doc_ids)]
    )


@pytest.mark.parametrize("page", [None, 2])
def test_each_seed_selects_top_unused_documents_across_shards(spark, monkeypatch, page):
    if page:
        monkeypatch.setattr(retrieval, "_LEAST_PAGE", page)
        monkeypatch.setattr(retrieval, "_LARGEST_PAGE", page)
    texts = _long_texts(40)
    pieces_df = pack_documents(
        corpus(spark, texts), get_tokenizer_path(), PackSettings(shard_bytes=10_000)
    )
    actual_chains = defaultdict(list)
    for sequence_id, _, doc_id in sorted_tuples(
        pieces_df.filter("start = 0"), "sequence_id", "offset", "doc_id"
    ):
        actual_chains[sequence_id >> 32].append(doc_id)

    scores = _reference_bm25_scores(texts)
    lengths = np.array(
        [len(ids) + 1 for ids in _token_ids(texts, get_tokenizer_path())]
    )
    expected_chains = {chain: [chain] for chain in range(len(actual_chains))}
    seeds = list(expected_chains)
    unused = set(range(len(expected_chains), len(texts)))
    while unused:
        candidates = [
            sorted(unused, key=lambda doc_id: -scores[seed, doc_id])[:page]
            for seed in seeds
        ]
        for chain, members in expected_chains.items():
            remaining_tokens = -lengths[members].sum() % 2048 or 1
            while remaining_tokens > 0 and unused.intersection(candidates[chain]):
                members.append(
                    max(unused, key=lambda doc_id: scores[seeds[chain], doc_id])
                )
                unused.remove(members[-1])
                remaining_tokens -= lengths[members[-1]]
            if remaining_tokens <= 0:
                seeds[chain] = members[-1]
    assert len(actual_chains) > 2 and actual_chains == expected_chains


def test_driver_fetches_bounded_candidate_batches_without_changing_output(
    spark, monkeypatch
):
    docs_df = corpus(spark, _long_texts(40))
    settings = PackSettings(shard_bytes=10_000)
    expected = sorted_tuples(pack_documents(docs_df, get_tokenizer_path(), settings))
    to_arrow, fetch_sizes = type(docs_df).toArrow, []

    def spy_to_arrow(df) -> pa.Table:
        fetch_sizes.append(len(table := to_arrow(df)))
        return table

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(retrieval, "_CANDIDATES_AT_ONCE", 128)
    monkeypatch.setattr(packing, "_PLACES_AT_ONCE", 16)
    assert (
        sorted_tuples(pack_documents(docs_df, get_tokenizer_path(), settings))
        == expected
    )
    assert 0 < max(fetch_sizes) <= 128


def test_shards_per_task_are_bounded(spark, monkeypatch):
    shards_per_task = []

    def spy_asking(shards_df, *args):
        assert (
            "collect_list"
            not in shards_df._jdf.queryExecution().optimizedPlan().toString()
        )
        shards_per_task.extend(
            Counter(sorted_tuples(shards_df, "spark_partition_id()")).values()
        )
        return retrieval.asking(shards_df, *args)

    monkeypatch.setattr(packing, "asking", spy_asking)
    monkeypatch.setattr(packing, "_SHARDS_PER_TASK", 2)
    parallelism = spark.sparkContext.defaultParallelism
    texts = [f"word{i % 7} and word{i}" for i in range(30 * parallelism)]
    pieces_df = pack_documents(
        corpus(spark, texts), get_tokenizer_path(), PackSettings(shard_bytes=850)
    )
    assert pieces_df.filter("start = 0").count() == len(texts)
    assert sum(shards_per_task) > 2 * parallelism and max(shards_per_task) <= 2


def test_tasks_return_partial_pages_without_changing_output(spark, monkeypatch, conf):
    docs_df = corpus(spark, _long_texts(300))
    settings = PackSettings(window=2**14, shard_bytes=64_000)
    search = retrieval._search
    rows_sent = spark.sparkContext.accumulator(0)
    merge_partition_counts = []

    def spy_search(shards, message):
        for batch in search(shards, message):
            rows_sent.add(len(batch))
            yield batch

    def pack_and_count_rows_sent() -> tuple[list, int]:
        initial_count = rows_sent.value
        return (
            sorted_tuples(pack_documents(docs_df, get_tokenizer_path(), settings)),
            rows_sent.value - initial_count,
        )

    def spy_to_arrow(df) -> pa.Table:
        table = to_arrow(df)
        merge_partition_counts.append(
            df._jdf.queryExecution().toRdd().getNumPartitions()
        )
        return table

    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(retrieval, "_search", spy_search)
    pieces, partial_page_rows = pack_and_count_rows_sent()
    monkeypatch.setattr(retrieval, "_depths", lambda pages, share: pages, raising=False)
    monkeypatch.setattr(retrieval, "_CANDIDATES_AT_ONCE", 1000)
    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    conf("spark.sql.shuffle.partitions", "50")
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    full_page_pieces, full_page_rows = pack_and_count_rows_sent()
    assert (
        pieces == full_page_pieces
        and partial_page_rows < full_page_rows
        and max(merge_partition_counts) <= 5
    )


def test_packed_documents_are_pruned_from_cached_index_without_changing_output(
    spark, monkeypatch
):
    docs_df = corpus(spark, _long_texts(48))
    settings = PackSettings(window=512, shard_bytes=12_000)
    search = retrieval._search
    fetch_candidates = retrieval._offers
    docs_scanned = spark.sparkContext.accumulator(0)
    scan_totals = []

    def spy_search(shards, message):
        return search(
            (docs_scanned.add(len(shard.doc_ids)) or shard for shard in shards), message
        )

    monkeypatch.setattr(retrieval, "_search", spy_search)
    monkeypatch.setattr(
        retrieval,
        "_offers",
        lambda *args: scan_totals.append(docs_scanned.value) or fetch_candidates(*args),
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    pieces = sorted_tuples(pack_documents(docs_df, get_tokenizer_path(), settings))
    assert np.diff(scan_totals)[0] == 48 and np.diff(scan_totals)[-1] < 32
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    def fill_without_pruning(searchers, *args):
        return retrieval.fill_windows(
            retrieval.SearcherPool(searchers.ask, searchers.share), *args
        )

    monkeypatch.setattr(packing, "fill_windows", fill_without_pruning)
    assert (
        sorted_tuples(pack_documents(docs_df, get_tokenizer_path(), settings)) == pieces
    )


def test_task_receives_merged_shards_in_small_batches(spark, monkeypatch):
    shards = _local_shards(_long_texts(80), 20)
    deserialize = retrieval._restored
    monkeypatch.setattr(
        retrieval,
        "_JOINED_POSTINGS",
        1.5 * max(len(shard.index.rows) for shard in shards),
    )
    monkeypatch.setattr(retrieval, "_BATCH_BYTES", 1000)
    monkeypatch.setattr(
        retrieval,
        "_restored",
        lambda batches: (list(deserialize([batch])) for batch in batches),
    )

    def list_shard_sizes(batches, _):
        return (
            pa.record_batch({"documents": [[len(shard.doc_ids) for shard in batch]]})
            for batch in batches
        )

    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with retrieval.asking(
        spark.range(4, numPartitions=1), 4, 1, lambda shard_id: shards[shard_id]
    ) as searchers:
        assert searchers.ask(list_shard_sizes, None, "documents array<bigint>", 0)[
            "documents"
        ].to_pylist() == [[40], [40]]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


@pytest.mark.parametrize("kept", [[], [0, 1], [1, 25, 26, 79], range(80)])
def test_pruning_and_merging_shards_preserves_search_results(kept):
    shards = _local_shards(["", "?", *_long_texts(77), "w1 " * 300], 20)
    unused_bitmap = np.packbits(np.isin(np.arange(80), kept))
    page_sizes = np.full(20, 5)
    merged = retrieval.Shard.joined(
        [
            shard.extract(np.flatnonzero(shard.among(unused_bitmap)))
            for shard in shards[::-1]
        ]
    )
    message = (
        InvertedIndex.invert(shards[0].index.terms_of(np.arange(20))).arrays(),
        page_sizes,
        page_sizes,
        unused_bitmap,
    )
    deserialized = retrieval.Shard.from_bytes(merged.to_bytes())
    assert sorted(deserialized.numbers) == list(kept)
    assert list(retrieval._search([deserialized], message)) == list(
        retrieval._search(shards, message)
    )


def test_query_is_retried_when_top_results_are_skewed_to_one_task():
    texts = [
        *(f"near near word{i}" for i in range(50)),
        *(f"far word{i}" for i in range(150)),
    ]
    shards = _local_shards(texts, 50)

    def search_locally(search_fn, message, *_) -> pa.Table:
        return pa.Table.from_batches(
            [batch for shard in shards for batch in search_fn([shard], message)]
        )

    query_terms = [Terms.of(pa.array([word])).terms for word in ("near", "far")]
    pages = retrieval._fetch_result_pages(
        retrieval.SearcherPool(search_locally, 1 / 4),
        query_terms,
        np.array([64, 2]),
        np.packbits([True] * 200),
    )
    assert [doc_numbers.tolist() for doc_numbers, _ in pages] == [
        list(range(64)),
        [50, 51],
    ]


@pytest.mark.parametrize(("pooled", "scored"), [(1, [10, 5, 5, 5]), (10**6, [40])])
def test_search_pools_small_shards_and_skips_copies_that_cannot_rank(
    monkeypatch, pooled, scored
):
    texts = _long_texts(80)
    scored_doc_counts = []
    score = InvertedIndex.scores
    shards = _local_shards(texts, 20, copies=np.arange(20) // 10)
    monkeypatch.setattr(retrieval, "_POOLED_POSTINGS", pooled)
    monkeypatch.setattr(bm25, "_SCORES_AT_ONCE", 30)
    monkeypatch.setattr(
        InvertedIndex,
        "scores",
        lambda *args: scored_doc_counts.append(len(args[2])) or score(*args),
    )
    query_index = InvertedIndex.invert(shards[0].index.terms_of(np.arange(20)))
    page_sizes = np.full(20, 3)
    [results] = retrieval._search(
        shards,
        (query_index.arrays(), page_sizes, page_sizes, np.packbits(np.arange(80) % 2)),
    )
    first_copies = np.array([i for i in range(1, 80, 2) if i % 20 < 10])
    expected_top_k = first_copies[
        np.argsort(-_reference_bm25_scores(texts)[:20, first_copies])[:, :3]
    ]
    assert (
        results["number"].to_pylist() == expected_top_k.ravel().tolist()
        and scored_doc_counts == scored
    )


def test_partial_hash_collision_does_not_inflate_rare_term_document_frequency(spark):
    words = np.array([f"w{i}" for i in range(3000)])
    low_bits = Terms.of(pa.array(words)).terms % 2**18
    rare, common = words[low_bits == np.bincount(low_bits).argmax()][:2]
    texts = [
        f"{rare} middling",
        "middling one",
        "middling two",
        f"{rare} three",
        *[f"{common} four"] * 20,
    ]
    sequence = to_sequences(
        pack_documents(corpus(spark, texts), get_tokenizer_path())
    ).first()
    assert sequence.doc_ids[:4] == [0, 3, 1, 2]


def test_pieces_reassemble_into_every_document_copy(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 90)) for _ in range(200)),
        *["the same text"] * 100,
    ]
    docs_df = with_colliding_columns(corpus(spark, texts))
    docs_df = docs_df.union(docs_df.filter("doc_id < 50"))
    settings = PackSettings(window=64, shard_bytes=20_000)
    pieces = pack_documents(docs_df, get_tokenizer_path(), settings).collect()

    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reassembled[piece.doc_id, piece.copy])
            and len(piece.ids) == 4 * piece.length
        )
        reassembled[piece.doc_id, piece.copy] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    expected_tokens = [[*ids, 1] for ids in _token_ids(texts, get_tokenizer_path())]
    assert reassembled == {
        (doc_id, copy): ids
        for doc_id, ids in enumerate(expected_tokens)
        for copy in range(1 + (doc_id < 50))
    }
    assert all(
        piece.doc_tokens == len(expected_tokens[piece.doc_id]) for piece in pieces
    )

    lengths = _sequence_lengths(pieces)
    shard_ids = {piece.sequence_id >> 32 for piece in pieces}
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= len(
        shard_ids
    )
    assert (
        len(
            {
                piece.sequence_id >> 32
                for piece in pieces
                if texts[piece.doc_id] == "the same text"
            }
        )
        > 1
    )
    assert sorted_tuples(
        pack_documents(docs_df.repartition(3), get_tokenizer_path(), settings)
    ) == sorted(map(tuple, pieces))


def test_rows_with_duplicate_or_null_ids_are_all_packed_across_shards(spark):
    rng = random.Random(3)
    texts = [
        *(random_text(rng, 8) for _ in range(1000)),
        *["one row again and again"] * 1000,
    ]
    texts += ["no id" + "!" * (i % 40) for i in range(1000)]
    doc_ids = [*range(1000), *[1000] * 1000, *[None] * 1000]
    settings = PackSettings(window=64, shard_bytes=10_000)
    pieces = pack_documents(
        corpus(spark, texts, doc_id=doc_ids), get_tokenizer_path(), settings
    ).collect()

    first_pieces = [piece for piece in pieces if piece.start == 0]
    expected_copies = [
        (doc_id, copy)
        for (doc_id, _), count in Counter(zip(doc_ids, texts)).items()
        for copy in range(count)
    ]
    assert Counter((piece.doc_id, piece.copy) for piece in first_pieces) == Counter(
        expected_copies
    )
    assert sum(_sequence_lengths(pieces)) == sum(
        len(ids) + 1 for ids in _token_ids(texts, get_tokenizer_path())
    )
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 400
    )


def test_sequences_group_documents_by_topic_and_avoid_duplicates(spark):
    rng = random.Random(2)
    topics = [
        " ".join(f"{letter}{vowel}" for vowel in "aeiou") for letter in "bdfgklmp"
    ]
    docs_df = corpus(
        spark, [f"the and of {random_text(rng, 25, topics[i % 8])}" for i in range(320)]
    )
    pieces_df = pack_documents(
        docs_df.union(docs_df), get_tokenizer_path(), PackSettings(window=256)
    )
    sequences = to_sequences(pieces_df, window=256, pad_id=7).collect()
    assert (
        np.mean([len({doc_id % 8 for doc_id in row.doc_ids}) == 1 for row in sequences])
        > 0.8
    )
    assert sum(len(set(row.doc_ids)) < len(row.doc_ids) for row in sequences) <= 1
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 256 and (ids[sum(row.lengths) :] == 7).all()
        assert (ids[np.cumsum(row.lengths)[:-1] - 1] == 1).all()


def test_sample_documents_are_packed_with_little_padding(spark, market_dir):
    texts = (
        pq.read_table(f"{market_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected_tokens = [
        np.array([*ids, 1], "<u4") for ids in _token_ids(texts, get_tokenizer_path())
    ]
    pieces = queries.packed_pieces(spark, market_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(expected_tokens[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    lengths = _sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, expected_tokens))
        and 0.99 * 2048 < np.mean(lengths) <= max(lengths) == 2048
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_corpus_and_null_text(spark, texts):
    pieces_df = pack_documents(
        corpus(spark, texts, doc_id=[None]), get_tokenizer_path()
    )
    assert sorted_tuples(pieces_df, "doc_id", "length", "hex(ids)") == [
        (None, 1, "01000000")
    ] * len(texts)
