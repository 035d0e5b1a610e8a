"""Sequence packing of related documents using lexical retrieval (based on Staniszewski et al., AAAI 2025).

Documents are partitioned into BM25 index shards and tokenized per shard. A seed document queries all shards for
unused neighbours, which fill its context window in score order. The document that overflows is split and its
remainder seeds the next window, so only the last sequence in each such chain needs padding. The search is exact,
with a cost proportional to the number of seeds times the number of documents.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.expressions import aggregate, derive, project, union_all
from barloom.llm.bm25 import CorpusStatistics, InvertedIndex
from barloom.llm.frames import share, get_shuffle_partitions
from barloom.llm.retrieval import Shard, asking, fill_windows
from barloom.llm.tokens import TokenEncoder
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.scratch import materialize, scratch_folder

_INDEXED_SCHEMA = (
    "shard int, row bigint, doc_id bigint, copy bigint, words bigint, doc_tokens bigint, ids binary, arrays binary,"
    " vocabulary array<struct<term bigint, texts int>>"
)
_ROW_BYTES = "(octet_length(text) + 64L)"
# IDs with more rows than this are treated as hot keys and spread across shards.
_ROWS_PER_ID = 8
_RUNS_PER_SHARD = 8
_SHARDS_PER_TASK = 16
_SEQUENCE_BITS = 32
# More chains mean fewer iterations, but each chain ends in a padded window.
_WINDOWS_PER_CHAIN = 64
_CHAINS_PER_BATCH = 2048
_PLACES_AT_ONCE = 2**16


@dataclass(frozen=True)
class PackSettings:
    """Packing options. ``shard_bytes`` is the target text size of an index shard, which is processed by one task."""

    window: int = 2048
    end_id: int = 1
    shard_bytes: int = 8 * 2**20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per document chunk.

    Each document is encoded as its token IDs followed by ``end_id``, ``doc_tokens`` tokens in total. A chunk holds
    ``length`` tokens from position ``start``, stored as little-endian 32-bit ``ids``, at ``offset`` in sequence
    ``sequence_id``. Every token belongs to exactly one chunk, and the output is deterministic. The upper 32 bits of
    ``sequence_id`` identify the chain.

    Null and empty texts are encoded as just ``end_id``. Long texts span consecutive sequences. Score ties go to
    the smaller ``doc_id``. Rows with the same ID and text are each packed, numbered by ``copy`` from 0, and kept
    apart; null is treated as a regular ID. Other columns are ignored, and an empty corpus produces no rows.
    """
    rows = project(docs, text="coalesce(text, '')", doc_id="cast(doc_id AS bigint)")
    num_shards = math.ceil(
        (rows.selectExpr(f"sum({_ROW_BYTES})").first()[0] or 1) / settings.shard_bytes
    )
    encoder = share(docs, TokenEncoder(tokenizer_path))

    def index_shard(shard: pa.Table) -> pa.Table:
        return _index_shard(shard, encoder.value, settings.end_id)

    partitioned = _partition_by_shard(
        _run_length_encode(rows, settings.shard_bytes // _RUNS_PER_SHARD), num_shards
    )
    indexed = materialize(
        partitioned.groupBy("shard").applyInArrow(index_shard, _INDEXED_SCHEMA),
        "indexed-documents",
    )
    counts = np.zeros((num_shards, 3), np.int64)
    totals = aggregate(
        indexed,
        ["shard"],
        rows="count(*)",
        words="sum(words)",
        tokens="sum(doc_tokens)",
    )
    for shard, *shard_counts in totals.collect():
        counts[shard] = shard_counts
    num_docs, num_words, num_tokens = counts.sum(axis=0).tolist()
    shard_offsets = counts[:, 0].cumsum() - counts[:, 0]

    num_chains = (
        min(
            max(num_shards, num_tokens // (settings.window * _WINDOWS_PER_CHAIN)),
            _CHAINS_PER_BATCH,
        )
        if num_shards > 1
        else 1
    )
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_shards, num_cores * math.ceil(num_shards / (num_cores * _SHARDS_PER_TASK))
    )
    deserialize = partial(_deserialize_shard, shard_offsets, num_docs, num_words)
    with asking(
        _build_shard_rows(indexed, num_shards, num_tasks),
        num_shards,
        num_tasks,
        deserialize,
    ) as searchers:
        placement_iter = fill_windows(
            searchers, num_docs, num_tokens, num_chains, settings.window
        )
        placements = _write_placements(docs.sparkSession, placement_iter, shard_offsets)
    return _split_at_window_boundaries(
        indexed.join(broadcast_if_small(placements), ["shard", "row"]), settings.window
    )


def to_sequences(
    chunks: DataFrame, window: int = PackSettings.window, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``window`` and its chunks' ``doc_ids`` and ``lengths``."""
    grouped = aggregate(
        chunks,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))",
    )
    concatenated = "aggregate(parts.ids, X'', (head, piece) -> concat(head, piece))"
    padded = (
        f"rpad({concatenated}, {4 * window}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return project(
        grouped,
        "sequence_id",
        ids=padded,
        doc_ids="parts.doc_id",
        lengths="parts.length",
    )


def _run_length_encode(rows: DataFrame, run_bytes: int) -> DataFrame:
    """Encode rows as runs of ``copies`` duplicates, numbered from ``first_copy``.

    Most runs hold a single row. Partitioning by ID cannot spread hot keys, so their duplicates are counted rather
    than shuffled, then split into runs of about ``run_bytes`` that the ``scatter`` salt distributes across shards.
    """
    single_runs = derive(rows, first_copy="0L", copies="1L", scatter="bigint(NULL)")
    id_counts = aggregate(rows, ["doc_id AS common_id"], rows="count(*)")
    hot_ids = materialize(
        id_counts.filter(f"rows > {_ROWS_PER_ID}").select("common_id"), "common-ids"
    )
    if hot_ids.isEmpty():
        return single_runs
    hot_ids = broadcast_if_small(hot_ids)
    join_condition = F.expr("doc_id <=> common_id")
    duplicate_counts = aggregate(
        rows.join(hot_ids, join_condition, "left_semi"),
        ["doc_id", "text"],
        rows="count(*)",
    )
    rows_per_run = f"greatest(1L, {run_bytes} DIV {_ROW_BYTES})"
    runs = derive(
        duplicate_counts, first_copy=f"explode(sequence(0L, rows - 1, {rows_per_run}))"
    )
    runs = derive(
        runs,
        copies=f"least({rows_per_run}, rows - first_copy)",
        scatter="xxhash64(text, first_copy)",
    )
    return union_all(
        [single_runs.join(hot_ids, join_condition, "left_anti"), runs.drop("rows")]
    )


def _partition_by_shard(runs: DataFrame, shards: int) -> DataFrame:
    """Assign each run a ``shard`` by hash and distribute the shards evenly across tasks."""
    shard_expr = f"int(pmod(xxhash64(doc_id, scatter), {shards}))"
    num_tasks = max(
        min(shards, get_shuffle_partitions(runs)), shards // _SHARDS_PER_TASK
    )
    return project(
        runs, "doc_id", "text", "first_copy", "copies", shard=shard_expr
    ).repartitionById(num_tasks, "shard")


def _expand_runs(runs: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Expand a shard's runs into the ID, text and copy number of each document, sorted by those fields."""
    order = pc.sort_indices(
        runs, [(name, "ascending") for name in ("doc_id", "text", "first_copy")]
    ).to_numpy()
    rows = runs.take(np.repeat(order, runs["copies"].to_numpy()[order]))
    doc_ids, texts, first_copies = (
        rows[name].combine_chunks() for name in ("doc_id", "text", "first_copy")
    )
    keys = (
        doc_ids.dictionary_encode(null_encoding="encode").indices,
        texts,
        first_copies,
    )
    key_changed = np.any(
        [
            pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ],
        axis=0,
    )
    group_ids = np.append(0, key_changed.cumsum())
    return (
        doc_ids,
        texts,
        first_copies.to_numpy()
        + np.arange(len(rows))
        - np.searchsorted(group_ids, group_ids),
    )


def _index_shard(shard: pa.Table, encoder: TokenEncoder, end_id: int) -> pa.Table:
    """Return one row per document with its token IDs. The first row also stores the shard's index and vocabulary."""
    doc_ids, texts, copy_numbers = _expand_runs(shard)
    tokens = encoder.encode(texts)
    # Release the encoder's working memory, which Arrow's pool would otherwise hold while NumPy builds the index.
    pa.default_memory_pool().release_unused()
    lengths = tokens.value_lengths().to_numpy().astype(np.int64) + 1
    flat_ids = np.insert(
        tokens.flatten().to_numpy(), (lengths - 1).cumsum(), end_id
    ).astype("<u4", copy=False)
    offsets = 4 * np.append(0, lengths.cumsum())
    ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(texts),
        [None, pa.py_buffer(offsets), pa.py_buffer(flat_ids)],
    )

    index = InvertedIndex.of(texts)
    buffer = io.BytesIO()
    np.savez(
        buffer,
        *index.arrays(),
        doc_ids.fill_null(2**63 - 1).to_numpy(),
        copy_numbers,
        lengths,
    )
    vocabulary = pa.StructArray.from_arrays(
        [index.terms, index.sizes], ["term", "texts"]
    )
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(texts)),
            "row": np.arange(len(texts)),
            "doc_id": doc_ids,
            "copy": copy_numbers,
            "words": index.lengths,
            "doc_tokens": lengths,
            "ids": ids.cast(pa.binary()),
            "arrays": pa.array(
                [buffer.getvalue(), *[None] * (len(texts) - 1)], pa.binary()
            ),
            "vocabulary": pa.ListArray.from_arrays(
                [0, *[len(vocabulary)] * len(texts)], vocabulary
            ),
        }
    )


def _compute_document_frequencies(index_rows: DataFrame, shards: int) -> DataFrame:
    """Return one array per ``shard`` with the corpus-wide document frequencies of its terms, in term order.

    Each task holds one shard's terms in columnar form. A list aggregate would keep an object for every term of
    up to 128 shards, in memory that Spark neither tracks nor spills.
    """

    def serialize_frequencies(terms: pa.Table) -> pa.Table:
        counts = terms["frequency"].to_numpy()[terms["term"].to_numpy().argsort()]
        buffer = io.BytesIO()
        np.save(buffer, counts.astype(np.min_scalar_type(counts.max())))
        return pa.table(
            {"shard": terms["shard"][:1], "frequencies": [buffer.getvalue()]}
        )

    terms = index_rows.selectExpr("shard", "inline(vocabulary)")
    # A term has at most one row per shard, so even the most frequent term is not a hot key.
    frequencies = project(
        terms, "shard", "term", frequency="sum(texts) OVER (PARTITION BY term)"
    )
    by_shard = frequencies.repartitionById(shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(serialize_frequencies, "shard int, frequencies binary")


def _build_shard_rows(indexed: DataFrame, num_shards: int, num_tasks: int) -> DataFrame:
    """Return one row per ``shard`` with its index ``arrays`` and document ``frequencies``, spread evenly across tasks."""
    index_rows = indexed.filter("row = 0")
    postings = index_rows.select("shard", "arrays").repartitionById(num_tasks, "shard")
    frequencies = _compute_document_frequencies(index_rows, num_shards).repartitionById(
        num_tasks, "shard"
    )
    return postings.join(frequencies.hint("shuffle_hash"), "shard", "left")


def _deserialize_shard(
    firsts: np.ndarray,
    documents: int,
    words: int,
    shard: int,
    arrays: bytes,
    counts: bytes | None,
) -> Shard:
    *index_arrays, doc_ids, copy_numbers, token_counts = np.load(
        io.BytesIO(arrays)
    ).values()
    corpus_stats = CorpusStatistics(
        documents,
        words,
        np.array(np.load(io.BytesIO(counts)) if counts else [], np.int64),
    )
    return Shard(
        int(firsts[shard]),
        InvertedIndex(*index_arrays),
        corpus_stats,
        doc_ids,
        copy_numbers,
        token_counts,
    )


def _write_placements(
    spark: SparkSession, places: Iterator[tuple[int, int, int]], firsts: np.ndarray
) -> DataFrame:
    """Stream each document's ``chain`` and ``position``, keyed by ``shard`` and ``row``, to Parquet and read them back."""
    schema = "shard bigint, row bigint, chain bigint, position bigint"
    output_dir = scratch_folder(spark, "places")
    has_data = False
    while len(
        batch := np.fromiter(islice(places, _PLACES_AT_ONCE), np.dtype((np.int64, 3)))
    ):
        doc_idx, chains, positions = batch.T
        shards = np.searchsorted(firsts, doc_idx, side="right") - 1
        table = pa.table(
            {
                "shard": shards,
                "row": doc_idx - firsts[shards],
                "chain": chains,
                "position": positions,
            }
        )
        spark.createDataFrame(table, schema).coalesce(1).write.mode("append").parquet(
            output_dir
        )
        has_data = True
    return (
        spark.read.schema(schema).parquet(output_dir)
        if has_data
        else spark.createDataFrame([], schema)
    )


def _split_at_window_boundaries(docs: DataFrame, window: int) -> DataFrame:
    """Split documents into chunks at the window boundaries of their chain."""
    chunks = derive(
        docs,
        nth=f"explode(sequence(position DIV {window}, (position + doc_tokens - 1) DIV {window}))",
    )
    chunks = derive(chunks, start=f"greatest(nth * {window} - position, 0L)")
    chunks = derive(
        chunks, length=f"least((nth + 1) * {window} - position, doc_tokens) - start"
    )
    return project(
        chunks,
        *("doc_id", "copy", "start", "length", "doc_tokens"),
        sequence_id=f"shiftleft(chain, {_SEQUENCE_BITS}) + nth",
        offset=f"(position + start) % {window}",
        ids="substring(ids, int(4 * start + 1), int(4 * length))",
    )
