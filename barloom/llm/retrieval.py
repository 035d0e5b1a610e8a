"""Select the documents for each context window with an exact BM25 search over the whole corpus.

Windows form chains that are built in parallel. At each step, the chains' seed documents are sent as queries to every
index shard, the top unused documents from all shards are merged, and the chains select from them in turn. A seed that
exhausts its candidates is queried again, so every placed document is the best unused match for its seed.

Each step queries its seeds in batches of bounded size, and large results are merged on the executors. The memory they
need in a task or on the driver is therefore independent of the corpus size and the number of tasks.

Documents are hash-partitioned into shards, so a task holds only a fraction of each result page and returns little more
than that. If all of a task's results make the page, they may have been truncated, so that seed is retried with every
task returning a full page.

Every search scans the entire cached index. To reduce that cost, each task's shards are merged so that shared terms are
stored once, and documents that have already been placed are pruned periodically.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import derive
from barloom.llm.bm25 import CorpusStatistics, InvertedIndex

# Larger than any score, so all first occurrences are packed before any duplicate.
_DUPLICATE_PENALTY = 1e6
# Minimum and maximum number of candidates fetched per seed in one step.
_LEAST_PAGE, _LARGEST_PAGE = 64, 2048
# Approximate limits on the candidates and seed tokens in one batch of queries.
_CANDIDATES_AT_ONCE = 2**18
_SEED_TOKENS_PER_BATCH = 2**23
# Each index costs a pass over all queries, so shards with fewer remaining postings than this are searched together.
_POOLED_POSTINGS = 2**19
# Before caching, shards are merged until they reach this many postings.
_JOINED_POSTINGS = 2**19
# Spark's default Arrow batch holds most of a task's shards at once, both off-heap and in the Python worker.
_BATCH_SETTING, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 2**20
_RANK_SORT_KEYS = [
    ("seed", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
    ("number", "ascending"),
]
_RANK_EXPR = "row_number() OVER (PARTITION BY seed ORDER BY score DESC, doc_id, number)"
_TERMS_SCHEMA = "number bigint, terms array<bigint>"
_CANDIDATES_SCHEMA = "seed int, score double, number bigint, doc_id bigint, tokens bigint, page bigint, cut boolean"

# Equal-length columns, sorted by seed and then by descending score.
Candidates = dict[str, np.ndarray]
# Columns with one value per document in an index.
Texts = dict[str, np.ndarray]


@dataclass(frozen=True)
class Shard:
    """An index shard with each document's ID, copy number and token count.

    Documents are numbered consecutively from ``first``, or as ``first + offsets`` if ``offsets`` is given.
    """

    first: int
    index: InvertedIndex
    corpus: CorpusStatistics
    doc_ids: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray | None = None

    @classmethod
    def joined(cls, shards: Sequence["Shard"]) -> "Shard":
        index = InvertedIndex.joined([shard.index for shard in shards])
        corpus = shards[0].corpus
        frequencies = np.zeros(len(index.terms), np.min_scalar_type(corpus.documents))
        for shard in shards:
            frequencies[np.searchsorted(index.terms, shard.index.terms)] = (
                shard.corpus.frequencies
            )
        columns = zip(
            *(
                (shard.doc_ids, shard.copies, shard.tokens, shard.numbers)
                for shard in shards
            )
        )
        return cls(
            0,
            index,
            replace(corpus, frequencies=frequencies),
            *map(np.concatenate, columns),
        )

    @classmethod
    def from_bytes(cls, stored: bytes | pa.Buffer) -> "Shard":
        index, corpus, *columns = pickle.loads(stored)
        return cls(0, InvertedIndex(*index), CorpusStatistics(*corpus), *columns)

    def to_bytes(self) -> bytes:
        """Serialize as plain arrays and numbers, since executors cannot import these classes."""
        corpus = (self.corpus.documents, self.corpus.words, self.corpus.frequencies)
        return pickle.dumps(
            (
                self.index.arrays(),
                corpus,
                self.doc_ids,
                self.copies,
                self.tokens,
                self.numbers,
            ),
            5,
        )

    @property
    def numbers(self) -> np.ndarray:
        return self.first + (
            np.arange(len(self.doc_ids)) if self.offsets is None else self.offsets
        )

    def among(self, bitmap: np.ndarray) -> np.ndarray:
        """Return a mask of this shard's documents whose bit is set in the corpus-wide ``bitmap``."""
        byte_indices, bit_offsets = np.divmod(self.numbers, 8)
        return bitmap[byte_indices] & (128 >> bit_offsets) > 0

    def extract(self, rows: np.ndarray) -> "Shard":
        """Return a shard containing only ``rows`` (sorted ascending), preserving document numbers and scores."""
        index = self.index.extract(rows)
        frequencies = self.corpus.frequencies[
            np.searchsorted(self.index.terms, index.terms)
        ]
        columns = (
            column[rows]
            for column in (self.doc_ids, self.copies, self.tokens, self.numbers)
        )
        return Shard(0, index, replace(self.corpus, frequencies=frequencies), *columns)


@dataclass(frozen=True)
class SearcherPool:
    """A handle to the tasks that hold the index. ``share`` is the largest fraction of shards held by one task.

    ``ask`` applies a function to the shards and a message and collects the resulting rows. It also takes the output
    schema and the maximum number of candidates per task. ``keep`` takes a bitmap of documents to retain and lets the
    tasks prune the rest.
    """

    ask: Callable[[Callable, object, str, int], pa.Table]
    share: float
    keep: Callable[[np.ndarray], None] = lambda bitmap: None


@contextmanager
def asking(
    shards: DataFrame, count: int, tasks: int, unpack: Callable[..., Shard]
) -> Iterator[SearcherPool]:
    """Cache ``count`` shards across ``tasks`` tasks and yield a pool for querying them.

    A single shard is collected to the driver instead, which avoids a Spark job per request.

    Tasks deserialize one row at a time, and the session's Arrow batch size is reduced while the pool is open. Arrow
    functions reuse the Python workers that built the index, whereas an RDD would start a second set of workers.
    """

    def unpack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
        return (
            unpack(*(cell.as_py() for cell in row))
            for batch in batches
            for row in zip(*batch.columns)
        )

    if count <= 1:
        local_shards = list(unpack_shards(shards.toArrow().to_batches()))
        yield SearcherPool(
            lambda func, message, *_: pa.Table.from_batches(
                list(func(local_shards, message))
            ),
            1.0,
        )
        return

    def prune_cache(bitmap: np.ndarray) -> None:
        nonlocal active_df

        def filter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
            return (
                shard.extract(np.flatnonzero(shard.among(bitmap)))
                for shard in _restored(batches)
            )

        if active_df is not full_df:
            active_df.unpersist()
        # Always prune from the full index to keep the lineage short and recomputation fast after an executor is lost.
        active_df = _cache_shards(full_df, filter_shards)

    def query_shards(
        func: Callable, message: object, schema: str, max_candidates: int
    ) -> pa.Table:
        broadcast = shards.sparkSession.sparkContext.broadcast(message)
        try:
            rows = active_df.mapInArrow(
                lambda batches: func(_restored(batches), broadcast.value), schema
            )
            if max_candidates * count > _CANDIDATES_AT_ONCE:
                # The session's shuffle partition count is sized for the corpus and far too high for per-step results.
                rows = (
                    derive(rows.repartitionById(tasks, "seed"), place=_RANK_EXPR)
                    .filter("place <= page")
                    .drop("place")
                )
            return rows.toArrow()
        finally:
            broadcast.destroy()

    with _use_small_batches(shards.sparkSession):
        active_df = full_df = _cache_shards(shards, unpack_shards)
        try:
            yield SearcherPool(query_shards, -(-count // tasks) / count, prune_cache)
        finally:
            active_df.unpersist()
            full_df.unpersist()
            pa.default_memory_pool().release_unused()


def fill_windows(
    searchers: SearcherPool,
    documents: int,
    total_tokens: int,
    num_chains: int,
    window: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield each document's number, chain and token offset within that chain. The smallest IDs seed the chains."""
    if not documents:
        return
    unused = np.ones(documents, bool)
    [(seeds, sizes)] = _fetch_result_pages(
        searchers, [np.empty(0, np.int64)], np.array([num_chains]), np.packbits(unused)
    )
    seeds, sizes, chain_tokens = seeds.copy(), sizes.copy(), sizes.tolist()
    unused[seeds] = False
    yield from ((seed, chain, 0) for chain, seed in enumerate(seeds.tolist()))
    pages = np.full(len(seeds), _LEAST_PAGE)
    pruned_tokens = 0
    wasted_scan_tokens = 0
    while unused.any():
        # Pruning requires a full index scan, so defer it until scanning placed documents has cost as much.
        wasted_scan_tokens += sum(chain_tokens) - pruned_tokens
        if wasted_scan_tokens >= total_tokens:
            retain_mask = unused.copy()
            retain_mask[seeds] = True
            searchers.keep(np.packbits(retain_mask))
            pruned_tokens = sum(chain_tokens)
            wasted_scan_tokens = 0
        results = _offers(
            searchers, seeds.copy(), sizes.copy(), pages.copy(), np.packbits(unused)
        )
        for chain, (numbers, tokens) in enumerate(results):
            # An empty window first takes a single document, which becomes its seed.
            target_tokens = chain_tokens[chain] + (-chain_tokens[chain] % window or 1)
            stop_rank = len(numbers)
            for rank in np.flatnonzero(unused[numbers]):
                number = int(numbers[rank])
                yield number, chain, chain_tokens[chain]
                unused[number] = False
                chain_tokens[chain] += int(tokens[rank])
                if chain_tokens[chain] >= target_tokens:
                    seeds[chain], sizes[chain], stop_rank = number, tokens[rank], rank
                    break
            pages[chain] = min(max(3 * stop_rank, _LEAST_PAGE), _LARGEST_PAGE)


@contextmanager
def _use_small_batches(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_value)


def _cache_shards(
    rows: DataFrame, read_shards: Callable[[Iterable[pa.RecordBatch]], Iterator[Shard]]
) -> DataFrame:
    """Read and coalesce the shards in each partition, then cache them as one serialized shard per row."""

    def serialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's pool would otherwise hold the memory used for tokenization while NumPy runs the search.
        pa.default_memory_pool().release_unused()
        return (
            pa.record_batch({"shard": [shard.to_bytes()]})
            for shard in _coalesce_shards(read_shards(batches))
        )

    return rows.mapInArrow(serialize_shards, "shard binary").persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _restored(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    return (
        Shard.from_bytes(cell.as_buffer())
        for batch in batches
        for cell in batch["shard"]
    )


def _coalesce_shards(shards: Iterable[Shard]) -> Iterator[Shard]:
    buffer = []
    for shard in shards:
        buffer.append(shard)
        if (
            sum(len(buffered.index.rows) + len(buffered.doc_ids) for buffered in buffer)
            >= _JOINED_POSTINGS
        ):
            yield Shard.joined(buffer)
            buffer = []
    if buffer:
        yield Shard.joined(buffer)


def _offers(
    searchers: SearcherPool,
    seeds: np.ndarray,
    sizes: np.ndarray,
    pages: np.ndarray,
    unused: np.ndarray,
) -> Iterator[tuple]:
    """Yield the result page for each seed, fetching in batches. ``sizes`` holds the seeds' token counts."""
    for batch in _batch_chains(np.arange(len(seeds)), sizes, _SEED_TOKENS_PER_BATCH):
        result = searchers.ask(_lookup_terms, np.sort(seeds[batch]), _TERMS_SCHEMA, 0)
        terms = {
            number.as_py(): ids.values.to_numpy()
            for number, ids in zip(result["number"], result["terms"])
        }
        for chains in _batch_chains(batch, pages[batch], _CANDIDATES_AT_ONCE):
            yield from _fetch_result_pages(
                searchers,
                [terms[seed] for seed in seeds[chains].tolist()],
                pages[chains],
                unused,
            )


def _batch_chains(
    chains: np.ndarray, loads: np.ndarray, batch_limit: int
) -> list[np.ndarray]:
    return np.split(
        chains, np.flatnonzero(np.diff((loads.cumsum() - 1) // batch_limit)) + 1
    )


def _fetch_result_pages(
    searchers: SearcherPool,
    queries: list[np.ndarray],
    pages: np.ndarray,
    unused: np.ndarray,
) -> list[tuple]:
    """Return the document numbers and token counts of the top unused documents for each query."""
    message = (
        InvertedIndex.invert(queries).arrays(),
        pages,
        _depths(pages, searchers.share),
        unused,
    )
    hits = searchers.ask(_search, message, _CANDIDATES_SCHEMA, int(pages.sum()))
    top_hits = _merge_candidates(
        [{name: hits[name].to_numpy() for name in hits.column_names}], pages
    )
    bounds = pairwise(np.searchsorted(top_hits["seed"], np.arange(len(queries) + 1)))
    results = [
        (top_hits["number"][start:end], top_hits["tokens"][start:end])
        for start, end in bounds
    ]
    if len(truncated := np.unique(top_hits["seed"][top_hits["cut"]])):
        refetched = _fetch_result_pages(
            replace(searchers, share=1.0),
            [queries[seed] for seed in truncated],
            pages[truncated],
            unused,
        )
        for seed, result in zip(truncated, refetched):
            results[seed] = result
    return results


def _depths(pages: np.ndarray, share: float) -> np.ndarray:
    """Return the per-task candidate limit for each page: the expected count plus a margin that is rarely exceeded."""
    expected = pages * share
    return np.minimum(
        pages,
        np.ceil(expected + 4 * np.sqrt(expected * (1 - share))).astype(np.int64) + 4,
    )


def _lookup_terms(
    shards: Iterable[Shard], numbers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for shard in shards:
        if len(rows := np.flatnonzero(np.isin(shard.numbers, numbers))):
            terms = pa.array(shard.index.terms_of(rows), pa.list_(pa.int64()))
            yield pa.record_batch({"number": shard.numbers[rows], "terms": terms})


def _search(shards: Iterable[Shard], message: tuple) -> Iterator[pa.RecordBatch]:
    """Yield the top unused documents for each query, up to its search depth.

    The hit at the depth limit is flagged ``cut`` (possibly truncated) if the page size exceeds that depth.
    """
    queries, pages, depths, unused = message
    query_index = InvertedIndex(*queries)
    parts = []
    num_pending = 0
    # Once a top-k list is full, scores below its last entry cannot qualify.
    thresholds = np.full(len(depths), -np.inf)
    for index, metadata in _merge_indexes(
        _prune_shard(shard, unused, thresholds.min()) for shard in shards
    ):
        rows = np.flatnonzero(metadata["wanted"])
        rows = rows[np.lexsort((metadata["number"][rows], metadata["doc_id"][rows]))]
        penalties = metadata["penalty"][rows]
        for block, scores in index.scores(query_index, rows):
            if penalties.any():
                scores -= penalties
            seeds, columns = _select_top_cells(scores, depths[block], thresholds[block])
            hits = {
                "seed": (block.start + seeds).astype(np.int32),
                "score": scores[seeds, columns],
            }
            parts.append(
                hits
                | {
                    name: metadata[name][rows[columns]]
                    for name in ("number", "doc_id", "tokens")
                }
            )
            num_pending += len(seeds)
        if 2 * num_pending > depths.sum():
            parts, num_pending = [top_hits := _merge_candidates(parts, depths)], 0
            is_last = _is_last_on_page(top_hits["seed"], depths)
            thresholds[top_hits["seed"][is_last]] = top_hits["score"][is_last]
    if parts:
        top_hits = _merge_candidates(parts, depths)
        is_truncated = (
            _is_last_on_page(top_hits["seed"], depths)
            & (depths < pages)[top_hits["seed"]]
        )
        yield pa.record_batch(
            top_hits | {"page": pages[top_hits["seed"]], "cut": is_truncated}
        )


def _prune_shard(
    shard: Shard, unused: np.ndarray, threshold: float
) -> tuple[InvertedIndex, Texts]:
    """Return a weighted index of the unused documents that can score at least ``threshold``, plus document metadata."""
    penalties = _DUPLICATE_PENALTY * shard.copies
    is_eligible = shard.among(unused) & (
        shard.index.ceilings(shard.corpus) - penalties >= threshold
    )
    metadata = {
        "number": shard.numbers,
        "doc_id": shard.doc_ids,
        "tokens": shard.tokens,
    }
    index = shard.index.only(np.flatnonzero(is_eligible)).weighted(shard.corpus)
    return index, metadata | {"penalty": penalties, "wanted": is_eligible}


def _merge_indexes(
    parts: Iterable[tuple[InvertedIndex, Texts]],
) -> Iterator[tuple[InvertedIndex, Texts]]:
    indexes, metadata_parts = [], []

    def flush() -> tuple[InvertedIndex, Texts]:
        merged = InvertedIndex.joined(indexes), _concat_columns(metadata_parts)
        del indexes[:], metadata_parts[:]
        return merged

    for index, metadata in parts:
        indexes.append(index)
        metadata_parts.append(metadata)
        if (
            sum(len(buffered.rows) + len(buffered.lengths) for buffered in indexes)
            >= _POOLED_POSTINGS
        ):
            yield flush()
    if indexes:
        yield flush()


def _select_top_cells(
    scores: np.ndarray, pages: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of scores that may be in their row's top k. Ties favor earlier columns."""
    meets_threshold = scores >= thresholds[:, None]
    if np.count_nonzero(meets_threshold) <= 1.25 * pages.sum():
        return np.divmod(np.flatnonzero(meets_threshold), scores.shape[1])
    depths = np.minimum(pages, scores.shape[1])
    top_scores = np.sort(np.partition(scores, -depths.max())[:, -depths.max() :])
    thresholds = np.maximum(thresholds, top_scores[np.arange(len(top_scores)), -depths])
    seeds, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    ties = np.flatnonzero(scores[seeds, columns] == thresholds[seeds])
    excess_ties = ties[~_is_on_page(seeds[ties], pages)]
    return np.delete(seeds, excess_ties), np.delete(columns, excess_ties)


def _concat_columns(parts: Sequence[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _merge_candidates(parts: Sequence[Candidates], pages: np.ndarray) -> Candidates:
    candidates = _concat_columns(parts)
    order = pc.sort_indices(pa.table(candidates), _RANK_SORT_KEYS).to_numpy()
    order = order[_is_on_page(candidates["seed"][order], pages)]
    return {name: column[order] for name, column in candidates.items()}


def _is_last_on_page(seeds: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates that are the last entry of a full page."""
    return _is_on_page(seeds, pages) & ~_is_on_page(seeds, pages - 1)


def _is_on_page(seeds: np.ndarray, pages: np.ndarray) -> np.ndarray:
    counts = np.bincount(seeds, minlength=len(pages))
    return np.arange(len(seeds)) < (counts.cumsum() - counts + pages)[seeds]
