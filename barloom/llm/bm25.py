"""A BM25 inverted index shard that scores documents using corpus-wide statistics.

A term is a hashed token: a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barloom.llm.batches import chunk_texts

_TERM_BITS = 36
_ENTRY_BITS = 63 - _TERM_BITS
_K1, _B = 1.2, 0.75
# Multiples of this unit sum exactly in any order, so identical documents get identical scores on every shard.
_WEIGHT_UNIT = 2.0**-32
_CELLS_PER_BATCH = 2**21
_SCORES_AT_ONCE = 2**19
_STRIPS_PER_BATCH = 2**19
# Approximate number of cells a matrix multiplication processes in the time it takes to accumulate one posting.
_CELLS_PER_POSTING = 60
# Postings are fetched in fixed-size blocks (strips). Fetching a strip costs about the same as fetching one posting.
_STRIP_SIZE = 8
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Odd multipliers with well-mixed bits, taken from SplitMix64.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide counts. ``frequencies`` holds the document frequency of each of a shard's terms, in term order."""

    documents: int
    words: int
    frequencies: np.ndarray

    def idf(self) -> np.ndarray:
        return np.log1p(
            (self.documents - self.frequencies + 0.5) / (self.frequencies + 0.5)
        )


@dataclass(frozen=True)
class Terms:
    """The concatenated ``terms`` of a batch of texts, with each text's token count in ``lengths``."""

    terms: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize texts in bulk, hashing each token from its length and its first and last eight bytes."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        padding = b" " * 8
        buffer = b" ".join([padding, *encoded, padding]).translate(_NORMALIZATION_TABLE)
        boundaries = np.flatnonzero(np.diff(np.frombuffer(buffer, np.uint8) != 32)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        sizes = (ends - starts).astype(np.uint64)
        windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
        unused_bits = 64 - 8 * np.minimum(sizes, 8)
        hashes = (windows[starts] << unused_bits) * _HASH_MULTIPLIERS[0] + (
            windows[ends - 8] >> unused_bits
        ) * _HASH_MULTIPLIERS[1]
        hashes = (hashes ^ (hashes >> 32) ^ sizes) * _HASH_MULTIPLIERS[2]
        text_ends = len(padding) + np.cumsum([len(text) + 1 for text in encoded])
        return cls(
            (hashes >> (64 - _TERM_BITS)).view(np.int64),
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, term and term frequency of each distinct (row, term) pair, ordered by row."""
        rows = np.repeat(np.arange(len(self.lengths)) << _TERM_BITS, self.lengths)
        pairs, counts = np.unique(rows | self.terms, return_counts=True)
        return pairs >> _TERM_BITS, pairs & (2**_TERM_BITS - 1), counts


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists for the sorted ``terms``, stored as flat ``rows`` and ``weights`` with list lengths in ``sizes``.

    ``lengths`` holds each document's token count. Weights are raw term frequencies until ``weighted`` is applied.
    """

    terms: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "InvertedIndex":
        parts = []
        for tokens in map(Terms.of, chunk_texts(texts).chunks):
            rows, terms, counts = tokens.counted()
            parts.append(
                (
                    np.bincount(rows, minlength=len(tokens.lengths)),
                    terms,
                    counts,
                    tokens.lengths,
                )
            )
        return cls._sorted(*map(np.concatenate, zip(*parts)))

    @classmethod
    def invert(cls, queries: list[np.ndarray]) -> "InvertedIndex":
        """Build an index of queries, each given as an array of distinct terms."""
        sizes = np.array([len(query) for query in queries])
        return cls._sorted(
            sizes, np.concatenate(queries), np.ones(sizes.sum(), np.uint8), sizes
        )

    @classmethod
    def joined(cls, indexes: Sequence["InvertedIndex"]) -> "InvertedIndex":
        """Merge several indexes, renumbering their documents in input order."""
        if len(indexes) == 1:
            return indexes[0]
        terms, sizes, rows, weights, lengths = map(
            np.concatenate, zip(*(index.arrays() for index in indexes))
        )
        row_offsets = np.cumsum(
            [0, *(len(index.lengths) for index in indexes[:-1])],
            dtype=np.min_scalar_type(len(lengths)),
        )
        rows = rows + np.repeat(row_offsets, [len(index.rows) for index in indexes])
        term_indices = np.flatnonzero(sizes)
        term_indices = term_indices[terms[term_indices].argsort(kind="stable")]
        terms, sizes, ends = (
            terms[term_indices],
            sizes[term_indices],
            sizes.cumsum()[term_indices],
        )
        postings = _expand_ranges(ends - sizes, sizes)
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        return cls(
            terms[starts],
            np.add.reduceat(sizes, starts),
            rows.take(postings),
            weights.take(postings),
            lengths,
        )

    @classmethod
    def _sorted(
        cls,
        sizes: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        lengths: np.ndarray,
    ) -> "InvertedIndex":
        keys = np.sort(terms << _ENTRY_BITS | np.arange(len(terms)))
        order = keys & (2**_ENTRY_BITS - 1)
        keys >>= _ENTRY_BITS
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        rows = np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )[order]
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))[order]
        return cls(
            keys[starts],
            np.diff(starts, append=len(keys)).astype(np.int32),
            rows,
            counts,
            lengths,
        )

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.terms, self.sizes, self.rows, self.weights, self.lengths

    def weighted(self, stats: CorpusStatistics) -> "InvertedIndex":
        """Return an index with the term frequencies replaced by BM25 weights."""
        relative_lengths = self.lengths * (stats.documents / max(stats.words, 1))
        weights = self.weights * (_K1 + 1)
        weights /= self.weights + (_K1 * (1 - _B + _B * relative_lengths))[self.rows]
        weights *= np.repeat(stats.idf() / _WEIGHT_UNIT, self.sizes)
        weights = np.rint(weights, out=weights) * _WEIGHT_UNIT
        return InvertedIndex(
            self.terms, self.sizes, self.rows, weights.astype(np.float32), self.lengths
        )

    def ceilings(self, stats: CorpusStatistics) -> np.ndarray:
        """Return an upper bound on each document's score for any query."""
        return self.lengths * ((_K1 + 1) * np.log1p(stats.documents))

    def only(self, rows: np.ndarray) -> "InvertedIndex":
        """Filter the postings to ``rows``, preserving the vocabulary and document numbering."""
        mask = self._belong_to(rows)
        if mask.all():
            return self
        postings = np.flatnonzero(mask)
        sizes = np.diff(np.append(False, mask).cumsum(dtype=np.int32)[self._bounds])
        return InvertedIndex(
            self.terms,
            sizes,
            self.rows.take(postings),
            self.weights.take(postings),
            self.lengths,
        )

    def extract(self, rows: np.ndarray) -> "InvertedIndex":
        """Build a sub-index of ``rows`` (sorted ascending), renumbering them and dropping empty posting lists."""
        subset = self.only(rows)
        term_indices = np.flatnonzero(subset.sizes)
        row_mapping = np.zeros(len(self.lengths), np.min_scalar_type(len(rows)))
        row_mapping[rows] = np.arange(len(rows))
        counts = subset.weights.astype(
            np.min_scalar_type(subset.weights.max(initial=0)), copy=False
        )
        return InvertedIndex(
            subset.terms[term_indices],
            subset.sizes[term_indices],
            row_mapping.take(subset.rows),
            counts,
            self.lengths[rows],
        )

    def terms_of(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return the distinct terms of each document in ``rows``, which must be sorted ascending."""
        postings = np.flatnonzero(self._belong_to(rows))
        terms = self.terms[np.searchsorted(self.sizes.cumsum(), postings, side="right")]
        posting_rows = self.rows[postings]
        order = posting_rows.argsort(kind="stable")
        return np.split(terms[order], np.searchsorted(posting_rows[order], rows[1:]))

    def scores(
        self, queries: "InvertedIndex", rows: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Score ``rows`` on all query terms, yielding a query slice and a query-by-document matrix per batch.

        Terms shared by many queries and documents use dense matrix multiplication; the rest are summed per posting.
        """
        if not len(rows):
            return
        terms, term_bounds = queries._by_text
        subset = self.only(rows)
        num_queries = len(queries.lengths)
        nonempty = np.flatnonzero(subset.sizes)
        query_term_indices = np.searchsorted(queries.terms, subset.terms[nonempty])
        is_shared = (
            np.append(queries.terms, -1)[query_term_indices] == subset.terms[nonempty]
        )
        term_indices = nonempty[is_shared]
        query_term_indices = query_term_indices[is_shared]
        costs = (
            queries.sizes[query_term_indices].astype(np.int64)
            * subset.sizes[term_indices]
        )
        dense = np.flatnonzero(
            (queries.sizes[query_term_indices] > 1)
            & (costs * _CELLS_PER_POSTING > num_queries * len(rows))
        )
        dense = dense[
            np.argsort(-costs[dense])[: _CELLS_PER_BATCH // max(num_queries, len(rows))]
        ]
        columns, weights, counts = subset._strips(np.delete(term_indices, dense), rows)
        query_matrix = queries._matrix(
            query_term_indices[dense], np.arange(num_queries), queries.weights.dtype
        ).T
        doc_matrix = subset._matrix(term_indices[dense], rows, np.float64)

        strip_counts = np.zeros(len(queries.terms), np.int32)
        strip_counts[np.delete(query_term_indices, dense)] = counts
        strip_offsets = strip_counts.cumsum(dtype=np.int32) - strip_counts
        sizes = strip_counts[terms]
        bounds = np.cumsum(
            [
                0,
                *(
                    sizes[low:high].sum()
                    for low, high in pairwise(term_bounds.tolist())
                ),
            ]
        )
        batch_ids = (
            np.arange(num_queries) * len(rows) // _SCORES_AT_ONCE
            + bounds[:-1] // _STRIPS_PER_BATCH
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, num_queries]
        ):
            scores = query_matrix[start:end].astype(np.float64) @ doc_matrix
            term_slice = slice(term_bounds[start], term_bounds[end])
            batch_strips = _expand_ranges(
                strip_offsets.take(terms[term_slice]), sizes[term_slice]
            )
            for query_scores, (low, high) in zip(
                scores, pairwise((bounds[start : end + 1] - bounds[start]).tolist())
            ):
                query_strips = batch_strips[low:high]
                posting_columns = columns.take(query_strips, 0).ravel()
                posting_weights = weights.take(query_strips, 0).ravel()
                np.add.at(
                    query_scores,
                    posting_columns.astype(np.intp),
                    posting_weights.astype(np.float64),
                )
            yield slice(start, end), scores

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.append(0, self.sizes.cumsum())

    @cached_property
    def _by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """The forward index: indices into ``terms`` grouped by document, and the offsets delimiting each document."""
        term_indices = np.repeat(
            np.arange(len(self.terms), dtype=np.int32), self.sizes
        )[self.rows.argsort(kind="stable")]
        return term_indices, np.append(
            0, np.bincount(self.rows, minlength=len(self.lengths)).cumsum()
        )

    def _belong_to(self, rows: np.ndarray) -> np.ndarray:
        row_mask = np.zeros(len(self.lengths), bool)
        row_mask[rows] = True
        return row_mask.take(self.rows)

    def _postings(
        self, term_indices: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document's position in ``rows`` and the weight for each posting of the given terms."""
        columns = np.zeros(len(self.lengths), self.rows.dtype)
        columns[rows] = np.arange(len(rows))
        postings = _expand_ranges(self._bounds[term_indices], self.sizes[term_indices])
        return columns.take(self.rows.take(postings)), self.weights.take(postings)

    def _matrix(
        self, term_indices: np.ndarray, rows: np.ndarray, kind: np.dtype | type
    ) -> np.ndarray:
        """Build a dense term-document weight matrix for the given terms, with one column per entry in ``rows``."""
        columns, weights = self._postings(term_indices, rows)
        matrix = np.zeros((len(term_indices), len(rows)), kind)
        matrix[
            np.repeat(np.arange(len(term_indices)), self.sizes[term_indices]), columns
        ] = weights
        return matrix

    def _strips(
        self, term_indices: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``_postings`` of the given terms as zero-padded strips, plus the strip count per term."""
        counts = -(-self.sizes[term_indices] // _STRIP_SIZE)
        positions = _expand_ranges(
            (counts.cumsum() - counts) * _STRIP_SIZE, self.sizes[term_indices]
        )
        columns, weights = (
            np.zeros(counts.sum() * _STRIP_SIZE, dtype)
            for dtype in (self.rows.dtype, np.float32)
        )
        columns[positions], weights[positions] = self._postings(term_indices, rows)
        return (
            columns.reshape(-1, _STRIP_SIZE),
            weights.reshape(-1, _STRIP_SIZE),
            counts,
        )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    indices = np.repeat(starts - sizes.cumsum() + sizes, sizes)
    indices += np.arange(len(indices))
    return indices
