"""Encode batches of text as token IDs using a Hugging Face ``tokenizers`` file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barloom.llm.batches import chunk_texts

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 32 * 2**20
_TEXTS_PER_BATCH = 256
_WORDS_PER_BATCH = 512
_MARKER = "~"
_PROBE_TEXT = " It's  one,\ttwo\n\nThree 42\r\n¿Qué?\v\u0301x\f(end) "


class TokenEncoder:
    """A tokenizer that is serialized to the executors, so only the driver needs the tokenizer file.

    Special tokens are not added, and any that appear in the input are treated as plain text. If the tokenizer encodes
    whitespace-separated words independently, each distinct word is encoded once and stored in a size-bounded cache.
    """

    def __init__(self, path: str | os.PathLike):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text, treating nulls as empty strings."""
        texts = texts.fill_null("").cast(pa.string())
        probe_ids, *per_word_ids = self._encode_each(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        return (
            self._encode_by_word(chunk_texts(texts))
            if probe_ids == sum(per_word_ids, [])
            else self._encode_each(texts)
        )

    def _encode_by_word(self, texts: pa.ChunkedArray) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.list_flatten(words).dictionary_encode().combine_chunks()
        word_ids = self._recall_or_encode(dict_encoded.dictionary)
        bounds = word_ids.offsets.to_numpy()
        ids = word_ids.values.to_numpy()
        word_counts = [len(chunk.flatten()) for chunk in words.chunks]
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk, word_indices in zip(
            words.chunks,
            np.split(dict_encoded.indices.to_numpy(), np.cumsum(word_counts)),
        ):
            token_counts = bounds[word_indices + 1] - bounds[word_indices]
            offsets = np.concatenate([[0], token_counts.cumsum()])
            token_indices = np.repeat(
                bounds[word_indices] - offsets[:-1], token_counts
            ) + np.arange(offsets[-1])
            parts.append(
                pa.ListArray.from_arrays(
                    offsets[chunk.offsets.to_numpy()], ids[token_indices]
                )
            )
        return pa.concat_arrays(parts)

    def _recall_or_encode(self, distinct_words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._words, distinct_words)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        new_words = distinct_words.take(cache_misses)
        batches = (
            new_words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(cache_misses), _WORDS_PER_BATCH)
        )
        word_ids = pa.concat_arrays(
            [
                self._word_ids.filter(indices.is_valid()),
                *map(self._encode_together, batches),
            ]
        )
        if self._words.nbytes + self._word_ids.nbytes < _REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, word_ids[len(cache_hits) :]]
            )
        return word_ids.take(np.concatenate([cache_hits, cache_misses]).argsort())

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string, which is cheaper than encoding them separately.

        Falls back to per-word encoding if the delimiter is not a single token or a word also produces its ID.
        """
        text = f" {_MARKER} ".join([*words.to_numpy(zero_copy_only=False), ""])
        encodings = self._tokenizer.encode_batch_fast(
            [_MARKER, text], add_special_tokens=False
        )
        delimiter_ids, ids = (
            np.array(encoding.ids, np.uint32) for encoding in encodings
        )
        if len(delimiter_ids) != 1 or len(
            word_ends := np.flatnonzero(ids == delimiter_ids)
        ) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            ids[ids != delimiter_ids],
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = (
                texts[start : start + _TEXTS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)
