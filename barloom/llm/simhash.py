"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Fingerprints are deduplicated before comparison, so even a very large group of exact duplicates needs only one
index entry.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barloom.functions.expressions import aggregate, project
from barloom.llm.frames import unwrap_columns, wrap_columns
from barloom.llm.gray_index import find_spanning_edges
from barloom.llm.hot_keys import HotKeys
from barloom.operators.components import connected_components
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, including repeats.
    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. A text that is null or has no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        packed = b"".join(
            _compute_simhash(value.as_py(), shingle_words) for value in encoded
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = 16384,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest ID in the connected component. All texts without words match each other.
    Each input row produces one output row. Each ID is expected to identify a single text; a row with a null ID
    joins its fingerprint's component but never connects components. Other columns are ignored, and an empty corpus
    produces no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_df = aggregate(
        fingerprints,
        ["fingerprint"],
        node="cast(min(doc_id) AS bigint)",
        copies="count(*)",
    )
    distinct_df = materialize(distinct_df, "nodes")
    nodes = distinct_df.drop("copies").dropna()
    labels = connected_components(
        find_spanning_edges(nodes, max_distance, page_size), "node", "anchor"
    )
    components = project(
        nodes.join(labels, "node", "left"),
        "fingerprint",
        component_id="coalesce(anchor, node)",
    )
    hot_keys = HotKeys(distinct_df, ["fingerprint"], "copies")
    labeled_df = hot_keys.join(
        fingerprints, materialize(components, "components"), "doc_id", "left"
    )
    return labeled_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping the original row with the smallest ``doc_id`` in each component.

    If several rows share that ID and text, one is chosen deterministically. All rows with a null ID are kept.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_flags = aggregate(
        components,
        ["doc_id"],
        surplus="bool_or(doc_id <> component_id)",
        repeated="count(*) > 1",
    )
    flagged_ids = materialize(id_flags.filter("surplus OR repeated"), "near-copies")
    wrapped_df = wrap_columns(docs, doc_id="doc_id")
    unique_df = wrapped_df.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    ).select("original")
    duplicate_ids = flagged_ids.filter("NOT surplus").select("doc_id")
    if duplicate_ids.isEmpty():
        return unwrap_columns(unique_df)
    duplicates_df = wrapped_df.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
    )
    deduped_df = aggregate(
        duplicates_df,
        ["doc_id", "original.text"],
        original="min_by(original, xxhash64(to_json(original)))",
    )
    return unwrap_columns(unique_df.union(deduped_df.select("original")))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - len(batch)
    return np.packbits(bit_weights > 0).tobytes()
