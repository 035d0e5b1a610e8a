"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., TODS 1979).

The leading bits of a text's hash key select a directory slot, which points to a bucket. Each bucket is a key
range processed by one task. The task chains texts with the same key and compares their bytes, so hash collisions
cannot affect the result. Splitting a bucket cannot separate copies of the same text, so such buckets get overflow
pages instead, which are distributed across tasks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project, union_all
from barloom.llm.frames import get_shuffle_partitions
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.scratch import materialize, scratch_folder

_ENTRY_BYTES = 32
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKET_BYTES = 64 * 2**10
# A text counts for at most 1/N of a bucket's capacity, so a few huge texts cannot keep doubling the directory.
_MIN_KEYS_PER_BUCKET = 8


@dataclass(frozen=True)
class HashIndex:
    """A persisted index with a ``directory`` of ``2 ** depth`` slots (empty ones omitted) and one entry per document."""

    depth: int
    directory: DataFrame
    entries: DataFrame

    def duplicate_groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document."""
        content_window = "OVER (PARTITION BY key, witness)"
        cross_page_groups_df = project(
            self.entries.filter("witness IS NOT NULL"),
            "key",
            "page",
            "link",
            keep_id=f"max(keep_id) {content_window}",
            group_size=f"sum(group_size) {content_window}",
        )
        overflow_df = self.entries.filter("pages > 1").drop("keep_id", "group_size")
        groups_df = union_all(
            [
                self.entries.filter("pages = 1"),
                overflow_df.join(cross_page_groups_df, ["key", "page", "link"]),
            ]
        )
        return groups_df.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )


def find_exact_duplicates(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Group documents with identical ``text`` and mark the one with the largest ``doc_id`` as ``kept``.

    ``text`` may be a SQL expression that normalizes the text. Null is treated as an empty string. Each input row
    produces one output row: repeated rows are all counted and get the same result, and a null ID ranks lowest.
    Other columns are ignored, and an empty corpus returns no rows.
    """
    return build_index(docs_df, text).duplicate_groups()


def build_index(
    docs_df: DataFrame,
    text: str = "text",
    path: str | None = None,
    bucket_bytes: int | None = None,
    key_bits: int = 62,
) -> HashIndex:
    """Build the corpus hash index and write it to a new folder ``path``, by default in the shared scratch space.

    The default ``bucket_bytes`` gives each shuffle partition a few buckets, which also bounds the directory
    size. The texts are shuffled only once.
    """
    path = path or scratch_folder(docs_df.sparkSession, "hash-index")
    keyed_df = project(
        docs_df, "doc_id", content=f"cast(coalesce({text}, '') AS binary)"
    )
    keyed_df = derive(
        keyed_df, key=f"shiftrightunsigned(xxhash64(content), {64 - key_bits})"
    )
    depth, directory_df = _build_directory(keyed_df, bucket_bytes, key_bits)
    directory_df = _write_and_reload(directory_df, f"{path}/directory")
    bucketed_df = derive(keyed_df, slot=f"shiftright(key, {key_bits - depth})").join(
        broadcast_if_small(directory_df), "slot"
    )
    partitioned_df = derive(
        bucketed_df, page="pmod(xxhash64(doc_id), pages)"
    ).repartition("bucket", "page")
    return HashIndex(
        depth,
        directory_df,
        _write_and_reload(_build_collision_chains(partitioned_df), f"{path}/entries"),
    )


def _build_directory(
    keyed_df: DataFrame, bucket_bytes: int | None, key_bits: int
) -> tuple[int, DataFrame]:
    """Double the directory until every bucket's distinct texts fit, splitting only buckets that exceed capacity."""
    size_expr = f"cast(length(content) AS bigint) + {_ENTRY_BYTES}"
    key_sizes_df = materialize(
        aggregate(
            keyed_df,
            ["key"],
            one_copy=f"max({size_expr})",
            all_copies=f"sum({size_expr})",
        ),
        "hash-keys",
    )
    distinct_bytes, total_bytes = (
        total or 1
        for total in key_sizes_df.selectExpr("sum(one_copy)", "sum(all_copies)").first()
    )
    target_bucket_bytes = total_bytes // (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(keyed_df)
    )
    capacity = bucket_bytes or max(_MIN_BUCKET_BYTES, target_bucket_bytes)

    depth = min(key_bits, max(0, math.ceil(math.log2(distinct_bytes / capacity))))
    pending_df, bucket_dfs = key_sizes_df, []
    while True:
        pending_df = derive(pending_df, prefix=f"shiftright(key, {key_bits - depth})")
        bucket_loads_df = aggregate(
            pending_df,
            ["prefix"],
            overfull=f"sum(least(one_copy, {capacity // _MIN_KEYS_PER_BUCKET})) > {capacity}",
            pages=f"greatest(1, sum(all_copies) DIV {capacity})",
        )
        bucket_loads_df = materialize(bucket_loads_df, "bucket-loads")
        bucket_dfs.append(
            derive(bucket_loads_df.filter("NOT overfull"), local_depth=str(depth))
        )
        overfull_df = bucket_loads_df.filter("overfull")
        if overfull_df.isEmpty():
            break
        pending_df = pending_df.join(overfull_df, "prefix", "left_semi")
        depth += 1

    buckets_df = derive(
        union_all(bucket_dfs), slots=f"shiftleft(1L, {depth} - local_depth)"
    )
    slot_expr = "explode(sequence(prefix * slots, (prefix + 1) * slots - 1))"
    return depth, project(
        buckets_df, "local_depth", "pages", bucket="prefix * slots", slot=slot_expr
    )


def _build_collision_chains(partitioned_df: DataFrame) -> DataFrame:
    """Assign each distinct byte string a collision chain position (``link``) within its key and page.

    In multi-page buckets, one row per link stores its bytes in ``witness`` so that links can be compared
    across pages.
    """
    chain_window = "OVER (PARTITION BY key, bucket, page ORDER BY content)"
    links_df = project(
        partitioned_df,
        "bucket",
        "page",
        "pages",
        "key",
        "doc_id",
        link=f"dense_rank() {chain_window}",
        witness=f"if(pages > 1 AND row_number() {chain_window} = rank() {chain_window}, content, NULL)",
        text_sha256="sha2(content, 256)",
    )
    link_window = "OVER (PARTITION BY key, bucket, page, link)"
    return derive(
        links_df,
        keep_id=f"max(doc_id) {link_window}",
        group_size=f"count(*) {link_window}",
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
