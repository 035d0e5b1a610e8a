"""Hamming-distance similarity join on 64-bit fingerprints using a Gray-order tree (Tang et al., EDBT 2015).

Neighbours in Gray order share most of their bits. Each tree node covers a contiguous range of fingerprints and
stores their common bits as a ``mask`` and a ``pattern``; deeper levels fix more bits. A pair of subtrees is pruned
when their common bits already differ by more than the maximum distance.

The upper levels are DataFrames whose leaves are equal-sized pages, regardless of fingerprint skew. Tasks build and
search the lower levels for each pair of pages.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, project
from barloom.sources.scratch import materialize

_FAN_OUT_BITS = 4
_PAGES_PER_TASK = 64
_PAIRS_PER_BATCH = 2**16
_PROBES_PER_BATCH = 2**16


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, page_size: int = 16384
) -> DataFrame:
    """Return edges (``node``, ``anchor``) spanning the connected components of fingerprints within ``max_distance``.

    The input must be materialized, with one ``node`` per distinct ``fingerprint``. Each task reduces its matching
    pairs to a spanning forest, so a dense cluster never emits all of its pairs.
    """
    pages_df = materialize(_build_pages(fingerprints_df, page_size), "gray-pages")
    pairs_df = materialize(
        _find_candidate_page_pairs(pages_df, max_distance), "near-pages"
    )
    distance_predicate = f"member -> bit_count((member.fingerprint ^ other.pattern) & other.mask) <= {max_distance}"
    members_df = pages_df.select("page", "members")
    probes_df = derive(
        pairs_df.join(members_df, "page"),
        visitors=f"filter(members, {distance_predicate})",
    )
    candidates_df = project(probes_df, "visitors", home="page", page="other.node").join(
        members_df, "page"
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _build_spanning_forest(_find_near_pairs(*probe_batch, max_distance))
                for probe_batch in _iter_probe_batches(batch)
            ]
            yield pa.record_batch(
                list(
                    _build_spanning_forest(
                        np.hstack([np.empty((2, 0), np.int64), *forests])
                    )
                ),
                ["node", "anchor"],
            )

    return candidates_df.mapInArrow(find_partition_edges, "node bigint, anchor bigint")


def _build_pages(fingerprints_df: DataFrame, page_size: int) -> DataFrame:
    """Split fingerprints into Gray-ordered pages, each with its bitwise AND (``all_bits``) and OR (``any_bits``)."""
    num_pages = max(1, math.ceil(fingerprints_df.count() / page_size))
    num_partitions = math.ceil(num_pages / _PAGES_PER_TASK)
    pages_per_partition = math.ceil(num_pages / num_partitions)
    ranked_df = derive(fingerprints_df, gray_rank="fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = derive(
            ranked_df, gray_rank=f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})"
        )
    ranked_df = derive(
        ranked_df.repartitionByRange(num_partitions, "gray_rank"),
        stretch="spark_partition_id()",
    )
    page_expr = f"stretch * {pages_per_partition} - 1 + ntile({pages_per_partition}) OVER (PARTITION BY stretch ORDER BY gray_rank)"
    members_expr = "sort_array(collect_list(struct(gray_rank, struct(fingerprint, node) AS member))).member"
    bit_aggs = {"all_bits": "bit_and(fingerprint)", "any_bits": "bit_or(fingerprint)"}
    return aggregate(
        derive(ranked_df, page=page_expr),
        ["stretch", "page"],
        members=members_expr,
        **bit_aggs,
    ).drop("stretch")


def _find_candidate_page_pairs(pages_df: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the tree top-down to find page pairs (``page <= other.node``) that may contain a match."""
    last_page = pages_df.selectExpr("max(page)").first()[0] or 1
    top_level = (last_page.bit_length() - 1) // _FAN_OUT_BITS
    bit_aggs = {
        "pattern": "bit_and(all_bits)",
        "mask": "~(bit_and(all_bits) ^ bit_or(any_bits))",
    }
    levels_df = derive(pages_df, level=f"explode(sequence(0, {top_level}))")
    nodes_df = aggregate(
        levels_df,
        ["level", f"shiftright(page, level * {_FAN_OUT_BITS}) AS node"],
        **bit_aggs,
    )
    nodes_df = project(
        nodes_df,
        "level",
        parent=f"shiftright(node, {_FAN_OUT_BITS})",
        child="struct(node, pattern, mask)",
    )
    nodes_df = materialize(nodes_df, "gray-nodes")

    min_distance_expr = (
        "bit_count((one.pattern ^ other.pattern) & one.mask & other.mask)"
    )
    pairs_df = project(
        nodes_df.filter(f"level = {top_level}"),
        one="child",
        other="struct(parent AS node)",
    )
    for level in range(top_level, -1, -1):
        for side in ("other",) if level == top_level else ("one", "other"):
            expanded_df = derive(pairs_df, parent=f"{side}.node").join(
                nodes_df.filter(f"level = {level}"), "parent"
            )
            pairs_df = derive(expanded_df, **{side: "child"}).select("one", "other")
        pairs_df = pairs_df.filter(
            f"one.node <= other.node AND {min_distance_expr} <= {max_distance}"
        )
    return project(pairs_df, "other", page="one.node")


def _iter_probe_batches(
    candidates: pa.RecordBatch,
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    """Yield batches of probe fingerprints in Gray order, each paired with the members of its target page."""
    pages = candidates["page"].to_numpy()
    order = np.lexsort((candidates["home"].to_numpy(), pages))
    for rows in np.split(order, np.flatnonzero(np.diff(pages[order])) + 1):
        probes = candidates["visitors"].take(rows).flatten()
        for start in range(0, len(probes), _PROBES_PER_BATCH):
            yield probes[start : start + _PROBES_PER_BATCH], candidates["members"][
                rows[0]
            ].values


class _TrieNodes(NamedTuple):
    """A binary trie. Internal nodes have children ``first_child`` and ``first_child + 1``; leaf masks are all ones."""

    pattern: np.ndarray
    mask: np.ndarray
    first_row: np.ndarray
    first_child: np.ndarray


def _build_trie(codes: np.ndarray, root_offsets: list[int]) -> _TrieNodes:
    """Split the ranges at ``root_offsets`` on their highest differing bit. Each must be distinct and Gray-ordered."""
    flipped_bits = np.append(codes[1:] ^ codes[:-1], np.uint64(0))
    rows = np.arange(len(codes))
    sizes = np.diff(root_offsets, append=len(codes))
    levels, num_nodes = [], 0
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        pattern = np.bitwise_and.reduceat(codes[rows], starts)
        varying_bits = np.bitwise_or.reduceat(codes[rows], starts) ^ pattern
        is_internal = sizes > 1
        node_ids = num_nodes + np.arange(len(sizes))
        num_nodes += len(sizes)
        levels.append(
            (
                pattern,
                ~varying_bits,
                rows[starts],
                np.where(
                    is_internal, num_nodes + 2 * np.cumsum(is_internal) - 2, node_ids
                ),
            )
        )

        rows = rows[np.repeat(is_internal, sizes)]
        varying_bits = varying_bits[is_internal]
        sizes = sizes[is_internal]
        row_varying_bits = np.repeat(varying_bits, sizes)
        is_child_end = (row_varying_bits & flipped_bits[rows]) > (
            row_varying_bits & ~flipped_bits[rows]
        )
        is_child_end[np.cumsum(sizes) - 1] = True
        sizes = np.diff(np.flatnonzero(is_child_end), prepend=-1)
    return _TrieNodes(*map(np.concatenate, zip(*levels)))


def _find_near_pairs(
    probes: pa.StructArray, targets: pa.StructArray, max_distance: int
) -> np.ndarray:
    """Return node pairs within ``max_distance`` as a 2 x N array, descending the two tries alternately, depth first."""
    combined = pa.concat_arrays([probes, targets.cast(probes.type)])
    nodes = _build_trie(
        combined.field("fingerprint").to_numpy().view(np.uint64), [0, len(probes)]
    )
    is_internal = ~nodes.mask != 0
    stack = [(np.array([0]), np.array([1]))]
    matches = []
    while stack:
        left, right = stack.pop()
        differing_bits = (
            (nodes.pattern[left] ^ nodes.pattern[right])
            & nodes.mask[left]
            & nodes.mask[right]
        )
        within_distance = np.flatnonzero(
            np.bitwise_count(differing_bits) <= max_distance
        )
        left = left[within_distance]
        right = right[within_distance]
        left_is_internal = is_internal[left]
        needs_expansion = left_is_internal | is_internal[right]
        matches.append(np.stack([left[~needs_expansion], right[~needs_expansion]]))
        children = np.concatenate(
            [
                nodes.first_child[left[needs_expansion]],
                nodes.first_child[left[left_is_internal]] + 1,
            ]
        )
        paired_nodes = np.concatenate([right[needs_expansion], right[left_is_internal]])
        for start in range(0, len(children), _PAIRS_PER_BATCH):
            stack.append(
                (
                    paired_nodes[start : start + _PAIRS_PER_BATCH],
                    children[start : start + _PAIRS_PER_BATCH],
                )
            )
    return combined.field("node").to_numpy()[nodes.first_row[np.hstack(matches)]]


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])
