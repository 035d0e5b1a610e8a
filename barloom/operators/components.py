"""Connected components using alternating star operations (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, project
from barloom.operators.sizing import hash_table_bytes, choose_join_strategy
from barloom.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``anchor``, the smallest node in its component. Anchors have no row.

    Every edge is directed from the larger node to the smaller. The number of iterations is logarithmic in the
    longest path length, and no step collects a node's full adjacency list.
    """
    endpoints = f"{src_col}, {dst_col}"
    links = project(
        edges.filter(f"{src_col} <> {dst_col}"),
        node=f"greatest({endpoints})",
        anchor=f"least({endpoints})",
    )
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_compress_paths(links).distinct(), "links")
        links = materialize(_merge_anchors(links).distinct(), "links")
    return links


def _get_min_anchors(links: DataFrame, join_key: str) -> DataFrame:
    """Return each node's smallest anchor. The result is a subset of ``links``, whose size gives an upper bound."""
    min_anchors = aggregate(links, [f"node AS {join_key}"], lowest="min(anchor)")
    return choose_join_strategy(min_anchors, at_most=hash_table_bytes(links))[0]


def _compress_paths(links: DataFrame) -> DataFrame:
    joined = links.join(_get_min_anchors(links, "anchor"), "anchor", "left")
    return project(joined, "node", anchor="coalesce(lowest, anchor)")


def _merge_anchors(links: DataFrame) -> DataFrame:
    joined = links.join(_get_min_anchors(links, "node"), "node")
    return project(joined, node="if(anchor = lowest, node, anchor)", anchor="lowest")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has an anchor appears in exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, anchor, false) AS (member, anchored)"
    )
    node_flags = aggregate(
        endpoints, ["member"], tangled="bool_or(anchored) AND count(*) > 1"
    )
    return node_flags.filter("tangled").isEmpty()
