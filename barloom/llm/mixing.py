"""Weighted source mixing into shuffled output shards.

Each source is treated as a randomly ordered stream of documents, repeated until it reaches its target and split
into fixed-size blocks. A splitting tree allocates each source's block quota across shards, the shards take
disjoint ranges of a permutation of those blocks, and documents are shuffled within each shard. Planning uses
only document sizes; the texts are joined in at the end.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, project, union_all
from barloom.llm.frames import (
    get_shuffle_partitions,
    exclusive_prefix_sum,
    unwrap_columns,
    wrap_columns,
)
from barloom.llm.hot_keys import HotKeys
from barloom.llm.splitting_tree import split_quotas
from barloom.sources.literals import literal_frame
from barloom.sources.scratch import materialize

# Targets are computed in a single task and broadcast, and every splitting tree node stores one value per source.
MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROW_KEY = ["id_hash", "content_hash"]
_DOCUMENT_KEY = [*_ROW_KEY, "repeat"]
_REPEATS_PER_RUN = 2**12
_RANGES_PER_PARTITION = 4
# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """Mixing options. ``budget`` is the mix size as a multiple of the corpus size; ``max_epochs`` caps repetition.

    The output has at least ``min_shards`` shards, and more if they would otherwise exceed ``shard_words``.
    """

    source: str = "source"
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    min_shards: int = 256
    shard_words: int = 2**24
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: ``sizes`` of distinct rows, per-source ``targets``, and shard ``placements`` of document copies."""

    rows: DataFrame
    sizes: DataFrame
    targets: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return per-document usage: ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``shards``."""
        doc_shards = aggregate(
            self.placements, _DOCUMENT_KEY, shards="sort_array(collect_list(shard))"
        )
        stats = derive(
            _explode_duplicates(self.sizes).join(doc_shards, _DOCUMENT_KEY, "left"),
            shards="coalesce(shards, array())",
        )
        stats = derive(_with_targets(stats, self.targets), taken="size * size(shards)")
        return stats.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "shards"
        )

    def documents(self, labelled: bool = True) -> DataFrame:
        """Return one input row per sampled copy, shuffled within shards. ``labelled`` adds ``epoch`` and ``shard``."""
        row_number = (
            f"row_number() OVER (PARTITION BY {', '.join(_ROW_KEY)} ORDER BY origin)"
        )
        deduplicated = derive(self.rows, place=row_number).filter("place = 1")
        copies = HotKeys(self.sizes, _ROW_KEY, "repeats").join(
            self.placements, deduplicated, "turn"
        )
        shuffled = copies.repartition("shard").sortWithinPartitions("shard", "turn")
        return (
            unwrap_columns(shuffled, epoch="epoch", shard="shard")
            if labelled
            else unwrap_columns(shuffled)
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Build a deterministic mix plan that allocates the word budget across sources by weight.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence that is
    cycled over the sources in name order. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight. Documents are never split, so a source misses its target by at most half a
    document, and copy counts within a source differ by at most one.

    Words are delimited by ASCII whitespace. Null and empty texts have no words and are never sampled. Null is
    treated as a separate source and sorts last. Rows with the same ID, source and text count as separate,
    interchangeable documents. Other columns pass through, except that ``epoch`` and ``shard`` are overwritten.
    An empty corpus produces an empty mix.
    """
    source_expr = f"cast({settings.source} AS string)"
    rows = wrap_columns(
        docs,
        id_hash="xxhash64(doc_id)",
        content_hash=f"xxhash64({source_expr} IS NULL, {source_expr}, text)",
        origin=f"xxhash64({source_expr})",
        source=source_expr,
    )
    word_count = f"cast(coalesce(regexp_count(original.text, {literal(_WORD_PATTERN)}), 0) AS bigint)"
    sizes = project(
        rows, *_ROW_KEY, "origin", "source", doc_id="original.doc_id", size=word_count
    )
    sizes = materialize(
        aggregate(sizes, sizes.columns, repeats="count(*)"), "mix-sizes"
    )
    targets = materialize(
        _compute_targets(
            _with_weights(_compute_source_sizes(sizes), weights), settings
        ),
        "mix-targets",
    )

    total_words = targets.selectExpr("sum(target)").first()[0] or 0
    num_shards = max(settings.min_shards, math.ceil(total_words / settings.shard_words))
    block_ranges = split_quotas(targets, num_shards, settings.seed).join(
        targets, "source_no"
    )
    block_ranges = materialize(
        block_ranges.select("shard", "origin", "quota", "first_draw", "blocks"),
        "mix-runs",
    )
    # Force a sort-merge join: the optimizer would use the pre-explode size estimate and broadcast the blocks.
    blocks = _assign_blocks_to_shards(block_ranges, settings).hint("shuffle_merge")
    assigned = _copies(sizes, targets, settings).join(blocks, ["origin", "block"])
    sort_key = f"xxhash64({settings.seed}, epoch, {', '.join(_DOCUMENT_KEY)})"
    placements = materialize(
        project(assigned, *_DOCUMENT_KEY, "epoch", "shard", turn=sort_key), "mix-plan"
    )
    return MixPlan(rows, sizes, targets, placements)


def _explode_duplicates(sizes: DataFrame) -> DataFrame:
    """Explode to one row per document, numbering duplicates by ``repeat``. Large groups are split across tasks."""
    run_starts = (
        f"explode(sequence({_REPEATS_PER_RUN}L, repeats - 1, {_REPEATS_PER_RUN}))"
    )
    extra_runs = derive(
        sizes.filter(f"repeats > {_REPEATS_PER_RUN}"), run=run_starts
    ).repartition(*_ROW_KEY, "run")
    runs = union_all([derive(sizes, run="0L"), extra_runs])
    return derive(
        runs,
        repeat=f"explode(sequence(run, least(run + {_REPEATS_PER_RUN}, repeats) - 1))",
    )


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    return rows.join(
        targets.select("origin", "source_size", "target", "quota").hint("broadcast"),
        "origin",
    )


def _compute_source_sizes(sizes: DataFrame) -> DataFrame:
    sources = materialize(
        aggregate(sizes, ["origin", "source"], source_size="sum(size * repeats)"),
        "mix-sources",
    )
    if sources.count() > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; group them with a coarser expression"
        )
    return sources


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError("weights must be given, finite and not negative")
    numbered = derive(
        sources, source_no="row_number() OVER (ORDER BY source NULLS LAST) - 1"
    )
    if not isinstance(weights, Mapping):
        weight_literals = ", ".join(literal(float(weight)) for weight in values)
        return derive(
            numbered, weight=f"array({weight_literals})[source_no % {len(values)}]"
        )
    weight_rows = [
        {"named": name, "weight": float(weight)} for name, weight in weights.items()
    ]
    weights_df = literal_frame(
        sources.sparkSession, "named string, weight double", weight_rows
    )
    return numbered.join(
        weights_df, numbered.source.eqNullSafe(weights_df.named), "left"
    ).fillna(0.0, "weight")


def _compute_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute targets by single-pass water filling: try capping each prefix of the sources and use the highest level."""
    sources = derive(
        sources, cap=f"if(weight > 0, source_size * {settings.max_epochs}, 0)"
    )
    cap_order = "ORDER BY try_divide(cap, weight), source_no"
    remaining_budget = f"sum(source_size) OVER () * {literal(float(settings.budget))} - {exclusive_prefix_sum('cap', cap_order)}"
    remaining_weight = f"sum(weight) OVER ({cap_order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    sources = derive(
        sources, level=f"try_divide({remaining_budget}, {remaining_weight})"
    )
    sources = derive(sources, target="least(cap, weight * max(level) OVER ())")
    quota = f"ceil(target / {settings.block_words})"
    return project(
        sources, "origin", "source", "source_no", "source_size", "target", quota=quota
    )


def _assign_blocks_to_shards(
    block_ranges: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each ``block`` to a ``shard``, mapping draw indices to blocks with a per-source affine permutation."""
    repartitioned = block_ranges.repartition(
        get_shuffle_partitions(block_ranges), "shard", "origin"
    )
    draws = derive(
        repartitioned, draw="explode(sequence(first_draw, first_draw + blocks - 1))"
    )
    shift = f"pmod(xxhash64({settings.seed}, origin), quota)"
    block = f"cast((cast(draw AS decimal(18)) * ({_STRIDE} % quota) + {shift}) % quota AS bigint)"
    return project(draws, "origin", "shard", block=block)


def _copies(sizes: DataFrame, targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the ``epoch`` and ``block`` of each copy whose midpoint in the stream is below its source's target.

    Prefix sums are computed over ranges defined by the leading bits of the random sort key, so a large source is
    spread across many tasks. The number of ranges does not affect the result.
    """
    range_bits = (get_shuffle_partitions(sizes) * _RANGES_PER_PARTITION).bit_length()
    docs = derive(
        _explode_duplicates(sizes.filter("size > 0")),
        lot=f"xxhash64({settings.seed}, {', '.join(_DOCUMENT_KEY)})",
    )
    docs = project(
        docs,
        *_DOCUMENT_KEY,
        "origin",
        "size",
        "lot",
        stretch=f"shiftright(lot, {64 - range_bits})",
    )
    ranges = aggregate(docs, ["origin", "stretch"], words="sum(size)")
    ranges = derive(
        ranges,
        words_before=exclusive_prefix_sum(
            "words", "PARTITION BY origin ORDER BY stretch"
        ),
    )

    range_window = (
        f"PARTITION BY origin, stretch ORDER BY lot, {', '.join(_DOCUMENT_KEY)}"
    )
    streams = docs.join(_with_targets(ranges, targets), ["origin", "stretch"])
    streams = derive(
        streams,
        middle=f"words_before + {exclusive_prefix_sum('size', range_window)} + size / 2",
    )
    copies = derive(streams, epoch=f"explode(sequence(0, {settings.max_epochs - 1}))")
    sampled = derive(copies, middle="middle + epoch * source_size").filter(
        "middle < target"
    )
    block = f"least(floor(middle / {settings.block_words}), quota - 1)"
    return project(sampled, *_ROW_KEY, "repeat", "origin", "epoch", block=block)
