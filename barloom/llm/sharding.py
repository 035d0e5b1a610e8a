"""Range-partition records into shards of nearly equal size using sampled splitters, as in sample sort.

Records are ordered by key and split into many more ranges than shards. The splitters are quantiles of a
size-weighted sample. Exact range sizes are then computed, oversized ranges are resampled and split again, and
consecutive ranges are grouped into shards. No task processes more than a few ranges.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, project
from barloom.llm.frames import (
    get_shuffle_partitions,
    exclusive_prefix_sum,
    deterministic_uniform,
    unwrap_columns,
    wrap_columns,
)
from barloom.operators.sizing import broadcast_if_small
from barloom.sources.scratch import materialize

TEXT_KEY = "xxhash64(coalesce(text, ''))"
RECORD_BYTES = "coalesce(octet_length(text), 0) + 8L"

_RANGES_PER_SHARD = 48
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = TEXT_KEY,
    size: str = RECORD_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` column and a ``slot`` column that numbers each shard's records consecutively from 0.

    ``key`` and ``size`` are SQL expressions. Shards and slots are ordered by key and ``doc_id``, nulls first.
    The default key shuffles the corpus and keeps identical texts adjacent; records with equal keys are separated
    only if their range is oversized. A shard's size differs from the mean by at most a few percent plus one
    record. Shards may be empty if there are too few records.

    Null text counts as zero bytes, and a size that is null or below 1 counts as 1. Duplicate rows get consecutive
    slots. Existing ``shard`` and ``slot`` columns are replaced. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_df = wrap_columns(
        df,
        position=f"struct({key} AS key, doc_id AS tie)",
        size=f"greatest(cast({size} AS bigint), 1)",
    )
    target_ranges = max(
        num_shards * _RANGES_PER_SHARD,
        get_shuffle_partitions(df) * _RANGES_PER_PARTITION,
    )
    splitters, ranges = _compute_balanced_ranges(
        materialize(keyed_df.drop("original"), "shard-keys"), target_ranges, seed
    )

    midpoint = f"({exclusive_prefix_sum('bytes', 'ORDER BY range_no')} + bytes / 2) / sum(bytes) OVER ()"
    ranges = derive(
        ranges, shard=f"least(cast({midpoint} * {num_shards} AS int), {num_shards - 1})"
    )
    first_slot = exclusive_prefix_sum("records", "PARTITION BY shard ORDER BY range_no")
    layout = project(ranges, "range_no", "shard", first_slot=first_slot)
    assigned_df = derive(keyed_df, range_no=splitters.range_no).join(
        broadcast_if_small(layout), "range_no"
    )
    slot = (
        "first_slot - 1 + row_number() OVER (PARTITION BY range_no ORDER BY position)"
    )
    return unwrap_columns(assigned_df, shard="shard", slot=slot)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as ``shard=N`` partitions with files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _Splitters:
    """Range lower bounds, stored as a sorted JSON array that is embedded in query plans as a literal."""

    position_type: str
    json: str = "[]"
    size: int = 0

    @property
    def array(self) -> str:
        return f"from_json({literal(self.json)}, {literal(f'array<{self.position_type}>')})"

    @property
    def range_no(self) -> str:
        """SQL expression that counts the splitters at or before ``position`` using binary search.

        Wrapping it in a generator ensures it is evaluated once per row, after the array has been constant-folded.
        """
        steps = ", ".join(
            str(2**power) for power in range(self.size.bit_length(), -1, -1)
        )
        can_advance = f"try_element_at({self.array}, found + step) <= position"
        return f"explode(array(aggregate(array({steps}), 0, (found, step) -> if({can_advance}, found + step, found))))"

    def extended(self, positions: DataFrame) -> "_Splitters":
        merged = aggregate(
            positions,
            [],
            merged=f"sort_array(concat({self.array}, collect_list(position)))",
        )
        unique = project(
            merged,
            merged="filter(merged, (splitter, at) -> NOT splitter <=> get(merged, at - 1))",
        )
        return _Splitters(
            self.position_type,
            *unique.selectExpr("to_json(merged)", "size(merged)").first(),
        )


def _compute_balanced_ranges(
    keys: DataFrame, target_ranges: int, seed: int
) -> tuple[_Splitters, DataFrame]:
    """Return splitters that leave no splittable range oversized, and each range's ``bytes`` and ``records``."""
    range_bytes = max(
        1.0, (keys.selectExpr("sum(size)").first()[0] or 0) / target_ranges
    )
    splitters = _Splitters(keys.schema["position"].dataType.simpleString())
    # The initial splitters ignore the ID tiebreaker, so they only fall between distinct keys.
    without_id = "struct(position.key AS key, if(false, position.tie, NULL) AS tie)"
    key_only_df = derive(keys, position=without_id, tie="position.tie")
    splitters = splitters.extended(
        _sample_quantiles(
            key_only_df, range_bytes, deterministic_uniform(seed, "position", "tie")
        )
    )
    for attempt in count():
        assigned_df = derive(keys, range_no=splitters.range_no)
        ranges = aggregate(
            assigned_df,
            ["range_no"],
            bytes="sum(size)",
            records="count(*)",
            largest="max(size)",
        )
        ranges = materialize(ranges, "shard-ranges")
        oversized_ranges = ranges.filter(
            f"bytes - largest > {literal(2 * range_bytes)}"
        )
        if oversized_ranges.isEmpty():
            return splitters, ranges
        keys_to_split = assigned_df.join(
            broadcast_if_small(oversized_ranges), "range_no", "left_semi"
        )
        refined = splitters.extended(
            _sample_quantiles(
                keys_to_split,
                range_bytes,
                deterministic_uniform(seed, attempt, "position"),
            )
        )
        if refined.size == splitters.size:
            return splitters, ranges
        splitters = refined


def _sample_quantiles(
    keys: DataFrame, range_bytes: float, uniform_expr: str
) -> DataFrame:
    """Return about one split position per ``range_bytes``, sampling a fixed number of rows per range on average."""
    step = literal(range_bytes / _SAMPLES_PER_RANGE)
    sample = project(
        keys.filter(f"{uniform_expr} * {step} < size"),
        "position",
        weight=f"greatest(size, {step})",
    )
    sample = derive(
        sample,
        quantile=f"floor({exclusive_prefix_sum('weight', 'ORDER BY position')} / {literal(range_bytes)})",
    )
    return derive(
        sample, opens="quantile > lag(quantile) OVER (ORDER BY position, quantile)"
    ).filter("opens")
