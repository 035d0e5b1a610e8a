"""Size checks behind the choice between a simple plan and one that splits the work further."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.sources.scratch import materialize

ROWS_PER_TASK = 2_000_000
BYTES_PER_TASK = 128 * 2**20
SORTED_BYTES_PER_TASK = 128 * 2**20
BROADCAST_BYTES = 32 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")


def estimated_bytes(frame: DataFrame) -> int:
    """The optimizer's size estimate, which starts from file sizes and costs no job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_one_task(frame: DataFrame) -> bool:
    """Whether the whole frame is so small that no skew within it can matter."""
    return estimated_bytes(frame) <= BYTES_PER_TASK


def is_large(frame: DataFrame) -> bool:
    """Whether it pays to count the frame's rows in order to size its tasks."""
    return estimated_bytes(frame) > BYTES_PER_TASK / 4


def sorted_rows_per_task(columns: int) -> int:
    """How many rows a task sorts without spilling, if they have so many columns besides a date and a ticker."""
    return max(1, SORTED_BYTES_PER_TASK // (8 * (columns + 8)))


def sort_partition_count(frame: DataFrame, rows: int, columns: int) -> int:
    """Enough tasks for so many rows, in whole waves over the cores.

    Adaptive execution goes by compressed bytes before the shuffle. It cannot know what columns the task adds, and it
    never makes more tasks than the session's shuffle partitions.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows / sorted_rows_per_task(columns) / cores))


def repartition_by_ticker(frame: DataFrame, rows: int, columns: int) -> DataFrame:
    """Deal about so many rows out by ticker, unless they are too few to be worth sizing tasks for."""
    if rows < sorted_rows_per_task(columns) / 16:
        return frame
    return frame.repartition(sort_partition_count(frame, rows, columns), "ticker")


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Deal a small frame out to the cores by ticker, and leave a larger one as it is.

    A small input comes in too few splits to keep the cores busy, and even its hottest ticker is no burden. One
    early shuffle then serves all later steps per ticker or per bar.
    """
    size = estimated_bytes(frame)
    if size > BYTES_PER_TASK / 4:
        return frame
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(min(cores, size // _MIN_BYTES_PER_TASK + 1), "ticker")


def slices_per_date(prices: DataFrame) -> int:
    """Into how many tasks the tickers of one date must be split. Raw prices answer from a single column."""
    if fits_one_task(prices):
        return 1
    tickers = prices.selectExpr("approx_count_distinct(ticker)").first()[0]
    return max(1, math.ceil(tickers / ROWS_PER_TASK))


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Prepare the side of a join that is expected, but not guaranteed, to be small.

    If it is too large after all it joins by shuffle, and as a plain scan it lets adaptive execution split the
    other side's hot keys.
    """
    return choose_join_strategy(side)[0]


def prefilter_if_broadcastable(
    frame: DataFrame, wanted: DataFrame, condition: str
) -> DataFrame:
    """Drop the rows that match none of ``wanted`` if that takes no shuffle, and otherwise keep them all."""
    wanted, is_small = choose_join_strategy(wanted)
    return frame.join(wanted, F.expr(condition), "left_semi") if is_small else frame


def fixed_row_bytes(side: DataFrame) -> int:
    """What a row takes in a join's hash table, besides its texts and nested values."""
    return 8 * (len(side.columns) + 2)


def hash_table_bytes(side: DataFrame) -> int:
    """What all rows take in a join's hash table. This costs a job."""
    lengths = [
        f"nvl(octet_length(string({name})), 0)"
        for name, kind in side.dtypes
        if kind not in _FIXED_WIDTH_TYPES
    ]
    width = " + ".join([f"{fixed_row_bytes(side)}L", *lengths])
    return side.selectExpr(f"coalesce(sum({width}), 0)").collect()[0][0]


def choose_join_strategy(
    side: DataFrame, at_most: float = math.inf
) -> tuple[DataFrame, bool]:
    """The side of a join with a hint to broadcast or to shuffle it, and whether it is the former.

    Rows and their widths decide, since a few megabytes of Parquet can hold any number of rows. They are summed up
    unless the caller knows ``at_most`` how many bytes they make. A side that is costly to compute is written out first.
    """
    if at_most > BROADCAST_BYTES:
        if estimated_bytes(side) > BROADCAST_BYTES:
            side = materialize(side, "join-side")
        at_most = hash_table_bytes(side)
    is_small = at_most <= BROADCAST_BYTES
    return side.hint("broadcast" if is_small else "shuffle_merge"), is_small
