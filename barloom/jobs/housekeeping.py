"""Compaction of the small partitions that accumulate in append-only tables."""

from uuid import uuid4

from barloom.operators.sizing import fits_one_task
from barloom.sources.inputs import LINKED_PART
from barloom.sources.warehouse import Warehouse


def compact_table(warehouse: Warehouse, table: str) -> int:
    """Compact the small partitions appended by loads and micro-batches into one, and return the number merged.

    The data is unchanged. Month and bucket partitions are skipped, because jobs look them up by name.
    """
    appended_partitions = [
        partition
        for partition, path in warehouse.parts(table).items()
        if partition != LINKED_PART and "/part=" not in path
    ]
    small_partitions = [
        partition
        for partition in appended_partitions
        if fits_one_task(warehouse.read(table, [partition]))
    ]
    if len(small_partitions) < 2:
        return 0
    compacted_df = warehouse.read(table, small_partitions).hint("rebalance")
    warehouse.publish(
        warehouse.draft_part(
            table,
            f"consolidated-{uuid4().hex[:8]}",
            compacted_df,
            replaced=small_partitions,
        )
    )
    return len(small_partitions)
