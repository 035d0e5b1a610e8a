"""Streaming state that tracks the latest version of every price bar.

Versions can arrive arbitrarily late, so state cannot be evicted by watermark and grows with the data. It is
therefore stored in a table rather than operator state, and each micro-batch reads and rewrites only the affected
partitions.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate
from barloom.jobs.current_bars import CurrentBars
from barloom.jobs.partitions import list_partitions
from barloom.operators.sizing import broadcast_if_small
from barloom.settings import MartSettings
from barloom.sources.scratch import materialize
from barloom.sources.warehouse import Draft, Warehouse


@dataclass(frozen=True)
class StateUpdate:
    """The result of merging a micro-batch into the state.

    ``first_dates`` holds the batch's earliest date per ticker and partition, ``parts`` lists the affected
    partitions, and ``before`` and ``after`` are the pre- and post-merge state.
    """

    first_dates: DataFrame
    parts: list[str]
    before: CurrentBars
    after: CurrentBars

    @property
    def memory(self) -> list[Draft]:
        return [self.after.versions, self.after.counts]

    @cached_property
    def tickers(self) -> DataFrame:
        """Each ticker in the batch with its earliest affected date as ``since``. Earlier signals are unaffected."""
        return broadcast_if_small(
            aggregate(self.first_dates, ["ticker"], since="min(date)")
        )

    @cached_property
    def months(self) -> DataFrame:
        """Monthly bar counts for the affected buckets. ``since`` is null for tickers that are not in the batch."""
        return self.after.monthly_counts(self.parts).join(
            self.tickers, "ticker", "left"
        )


def merge_batch_into_state(
    warehouse: Warehouse, stream_name: str, batch_df: DataFrame, settings: MartSettings
) -> StateUpdate:
    state = CurrentBars.published(warehouse, stream_name, settings)
    first_dates = materialize(
        aggregate(batch_df, ["ticker", f"{state.part()} AS part"], date="min(date)"),
        "arrived",
    )
    parts = list_partitions(first_dates, "part")
    return StateUpdate(first_dates, parts, state, state.absorb(batch_df, parts))
