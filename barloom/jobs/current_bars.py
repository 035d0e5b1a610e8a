"""Persist the latest version of every bar, so that later runs can stage new loads incrementally.

The table is partitioned by month and ticker bucket. A much smaller table holds bar counts per ticker and month,
which determine how many months a signal's warm-up period spans without scanning the bars.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, is_in
from barloom.jobs.partitions import (
    MONTH_PARTITION_EXPR,
    repartition_for_write,
    month_partition_expr,
    list_partitions,
    ticker_bucket_expr,
)
from barloom.operators.market import Market
from barloom.operators.sizing import (
    estimated_bytes,
    is_large,
    choose_join_strategy,
    prefilter_if_broadcastable,
)
from barloom.operators.staging import HAS_PRICES, Census, clean_bars, newest_prices
from barloom.schemas import BENCHMARK_MAP, RAW_PRICES
from barloom.settings import MartSettings, Settings, SignalSettings
from barloom.sources.files import Folder
from barloom.sources.inputs import LINKED_PART
from barloom.sources.scratch import materialize
from barloom.sources.warehouse import Draft, Warehouse

STAGED = "staged"

# Compact partitions when their average file count is above, and average file size below, these thresholds.
_FILES_PER_PART, _SMALL_FILE_BYTES = 4, 2**20


def get_buckets(parts: Collection[str]) -> set[str]:
    return {partition.rpartition("-")[2] for partition in parts}


@dataclass(frozen=True)
class PartitionSelection:
    """Partitions to read in full (``mostly``) and partitions to filter (``partly``) to the ticker ``months``.

    ``bars`` is the total bar count across all required ticker months.
    """

    mostly: list[str]
    partly: list[str]
    months: DataFrame
    bars: int


@dataclass(frozen=True)
class CurrentBars:
    """A published or draft state of the versions and counts tables. ``bucket`` is the ticker bucket SQL expression."""

    warehouse: Warehouse
    versions: Draft
    counts: Draft
    bucket: str

    @classmethod
    def published(
        cls, warehouse: Warehouse, name: str, settings: MartSettings = MartSettings()
    ) -> "CurrentBars":
        schemas = {
            f"{name}_versions": RAW_PRICES.ddl,
            f"{name}_bar_counts": "ticker string, month int, bars bigint",
        }
        versions, counts = (
            Draft(table, ddl, warehouse.parts(table)) for table, ddl in schemas.items()
        )
        return cls(
            warehouse, versions, counts, ticker_bucket_expr(versions.parts, settings)
        )

    def part(self, month_expr: str = MONTH_PARTITION_EXPR) -> str:
        return f"concat({month_expr}, '-', {self.bucket})"

    def absorb(
        self, incoming_df: DataFrame, partitions: Collection[str] | None = None
    ) -> "CurrentBars":
        """Upsert incoming raw versions into a new draft. Only the affected ``partitions`` are read and rewritten."""
        if partitions is None:
            partitions = (
                list_partitions(incoming_df, self.part()) if self.versions.parts else ()
            )
        candidates_df, unchanged_df = _split_merge_candidates(
            self.warehouse.preview(self.versions, partitions),
            len(partitions),
            incoming_df,
        )
        return self._rewritten(
            partitions, incoming_df.unionByName(candidates_df), unchanged_df
        )

    def restaged(self, raw_prices: DataFrame) -> "CurrentBars":
        """Draft a full rebuild from ``raw_prices``, discarding all previously staged versions."""
        return self._rewritten(self.versions.parts, raw_prices)

    def bars(self, parts: Collection[str] | None = None) -> DataFrame:
        return clean_bars(self.warehouse.preview(self.versions, parts))

    def monthly_counts(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return bar counts per ``ticker`` and ``month``, optionally limited to the buckets of ``partitions``."""
        return self.warehouse.preview(
            self.counts, None if partitions is None else get_buckets(partitions)
        )

    def bar_count(self) -> int:
        return (
            self.monthly_counts().selectExpr("coalesce(sum(bars), 0)").collect()[0][0]
        )

    def reach(
        self, monthly_counts_df: DataFrame, warmup_bars: int
    ) -> PartitionSelection:
        """Select the partitions holding each ticker's bars from ``since`` onward, plus the preceding warm-up bars.

        ``monthly_counts_df`` must have a ``since`` date column, which is null for tickers to exclude.
        """
        prior_bars = f"if(month < {month_partition_expr('since')}, bars, 0)"
        warmup_covered = f"sum({prior_bars}) OVER (PARTITION BY ticker ORDER BY month DESC) - {prior_bars}"
        flagged_df = derive(
            monthly_counts_df,
            needed=f"since IS NOT NULL AND {warmup_covered} < {warmup_bars}",
            part=self.part("month"),
        )
        flagged_df = materialize(flagged_df, "needed-months")
        partition_stats = aggregate(
            flagged_df,
            ["part"],
            share="avg(int(needed))",
            bars="sum(if(needed, bars, 0))",
        ).collect()
        sparse_partitions = [
            partition
            for partition, fraction, _ in partition_stats
            if 0 < fraction < 0.5
        ]
        dense_partitions = [
            partition for partition, fraction, _ in partition_stats if fraction >= 0.5
        ]
        ticker_months_df = flagged_df.filter(
            f"needed AND {is_in('part', sparse_partitions)}"
        ).selectExpr("ticker AS wanted", "month")
        return PartitionSelection(
            dense_partitions,
            sparse_partitions,
            ticker_months_df,
            sum(row.bars for row in partition_stats),
        )

    def bars_within(self, selection: PartitionSelection) -> DataFrame:
        """Return a superset of the selected bars.

        Prefiltering sparse partitions avoids shuffling all historical bars for a few tickers with long gaps.
        """
        if not selection.partly:
            return self.bars(selection.mostly)
        filtered_df = prefilter_if_broadcastable(
            self.bars(selection.partly),
            selection.months,
            f"ticker = wanted AND {MONTH_PARTITION_EXPR} = month",
        )
        return self.bars(selection.mostly).unionByName(filtered_df)

    def market(self, benchmark_map: DataFrame, settings: SignalSettings) -> Market:
        def read_recent_bars(since: date) -> DataFrame:
            is_active = f"max(month) OVER (PARTITION BY ticker) >= {month_partition_expr(literal(since))}"
            monthly_counts_df = derive(
                self.monthly_counts(), since=f"if({is_active}, {literal(since)}, NULL)"
            )
            return self.bars_within(self.reach(monthly_counts_df, settings.warmup_bars))

        return Market(
            self.bars(), benchmark_map, settings, staged=True, recent=read_recent_bars
        )

    def _newest_by_part(self, raw_prices: DataFrame) -> DataFrame:
        if is_large(raw_prices):
            return newest_prices(Census.of(raw_prices).by_part(self.part()))
        return repartition_for_write(newest_prices(raw_prices), self.part())

    def _rewritten(
        self,
        replaced: Collection[str],
        raw_prices: DataFrame,
        settled: DataFrame | None = None,
    ) -> "CurrentBars":
        warehouse = self.warehouse
        latest_df = self._newest_by_part(raw_prices)
        output_df = latest_df if settled is None else latest_df.unionByName(settled)
        versions = warehouse.draft_parts(
            self.versions.table, replaced, output_df, self.part()
        )
        changed_partitions = {
            partition
            for partition, _ in versions.parts.items() ^ self.versions.parts.items()
        }
        buckets = get_buckets(changed_partitions)
        updated_counts_df = aggregate(
            warehouse.preview(versions, changed_partitions),
            ["ticker", f"{MONTH_PARTITION_EXPR} AS month"],
            bars=f"count_if({HAS_PRICES})",
        )
        unchanged_counts_df = warehouse.preview(self.counts, buckets).filter(
            f"NOT {is_in(self.part('month'), changed_partitions)}"
        )
        counts_df = repartition_for_write(
            unchanged_counts_df.unionByName(updated_counts_df), self.bucket
        )
        counts = warehouse.draft_parts(
            self.counts.table, buckets, counts_df, self.bucket
        )
        return replace(self, versions=versions, counts=counts)


def _split_merge_candidates(
    stored: DataFrame, parts: int, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split stored versions into merge candidates and unchanged rows that can be copied without a shuffle.

    A few restated histories can affect every partition, but no bar before its ticker's earliest incoming date.
    Copying adds files to a partition, so all versions are treated as candidates once the files are fragmented.
    """
    if not parts or not is_large(stored):
        return stored, None
    if len(stored.inputFiles()) > max(
        _FILES_PER_PART * parts, estimated_bytes(stored) / _SMALL_FILE_BYTES
    ):
        return stored, None
    start_dates_df, is_broadcastable = choose_join_strategy(
        aggregate(incoming_df, ["ticker"], _since="min(date)")
    )
    if not is_broadcastable:
        return stored, None
    joined_df = stored.join(start_dates_df, "ticker", "left")
    is_candidate = "(ticker IS NULL OR date IS NULL OR date >= _since) IS TRUE"
    return joined_df.filter(is_candidate).select(stored.columns), joined_df.filter(
        f"NOT ({is_candidate})"
    ).select(stored.columns)


def stage_market(warehouse: Warehouse, settings: Settings = Settings()) -> Market:
    """Stage the raw price loads added since the last call, and return a ``Market`` over the staged bars.

    Loads are tracked by folder, because a migration appends versions with old load timestamps. If a staged folder
    was removed or a linked input changed, everything is restaged.
    """
    loads = warehouse.parts(RAW_PRICES.name)
    if LINKED_PART in loads:
        loads[LINKED_PART] = Folder(warehouse.spark, loads[LINKED_PART]).signature()
    current = CurrentBars.published(warehouse, STAGED, settings.marts)
    staged_loads = warehouse.progress(STAGED) or {}
    if loads != staged_loads:
        if staged_loads.items() <= loads.items():
            current = current.absorb(
                warehouse.read(RAW_PRICES.name, loads.keys() - staged_loads.keys())
            )
        else:
            current = current.restaged(warehouse.read_or_empty(RAW_PRICES))
        warehouse.publish(current.versions, current.counts, progress={STAGED: loads})
    return current.market(warehouse.read_or_empty(BENCHMARK_MAP), settings.signals)
