"""Export the inputs as CSV seeds, and load seeds for an offline build."""

from functools import partial

from barloom.jobs.checks import ChecksFailed, run_checks
from barloom.jobs.concurrency import side_by_side
from barloom.operators.expectations import BENCHMARK_MAP_CHECKS
from barloom.operators.sizing import repartition_if_small
from barloom.schemas import BENCHMARK_MAP, RAW_PRICES, RAW_TICKERS, TableSpec
from barloom.sources.inputs import Inputs
from barloom.sources.seeds import SEED_TABLES, read_seed, write_seed
from barloom.sources.warehouse import Warehouse


def export_seeds(inputs: Inputs, folder: str) -> None:
    """Write prices, metadata and the benchmark map to ``<folder>/<table>.csv``, which must not exist yet."""

    def export_table(table: TableSpec) -> None:
        write_seed(
            repartition_if_small(inputs.read(table)), f"{folder}/{table.name}.csv"
        )

    side_by_side(
        inputs.spark,
        *(
            partial(export_table, table)
            for table in (RAW_PRICES, RAW_TICKERS, BENCHMARK_MAP)
        ),
    )


def load_seeds(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the three tables with the seeds in ``folder``.

    Nothing is published if a field is malformed or the benchmark map fails its checks.
    """
    seeds = {
        table.name: read_seed(warehouse.spark, f"{folder}/{table.name}.csv", table)
        for table in SEED_TABLES
    }
    drafts = side_by_side(
        warehouse.spark,
        *(partial(warehouse.draft_table, *seed) for seed in seeds.items()),
    )
    failed_checks = run_checks(
        warehouse,
        {draft.table: warehouse.preview(draft) for draft in drafts},
        BENCHMARK_MAP_CHECKS,
    )
    if failed_checks:
        raise ChecksFailed(failed_checks, list(seeds))
    warehouse.publish(*drafts)
