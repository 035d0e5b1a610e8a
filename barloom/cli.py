"""The command line. A command exits with 0 on success, 1 if the data is at fault, and 2 if it was called wrongly."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import (
    daily,
    digest,
    housekeeping,
    ingest,
    migrate,
    onboarding,
    repair,
    seeds,
    transform,
)
from barloom.jobs.checks import CHECK_RESULTS
from barloom.jobs.current_bars import stage_market
from barloom.jobs.retries import DataFault
from barloom.operators.deliveries import freshness
from barloom.operators.staging import stage_tickers
from barloom.plans.catalog import QUERIES
from barloom.schemas import PROVIDER_RESPONSES, RAW_PRICES, RAW_TICKERS, TableSpec
from barloom.session import build_session
from barloom.settings import Settings
from barloom.sources.inputs import Inputs
from barloom.sources.universe_file import read_universe_file
from barloom.sources.warehouse import Warehouse
from barloom.streaming import prices, responses, tickers
from barloom.streaming.landing import read_landing

log = logging.getLogger(__name__)

_STREAM_NAMES = (
    "responses",
    "latest-prices",
    "signal-board",
    "breadth",
    "volume-alerts",
    "load-monitor",
    "ticker-history",
)


@dataclass
class _Run:
    """One invocation: its arguments, its settings, and the tables that they point to."""

    spark: SparkSession
    args: argparse.Namespace
    settings: Settings

    def now(self) -> datetime:
        return self.args.now or datetime.now(UTC).replace(tzinfo=None)

    @cached_property
    def warehouse(self) -> Warehouse:
        warehouse = Warehouse(self.spark, self.settings.paths.warehouse)
        Inputs(self.spark, self.settings.paths.inputs).link_into(warehouse)
        return warehouse

    @cached_property
    def inputs(self) -> Inputs:
        """The input tables as the warehouse sees them: its own where it has some, else the linked ones."""
        return Inputs(self.spark, self.warehouse.folder.uri)


def _ingest(run: _Run) -> bool:
    """Load the provider's responses into the raw tables; fails if any ticker does."""
    mode = {"daily": run.args.daily, "since": run.args.since}
    report = ingest.run_ingest(
        run.warehouse, run.inputs, run.now(), run.settings, **mode
    )
    print(report)
    return report.status == "success"


def _migrate(run: _Run) -> bool:
    """Copy the old store into the raw tables; fails unless every price row arrives."""
    old_store = Inputs(run.spark, run.settings.paths.inputs)
    report = migrate.run_migration(run.warehouse, old_store, run.now(), run.settings)
    print(report)
    return report.status != "error"


def _build(run: _Run) -> bool:
    """Bring the marts up to date and check them."""
    refresh = {"full_refresh": run.args.full_refresh}
    if run.args.table:
        transform.rebuild_tables(
            run.warehouse, run.args.table, run.now(), run.settings, **refresh
        )
    else:
        transform.run_transform(run.warehouse, run.now(), run.settings, **refresh)
    return True


def _onboard(run: _Run) -> bool:
    """Describe and load the newly tracked tickers, and carry their whole history into the marts."""
    print(onboarding.run_onboarding(run.warehouse, run.inputs, run.now(), run.settings))
    return True


def _check(run: _Run) -> bool:
    """Run the declared checks; fails if any does."""
    failed = transform.check_warehouse(run.warehouse, run.now(), run.settings)
    run.warehouse.read(CHECK_RESULTS).orderBy(
        "status", "kind", "relation", "target"
    ).show(100, truncate=False)
    return not failed


def _freshness(run: _Run) -> bool:
    """Tell whether prices are still arriving; fails if the whole table is past the error limit."""
    ages = freshness(
        run.warehouse.read_or_empty(RAW_PRICES), run.now(), run.settings.quality
    )
    tally = sorted(ages.groupBy("scope", "status").count().collect())
    for scope, status, count in tally:
        print(f"{scope} {status}: {count}")
    return ("table", "error", 1) not in tally


def _digest(run: _Run) -> bool:
    """Write one date's digest."""
    narrative = run.args.narrative and run.args.narrative.read_text(encoding="utf-8")
    folder = run.settings.paths.digests
    options = {"as_of": run.args.date, "narrative": narrative}
    print(
        *digest.run_digest(
            run.warehouse, run.inputs, folder, run.settings.digest, **options
        ).files
    )
    return True


def _archive(run: _Run) -> bool:
    """Write the digests of all dates."""
    written = digest.run_archive(
        run.warehouse, run.inputs, run.settings.paths.digests, run.settings.digest
    )
    print(*written.files, sep="\n")
    return True


def _daily(run: _Run) -> bool:
    """Load, build, check, write the digest and publish it."""
    daily.run_daily(run.warehouse, run.inputs, run.now(), run.settings)
    return True


def _repair(run: _Run) -> bool:
    """Repair what the merges of the three daily facts have missed."""
    market = stage_market(run.warehouse, run.settings)
    repair.repair_price_drift(run.warehouse, market.bars()).groupBy(
        "drift"
    ).count().show()
    repair.repair_signal_drift(run.warehouse, market).groupBy(
        "relation", "drift"
    ).count().show()
    return True


def _export_seeds(run: _Run) -> bool:
    """Write the raw prices, raw metadata and benchmark map as CSV."""
    seeds.export_seeds(run.inputs, run.args.folder)
    return True


def _load_seeds(run: _Run) -> bool:
    """Replace the raw prices, raw metadata and benchmark map by CSV seeds."""
    seeds.load_seeds(run.warehouse, run.args.folder)
    return True


def _load_universe(run: _Run) -> bool:
    """Replace the universe by that of a YAML file and its private sibling."""
    tables = read_universe_file(run.spark, run.args.file)
    run.warehouse.publish(
        *(run.warehouse.draft_table(name, rows) for name, rows in tables.items())
    )
    return True


def _stream(run: _Run) -> bool:
    """Follow the Parquet files that land in a folder."""
    warehouse = run.warehouse
    settings = run.settings
    pace = {"every": run.args.every}

    def landing(table: TableSpec) -> DataFrame:
        return read_landing(run.spark, run.args.folder, table)

    match run.args.name:
        case "responses":
            query = responses.follow_responses(
                warehouse, landing(PROVIDER_RESPONSES), run.now, settings, **pace
            )
        case "latest-prices":
            query = prices.follow_latest_prices(
                warehouse, landing(RAW_PRICES), settings, **pace
            )
        case "signal-board":
            query = prices.follow_signal_board(
                warehouse, landing(RAW_PRICES), settings, **pace
            )
        case "breadth":
            query = prices.follow_market_breadth(
                warehouse, landing(RAW_PRICES), settings, **pace
            )
        case "volume-alerts":
            described = stage_tickers(warehouse.read_or_empty(RAW_TICKERS))
            query = prices.follow_volume_alerts(
                warehouse, landing(RAW_PRICES), described, settings, **pace
            )
        case "load-monitor":
            query = prices.follow_load_faults(
                warehouse, landing(RAW_PRICES), settings, **pace
            )
        case _:
            query = tickers.follow_ticker_history(
                warehouse, landing(RAW_TICKERS), settings, **pace
            )
    query.awaitTermination()
    return True


def _query(run: _Run) -> bool:
    """Run a ready-made query on the current tables, and show its first rows or write all of them."""
    query, now = QUERIES[run.args.name], run.now()
    offered = {"settings": run.settings, "now": now, "today": now.date()}
    offered |= {
        name: getattr(run.args, name)
        for name in ("since", "moment")
        if getattr(run.args, name)
    }
    accepted = offered.keys() & inspect.signature(query).parameters.keys()
    result = query(
        run.spark,
        run.warehouse.folder.uri,
        **{name: offered[name] for name in accepted},
    )
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show(truncate=60)
    return True


def _consolidate(run: _Run) -> bool:
    """Merge the small parts that loads and streams have appended to some tables."""
    for table in run.args.tables:
        print(
            f"{table}: {housekeeping.compact_table(run.warehouse, table)} parts merged"
        )
    return True


def _superseded(run: _Run) -> bool:
    """List the warehouse folders that no table uses any more."""
    print(*run.warehouse.superseded_folders(), sep="\n")
    return True


def _utc_moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    parser.add_argument(
        "--config", type=Path, help="TOML file that overrides the default settings"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--now",
        type=_utc_moment,
        help="the time to run at, in UTC; by default the clock's",
    )
    parser.add_argument(
        "--warn-only",
        action="store_true",
        help="let builds and daily runs go on after faults",
    )
    parser.add_argument(
        "--no-narrator",
        action="store_true",
        help="do not call the configured language model",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    for handler in (
        _daily,
        _onboard,
        _migrate,
        _check,
        _freshness,
        _archive,
        _repair,
        _superseded,
    ):
        command(handler)
    mode = command(_ingest).add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--daily",
        action="store_true",
        help="continue after each ticker's last stored date",
    )
    mode.add_argument(
        "--since",
        type=date.fromisoformat,
        help="read every ticker again from this date",
    )
    build = command(_build)
    build.add_argument(
        "--full-refresh", action="store_true", help="rebuild the facts from all history"
    )
    build.add_argument(
        "--table",
        action="append",
        choices=transform.MART_TABLES,
        help="only this one; may be repeated",
    )
    one_digest = command(_digest)
    one_digest.add_argument(
        "--date",
        type=date.fromisoformat,
        help="by default the latest date with signals",
    )
    one_digest.add_argument(
        "--narrative", type=Path, help="Markdown file to use as the narrative"
    )
    for handler in (_export_seeds, _load_seeds):
        command(handler).add_argument("folder")
    command(_load_universe).add_argument("file", type=Path)
    command(_consolidate).add_argument(
        "tables", nargs="+", metavar="table", help="such as raw_prices or load_log"
    )
    stream = command(_stream)
    stream.add_argument("name", choices=_STREAM_NAMES)
    stream.add_argument("folder")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; by default catch up once",
    )
    query = command(_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first date, for queries about a backfill",
    )
    query.add_argument(
        "--moment",
        type=_utc_moment,
        help="the past moment, for queries that look back to one",
    )
    query.add_argument("--output", help="new folder to write the result to as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_toml(args.config) if args.config else Settings()
    except (OSError, ValueError) as error:
        parser.error(str(error))
    if args.warn_only:
        settings = replace(settings, run=replace(settings.run, strict=False))
    if args.no_narrator:
        settings = replace(settings, digest=replace(settings.digest, narrator=""))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        return (
            0 if args.handler(_Run(build_session(args.master), args, settings)) else 1
        )
    except (DataFault, ingest.PartialLoad) as verdict:
        log.error("%s", verdict)
        return 1
