"""End-to-end tests for the CLI and the weekday pipeline it runs."""

import logging
from pathlib import Path

import pytest

from barloom.cli import main
from barloom.sources.warehouse import Warehouse
from tests.builders import (
    day,
    evening,
    group,
    price,
    response,
    sorted_tuples,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("spark")

HEALTHY_INPUTS = {
    "universe_groups": [group("core", ["A", "MKTWIDE"])],
    "sector_etf_map": [],
    "provider_responses": [
        response("A", {day_offset: 10.0 + day_offset**2 for day_offset in range(25)}),
        response(
            "MKTWIDE", {day_offset: 50.0 + day_offset % 2 for day_offset in range(25)}
        ),
    ],
}


def _run_cli(root: Path, *args: str, now=evening(24)) -> int:
    paths = "\n".join(
        f"{name} = '{root / name}'" for name in ("inputs", "warehouse", "digests")
    )
    (root / "settings.toml").write_text(
        f"[paths]\n{paths}\n[run]\nretries = 0\n[load]\ndefault_start = 2024-01-01"
    )
    return main(
        ["--config", str(root / "settings.toml"), "--now", now.isoformat(), *args]
    )


@pytest.mark.parametrize(
    "words",
    [
        ["ingest"],
        ["ingest", "--daily", "--since", "2024-01-01"],
        ["query", "none"],
        ["build", "--table", "none"],
        [],
    ],
)
def test_invalid_arguments_exit_with_code_2(tmp_path, words):
    with pytest.raises(SystemExit) as exc_info:
        _run_cli(tmp_path, *words)
    assert exc_info.value.code == 2


def test_partial_load_fails_run_before_building_marts(spark, tmp_path):
    failing_inputs = {
        "provider_responses": [response("A", {}, error_message="timed out")]
    }
    write_inputs(tmp_path / "inputs", **HEALTHY_INPUTS | failing_inputs)
    assert _run_cli(tmp_path, "ingest", "--since", "2024-01-01") == 1
    assert _run_cli(tmp_path, "daily") == 1
    assert not Warehouse(spark, str(tmp_path / "warehouse")).has("fct_daily_prices")
    assert _run_cli(tmp_path, "digest") == 1


def test_freshness_fails_only_past_error_threshold(tmp_path):
    write_inputs(
        tmp_path / "inputs", raw_prices=[price("STALE", 0), price("FRESH", 10)]
    )
    assert [
        _run_cli(tmp_path, "freshness", now=evening(day_offset))
        for day_offset in (10, 13, 14)
    ] == [0, 0, 1]


def test_check_command_fails_on_data_quality_violation(tmp_path):
    write_inputs(
        tmp_path / "inputs", raw_prices=[price("UNDESCRIBED", 0)], sector_etf_map=[]
    )
    assert _run_cli(tmp_path, "check") == 1


def test_query_uses_cli_settings_and_timestamp(spark, tmp_path):
    write_inputs(
        tmp_path / "inputs",
        raw_prices=[price("A", 0)],
        universe_groups=[group("core", ["A", "NEW"])],
    )
    assert (
        _run_cli(
            tmp_path,
            "query",
            "load_plan",
            "--since",
            "2024-01-11",
            "--output",
            str(tmp_path / "plan"),
        )
        == 0
    )
    assert sorted_tuples(
        spark.read.parquet(str(tmp_path / "plan")),
        "ticker",
        "mode",
        "start_date",
        "end_date",
    ) == [
        ("A", "backfill", day(10), day(24)),
        ("A", "daily", day(1), day(24)),
        ("NEW", "backfill", day(10), day(24)),
        ("NEW", "daily", day(0), day(24)),
    ]


def test_stream_processes_available_landing_files(spark, tmp_path):
    write_inputs(tmp_path / "landing", raw_prices=[price("A", 0)])
    assert _run_cli(tmp_path, "stream", "latest-prices", str(tmp_path / "landing")) == 0
    assert (
        Warehouse(spark, str(tmp_path / "warehouse")).read("latest_prices").count() == 1
    )


def test_load_universe_replaces_universe_and_applies_local_overrides(spark, tmp_path):
    pytest.importorskip("yaml")
    write_inputs(tmp_path / "inputs", universe_groups=[group("old", ["GONE"])])
    (tmp_path / "universe.yaml").write_text(
        "groups: {core: {tickers: [ON, 0700]}, held: {tickers: [X]}}"
    )
    (tmp_path / "universe.local.yaml").write_text(
        "groups: {held: {tickers: [ON]}}\nsector_etf_map: {ON: FUND}"
    )
    assert _run_cli(tmp_path, "load-universe", str(tmp_path / "universe.yaml")) == 0
    assert (
        _run_cli(
            tmp_path, "query", "universe_resolve", "--output", str(tmp_path / "tracked")
        )
        == 0
    )
    tracked_tickers = sorted_tuples(
        spark.read.parquet(str(tmp_path / "tracked")), "ticker", "groups", "benchmark"
    )
    assert tracked_tickers == [
        ("0700", ["core"], "MKTWIDE"),
        ("ON", ["core", "held"], "FUND"),
    ]
