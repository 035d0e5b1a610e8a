import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from barloom.operators import market, sizing
from barloom.session import build_session
from barloom.sources.warehouse import Warehouse
from tests.awkward import edge_case_rows
from tests.builders import TABLES, write_inputs

_JVM_OPTIONS = (
    # The tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    # Expose code that relies on the default charset, which is often ASCII on cluster nodes.
    "-Dfile.encoding=US-ASCII",
)


def _sample_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with daylight saving time to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of the smallest sample tables, with the edge-case rows appended."""
    source_dir = _sample_root() / "sf0.001"
    edge_cases = edge_case_rows()
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        + edge_cases[name]
        for name in TABLES
    }
    return write_inputs(tmp_path_factory.mktemp("sample"), **tables)


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Directory of sample tables with about 100 tickers, enough for model training."""
    return str(_sample_root() / "sf0.01")


@pytest.fixture(scope="session")
def large_market_dir() -> str:
    """Directory of sample tables with about 1,000 tickers."""
    return str(_sample_root() / "sf0.1")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a setter for Spark session config and restore the original values after the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(
    monkeypatch: pytest.MonkeyPatch, conf: Callable[[str, str], None]
) -> None:
    """Lower every size threshold to force operators onto their large-input code paths."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4)
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", -1)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(market, "_LISTED_BENCHMARKS", 0)
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
