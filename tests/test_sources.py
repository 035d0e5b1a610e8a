from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from barloom.jobs.housekeeping import compact_table
from barloom.jobs.seeds import export_seeds, load_seeds
from barloom.plans.raw_layer import raw_layer_scan
from barloom.schemas import (
    BENCHMARK_MAP,
    LOAD_LOG,
    RAW_PRICES,
    RAW_TICKERS,
    SchemaError,
)
from barloom.sources.files import Folder
from barloom.sources.inputs import Inputs
from barloom.sources.scratch import scratch_folder
from barloom.sources.seeds import read_seed
from barloom.sources.warehouse import Warehouse, WriteConflict
from tests.builders import (
    day,
    ticker_version,
    evening,
    input_frame,
    price,
    sorted_tuples,
    write_inputs,
)


def test_draft_is_not_visible_until_published(spark, warehouse):
    warehouse.publish(warehouse.draft_table("numbers", spark.range(2)))
    draft = warehouse.draft_part("numbers", "more", spark.range(5, 6))
    assert sorted_tuples(warehouse.preview(draft)) == [(0,), (1,), (5,)]
    assert sorted_tuples(Warehouse(spark, warehouse.folder.uri).read("numbers")) == [
        (0,),
        (1,),
    ]
    warehouse.publish(draft)
    assert sorted_tuples(Warehouse(spark, warehouse.folder.uri).read("numbers")) == [
        (0,),
        (1,),
        (5,),
    ]


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"))
    warehouse.publish(warehouse.draft_table("numbers", spark.range(6), "id % 3"))
    snapshot_df = warehouse.read("numbers")
    unchanged_path = warehouse.parts("numbers")["0"]
    warehouse.publish(
        warehouse.draft_parts("numbers", ["1", "2"], spark.range(10, 11), "id % 3")
    )
    assert sorted_tuples(warehouse.read("numbers")) == [(0,), (3,), (10,)]
    assert warehouse.parts("numbers")["0"] == unchanged_path
    assert snapshot_df.count() == 6
    assert warehouse.superseded_folders() == []
    warehouse.publish(warehouse.draft_table("numbers", spark.range(0), "id % 3"))
    assert warehouse.read("numbers").isEmpty()
    assert unchanged_path.removesuffix("/part=0") in warehouse.superseded_folders()


def test_concurrent_writes_conflict_only_on_same_partition(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.folder.uri)
    disjoint_draft, conflicting_draft = (
        warehouse.draft_part("numbers", partition, spark.range(1))
        for partition in ("mine", "theirs")
    )
    other_writer.publish(
        other_writer.draft_part("numbers", "theirs", spark.range(7, 8))
    )
    warehouse.publish(disjoint_draft)
    with pytest.raises(WriteConflict):
        warehouse.publish(conflicting_draft)
    assert sorted_tuples(other_writer.read("numbers")) == [(0,), (7,)]


def test_index_version_race_preserves_both_tables(spark, warehouse, monkeypatch):
    other_writer = Warehouse(spark, warehouse.folder.uri)
    other_draft = other_writer.draft_table("theirs", spark.range(1))

    def create_after_concurrent_publish(name: str, text: str) -> None:
        monkeypatch.undo()
        other_writer.publish(other_draft)
        warehouse.folder.create_text(name, text)

    monkeypatch.setattr(
        warehouse.folder, "create_text", create_after_concurrent_publish
    )
    warehouse.publish(warehouse.draft_table("mine", spark.range(1)))
    assert other_writer.tables() == ["mine", "theirs"]


def test_compaction_preserves_rows_and_linked_partition_and_warehouse_is_readable_as_inputs(
    spark, warehouse, tmp_path
):
    Inputs(spark, write_inputs(tmp_path / "in", raw_prices=[price("A", 0)])).link_into(
        warehouse
    )
    for day_index in (1, 2, 3):
        batch_df = input_frame(spark, "raw_prices", [price("A", day_index)])
        warehouse.publish(
            warehouse.draft_part("raw_prices", f"load-{day_index}", batch_df)
        )
    assert (
        compact_table(warehouse, "raw_prices"),
        compact_table(warehouse, "raw_prices"),
    ) == (3, 0)
    assert len(warehouse.parts("raw_prices")) == 2
    stored_df = Inputs(spark, warehouse.folder.uri).read_strictly(RAW_PRICES)
    assert sorted_tuples(stored_df, "date") == [
        (day(day_index),) for day_index in range(4)
    ]


def test_rejects_partition_with_mismatched_schema(spark, warehouse):
    warehouse.publish(warehouse.draft_table("numbers", spark.range(1)))
    with pytest.raises(SchemaError):
        warehouse.draft_part(
            "numbers", "more", spark.range(1).selectExpr("string(id) AS id")
        )


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "test")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "test")


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"ticker": ["A"]}, "benchmark is missing"),
        ({"ticker": ["A"], "benchmark": [1]}, "benchmark is bigint"),
        ({"ticker": ["A", None], "benchmark": ["B", "B"]}, "ticker holds a null"),
    ],
)
def test_strict_read_rejects_schema_violations(spark, tmp_path, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "sector_etf_map.parquet")
    with pytest.raises(Exception, match=complaint):
        Inputs(spark, str(tmp_path)).read_strictly(BENCHMARK_MAP).collect()


@pytest.mark.parametrize(
    ("table", "column"),
    [
        (table.name, column)
        for table in (RAW_PRICES, RAW_TICKERS, LOAD_LOG)
        for column in table.required
    ],
)
def test_raw_layer_scan_rejects_nulls_in_required_columns(
    spark, tmp_path, table, column
):
    running_load = {
        "load_id": "1",
        "mode": "daily",
        "started_at": evening(0),
        "status": "running",
    }
    tables = {
        "raw_prices": [price("A", 0, None)],
        "raw_tickers": [ticker_version("A", name=None)],
        "load_log": [running_load],
    }
    tables[table][0][column] = None
    with pytest.raises(Exception, match=f"{table}.{column} holds a null"):
        raw_layer_scan(spark, write_inputs(tmp_path, **tables)).collect()


def test_seeds_round_trip_through_csv(spark, warehouse, tmp_path):
    names = [
        ' a, "b"\r\nc\rd\ne\\ ',
        '"',
        "#x",
        "null",
        "\\N",
        "\t",
        "📈" * 3000,
        "﻿mark",
    ]
    prices = [
        price(
            "A",
            0,
            0.1 + 0.2,
            volume=2**62,
            low=None,
            _loaded_at=datetime(2024, 3, 10, 2, 30, 0, 1),
        )
    ] * 2
    prices += [price(" B", 1, 5e-324, high=float("inf"))]
    tickers = [
        ticker_version(f"T{n}", name=name, sector="", groups=["x", "y"])
        for n, name in enumerate(names)
    ]
    input_dir = write_inputs(
        tmp_path / "in", raw_prices=prices, raw_tickers=tickers, sector_etf_map=[]
    )
    export_seeds(Inputs(spark, input_dir), str(tmp_path / "seeds"))
    load_seeds(warehouse, str(tmp_path / "seeds"))
    assert sorted_tuples(warehouse.read("raw_prices")) == sorted_tuples(
        input_frame(spark, "raw_prices", prices)
    )
    loaded_tickers = sorted_tuples(
        warehouse.read("raw_tickers"), "ticker", "name", "sector", "groups"
    )
    assert loaded_tickers == [
        (f"T{n}", name, None, "x|y") for n, name in enumerate(names)
    ]


def test_read_seed_parses_handwritten_csv_and_rejects_type_mismatch(spark, tmp_path):
    def write_and_read_seed(volume: str):
        line = f"2024-01-02,A,1,2,0.5,1.5,1.4,{volume},,0,sample,2024-03-28 00:00:00"
        (tmp_path / f"{volume}.csv").write_text(
            f"{','.join(RAW_PRICES.columns)}\r\n{line}\r\n"
        )
        return read_seed(spark, str(tmp_path / f"{volume}.csv"), RAW_PRICES).first()

    assert write_and_read_seed("100")[-5:] == (
        100,
        None,
        0.0,
        "sample",
        datetime(2024, 3, 28),
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        write_and_read_seed("1.5")


def test_move_overwrites_destination_when_plain_rename_fails(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "new").write_text("new")
    (tmp_path / "report.md").write_text("old")
    folder = Folder(spark, str(tmp_path))
    monkeypatch.setattr(
        folder,
        "_fs",
        SimpleNamespace(rename=lambda *_: False, getConf=folder._fs.getConf),
    )
    folder.move("new", "report.md")
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "report.md": "new"
    }
