"""Tests for incremental warehouse loads of file deliveries and map updates, including failure recovery.

All files, including the invalid ones, are synthetic.
"""

import shutil

import pyarrow.parquet as pq
import pytest

from kerbline.fields import REQUIRED_COLUMNS
from kerbline.plans.warehouse import intake
from kerbline.plans.warehouse.build import build_warehouse
from kerbline.plans.warehouse.map_update import warehouse_map_update
from kerbline.plans.warehouse.store import Warehouse
from kerbline.sources.topics import FolderTopic
from kerbline.streaming.dashboard import LiveSummary
from tests.records import make_accident, make_point, way
from tests.support import DataFolder, assert_rows_equal


def make_delivery(
    file_id: int, *records: dict, columns: tuple[str, ...] = tuple(REQUIRED_COLUMNS)
) -> list[dict]:
    rows = [
        columns,
        *(
            [str(make_accident(0, **record)[name]) for name in columns]
            for record in records
        ),
    ]
    return [
        {"line_id": 10 * file_id + n, "file_id": file_id, "line_text": ",".join(row)}
        for n, row in enumerate(rows)
    ]


def test_each_delivery_is_validated_loaded_and_published_once(
    spark, tmp_path, monkeypatch
):
    data = DataFolder.holding(
        tmp_path / "data", road_points=[make_point(7, "Main", 10, 10)], ways=[]
    )
    output, lines = tmp_path / "output", []

    def ingest(*deliveries: list[dict]):
        lines.extend(line for delivery in deliveries for line in delivery)
        DataFolder.holding(tmp_path / "data", accident_lines=lines)
        report_df = intake.deliveries_to_warehouse(
            spark, data.path, str(output), max_share=0.5, installments=1
        )
        return report_df.select(
            "file_id", "line_id", "run", "outcome", "id_fact", "time_id"
        )

    def fail(*_) -> None:
        raise OSError("failed on purpose")

    expected = [(5, 51, 1, "loaded", 1, 1), (5, 52, 1, "rejected", None, None)]
    assert_rows_equal(ingest(make_delivery(5, {}, {"crash_date": "soon"})), expected)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(intake, "publish_rows", fail)
        ingest(
            make_delivery(2, {"crash_hour": 4}, {}),
            make_delivery(3, {"num_units": 99}),
            make_delivery(4, columns=("day",)),
        )
    expected += [
        (2, 21, 2, "loaded", 2, 2),
        (2, 22, 2, "loaded", 3, 1),
        (1, 11, 3, "loaded", 4, 1),
    ]
    expected += [
        (3, None, 2, "stopped", None, None),
        (4, None, 2, "refused", None, None),
    ]
    assert_rows_equal(ingest(make_delivery(1, {})), expected)
    assert_rows_equal(ingest(), expected)

    assert pq.read_table(output / "topic" / "run-3").num_rows == 1
    assert_rows_equal(
        pq.read_table(output / "runs/2/quarantine").select(["file_id", "reason"]),
        [(3, "stopped_file")] * 2,
    )
    assert Warehouse(spark, str(output / "warehouse")).facts().count() == 4

    messages_df = FolderTopic(spark, str(output / "topic")).subscribe()
    summary = LiveSummary(
        messages_df, str(tmp_path / "live"), size=2, order=intake.MESSAGE_ORDER
    ).catch_up()
    assert_rows_equal(
        summary.window.read().select("run", "line_id"), [(2, 22), (3, 11)]
    )


def test_map_update_recovers_from_interrupted_partition_swap(
    spark, tmp_path, monkeypatch
):
    data = DataFolder.holding(
        tmp_path / "data",
        accidents=[
            make_accident(1),
            make_accident(2, crash_date="2020-01-01 13:00:00"),
        ],
        road_points=[
            make_point(1, "Main", 10, 10),
            make_point(2, "Main", 20, 20),
            make_point(3, "Main", 30, 30),
        ],
        ways=[way(1, "Main", 10, 10, 10.01), way(3, "Main", 30, 30, 30.01)],
        ways_revised=[
            way(2, "Main", 20, 20, 20.01) | {"tags": {"highway": "track"}},
            way(3, "Main", 30, 30, 30.01),
        ],
    )
    output = tmp_path / "output"
    original_recover = Warehouse.recover
    calls = []

    def fail_during_partition_swap(warehouse: Warehouse) -> None:
        calls.append(warehouse)
        if len(calls) == 2:
            shutil.rmtree(output / "warehouse/fact_accidents/load=full/crash_year=2020")
            raise OSError("failed on purpose")
        original_recover(warehouse)

    build_warehouse(spark, data.path, str(output))
    monkeypatch.setattr(Warehouse, "recover", fail_during_partition_swap)
    with pytest.raises(OSError, match="on purpose"):
        warehouse_map_update(spark, data.path, str(output))

    updated_df = warehouse_map_update(spark, data.path, str(output)).select(
        "id_fact", "road_id", "highway_type"
    )
    assert_rows_equal(
        updated_df,
        [
            (fact_id, *road)
            for fact_id, road in enumerate(
                [(2, None), (3, "track"), (1, "primary")] * 2, 1
            )
        ],
    )
    assert pq.read_table(output / "warehouse/dim_road").num_rows == 3
