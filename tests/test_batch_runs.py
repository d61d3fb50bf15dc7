"""Tests for batch job outputs and for behaviour on failure, resume and rerun."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from kerbline.operators.columns import MissingColumnsError
from kerbline.plans.etl.pipeline import STAGE_NAMES, Pipeline, run_etl
from kerbline.plans.etl.roads import get_cached_roads
from kerbline.plans.etl.validation import ValidationError, validate_accidents
from kerbline.plans.profiling.roads import profile_roads
from kerbline.plans.roads.identity import resolve_road_identity
from kerbline.plans.roads.safety import road_section_accidents
from kerbline.plans.warehouse import build
from kerbline.plans.warehouse.integrity import find_violations
from kerbline.plans.warehouse.model import STORED_TABLES
from kerbline.plans.warehouse.store import open_star
from kerbline.sources import files
from tests.records import make_accident, make_point, way
from tests.support import DataFolder, assert_rows_equal


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Three accidents, one with an unparseable date, and one road that is listed twice."""
    return DataFolder.holding(
        tmp_path / "data",
        accidents=[
            make_accident(1),
            make_accident(2, weather_condition="w" * 101),
            make_accident(3, crash_date="soon"),
        ],
        road_points=[make_point(1, "Main", 20, 20), make_point(2, "Main", 10, 10)],
        ways=[way(1, "Main", 10, 10, 10.01)],
        **dict.fromkeys(STORED_TABLES, []),
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_missing_columns_fail_build_before_writing(spark, data, output):
    pq.write_table(
        pq.read_table(data.file("accidents")).drop(["crash_hour", "num_units"]),
        data.file("accidents"),
    )
    with pytest.raises(MissingColumnsError, match="crash_hour, num_units"):
        build.build_warehouse(spark, data.path, str(output))
    assert not output.exists()


def test_stages_retry_once_and_rerun_only_when_stale(spark, data, output, monkeypatch):
    attempts = []
    original_transform = Pipeline.transform_api

    def fail_three_times(pipeline: Pipeline) -> int:
        attempts.append(pipeline)
        if len(attempts) <= 3:
            raise OSError("failed on purpose")
        return original_transform(pipeline)

    def run_pipeline(**settings) -> list[int]:
        run_by_stage = {
            row.stage: row.finished_in_run
            for row in run_etl(spark, data.path, output, **settings).collect()
        }
        return [run_by_stage.get(name) for name in STAGE_NAMES]

    monkeypatch.setattr(Pipeline, "transform_api", fail_three_times)
    with pytest.raises(OSError, match="on purpose"):
        run_pipeline()
    assert len(attempts) == 2
    assert run_pipeline() == [1, 1, 1, 2, 2, 2, 2]
    assert run_pipeline() == [1, 1, 1, 2, 2, 2, 2]
    assert pq.read_table(output / "topic").num_rows == 6

    assert run_pipeline(seed=7, stop_after="merge_data") == [1, 1, 4, 2, 4, None, None]
    # Simulate corruption of a completed stage's output.
    next((output / "cleaned_roads").glob("*.parquet")).write_bytes(b"cut off")
    assert run_pipeline(seed=7, stop_after="merge_data") == [1, 1, 4, 5, 5, None, None]


def test_append_loads_each_accident_once_even_after_failure(
    spark, data, output, tmp_path, monkeypatch
):
    def run_append() -> list[int]:
        return sorted(
            row.id_fact
            for row in build.warehouse_append(spark, data.path, str(output)).collect()
        )

    def publish_and_fail(*args, publish=build.publish_rows) -> None:
        publish(*args)
        raise OSError("failed on purpose")

    build.build_warehouse(spark, data.path, str(output))
    DataFolder.holding(
        tmp_path / "data",
        accidents=[
            *data.records("accidents"),
            make_accident(4, weather_condition="hail"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(build, "publish_rows", publish_and_fail)
        run_append()
    DataFolder.holding(
        tmp_path / "data", accidents=[*data.records("accidents"), make_accident(5)]
    )
    assert (run_append(), run_append(), run_append()) == ([5, 6], [7, 8], [])
    published_seqs = [
        json.loads(payload)["seq"]
        for payload in pq.read_table(output / "topic")["payload"].to_pylist()
    ]
    assert sorted(published_seqs) == [4, 4, 5, 5]

    star = open_star(spark, str(output))
    assert star.facts.count() == 8
    assert (
        find_violations(star)
        .filter("violations > 0 AND check_name != 'too_long'")
        .isEmpty()
    )


def test_violations_above_threshold_are_reported_as_blocking(spark, data, output):
    report_df = validate_accidents(spark, data.path, str(output), max_share=0.3)
    assert_rows_equal(
        report_df.filter("blocks").select("rule"), [("date_is_real",), ("labels_fit",)]
    )
    assert_rows_equal(
        pq.read_table(output / "violations"), [(2, "labels_fit"), (3, "date_is_real")]
    )


@pytest.mark.parametrize(
    "load", [run_etl, build.build_warehouse, build.warehouse_append]
)
def test_violations_above_threshold_fail_load_before_writing(spark, data, output, load):
    with pytest.raises(ValidationError, match="date_is_real, labels_fit"):
        load(spark, data.path, str(output), max_share=0.3)
    assert not output.exists()


def test_road_cache_is_invalidated_only_when_map_changes(spark, data, output, tmp_path):
    cached_files = get_cached_roads(spark, str(output), data.path).inputFiles()
    assert get_cached_roads(spark, str(output), data.path).inputFiles() == cached_files
    DataFolder.holding(tmp_path / "data", ways=[way(1, "Main", 20, 20, 20.01)])
    assert_rows_equal(
        get_cached_roads(spark, str(output), data.path).select("point_id", "highway"),
        [(1, "primary"), (2, None)],
    )


def test_job_cleans_up_staging_tables(spark, data, output):
    staging_glob = files.join(files.get_checkpoint_root(spark), "*")
    paths_before = set(files.matching(spark, staging_glob))
    assert build.fact_rejects(spark, data.path, str(output)).count() == 6
    assert set(files.matching(spark, staging_glob)) == paths_before


def test_profiling_writes_tables_and_ranked_road_list(spark, data, output):
    profile_roads(spark, data.path, str(output))
    expected_counts = {
        "columns": 6,
        "text_summary": 4,
        "numeric_summary": 2,
        "speed_histogram": 10,
        "correlations": 9,
    }
    assert {
        name: pq.read_table(output / name).num_rows for name in expected_counts
    } == expected_counts
    assert pq.read_table(output / "top_values")["value"].null_count == 3
    (csv_path,) = (output / "road_list").glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["road_name", "latitude", "longitude"],
        ["main", "10.0", "10.0"],
        ["main", "20.0", "20.0"],
    ]


def test_accidents_are_assigned_to_nearest_section(spark, tmp_path):
    accidents = [
        make_accident(metres, latitude=0.0001, longitude=metres / 111_195)
        for metres in (-30, 190, 260, 480, 560)
    ]
    data = DataFolder.holding(
        tmp_path,
        accidents=accidents,
        ways=[way(1, "Main", 0, 0, 250 / 111_195, 500 / 111_195)],
    )
    sections_df = road_section_accidents(spark, data.path).drop(
        "way_id", "severe_count"
    )
    assert_rows_equal(
        sections_df, [(0.0, 200.0, 2), (200.0, 200.0, 1), (400.0, 100.0, 1)]
    )


def test_roads_are_disambiguated_by_location_and_keep_ids_across_map_updates(
    spark, tmp_path, output
):
    def resolve(*ways: dict) -> dict[int, tuple]:
        points = [
            make_point(11, " VIA  mayor", 10, 10),
            make_point(12, "Vía Mayor"),
            make_point(13, None, 30, 30),
            make_point(14, "Lost"),
        ]
        data = DataFolder.holding(
            tmp_path / "data",
            accidents=[],
            stored_roads=[],
            road_points=points,
            ways=list(ways),
        )
        rows = resolve_road_identity(spark, data.path, str(output)).collect()
        return {row.record_id: (row.road_uid, row.matched_by) for row in rows}

    way_after_gap = way(3, "VIA MAYOR", 10, 10.012, 10.02)
    distant_way = way(4, "Vía Mayor", 30, 30, 30.01)
    before = resolve(way(2, "Vía Mayor", 10, 10, 10.01), way_after_gap, distant_way)
    local_uid = before[2][0]
    distant_uid = before[4][0]
    unmapped_uid = before[14][0]
    assert (
        len({local_uid, distant_uid, unmapped_uid}) == 3 and before[3][0] == local_uid
    )
    assert (before[11], before[12], before[13]) == (
        (local_uid, "name_and_place"),
        (None, "ambiguous"),
        (distant_uid, "place"),
    )
    expected_roads = [
        (local_uid, " VIA  mayor", 2, 1, 0, 0),
        (distant_uid, "Vía Mayor", 1, 1, 0, 0),
        (unmapped_uid, "Lost", 0, 1, 0, 0),
    ]
    assert_rows_equal(pq.read_table(output / "roads"), expected_roads)

    after = resolve(way(1, "New", 50, 50, 50.01), way_after_gap, distant_way)
    assert (after[3][0], after[4][0], after[14][0]) == (
        local_uid,
        distant_uid,
        unmapped_uid,
    ) and after[1][0] > max(local_uid, distant_uid, unmapped_uid)


def test_accident_reports_link_ways_across_unnamed_gap(spark, tmp_path):
    ring_ways = [
        way(1, "Ring", 10, 10, 10.1),
        way(2, None, 10, 10.1, 10.2),
        way(3, "Ring", 10, 10.2, 10.3),
    ]
    gap_accidents = [
        make_accident(seq, road_name="RING", latitude=10, longitude=10.15)
        for seq in (11, 12, 13)
    ]
    accidents = [
        *gap_accidents,
        make_accident(14, road_name="ring"),
        make_accident(15, road_name="Ring", latitude=20, longitude=20),
    ]
    ways = [*ring_ways, way(4, None, 20, 20, 20.1)]
    data = DataFolder.holding(
        tmp_path, accidents=accidents, ways=ways, road_points=[], stored_roads=[]
    )

    road_uids = {
        row.record_id: row.road_uid
        for row in resolve_road_identity(spark, data.path).collect()
    }

    assert road_uids[1] not in (road_uids.pop(4), road_uids.pop(15)) and set(
        road_uids.values()
    ) == {road_uids[1]}


def test_hand_labelled_roads_are_resolved_with_full_precision_and_recall(
    spark, tmp_path
):
    ways = [
        way(1, "Avenida Sol", 10, 10, 10.01),
        way(2, "Calle 12", 11, 11, 11.01),
        way(3, "Ring", 12, 12, 12.01),
    ]
    ground_truth = {
        1: [
            ("Av. Sol", 10, 10.005),
            ("AVDA SOL", 10, 10),
            ("Avenida Sool", 10, 10),
            ("avenida sol", 0, 0),
        ],
        2: [("C. 12", 11, 11), ("Calle 12",)],
        3: [("ring", 12.001, 12), (None, 12, 12)],
        4: [("Avenida Sol", 40, 40), ("Avenida Sol", 40.005, 40.005)],
        5: [("Camino Viejo", 20, 20)],
        6: [("Camino Viejo", -30, 60)],
        7: [("Calle 13", 11, 11)],
        8: [("Avenida Luna", 10, 10), ("Avenida Luna",)],
        9: [("Nowhere",), ("NOWHERE",)],
    }
    points = [
        make_point(10 * road_id + i, *row)
        for road_id, rows in ground_truth.items()
        for i, row in enumerate(rows)
    ]
    data = DataFolder.holding(
        tmp_path, accidents=[], ways=ways, road_points=points, stored_roads=[]
    )

    links = resolve_road_identity(spark, data.path).collect()

    pairs = {(int(str(row.record_id)[0]), row.road_uid) for row in links}
    assert (
        len(pairs)
        == len({road_uid for _, road_uid in pairs} - {None})
        == len(ground_truth)
    )
