"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays.

All messages and files, including the malformed ones, are synthetic.
"""

import json
import os
import shutil
from collections.abc import Iterator
from concurrent.futures import Future
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kerbline.catalog import jobs
from kerbline.fields import REQUIRED_COLUMNS
from kerbline.sources.topics import MESSAGE_SCHEMA, FolderTopic
from kerbline.streaming.consumer import MessageLog
from kerbline.streaming.dashboard import LatestMessages, LiveSummary
from kerbline.streaming.ingest import FileIngest
from kerbline.streaming.jobs import StreamJob
from kerbline.streaming.roads import RoadEpisodes
from tests.odd_rows import make_edge_case_tables
from tests.support import DataFolder, assert_rows_equal, computed_ahead

# Maps each job to the input table it reads incrementally.
STREAM_INPUT_TABLES = {
    "stream_warehouse_load": "accident_messages",
    "stream_road_class_counts": "accidents",
    "stream_csv_ingest": "accident_lines",
    "stream_tag_cache": "tag_responses",
    "etl_to_live_panels": "accidents",
    "live_summary": "accident_messages",
    "stream_append_log": "accident_messages",
    "stream_approx_distinct": "accident_messages",
    "stream_decode": "accident_messages",
    "stream_rejects": "accident_messages",
    "stream_last_n": "accident_messages",
    "stream_replay_dedup": "accident_messages",
    "stream_latest_upsert": "accident_messages",
    "stream_running_panels": "accident_messages",
    "stream_daily_severity": "accident_messages",
    "stream_feed_health": "accident_messages",
    "stream_field_types": "accident_messages",
    "stream_road_episodes": "accident_messages",
}


def split_into_batches(job: str, rows: pa.Table) -> list[pa.Table]:
    """Split a table into three batches, returned out of order unless the job depends on arrival order."""
    if job == "stream_csv_ingest":
        return [
            rows.filter(pc.field("file_id").isin(ids))
            for ids in ([4, 1], [0, 5], [2, 3])
        ]
    rows, batch_size = rows.sort_by(rows.column_names[0]), rows.num_rows // 3
    batches = [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :],
    ]
    return (
        batches if job == "etl_to_live_panels" else [batches[2], batches[0], batches[1]]
    )


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> DataFolder:
    return DataFolder.holding(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def interrupted(request, spark, odd, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield each job's result after three runs, the second of which fails between writing and committing its batch."""
    root = tmp_path_factory.mktemp("streams")
    failing_outputs = set()
    original_process = StreamJob._process_and_tidy

    def process_and_maybe_fail(job: StreamJob, batch_df, batch_id: int) -> None:
        original_process(job, batch_df, batch_id)
        if job.path("") in failing_outputs:
            raise RuntimeError("stopped on purpose")

    def run_job(job: str) -> pa.Table:
        data_dir = root / job / "data"
        output_dir = f"{root / job}/output/"
        table_name = f"{STREAM_INPUT_TABLES[job]}.parquet"
        shutil.copytree(odd.path, data_dir, ignore=shutil.ignore_patterns(table_name))
        (data_dir / table_name).mkdir()
        first, second, third = split_into_batches(
            job, pq.read_table(odd.file(STREAM_INPUT_TABLES[job]))
        )

        pq.write_table(first, data_dir / table_name / "1.parquet")
        jobs()[job](spark, str(data_dir), output_dir)
        pq.write_table(second, data_dir / table_name / "2.parquet")
        failing_outputs.add(output_dir)
        with pytest.raises(Exception, match="stopped on purpose"):
            jobs()[job](spark, str(data_dir), output_dir)
        failing_outputs.remove(output_dir)
        pq.write_table(third, data_dir / table_name / "3.parquet")
        return jobs()[job](spark, str(data_dir), output_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "_process_and_tidy", process_and_maybe_fail)
        with computed_ahead(request, run_job) as results:
            yield results


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_late_message_merges_two_episodes(table, topic, tmp_path):
    def publish_and_read_episodes(*hours: int):
        base_message = {
            "road_name": "A",
            "crash_year": 2021,
            "crash_month_num": 3,
            "crash_day": 14,
        }
        payloads = [
            (json.dumps(base_message | {"crash_hour": hour}).encode(),)
            for hour in hours
        ]
        topic.publish(table(payloads, "payload binary"), f"from-{hours[0]}")
        return RoadEpisodes(topic.subscribe(), str(tmp_path / "job")).catch_up().read()

    def make_episode(start_hour: int, end_hour: int, count: int) -> tuple:
        return (
            "A",
            datetime(2021, 3, 14, start_hour),
            datetime(2021, 3, 14, end_hour),
            count,
        )

    assert_rows_equal(
        publish_and_read_episodes(0, 2, 2, 14, 15, 22),
        [make_episode(0, 2, 2), make_episode(14, 15, 2)],
    )
    assert_rows_equal(publish_and_read_episodes(8), [make_episode(0, 15, 5)])


def test_new_accident_rewrites_only_nearby_episodes(table, topic, tmp_path):
    def publish_and_read_episodes(batch_name: str, times: list[tuple]):
        fields = ("crash_year", "crash_month_num", "crash_day", "crash_hour")
        payloads = [
            (json.dumps({"road_name": "A", **dict(zip(fields, time))}).encode(),)
            for time in times
        ]
        topic.publish(table(payloads, "payload binary"), batch_name)
        return RoadEpisodes(topic.subscribe(), str(tmp_path / "job")).catch_up().read()

    history = [
        (year, month, 1, hour)
        for year in range(2015, 2025)
        for month in range(1, 13)
        for hour in (1, 2)
    ]
    assert publish_and_read_episodes("history", history).count() == 120
    extended_df = publish_and_read_episodes("new", [(2019, 12, 31, 22)]).filter(
        "accident_count > 2"
    )
    assert_rows_equal(
        extended_df, [("A", datetime(2019, 12, 31, 22), datetime(2020, 1, 1, 2), 3)]
    )
    rewritten_start_times = pq.read_table(tmp_path / "job" / "episodes" / "batch=1")[
        "first_time"
    ].to_pylist()
    assert sorted(rewritten_start_times) == [
        datetime(2019, 12, 1, 1),
        datetime(2019, 12, 31, 22),
    ]


def test_consumer_stops_between_batches_and_resumes_from_checkpoint(
    spark, table, topic, tmp_path
):
    for i in range(3):
        topic.publish(table([(b"{}",)], "payload binary"), f"part-{i}")
    stream_df = (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{topic.path}/part-*")
    )
    assert (
        MessageLog(stream_df, str(tmp_path / "job"))
        .catch_up(max_batches=1)
        .read()
        .count()
        == 1
    )
    assert_rows_equal(
        MessageLog(stream_df, str(tmp_path / "job"))
        .catch_up()
        .read()
        .select("message_id"),
        [(1,), (2,), (3,)],
    )


def test_window_skips_consecutive_malformed_messages(table, topic, tmp_path):
    payloads = (
        [f'{{"row_id": {row_id}}}'.encode() for row_id in range(4)]
        + [b"{"] * 5
        + [b'{"row_id": 9}']
    )
    topic.publish(table(zip(payloads), "payload binary"), "all")
    window_df = (
        LatestMessages(topic.subscribe(), str(tmp_path / "job"), size=2)
        .catch_up()
        .read()
    )
    assert_rows_equal(window_df.select("row_id"), [(3,), (9,)])


def test_live_summary_updates_as_messages_arrive(table, topic, tmp_path):
    def publish(batch_name: str, *payloads: bytes) -> None:
        topic.publish(table(zip(payloads), "payload binary"), batch_name)

    publish("first", b'{"crash_hour": 1}', b"\xff", b'{"crash_hour": 2}')
    job = LiveSummary(topic.subscribe(), str(tmp_path / "job"), size=2)
    query = job.start("200 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(
            job.panels.read(),
            [("crash_hour", "1", 1), ("crash_hour", "2", 1), ("messages", "all", 2)],
        )
        publish("second", b'{"crash_hour": 2.0}')
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.panels.read(), [("crash_hour", "2", 2), ("messages", "all", 2)]
    )
    assert_rows_equal(
        job.rejects.read().select("reason", "payload"), [("bad_utf8", b"\xff")]
    )
    assert (job.read().count(), job.last_rows.read().count()) == (3, 2)


def test_csv_files_are_ingested_once_regardless_of_age_and_invalid_input_is_quarantined(
    spark, tmp_path
):
    header = ",".join(REQUIRED_COLUMNS)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f'{header}\r\n,1,1, rain\r\n"broken\r\n')
    FileIngest(spark, str(input_dir), str(tmp_path / "job")).catch_up()
    (input_dir / "b.csv").write_text(f"{header}\n,2,1,fog\n")
    os.utime(input_dir / "b.csv", (1e9, 1e9))
    (input_dir / "c.csv").write_text(header.replace("num_units", "units") + "\n1\n")
    job = FileIngest(spark, str(input_dir), str(tmp_path / "job")).catch_up()

    assert_rows_equal(
        job.read().select("crash_hour", "weather_condition"), [(1, "RAIN"), (2, "FOG")]
    )
    assert_rows_equal(
        job.refused_files.read().select("missing_columns"), [(["num_units"],)]
    )
    assert_rows_equal(
        job.quarantine.read()["line_text", "reason"],
        [('"broken', "malformed_line"), ("1", "refused_file")],
    )
