"""Tests for what the jobs broadcast, cache, shuffle and write. All rows are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from kerbline.fields import LABEL_COLUMNS
from kerbline.functions.text import are_similar_names
from kerbline.operators.documents import encode_rows
from kerbline.operators.joins import skew_join
from kerbline.operators.spatial import WayIndex
from kerbline.operators.staging import estimate_size_bytes
from kerbline.plans.warehouse import map_update
from kerbline.plans.warehouse.build import warehouse_append
from kerbline.plans.warehouse.lookups import lookup_road_key
from kerbline.plans.warehouse.model import (
    FACT_COLUMNS,
    LABEL_DIMENSIONS,
    ROAD_DIMENSION,
    STORED_TABLES,
    StarSchema,
    create_empty_star,
)
from kerbline.plans.warehouse.store import Warehouse
from kerbline.sources import files
from kerbline.sources.tables import literal_table, to_schema_ddl, write_table
from kerbline.sources.topics import FolderTopic
from kerbline.streaming.consumer import MessageLog
from tests.support import assert_rows_equal, get_physical_plan

WAYS_SCHEMA = "way_id bigint, geometry array<struct<lat: double, lon: double>>, tags map<string, string>"
POINTS_SCHEMA = "point_id bigint, road_name string, latitude double, longitude double"
TWO_POINTS = [(1, "Sol", 1.0, 1.0), (2, "Sol", 2.0, 2.0)]
TWO_WAYS = [
    (1, [(1.0, 1.0)], {"highway": "primary"}),
    (2, [(2.0, 2.0)], {"highway": "path"}),
]


def test_roads_are_not_broadcast_when_small_only_on_disk(spark, tmp_path):
    session = spark.newSession()
    roads = [
        (i, f"Road {i // 2}", "primary", None, None, True, None) for i in range(100)
    ]
    roads_df = literal_table(
        session, roads, to_schema_ddl(STORED_TABLES["stored_roads"])
    )
    roads_df = write_table(roads_df, str(tmp_path / "stored_roads.parquet"))
    message = json.dumps(
        {"road_name": "Road 3", "highway": "primary", "lit_bin": 1}
    ).encode()
    archive = FolderTopic(session, str(tmp_path / "accident_messages.parquet"))
    archive.publish(literal_table(session, [(message,)], "payload binary"), "all")
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", 3 * estimate_size_bytes(roads_df)
    )

    result_df = lookup_road_key(session, str(tmp_path))

    assert "Broadcast" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, [(1, 6, 2)])


@pytest.mark.parametrize("broken", [[], [b"{", b"[]"]])
def test_messages_are_logged_without_caching(
    spark, table, tmp_path, stored_plans, broken
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(table(zip([b"{}", *broken]), "payload binary"), "all")
    log = MessageLog(topic.subscribe(), str(tmp_path / "job")).catch_up()
    assert not any("InMemory" in plan for plan in stored_plans)
    assert_rows_equal(log.read().select("message"), [("{}",)])
    assert_rows_equal(log.rejects.read().select("payload"), zip(broken))


def test_append_sorts_only_keys(spark, table, tmp_path, stored_plans):
    accident_schema = {
        "seq": "bigint",
        "crash_date": "string",
        "crash_hour": "int",
        "crash_day_of_week": "int",
    }
    accident_schema |= {"num_units": "int"} | dict.fromkeys(LABEL_COLUMNS, "string")
    accidents = [(seq, "2023-07-09 13:05:00", 13, 1, seq, *["x"] * 5) for seq in (8, 7)]
    inputs = {
        name: table([], to_schema_ddl(columns))
        for name, columns in STORED_TABLES.items()
    }
    inputs["accidents"] = table(accidents, to_schema_ddl(accident_schema))
    inputs |= {
        "road_points": table(TWO_POINTS, POINTS_SCHEMA),
        "ways": table(TWO_WAYS, WAYS_SCHEMA),
    }
    for name, df in inputs.items():
        write_table(df, str(tmp_path / f"{name}.parquet"))

    facts_df = warehouse_append(spark, str(tmp_path)).select(
        "id_fact", "num_units", "highway_type"
    )

    assert_rows_equal(
        facts_df, [(1, 7, "primary"), (2, 7, "path"), (3, 8, "primary"), (4, 8, "path")]
    )
    (sort_plan,) = (plan for plan in stored_plans if "rangepartitioning(seq" in plan)
    assert "road_id" in sort_plan and "road_name" not in sort_plan


def test_map_update_joins_facts_only_to_stale_points(
    spark, table, tmp_path, monkeypatch
):
    roads = [
        (road_id, "Sol", highway_type, None, None, False, None)
        for road_id, highway_type in ((1, "primary"), (2, "path"))
    ]
    dimensions = {
        **create_empty_star(spark).dimensions,
        ROAD_DIMENSION: table(roads, to_schema_ddl(STORED_TABLES["stored_roads"])),
    }
    facts = [
        (fact_id, datetime(2023, 7, 9), *[1] * 6, road_id, 1, point_id)
        for fact_id, (road_id, point_id) in enumerate([(1, 1), (2, 2), (1, 2)])
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    joined_point_ids = set()
    warehouse.replace(
        StarSchema(
            dimensions,
            table(facts, to_schema_ddl(FACT_COLUMNS | {"point_id": "bigint"})),
        )
    )

    def spy_skew_join(left, right, *args, **kwargs):
        joined_point_ids.update(row.point_id for row in right.collect())
        return skew_join(left, right, *args, **kwargs)

    monkeypatch.setattr(map_update, "skew_join", spy_skew_join)
    assert_rows_equal(
        map_update.update_roads(
            warehouse, table(TWO_POINTS, POINTS_SCHEMA), table(TWO_WAYS, WAYS_SCHEMA)
        ),
        [(2, 1)],
    )
    assert_rows_equal(
        warehouse.facts().select("id_fact", "road_id"), [(0, 1), (1, 2), (2, 2)]
    )
    assert joined_point_ids == {2}


def test_equal_and_null_names_are_not_tokenized(table, monkeypatch):
    monkeypatch.setattr(
        F, "regexp_extract_all", lambda *_: raise_error("split").cast("array<string>")
    )
    cases = [
        ("sol", "sol", True),
        ("--", "--", False),
        ("-" * 10, "-" * 10, True),
        ("sol", None, None),
    ]
    names_df = table(cases, "one string, other string, expected boolean")
    assert_rows_equal(
        names_df.select("one", "other", are_similar_names("one", "other")), cases
    )


def test_large_map_is_shuffled_by_cell_only_once(huge, stored_plans):
    ways_df = literal_table(huge, [*TWO_WAYS, (3, *TWO_WAYS[0][1:])], WAYS_SCHEMA)
    assert_rows_equal(
        WayIndex(ways_df, 51).first(literal_table(huge, TWO_POINTS, POINTS_SCHEMA)),
        [(1.0, 1.0, 1), (2.0, 2.0, 2)],
    )
    assert sum("lat1" in plan for plan in stored_plans) == 1


def test_labels_are_joined_after_fact_shuffle(spark, table):
    weather_dim = LABEL_DIMENSIONS[1]
    large_df = spark.range(2_000_000)
    facts_df = large_df.selectExpr(
        "id AS id_fact", "id AS road_id", "id % 2 AS weather_id"
    )
    labels_df = table([(1, "RAIN")], "weather_id bigint, weather_condition string")
    star = StarSchema(
        {
            weather_dim: labels_df,
            ROAD_DIMENSION: large_df.selectExpr(
                "id AS road_id", "string(id) AS road_name"
            ),
        },
        facts_df,
    )
    denormalized_df = star.describe(facts_df, ["road_name", "weather_condition"])
    plan = get_physical_plan(denormalized_df)
    assert plan.index("BroadcastHashJoin [weather_id") < plan.index(
        "hashpartitioning(road_id"
    )
    assert denormalized_df.columns == [
        *facts_df.columns,
        "weather_condition",
        "road_name",
    ]


def test_topic_is_smaller_on_disk_than_plain_table(spark, tmp_path):
    label_exprs = (
        f"'LABEL ' || pmod(hash(id, '{name}'), 9) AS {name}" for name in LABEL_COLUMNS
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert (
        topic.publish(
            encode_rows(
                spark.range(20_000, numPartitions=1).selectExpr("id", *label_exprs)
            ),
            "all",
        )
        == 20_000
    )
    write_table(
        spark.read.parquet(files.join(topic.path, "all")), str(tmp_path / "plain")
    )
    assert files.size(spark, topic.path) < 0.7 * files.size(
        spark, str(tmp_path / "plain")
    )
