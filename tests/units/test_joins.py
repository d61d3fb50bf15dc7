"""Tests that skew joins return the same rows as a plain join and balance the load across tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbline.operators import joins
from kerbline.operators.joins import enrich, skew_join
from kerbline.sources.tables import literal_table
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salting_both_sides_matches_plain_join(huge, monkeypatch, how, nulls_match):
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    left = list(
        enumerate(
            ["both"] * 40
            + ["left"] * 40
            + ["unmatched"] * 30
            + [None] * 30
            + ["right", "rare", "lone"]
        )
    )
    right = list(
        enumerate(
            ["both"] * 25 + ["right"] * 12 + [None] * 12 + ["left", "rare", "unused"]
        )
    )
    input_dfs = literal_table(huge, left, "a int, key string"), literal_table(
        huge, right, "b int, key string"
    )

    joined_df = skew_join(
        *input_dfs, ["key"], how, left_id=["a"], right_id=["b"], nulls_match=nulls_match
    )

    expected = []
    for a, key in left:
        matches = [
            b
            for b, right_key in right
            if right_key == key and (nulls_match or key is not None)
        ]
        expected += [(a, key, b) for b in matches or ([None] if how == "left" else [])]
    assert "_left_salt" in get_physical_plan(
        joined_df
    ) and "_right_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, expected)


def test_hot_key_is_spread_across_partitions(huge):
    session = huge.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 16,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = skew_join(
        skewed_df, session.range(1000).toDF("key"), ["key"], left_id=["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 300_000 / 6


def test_right_side_is_broadcast_only_when_small(spark):
    df = spark.range(10_000_000).selectExpr("id", "id AS key")
    small, large = (
        skew_join(df, spark.range(size).toDF("key"), ["key"], left_id=["id"])
        for size in (9, 9_000_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        small
    ) and "hashpartitioning" not in get_physical_plan(small)
    assert "Broadcast" not in get_physical_plan(large)


def test_enrich_fans_out_rows_and_suffixes_conflicting_columns(table):
    df = table([(1, "a", 0.5), (2, None, 1.5)], "id int, key string, size double")
    lookup_df = table(
        [(7, "a", 7.5), (8, "a", 8.5), (9, None, 9.5)],
        "id int, key string, size double",
    )
    joined_df = enrich(df, lookup_df, ["key"], row_id=["id"], lookup_id=["id"])
    assert joined_df.columns == ["id_x", "key", "size_x", "id_y", "size_y"]
    assert_rows_equal(
        joined_df,
        [(1, "a", 0.5, 7, 7.5), (1, "a", 0.5, 8, 8.5), (2, None, 1.5, None, None)],
    )


def test_unsupported_join_type_raises(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full", left_id=["id"])
