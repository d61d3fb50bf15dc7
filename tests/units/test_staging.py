"""Tests for broadcast size checks, materialization and session configuration."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from kerbline.operators.staging import (
    run_concurrently,
    is_broadcastable,
    is_safely_broadcastable,
    materialize,
    repartition_if_small,
)
from kerbline.session import session_defaults
from kerbline.sources import files


@pytest.mark.parametrize(
    "limit, expected",
    [
        ("-1", (False, False)),
        ("7999", (False, False)),
        ("8k", (True, False)),
        ("1MB", (True, True)),
    ],
)
def test_size_checks_use_session_broadcast_threshold(spark, limit, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert (
        is_broadcastable(session.range(1000)),
        is_safely_broadcastable(session.range(1000)),
    ) == expected


def test_repartition_if_small_balances_identical_rows_and_skips_large_inputs(spark):
    repartitioned_df = repartition_if_small(
        spark.range(100_000, numPartitions=1).select(lit(7))
    )
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) - min(partition_sizes) <= 1
    large_df = spark.range(10**9)
    assert repartition_if_small(large_df, "id") is large_df


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(
        spark.range(3).selectExpr("current_timestamp() AS computed_at")
    )
    assert materialized_df.collect() == materialized_df.select("*").collect()
    assert all(
        files.get_checkpoint_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_session_defaults_keep_existing_config_and_reset_on_exit(spark):
    session = spark.newSession()
    conf_keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionNum")
    with session_defaults(session, dict.fromkeys(conf_keys, "77")):
        assert [session.conf.get(key) for key in conf_keys] == ["3", "77"]
    assert session.conf.get(conf_keys[1], None) is None
