"""Tests that models do not leak holdout data and train on all remaining rows without resampling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt, transform_values, when

from kerbline.plans.models.forecast import forecast_hours
from kerbline.plans.models.holdout import is_held_out
from kerbline.plans.models.road_risk import expect_accidents
from kerbline.plans.models.severity import score_severity
from kerbline.plans.models.speed_limits import predict_speeds
from kerbline.plans.roads.map import filter_roads, with_length
from kerbline.sources.tables import read_table
from tests.support import DataFolder, assert_rows_equal


@pytest.fixture
def accidents(spark):
    return read_table(spark, DataFolder.generated("sf0.001").path, "accidents")


@pytest.fixture
def roads(spark):
    return filter_roads(read_table(spark, DataFolder.generated("sf0.001").path, "ways"))


def assert_same_predictions(model, original_df, modified_df) -> None:
    baseline, modified = (model(df).toArrow() for df in (original_df, modified_df))
    id_and_prediction = [0, baseline.num_columns - 1]
    assert len(baseline.columns[-1].unique()) > 1
    assert_rows_equal(
        baseline.select(id_and_prediction), modified.select(id_and_prediction)
    )


def test_severity_ignores_holdout_labels_and_post_crash_columns(accidents):
    injury = when(is_held_out("seq"), "FATAL").otherwise(col("most_severe_injury"))
    modified_df = accidents.withColumn("most_severe_injury", injury).drop(
        "injuries_total", "damage_cost", "remarks"
    )
    assert_same_predictions(score_severity, accidents, modified_df)


def test_speed_limits_ignore_holdout_labels(roads):
    tags = transform_values(
        "tags", lambda key, value: when(key == "maxspeed", "5").otherwise(value)
    )
    modified_df = roads.withColumn(
        "tags", when(is_held_out("way_id"), tags).otherwise(col("tags"))
    )
    assert_same_predictions(predict_speeds, roads, modified_df)


def test_road_risk_ignores_holdout_counts(roads):
    df = with_length(roads).withColumn("accident_count", floor(sqrt("length_m") / 5))
    modified_df = df.withColumn(
        "accident_count", when(is_held_out("way_id"), 999).otherwise(df.accident_count)
    )
    assert_same_predictions(expect_accidents, df, modified_df)


def test_forecast_ignores_rows_in_forecast_period(accidents):
    recent_df = accidents.filter("crash_date LIKE '2024-1%'")
    assert not recent_df.isEmpty()
    assert_same_predictions(forecast_hours, accidents, accidents.union(recent_df))


def test_forecast_trains_on_duplicate_timestamps(table):
    timestamps = [
        "2021-01-01 00:00:00",
        *["2022-06-06 05:00:00"] * 5200,
        "2023-12-31 00:00:00",
    ]
    assert (
        forecast_hours(table(zip(timestamps), "crash_date string"))
        .agg(F.sum("forecast"))
        .first()[0]
        > 4000
    )


def test_expected_accidents_sum_to_observed_total(roads):
    train_df = (
        with_length(roads)
        .filter("tags['highway'] = 'residential'")
        .filter(~is_held_out("way_id"))
    )
    df = train_df.withColumn(
        "accident_count",
        when(col("way_id") == train_df.first().way_id, 5000).otherwise(2),
    )
    observed, expected = (
        expect_accidents(df).agg(F.sum("observed"), F.sum("expected")).first()
    )
    assert expected == pytest.approx(observed, rel=0.02)


def test_rare_feature_value_affects_severity_score(spark):
    accidents_df = spark.range(60_000).selectExpr(
        "id AS seq",
        "12 AS crash_hour",
        "1 AS crash_day_of_week",
        "IF(id < 50, 9, 5) AS num_units",
        "IF(id < 50 OR id % 20 = 0, 'FATAL', 'MINOR') AS most_severe_injury",
    )
    rare, common = (
        row.probability
        for row in sorted(
            score_severity(accidents_df).filter("seq IN (0, 99)").collect()
        )
    )
    assert rare > 1.3 * common
