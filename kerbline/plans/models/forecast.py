"""Hourly forecast of accident counts.

The forecast is the recent level multiplied by seasonal factors for month, day of week, and hour by day type
(weekday or weekend). The accidents are scanned once; all downstream tables are at hourly grain.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from kerbline.functions.times import parse_timestamp
from kerbline.operators.staging import materialize, repartition_if_small
from kerbline.plans.etl.inputs import read_inputs
from kerbline.sources.tables import literal_table

_DAYS_PER_YEAR = 364

# Maps each seasonal factor to the calendar columns it is grouped by.
_SEASONAL_FACTORS = {
    "month": ["month"],
    "weekday": ["weekday"],
    "kind": ["weekend"],
    "hour": ["weekend", "hour"],
}

# Pseudocount that shrinks each factor toward 1, which stabilizes estimates when history is sparse.
_PRIOR_ACCIDENTS = 5


def forecast_hours(accidents: DataFrame, days: int = _DAYS_PER_YEAR) -> DataFrame:
    """Return `hour_start`, `actual` and `forecast` for the last `days` days of data, trained on the earlier days."""
    spark = accidents.sparkSession
    hourly_counts = materialize(
        accidents.select(parse_timestamp("crash_date").alias("time"))
        .groupBy(col("time").cast("date").alias("day"), hour("time").alias("hour"))
        .agg(count("*").alias("actual"))
    ).dropna()
    first_day, last_day = hourly_counts.agg(F.min("day"), F.max("day")).first()
    if last_day is None:
        return literal_table(
            spark, [], "hour_start timestamp_ntz, actual bigint, forecast double"
        )

    hours = _build_calendar(spark, last_day, max((last_day - first_day).days + 1, days))
    hours = materialize(
        hours.join(hourly_counts, ["day", "hour"], "left").fillna(0, ["actual"])
    )
    history = hours.filter(col("days_ago") >= days)
    horizon = hours.filter(col("days_ago") < days)
    overall_mean, recent_level = history.selectExpr(
        "coalesce(avg(actual), 0D)",
        f"coalesce(avg(IF(days_ago < {days + _DAYS_PER_YEAR}, actual, NULL)), 0D)",
    ).first()
    seasonal_factor = (F.sum("actual") + _PRIOR_ACCIDENTS) / (
        count("*") * overall_mean + _PRIOR_ACCIDENTS
    )
    for name, keys in _SEASONAL_FACTORS.items():
        horizon = horizon.join(
            history.groupBy(*keys).agg(seasonal_factor.alias(f"by_{name}")),
            keys,
            "left",
        )
    return horizon.fillna(1.0).selectExpr(
        "CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour) AS hour_start",
        "actual",
        f"{recent_level}D * by_month * by_weekday * by_hour / by_kind AS forecast",
    )


def hourly_forecast(
    spark: SparkSession, data_dir: str, days: int = _DAYS_PER_YEAR
) -> DataFrame:
    """Forecast hourly accident counts for the last 52 weeks from the preceding history.

    The actual counts are known, so this is also a backtest of how reliable the forecast is for shift planning.
    Returns every `hour_start` with its `actual` count and the `forecast`.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    return forecast_hours(repartition_if_small(accidents, "seq"), days)


def _build_calendar(spark: SparkSession, last_day: date, days: int) -> DataFrame:
    return (
        spark.range(days)
        .selectExpr(
            "id AS days_ago", f"date_sub(DATE '{last_day}', CAST(id AS INT)) AS day"
        )
        .selectExpr(
            "*",
            "month(day) AS month",
            "weekday(day) AS weekday",
            "weekday(day) >= 5 AS weekend",
            "explode(sequence(0, 23)) AS hour",
        )
    )
