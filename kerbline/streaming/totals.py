"""Running totals over the message stream by day or time window.

Reports can arrive years late and the producer's clock can jump, so no watermark is used to drop late data.
State holds one small entry per day or window, so it grows with the time range rather than with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, window

from kerbline.fields import DATE_PART_COLUMNS
from kerbline.functions import prevent_filter_pushdown
from kerbline.functions.numbers import total
from kerbline.functions.times import try_make_date
from kerbline.operators.sketches import distinct_estimate
from kerbline.sources import files
from kerbline.sources.messages import (
    MESSAGE_FIELDS,
    validate_messages,
    decode_messages,
    open_message_archive,
    explode_message_fields,
)
from kerbline.streaming.jobs import UpsertJob


def daily_severity(messages: DataFrame, target: str) -> UpsertJob:
    """Create a job that upserts message and unit totals per accident day and injury severity into `daily_severity`."""
    key_columns = ["accident_day", "most_severe_injury"]
    totals_df = (
        decode_messages(
            messages, [*DATE_PART_COLUMNS, "most_severe_injury", "num_units"]
        )
        .withColumn(
            "accident_day", prevent_filter_pushdown(try_make_date(*DATE_PART_COLUMNS))
        )
        .filter("accident_day IS NOT NULL")
        .groupBy(*key_columns)
        .agg(count("*").alias("messages"), total("num_units").alias("units"))
    )
    return UpsertJob(totals_df, target, "daily_severity", key_columns)


def feed_health(
    messages: DataFrame,
    target: str,
    length: str = "10 minutes",
    step: str = "5 minutes",
) -> UpsertJob:
    """Create a job that upserts volume and invalid message rate per sliding `sent_at` window into `feed_health`."""
    window_metrics_df = (
        validate_messages(messages)
        .groupBy(window("sent_at", length, step))
        .agg(
            count("*").alias("messages"),
            count("reason").alias("invalid"),
            (count("reason") / count("*")).alias("invalid_share"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    return UpsertJob(window_metrics_df, target, "feed_health", ["window_start"])


def daily_variety(messages: DataFrame, target: str) -> UpsertJob:
    """Create a job that upserts daily message counts and approximate distinct roads and rows into `daily_variety`."""
    daily_counts_df = (
        decode_messages(messages, ["road_name", "row_id"])
        .groupBy(col("sent_at").cast("date").alias("sent_day"))
        .agg(
            count("*").alias("messages"),
            distinct_estimate("road_name").alias("distinct_roads"),
            distinct_estimate("row_id").alias("distinct_rows"),
        )
    )
    return UpsertJob(daily_counts_df, target, "daily_variety", ["sent_day"])


def field_types(messages: DataFrame, target: str) -> UpsertJob:
    """Create a job that upserts daily counts and schema check results per field and JSON type into `field_types`."""
    key_columns = ["sent_day", "field", "json_type"]
    field = col("field")
    json_type = col("json_type")
    string_fields = [
        name for name, data_type in MESSAGE_FIELDS.items() if data_type == "string"
    ]
    finding = (
        when(~field.isin(*MESSAGE_FIELDS), "unknown_field")
        .when(json_type == "null", "missing")
        .when(
            json_type == when(field.isin(string_fields), "string").otherwise("number"),
            "as_declared",
        )
        .otherwise("wrong_type")
    )
    fields_df = explode_message_fields(messages).withColumn(
        "sent_day", col("sent_at").cast("date")
    )
    counts_df = fields_df.groupBy(*key_columns).agg(count("*").alias("messages"))
    return UpsertJob(
        counts_df.withColumn("finding", finding), target, "field_types", key_columns
    )


def stream_daily_severity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain counts per accident day and injury severity, updating past days when late reports arrive.

    Returns `accident_day`, `most_severe_injury`, `messages` and `units`. Messages without a valid date are
    excluded.
    """
    job = daily_severity(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return job.catch_up().read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the topic's volume and invalid message rate in ten-minute windows sliding every five minutes.

    Returns the `messages` and `invalid` counts, the `invalid_share` and the `payload_bytes` per
    `window_start`.
    """
    job = feed_health(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return job.catch_up().read()


def stream_approx_distinct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the topic's daily distinct road and row counts in bounded memory.

    Far fewer distinct rows than messages indicates that the producer is sending duplicates. Returns the exact
    `messages` count and the approximate `distinct_roads` and `distinct_rows` per `sent_day`.
    """
    job = daily_variety(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return job.catch_up().read()


def stream_field_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor schema drift by tracking the fields and JSON types that the producer sends each day.

    The decoder ignores unknown fields and reads type mismatches as null, so an upstream schema change would
    otherwise go unnoticed. Returns per `sent_day`, `field` and `json_type` the `messages` count and the
    `finding`: as_declared, missing, wrong_type or unknown_field.
    """
    job = field_types(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return job.catch_up().read()
