"""Profiling of the raw accident table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.fields import CATEGORICAL_COLUMNS, REQUIRED_COLUMNS
from kerbline.functions.text import known_label
from kerbline.functions.times import truncate_and_set_hour, parse_timestamp
from kerbline.operators import statistics
from kerbline.operators.columns import (
    numeric_columns,
    existing_columns,
    prune_zero_columns,
    string_columns,
)
from kerbline.operators.frequencies import find_duplicate_rows
from kerbline.operators.quantiles import estimate_quantiles
from kerbline.operators.sketches import frequent_values
from kerbline.operators.staging import repartition_if_small
from kerbline.sources import files
from kerbline.sources.tables import literal_table, read_table, write_table


def shape_and_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accident table's size, schema and missing value count per column.

    Use this as a first check on a new export. Returns each `column_name` with its `position`, `data_type`, `kind`
    and `nulls`, plus the table's `row_count` and `column_count`. NaN counts as missing; empty strings do not.
    """
    return statistics.profile_columns(read_table(spark, data_dir, "accidents"))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accident reports that duplicate an earlier one in every column except `seq`.

    No other job deduplicates reports, so this shows how much their counts are inflated. Returns each
    duplicate's `seq`, the `first_seq` of its group and the `group_size`.
    """
    return find_duplicate_rows(_accidents(spark, data_dir), "seq").withColumnRenamed(
        "first", "first_seq"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for every numeric accident column.

    Null and NaN are excluded; outliers are included, since the goal is to find them. Returns one row per
    `column_name` with `n`, `mean`, `std`, `min_value`, the interpolated `p25`, `p50` and `p75`, and `max_value`.
    """
    accidents = _accidents(spark, data_dir)
    return statistics.describe_numeric_columns(
        accidents, _get_measure_columns(accidents)
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric accident column in a single pass with bounded memory.

    Returns one row per `column_name` and `percent` with the exact value count `n` and an `estimate`, which is
    a value from the column with a rank error of at most n / 2000.
    """
    accidents = _accidents(spark, data_dir)
    return estimate_quantiles(accidents, _get_measure_columns(accidents), [25, 50, 75])


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of every string column in the raw accidents.

    Values are not normalized, so a high `distinct_values` reveals inconsistent spelling. Returns one row per
    `column_name` with `distinct_values`, `n`, `top_value` and `top_count`. Ties are broken by the lowest value.
    """
    accidents = _accidents(spark, data_dir)
    return statistics.describe_string_columns(accidents, string_columns(accidents))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in every string column using bounded memory, such as names that would skew a join.

    Returns every `value` that makes up at least `min_share` of a column's `non_null` values, and none below half
    that share, each with a `count_estimate`.
    """
    accidents = _accidents(spark, data_dir)
    return frequent_values(accidents, string_columns(accidents), min_share)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of numeric accident columns over the rows where both are present.

    Returns the full matrix in long format: `column_a`, `column_b`, the row count `n` and Pearson's `r`,
    which is null if either column is constant.
    """
    accidents = _accidents(spark, data_dir)
    return statistics.correlations(accidents, _get_measure_columns(accidents))


def label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each pair of cleaned categorical columns over the rows where both are known.

    This is the categorical counterpart of correlation. Returns `column_a`, `column_b`, `n`,
    `chi_square`, and `cramers_v`, which ranges from 0 for independent columns to 1 for redundant ones.
    """
    accidents = _accidents(spark, data_dir)
    columns = existing_columns(accidents, CATEGORICAL_COLUMNS)
    return statistics.compute_associations(
        accidents.select(*(known_label(name).alias(name) for name in columns)), columns
    )


def drop_zero_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop the optional columns that contain only zeros and write the result to `pruned_accidents`.

    Exports often include unused fields filled with 0. Returns every input `column_name` with its number of
    `zeros` and whether it was `dropped`.
    """
    pruned, zero_counts = prune_zero_columns(
        read_table(spark, data_dir, "accidents"), keep=["seq", *REQUIRED_COLUMNS]
    )
    retained_columns = write_table(
        pruned,
        files.join(files.resolve_output_folder(spark, output), "pruned_accidents"),
    ).columns
    rows = [
        (name, count, name not in retained_columns)
        for name, count in zero_counts.items()
    ]
    return literal_table(
        spark, rows, "column_name string, zeros bigint, dropped boolean"
    )


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every crash date and flag reported hours and weekdays that are inconsistent with it.

    The warehouse uses the reported values, so every mismatch propagates to its time dimension. Returns each `seq`
    with the parsed `crash_time`, the `hour_time` its fact row would get, `hour_agrees` and `weekday_agrees`.
    """
    return (
        _accidents(spark, data_dir)
        .withColumn("crash_time", parse_timestamp("crash_date"))
        .select(
            "seq",
            "crash_time",
            truncate_and_set_hour("crash_time", "crash_hour").alias("hour_time"),
            expr("crash_hour = hour(crash_time) AS hour_agrees"),
            expr("crash_day_of_week = dayofweek(crash_time) AS weekday_agrees"),
        )
    )


def _accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "accidents"), "seq")


def _get_measure_columns(accidents: DataFrame) -> list[str]:
    return [name for name in numeric_columns(accidents) if name != "seq"]
