"""Reports computed directly from the raw accidents, without deduplication."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    lag,
    lit,
    median,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from kerbline.fields import (
    CIRCUMSTANCE_COLUMNS,
    LABEL_COLUMNS,
    ORDERED_PANEL_COLUMNS,
    PANEL_COLUMNS,
)
from kerbline.functions import prevent_filter_pushdown
from kerbline.functions.numbers import total
from kerbline.functions.text import clean_label, is_severe, known_label
from kerbline.functions.times import parse_timestamp
from kerbline.operators.columns import existing_columns
from kerbline.operators.frequencies import count_values, frequent_combinations
from kerbline.operators.numbering import add_row_numbers, add_group_row_numbers
from kerbline.operators.staging import materialize, repartition_if_small
from kerbline.plans.etl.inputs import read_inputs


def weather_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and involved units for each weather condition and injury severity.

    Returns each pair of cleaned labels with its `accident_count` and `units`; blank labels are excluded.
    Pre-aggregates by raw label so that cleaning runs once per distinct pair rather than once per row.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    group_columns = ["weather_condition", "most_severe_injury"]
    label_counts = accidents.groupBy(*group_columns).agg(
        count("*").alias("n"), F.sum("num_units").alias("units")
    )
    for name in group_columns:
        label_counts = label_counts.withColumn(
            name, prevent_filter_pushdown(clean_label(name))
        )
    return (
        label_counts.dropna(subset=group_columns)
        .groupBy(*group_columns)
        .agg(F.sum("n").alias("accident_count"), total("units").alias("units"))
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's eight frequency tables over the full history, each in its display order.

    These are the baseline for the live panels. Returns `column_name`, `value`, its count `n` and its
    `position`: by ascending value for hour and weekday, by descending count for the other columns.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    column_name = col("column_name")
    display_value = when(
        column_name.isin(*LABEL_COLUMNS), clean_label("value")
    ).otherwise(col("value"))
    counts = (
        count_values(
            accidents, existing_columns(accidents, PANEL_COLUMNS), keep_nulls=True
        )
        .withColumn("value", prevent_filter_pushdown(display_value))
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
    )
    sort_key = when(
        column_name.isin(*ORDERED_PANEL_COLUMNS), col("value").try_cast("bigint")
    ).otherwise(-col("n"))
    return add_group_row_numbers(
        counts, ["column_name"], [sort_key, "value"], "position"
    ).select("column_name", "value", "n", col("position").cast("int"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly accidents per crash type, with a 12-month rolling mean and a year-over-year ratio.

    Both metrics remove seasonality. Returns the count `n`, `mean_12` and `year_ratio` for each
    `first_crash_type` and every `month_start` in the history, including months with no accidents.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    month = trunc(parse_timestamp("crash_date").cast("date"), "month")
    counts = materialize(
        repartition_if_small(accidents, "seq")
        .select(
            clean_label("first_crash_type").alias("first_crash_type"),
            month.alias("month_start"),
        )
        .groupBy("first_crash_type", "month_start")
        .agg(count("*").alias("n"))
    ).dropna()
    bounds = counts.agg(
        F.min("month_start").cast("string"), F.max("month_start").cast("string")
    ).first()
    months = sequence(
        *(lit(bound).cast("date") for bound in bounds), expr("INTERVAL 1 MONTH")
    )
    # Each window partition has exactly one row per calendar month.
    crash_type_window = Window.partitionBy("first_crash_type").orderBy("month_start")
    rolling_window = crash_type_window.rowsBetween(-11, 0)
    return (
        counts.select("first_crash_type")
        .distinct()
        .withColumn("month_start", explode(months))
        .join(counts, ["first_crash_type", "month_start"], "left")
        .fillna(0, ["n"])
        .withColumn(
            "mean_12",
            when(count("n").over(rolling_window) == 12, avg("n").over(rolling_window)),
        )
        .withColumn("year_ratio", try_divide("n", lag("n", 12).over(crash_type_window)))
    )


def reporting_delay(
    spark: SparkSession, data_dir: str, late_after_days: int = 7, block_size: int = 15
) -> DataFrame:
    """Measure late-arriving reports and their delay per accident month, to show when a month's data is final.

    Reports have no filing date, but most are filed immediately. Dated reports are split into blocks in `seq`
    order, and each report's filing date is estimated as the median accident date of the previous block. The
    median is robust to mistyped dates. Reports in the first block are treated as on time.

    Returns one row per `month_start` with `reports`, `late_reports`, and their `mean_days_late` and `max_days_late`.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    epoch_day = unix_date(parse_timestamp("crash_date").cast("date")).alias("day")
    dated_reports = materialize(
        repartition_if_small(accidents, "seq").select("seq", epoch_day)
    ).dropna()
    blocks = add_row_numbers(dated_reports, ["seq"], "place", start=0).selectExpr(
        f"place DIV {block_size} AS block", "day"
    )
    filing_days = (
        blocks.groupBy(expr("block + 1"))
        .agg(median("day").cast("int"))
        .toDF("block", "filed")
    )
    days_late = when(
        col("filed") - col("day") > late_after_days, col("filed") - col("day")
    )
    return (
        blocks.join(filing_days, "block", "left")
        .groupBy(trunc(date_from_unix_date("day"), "month").alias("month_start"))
        .agg(
            count("*").alias("reports"),
            count(days_late).alias("late_reports"),
            avg(days_late).alias("mean_days_late"),
            F.max(days_late).alias("max_days_late"),
        )
    )


def frequent_condition_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent itemsets of conditions with support of at least `min_share`, and their severe accident rate.

    Returns the six circumstance columns (null when not part of the itemset) with `set_size`,
    `accident_count` and `severe_share`.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    columns = existing_columns(accidents, CIRCUMSTANCE_COLUMNS)
    conditions = repartition_if_small(accidents, "seq").select(
        *(known_label(name).alias(name) for name in columns),
        is_severe().alias("severe"),
    )
    return frequent_combinations(
        conditions, columns, "severe", Fraction(str(min_share))
    ).selectExpr(
        *columns, "set_size", "n AS accident_count", "flagged / n AS severe_share"
    )
