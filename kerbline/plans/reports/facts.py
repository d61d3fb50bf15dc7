"""Reports on the warehouse.

Facts are deduplicated, and a fact with a null or unmatched foreign key is retained with null
attributes. Facts are pre-aggregated by their foreign keys before any dimension is joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_divide, when

from kerbline.fields import DATE_PART_COLUMNS, LABEL_COLUMNS, SEVERE_INJURIES
from kerbline.functions.numbers import total
from kerbline.functions.tags import speed_band
from kerbline.functions.times import time_band
from kerbline.operators.columns import unpivot_columns
from kerbline.operators.numbering import top_n_per_group, top_n
from kerbline.plans.warehouse.model import (
    ROAD_DIMENSION,
    TIME_DIMENSION,
    StarSchema,
    group_attributes_by_dimension,
)
from kerbline.plans.warehouse.store import open_star
from kerbline.sources import files
from kerbline.sources.tables import write_table


def compute_subtotals(star: StarSchema, attributes: Sequence[str]) -> DataFrame:
    """Aggregate `facts`, `units` and `facts_with_units` by the attributes' dimension keys, then join the attributes."""
    keys = [dimension.key for dimension in group_attributes_by_dimension(attributes)]
    totals = (
        star.facts.select("id_fact", "num_units", *keys)
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("facts"),
            total("num_units").alias("units"),
            F.count("num_units").alias("facts_with_units"),
        )
    )
    return star.describe(totals, attributes, row_id=keys)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the warehouse facts by day, month, year and grand total.

    Returns the date parts with `facts`, `severe_count` and `units`. `grain` distinguishes rollup rows from
    facts with an unknown time, since both have null date parts.
    """
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END"
    )
    return (
        compute_subtotals(
            open_star(spark, data_dir), [*DATE_PART_COLUMNS, "most_severe_injury"]
        )
        .rollup(*DATE_PART_COLUMNS)
        .agg(
            grain.alias("grain"),
            *_fact_count_aggregates(),
            F.sum("units").alias("units")
        )
        .select("grain", *DATE_PART_COLUMNS, "facts", "severe_count", "units")
    )


def time_band_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down injury severity by weekday and quarter of the day, to show when accidents are most severe.

    Returns one row per `crash_day_of_week`, `time_band` and `most_severe_injury`, with `facts` and their
    `share` of that weekday and band.
    """
    group_columns = ["crash_day_of_week", "time_band"]
    return (
        compute_subtotals(
            open_star(spark, data_dir),
            ["crash_day_of_week", "crash_hour", "most_severe_injury"],
        )
        .withColumn("time_band", time_band("crash_hour"))
        .groupBy(*group_columns, "most_severe_injury")
        .agg(F.sum("facts").alias("facts"))
        .withColumn("share", _share_within(group_columns))
    )


def road_feature_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accident counts and severity across road class, surface, speed limit, lighting and direction.

    Returns one row per `feature` and `value` with `facts`, `severe_count`, `severe_share` and `mean_units`.
    Null attributes are reported as `unknown`, so every feature covers all facts.
    """
    totals = compute_subtotals(
        open_star(spark, data_dir), [*ROAD_DIMENSION.names[1:], "most_severe_injury"]
    )
    features = unpivot_columns(
        totals.withColumn("speed_band", speed_band("maxspeed_kmh")),
        ["highway_type", "surface", "lit", "oneway", "speed_band"],
        "string",
        keep=["most_severe_injury", "facts", "units", "facts_with_units"],
    )
    return (
        features.fillna("unknown", ["value"])
        .groupBy(col("column_name").alias("feature"), "value")
        .agg(
            *_fact_count_aggregates(),
            try_divide(F.sum("units"), F.sum("facts_with_units")).alias("mean_units")
        )
        .selectExpr(
            "feature",
            "value",
            "facts",
            "severe_count",
            "severe_count / facts AS severe_share",
            "mean_units",
        )
    )


def top_causes_by_setting(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Rank the most frequent causes for each weather condition and traffic control device.

    Returns the top `count` causes per group with their `rank`, `facts` and `share` of the group's facts.
    """
    group_columns = ["weather_condition", "traffic_control_device"]
    cause_column = "prim_contributory_cause"
    cause_counts = (
        compute_subtotals(open_star(spark, data_dir), [*group_columns, cause_column])
        .dropna(subset=[*group_columns, cause_column])
        .groupBy(*group_columns, cause_column)
        .agg(F.sum("facts").alias("facts"))
        .withColumn("share", _share_within(group_columns))
    )
    ranked = top_n_per_group(
        cause_counts, group_columns, [desc("facts"), cause_column], count
    )
    return ranked.select(*group_columns, "rank", cause_column, "facts", "share")


def worst_roads(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Rank road names by number of severe accidents, with the most frequent crash type for each.

    Dimension rows that share a name are aggregated together. Returns `rank`, `road_name`, `facts`,
    `severe_count` and `top_crash_type`.
    """
    mode_expr = "min_by(first_crash_type, struct(-facts, first_crash_type)) FILTER (WHERE first_crash_type IS NOT NULL)"
    roads = (
        compute_subtotals(
            open_star(spark, data_dir),
            ["road_name", "first_crash_type", "most_severe_injury"],
        )
        .filter("road_name IS NOT NULL")
        .groupBy("road_name", "first_crash_type")
        .agg(*_fact_count_aggregates())
        .groupBy("road_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("facts", "severe_count")),
            expr(mode_expr).alias("top_crash_type")
        )
    )
    return top_n(
        roads, [desc("severe_count"), desc("facts"), "road_name"], count
    ).select("rank", *roads.columns)


def flatten_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the facts to all seven dimensions and write `flat_accidents`, a denormalized table for dashboards.

    Returns that table, which has exactly one row per `id_fact`.
    """
    star = open_star(spark, data_dir)
    attributes = [*LABEL_COLUMNS, *ROAD_DIMENSION.names, *TIME_DIMENSION.names]
    denormalized = star.describe(star.facts.distinct(), attributes).select(
        "id_fact", "crash_date", "num_units", *attributes
    )
    return write_table(
        denormalized,
        files.join(files.resolve_output_folder(spark, output), "flat_accidents"),
    )


def _fact_count_aggregates() -> list[Column]:
    severe_facts = when(col("most_severe_injury").isin(*SEVERE_INJURIES), col("facts"))
    return [F.sum("facts").alias("facts"), total(severe_facts).alias("severe_count")]


def _share_within(partition_columns: Sequence[str]) -> Column:
    """Return each row's share of its partition's `facts`. A partition has one row per label of a single dimension."""
    return col("facts") / F.sum("facts").over(Window.partitionBy(*partition_columns))
