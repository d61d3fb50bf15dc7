"""Profiling of road name spellings and their effect on joins that use the name as the join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, isnull, lit

from kerbline.functions import prevent_filter_pushdown
from kerbline.functions.text import fold_name, name_key
from kerbline.operators.columns import union_all
from kerbline.operators.joins import enrich, skew_join
from kerbline.operators.spatial import LOCATION_COLUMNS
from kerbline.operators.staging import materialize
from kerbline.plans.etl.accidents import DEFAULT_SEED, build_road_name_sampler
from kerbline.sources.tables import read_table, read_tables


def normalize_road_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the case, accents and Unicode form of names in the road list and count each name's spellings.

    Returns every road point with its `road_name`, its `normalized_name`, and the number of distinct
    `spellings` in the list that share that normalized name.
    """
    points = read_table(spark, data_dir, "road_points")
    normalized = materialize(
        points.select(
            "point_id", "road_name", fold_name("road_name").alias("normalized_name")
        )
    )
    spelling_counts = normalized.groupBy("normalized_name").agg(
        count_distinct("road_name").alias("spellings")
    )
    return skew_join(
        normalized, spelling_counts, ["normalized_name"], "left", left_id=["point_id"]
    ).fillna(0, ["spellings"])


def road_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reported road names to the road list after normalizing them, and show what an exact join misses.

    Returns one row per accident `name_key` with its `accident_count` and `spellings`, the `point_count` and
    `first_point_id` in the road list, and the `exact_matches` that a join on raw names would find. Both
    tables are pre-aggregated by raw name, so each spelling is normalized only once.
    """
    accidents, points = read_tables(spark, data_dir, "accidents", "road_points")
    raw_name_counts = (
        union_all(
            [accidents.select("road_name"), points.select("road_name", "point_id")]
        )
        .groupBy("road_name")
        .agg(
            count_if(isnull("point_id")).alias("accidents"),
            count("point_id").alias("points"),
            F.min("point_id").alias("first_point_id"),
        )
    )
    return (
        raw_name_counts.withColumn(
            "name_key", prevent_filter_pushdown(name_key("road_name"))
        )
        .groupBy("name_key")
        .agg(
            F.sum("accidents").alias("accident_count"),
            expr("count_if(accidents > 0)").alias("spellings"),
            F.sum("points").alias("point_count"),
            F.min("first_point_id").alias("first_point_id"),
            expr("sum(IF(points > 0, accidents, 0))").alias("exact_matches"),
        )
        .filter("name_key IS NOT NULL AND accident_count > 0")
    )


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the accidents to the road list on the reported road name, handling skewed join keys.

    Returns one row per accident and matching point, or a single row with a null `point_id` if there is no match.
    The accident's coordinate columns have the suffix `_x` and the point's have `_y`.
    """
    accidents, points = read_tables(spark, data_dir, "accidents", "road_points")
    joined = enrich(
        accidents.select("seq", "road_name", "num_units", *LOCATION_COLUMNS),
        points.select("point_id", "road_name", *LOCATION_COLUMNS),
        ["road_name"],
        row_id=["seq"],
        lookup_id=["point_id"],
    )
    coordinate_columns = [
        name + suffix for suffix in ("_x", "_y") for name in LOCATION_COLUMNS
    ]
    return joined.select(
        "seq", "point_id", "road_name", "num_units", *coordinate_columns
    )


def join_audit(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report the fan-out and unmatched rows from joining accidents to roads on the sampled or reported road name.

    Returns one row per `join_name` (assigned or reported) and number of `matches`, with `rows_before`, `rows_after`
    and `road_names`. The figures are derived from counts per name; neither join is executed.
    """
    accidents, points = read_tables(spark, data_dir, "accidents", "road_points")
    counts_by_join = {
        "assigned": build_road_name_sampler(points, seed).tally(accidents, "seq"),
        "reported": accidents.groupBy("road_name").count(),
    }
    point_counts = points.groupBy("road_name").agg(count("*").alias("matches"))
    return (
        union_all(
            counts.withColumn("join_name", lit(join_name))
            for join_name, counts in counts_by_join.items()
        )
        .join(point_counts, "road_name", "left")
        .fillna(0, ["matches"])
        .groupBy("join_name", "matches")
        .agg(
            F.sum("count").alias("rows_before"),
            expr("sum(count * greatest(matches, 1))").alias("rows_after"),
            count("road_name").alias("road_names"),
        )
    )
