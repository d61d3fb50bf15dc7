"""Data quality checks that validate the accident reports and the map against each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, least, reverse, when

from kerbline.functions import prevent_filter_pushdown, geo
from kerbline.functions.tags import tag
from kerbline.operators.columns import replace_nan_with_null
from kerbline.operators.frequencies import find_duplicate_rows
from kerbline.operators.joins import skew_join
from kerbline.operators.spatial import LOCATION_COLUMNS, WayIndex
from kerbline.operators.staging import repartition_if_small
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M
from kerbline.plans.roads.map import get_majority_names, filter_roads, with_name_key


def location_audit(
    spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Check whether each accident's coordinates lie on a road, and correct swapped coordinates.

    `finding` is the first match among missing, partial, no_fix (exactly 0, 0), on_road, swapped
    (on a road once latitude and longitude are swapped), out_of_range and off_road. Unusable
    coordinates are returned as null.
    """
    accidents, ways = read_inputs(spark, data_dir, "accidents", "ways")
    locations = replace_nan_with_null(accidents.select("seq", *LOCATION_COLUMNS))
    candidates = locations.selectExpr(
        "stack(2, latitude, longitude, longitude, latitude) AS (latitude, longitude)"
    )
    matches = WayIndex(filter_roads(ways), radius_m).first(candidates)
    joined = locations
    for lookup in (
        matches.toDF(*LOCATION_COLUMNS, "as_given"),
        matches.toDF(*reversed(LOCATION_COLUMNS), "exchanged"),
    ):
        joined = skew_join(
            joined,
            lookup,
            LOCATION_COLUMNS,
            "left",
            left_id=["seq"],
            keys_like=locations,
        )
    finding = (
        when(expr("latitude IS NULL AND longitude IS NULL"), "missing")
        .when(expr("latitude IS NULL OR longitude IS NULL"), "partial")
        .when(expr("latitude = 0 AND longitude = 0"), "no_fix")
        .when(isnotnull("as_given"), "on_road")
        .when(isnotnull("exchanged"), "swapped")
        .when(~geo.is_valid_coordinate(), "out_of_range")
        .otherwise("off_road")
    )
    corrected_coordinates = [
        f"CASE WHEN finding = 'swapped' THEN {swapped} WHEN finding IN ('on_road', 'off_road') THEN {column} END AS {column}"
        for column, swapped in zip(LOCATION_COLUMNS, reversed(LOCATION_COLUMNS))
    ]
    return joined.withColumn("finding", finding).selectExpr(
        "seq", "finding", *corrected_coordinates
    )


def road_name_suggestions(
    spark: SparkSession, data_dir: str, min_reports: int = 3
) -> DataFrame:
    """Suggest a name for each road whose mapped name is missing or differs from the majority name in its reports.

    The result is a review list for mappers. Returns `way_id`, its `mapped_name` if any, the normalized
    `suggested_name`, the number of `reports` with a name, and the number `agreeing` with the suggestion.
    """
    accidents, ways = read_inputs(spark, data_dir, "accidents", "ways")
    roads = filter_roads(ways)
    named_accidents = accidents.filter("road_name IS NOT NULL")
    nearest_ways = WayIndex(roads, DEFAULT_RADIUS_M).nearest(named_accidents)
    name_counts = (
        skew_join(named_accidents, nearest_ways, LOCATION_COLUMNS, left_id=["seq"])
        .groupBy("way_id", "road_name")
        .count()
    )
    majority_names = get_majority_names(with_name_key(name_counts), min_reports)
    candidates = with_name_key(
        roads.select("way_id", tag("name").alias("road_name")).join(
            majority_names, "way_id"
        )
    )
    return candidates.filter("NOT name_key <=> suggested_name").selectExpr(
        "way_id", "road_name AS mapped_name", "suggested_name", "agreeing", "reports"
    )


def duplicate_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ways: those with the same sequence of valid vertices, in either direction.

    A duplicate doubles the length of its street and, having the higher id, is never matched to an accident.
    Returns each duplicate's `way_id`, the `first_way_id` with that geometry and the `group_size`.
    """
    (ways,) = read_inputs(spark, data_dir, "ways")
    lines = repartition_if_small(ways, "way_id").select(
        "way_id", prevent_filter_pushdown(geo.filter_valid_vertices()).alias("line")
    )
    undirected = lines.filter("size(line) > 1").withColumn(
        "line", least("line", reverse("line"))
    )
    return find_duplicate_rows(undirected, "way_id").withColumnRenamed(
        "first", "first_way_id"
    )
