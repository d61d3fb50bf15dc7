"""Spatial joins that match road points and accidents to nearby ways."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from kerbline.functions.tags import extract_tags, tag
from kerbline.functions.text import is_severe
from kerbline.operators.spatial import LOCATION_COLUMNS, WayIndex, join_way_matches
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M
from kerbline.plans.roads.map import filter_roads, with_length


def count_accidents_by_road(
    accidents: DataFrame, roads: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Add `length_m`, `accident_count` and `severe_count` to each road, matching accidents to the nearest road."""
    count_exprs = {"accident_count": count("*"), "severe_count": count_if(is_severe())}
    location_counts = WayIndex(roads, radius_m).nearest(
        accidents, [expr.alias(name) for name, expr in count_exprs.items()]
    )
    road_counts = location_counts.groupBy("way_id").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    return (
        with_length(roads)
        .join(road_counts, "way_id", "left")
        .fillna(0, list(count_exprs))
    )


def ways_within_radius(
    spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """List every way within the radius of each road point, with its distance.

    The batch job keeps only the first match, so this shows the candidates it discards. Returns `point_id`,
    `way_id`, `distance_m` and the way's `highway` tag, which is null if the way is not a road.
    """
    points, ways = read_inputs(spark, data_dir, "road_points", "ways")
    matches = WayIndex(ways, radius_m, every_way=True).within(points)
    nearby_ways = join_way_matches(
        points,
        ["point_id"],
        matches,
        ways.select("way_id", *extract_tags(["highway"])),
        "inner",
    )
    return nearby_ways.select("point_id", "way_id", "distance_m", "highway")


def accident_nearest_road(
    spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Match each accident to its nearest mapped road within the radius, instead of a randomly assigned one.

    Returns every `seq` with the `way_id`, `distance_m`, `way_name`, `highway` and `maxspeed` of that road, or
    nulls if the accident has no valid coordinates or no road nearby.
    """
    accidents, ways = read_inputs(spark, data_dir, "accidents", "ways")
    roads = filter_roads(ways)
    road_attributes = roads.select(
        "way_id", tag("name").alias("way_name"), *extract_tags(["highway", "maxspeed"])
    )
    matches = WayIndex(roads, radius_m).nearest(accidents)
    return join_way_matches(
        accidents.select("seq", *LOCATION_COLUMNS), ["seq"], matches, road_attributes
    ).drop(*LOCATION_COLUMNS)


def accidents_per_road_km(
    spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Compute accidents per kilometre for every mapped road, matching accidents to the nearest road.

    Returns `way_id`, `highway`, `length_m`, `accident_count`, `severe_count` and `per_km`, which is null for
    a road with no length.
    """
    accidents, ways = read_inputs(spark, data_dir, "accidents", "ways")
    return count_accidents_by_road(accidents, filter_roads(ways), radius_m).select(
        "way_id",
        *extract_tags(["highway"]),
        "length_m",
        "accident_count",
        "severe_count",
        F.expr("try_divide(accident_count * 1000, length_m) AS per_km"),
    )
