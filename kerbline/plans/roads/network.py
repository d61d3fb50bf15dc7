"""Graph analysis of the road network, where roads that share a vertex are adjacent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from kerbline.functions.tags import speed_kmh, tag
from kerbline.operators.graph import connected_components, find_nearest_sources
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.roads.map import (
    find_junction_members,
    spatial_sort_order,
    filter_roads,
    with_length,
)


def with_connected_components(
    roads: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add each road's connected `component` (its lowest way id) and the component's `size`.

    Two roads are connected if they share a vertex and have equal values in `group_columns`.
    """
    junction_members = find_junction_members(roads, group_columns).filter(
        "way_id != first_way_id"
    )
    edges = junction_members.selectExpr(
        "way_id AS a", "first_way_id AS b", *group_columns, "lat", "lon"
    )
    components = connected_components(
        edges, [*group_columns, *spatial_sort_order()]
    ).withColumnRenamed("node", "way_id")
    singleton_defaults = {
        "component": coalesce("component", "way_id"),
        "size": coalesce("size", lit(1)),
    }
    return roads.join(components, "way_id", "left").withColumns(singleton_defaults)


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the road network, revealing disconnected fragments.

    Returns every road's `way_id`, the lowest way id in its component as `component_id`, and the `component_size`.
    """
    return with_connected_components(_read_named_roads(spark, data_dir)).selectExpr(
        "way_id", "component AS component_id", "size AS component_size"
    )


def stitch_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge map fragments into whole streets, keeping distinct streets with the same name separate.

    A street is a connected component of roads with exactly the same name. Returns its lowest way id as
    `street_id`, with `road_name`, `way_count` and `length_m`.
    """
    fragments = with_length(
        _read_named_roads(spark, data_dir).filter("road_name IS NOT NULL")
    )
    return (
        with_connected_components(fragments, ["road_name"])
        .groupBy(col("component").alias("street_id"), "road_name")
        .agg(count("*").alias("way_count"), F.sum("length_m").alias("length_m"))
    )


def fill_speed_along_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing speed limits from the nearest way on the same street that has one.

    Mappers often tag only part of a street. Returns every road's `way_id` with the `source_way_id`, the
    number of `hops` to it and its `maxspeed_kmh`. A road with a limit is its own source; a road with no
    reachable source gets nulls.
    """
    roads = _read_named_roads(spark, data_dir).withColumn(
        "maxspeed_kmh", speed_kmh(tag("maxspeed"))
    )
    junction_members = find_junction_members(
        roads.withColumn("is_source", isnotnull("maxspeed_kmh")),
        ["road_name"],
        ["is_source"],
    )
    graph = junction_members.selectExpr(
        "way_id AS node", "junction AS link", "is_source", "road_name", "lat", "lon"
    )
    nearest_sources = find_nearest_sources(
        graph, "road_name", spatial_sort_order()
    ).selectExpr("node AS way_id", "source", "hops")
    speeds = roads.select("way_id", "maxspeed_kmh")
    source_speeds = skew_join(
        materialize(nearest_sources),
        speeds.toDF("source", "source_kmh"),
        ["source"],
        left_id=["way_id"],
    )
    return speeds.join(source_speeds, "way_id", "left").selectExpr(
        "way_id",
        "IF(maxspeed_kmh IS NULL, source, way_id) AS source_way_id",
        "IF(maxspeed_kmh IS NULL, hops, 0) AS hops",
        "coalesce(maxspeed_kmh, source_kmh) AS maxspeed_kmh",
    )


def _read_named_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    (ways,) = read_inputs(spark, data_dir, "ways")
    return filter_roads(ways).withColumn("road_name", tag("name"))
