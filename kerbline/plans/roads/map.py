"""Helpers for selecting roads from the map's ways, normalizing their names and finding their junctions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    max_by,
    monotonically_increasing_id,
    when,
)

from kerbline.functions import prevent_filter_pushdown, geo
from kerbline.functions.tags import tag
from kerbline.functions.text import name_key
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize

# Normalized placeholder values that are treated as a missing name.
PLACEHOLDER_NAMES = ("unknown", "unnamed", "sin nombre")


def filter_roads(ways: DataFrame) -> DataFrame:
    """Return the ways that have a `highway` tag."""
    return ways.filter(tag("highway").isNotNull())


def with_length(ways: DataFrame) -> DataFrame:
    """Add `length_m`, the length of the polyline through each way's valid vertices."""
    cleaned = ways.withColumn("_vertices", geo.filter_valid_vertices())
    return cleaned.withColumn("length_m", geo.length_m("_vertices")).drop("_vertices")


def with_name_key(df: DataFrame) -> DataFrame:
    """Add the normalized `road_name` as `name_key`, which is null for placeholder names."""
    key = col("name_key")
    normalized = df.withColumn(
        "name_key", prevent_filter_pushdown(name_key("road_name"))
    )
    return normalized.withColumn("name_key", when(~key.isin(*PLACEHOLDER_NAMES), key))


def get_majority_names(name_counts: DataFrame, min_reports: int) -> DataFrame:
    """Return each way's `suggested_name` where `agreeing` is over half of its `reports` and at least `min_reports`.

    `name_counts` has a `count` of reports per `way_id` and `name_key`. Rows where either is null are ignored.
    """
    return (
        name_counts.dropna(subset=["way_id", "name_key"])
        .groupBy("way_id", "name_key")
        .agg(F.sum("count").alias("n"))
        .groupBy("way_id")
        .agg(
            max_by("name_key", "n").alias("suggested_name"),
            F.max("n").alias("agreeing"),
            F.sum("n").alias("reports"),
        )
        .filter(
            (col("agreeing") >= min_reports) & (2 * col("agreeing") > col("reports"))
        )
    )


def find_junction_members(
    roads: DataFrame,
    match_columns: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return `way_id`, `extra_columns`, `junction`, `lat` and `lon` for each vertex where a road meets another.

    Roads meet where they share an identical valid vertex and have equal, non-null values in `match_columns`.
    `first_way_id` is the junction's lowest way id; linking each road to it connects them all
    without enumerating every pair.
    """
    join_keys = [*match_columns, "lat", "lon"]
    vertices = (
        roads.select("way_id", *extra_columns, *match_columns, inline("geometry"))
        .filter(geo.is_valid_coordinate("lat", "lon"))
        .dropna(subset=join_keys)
    )
    junctions = (
        vertices.groupBy(*join_keys)
        .agg(
            F.min("way_id").alias("first_way_id"), F.max("way_id").alias("last_way_id")
        )
        .filter("first_way_id < last_way_id")
        .select(
            *join_keys, "first_way_id", monotonically_increasing_id().alias("junction")
        )
    )
    return skew_join(vertices, materialize(junctions), join_keys, left_id=["way_id"])


def spatial_sort_order() -> list[Column]:
    """Return sort keys on `lat`, `lon` that mostly preserve spatial locality: 11 km latitude bands, west to east."""
    return [floor(col("lat") * 10), col("lon")]
