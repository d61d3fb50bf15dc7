"""Road ETL stages: look up each road point's tags from the map or from stored responses, then clean them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, max_by, struct

from kerbline.fields import ROAD_TAGS
from kerbline.functions import geo
from kerbline.functions.tags import extract_tags, speed_kmh, yes_flag, yes_no_flag
from kerbline.operators.columns import numeric_columns, prune_zero_columns
from kerbline.operators.numbering import add_offset_value
from kerbline.operators.spatial import WayIndex, join_way_matches
from kerbline.operators.staging import repartition_if_small
from kerbline.plans.etl.inputs import read_inputs
from kerbline.sources import files
from kerbline.sources.responses import get_latest_tags, parse_responses
from kerbline.sources.tables import is_complete, table_path, write_table

DEFAULT_RADIUS_M = 51.0


def tag_roads(
    points: DataFrame, ways: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Join each point to the `way_id` and road tags of the way with the lowest ID within the radius, if any.

    This is the way a lookup service would return first. It is not necessarily the nearest, or even a road.
    """
    matches = WayIndex(ways, radius_m).first(points)
    tagged = join_way_matches(
        points, ["point_id"], matches, ways.select("way_id", *extract_tags(ROAD_TAGS))
    )
    return tagged.select("point_id", "road_name", "way_id", *ROAD_TAGS)


def road_measure_columns() -> dict[str, Column]:
    """Return expressions that derive the speed limit in km/h and the lit and one-way flags from the tag columns."""
    return {
        "maxspeed_kmh": speed_kmh("maxspeed"),
        "lit_bin": yes_flag("lit"),
        "oneway_bin": yes_no_flag("oneway"),
    }


def clean_roads(tagged_roads: DataFrame) -> DataFrame:
    """Add the road measures and drop all-zero numeric columns, except for the measures and `point_id`."""
    measures = road_measure_columns()
    roads = tagged_roads.drop("way_id").withColumns(measures)
    protected_columns = {"point_id", *measures}
    if protected_columns.issuperset(numeric_columns(roads)):
        return roads
    return prune_zero_columns(roads, protected_columns)[0]


def get_cached_roads(
    spark: SparkSession, folder: str, data_dir: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return the cleaned roads cached in `looked_up_roads`, rebuilding them if the input tables or radius changed."""
    table_names = ("road_points", "ways")
    path = files.join(folder, "looked_up_roads")
    cache_key = {
        name: files.fingerprint(spark, table_path(data_dir, name))
        for name in table_names
    } | {"radius_m": radius_m}
    metadata_path = files.join(path, "_made_from.json")
    if (
        not is_complete(spark, path)
        or files.read_json(spark, metadata_path) != cache_key
    ):
        with files.scratch_scope(spark):
            write_table(
                clean_roads(
                    tag_roads(*read_inputs(spark, data_dir, *table_names), radius_m)
                ),
                path,
            )
        files.write_json(spark, metadata_path, cache_key)
    return spark.read.parquet(path)


@files.writes_output
def extract_road_tags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Look up five map tags for every road point and write them to `tagged_roads`.

    A single spatial join replaces one lookup service call per point. Returns every point with its
    `road_name`, the lowest `way_id` within the radius, and that way's `highway`, `surface`, `lit`, `oneway`
    and `maxspeed`. Points with invalid coordinates or no way within the radius get nulls.
    """
    points, ways = read_inputs(spark, data_dir, "road_points", "ways")
    path = files.join(output, "tagged_roads")
    return write_table(tag_roads(points, ways, radius_m), path)


@files.writes_output
def transform_roads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Look up and clean the tags of every road point and write them to `cleaned_roads`.

    Tags are free text, but the warehouse needs numeric values. Returns every point with its name, its five tags,
    and the `maxspeed_kmh`, `lit_bin` and `oneway_bin` parsed from them. `oneway_bin` is null if the tag is
    neither `yes` nor `no`.
    """
    points, ways = read_inputs(spark, data_dir, "road_points", "ways")
    path = files.join(output, "cleaned_roads")
    return write_table(clean_roads(tag_roads(points, ways, radius_m)), path)


def tag_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the outcome and the first element's tags from every stored lookup response.

    Failed requests are reported as rows and never fail the job. Returns one row per `response_id` with
    its `point_id` and its `outcome`: http_error, bad_json, no_elements, no_tags or ok. Only ok responses
    have a `tag_count` above 0 and values for any of the five road tags.
    """
    (responses,) = read_inputs(spark, data_dir, "tag_responses")
    parsed = parse_responses(repartition_if_small(responses))
    return parsed.select(
        "response_id", "point_id", "outcome", "tag_count", *ROAD_TAGS
    ).distinct()


def roads_from_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build `cleaned_roads` from each point's latest successful lookup response instead of from the map.

    Intended for teams that have lookup service responses but no map data. Returns the columns of
    `transform_roads` and the `response_id` used. Missing tags are never backfilled from older responses.
    """
    points, responses = read_inputs(spark, data_dir, "road_points", "tag_responses")
    latest_tags = get_latest_tags(repartition_if_small(responses)).drop("fetched_at")
    roads = (
        points.select("point_id", "road_name")
        .join(latest_tags, "point_id", "left")
        .withColumns(road_measure_columns())
    )
    return write_table(
        roads, files.join(files.resolve_output_folder(spark, output), "cleaned_roads")
    )


def lookup_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the road points with no successful lookup response, which would otherwise silently have no tags.

    Returns each point with its number of `attempts` (possibly 0), the `last_status` and `last_fetched_at`, and
    `can_retry`, which is false if its coordinates are invalid.
    """
    points, responses = read_inputs(spark, data_dir, "road_points", "tag_responses")
    attempt_stats = (
        parse_responses(repartition_if_small(responses))
        .select("response_id", "point_id", "fetched_at", "status", "is_good")
        .distinct()
        .groupBy("point_id")
        .agg(
            count("*").alias("attempts"),
            bool_or("is_good").alias("answered"),
            F.max(struct("fetched_at", "response_id", "status")).alias("last"),
        )
    )
    return (
        points.select("point_id", geo.is_valid_coordinate().alias("can_retry"))
        .join(attempt_stats, "point_id", "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            "point_id",
            "coalesce(attempts, 0) AS attempts",
            "last.status AS last_status",
            "last.fetched_at AS last_fetched_at",
            "can_retry",
        )
    )


def road_tag_drift(
    spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """List the tags that differ between each point's stored lookup response and the current map.

    This shows how stale the stored responses are. Returns one row per `point_id` and `tag_key` with the
    `old_value`, the `new_value` and the `change_kind`: added, removed or changed. Points without a successful
    response are excluded.
    """
    points, ways, responses = read_inputs(
        spark, data_dir, "road_points", "ways", "tag_responses"
    )
    stored_tags = get_latest_tags(repartition_if_small(responses)).alias("old")
    joined = stored_tags.join(
        tag_roads(points, ways, radius_m).alias("new"), "point_id"
    )
    stack_args = ", ".join(f"'{key}', old.{key}, new.{key}" for key in ROAD_TAGS)
    change_kind_sql = "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        joined.selectExpr(
            "point_id",
            f"stack({len(ROAD_TAGS)}, {stack_args}) AS (tag_key, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .withColumn("change_kind", expr(change_kind_sql))
    )


def road_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each point's road tags from the stored lookup responses.

    A version is valid from the first successful response with those tags until the next one that differs. The
    current version has a null `valid_to`. Ties on `fetched_at` are broken by the highest `response_id`.

    Returns `point_id`, `valid_from`, `valid_to` and the five tags, for use in point-in-time queries.
    """
    (responses,) = read_inputs(spark, data_dir, "tag_responses")
    snapshots = (
        parse_responses(repartition_if_small(responses))
        .filter("is_good")
        .groupBy("point_id", col("fetched_at").alias("valid_from"))
        .agg(max_by(struct(*ROAD_TAGS), "response_id").alias("tags"))
    )
    with_previous = add_offset_value(
        snapshots, ["point_id"], ["valid_from"], col("tags").alias("earlier"), -1
    )
    changes = with_previous.filter("NOT tags <=> earlier").drop("earlier")
    versions = add_offset_value(
        changes, ["point_id"], ["valid_from"], col("valid_from").alias("valid_to"), 1
    )
    return versions.select("point_id", "valid_from", "valid_to", "tags.*")
