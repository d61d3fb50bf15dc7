"""Build the `ways` table from OpenStreetMap XML extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
)

from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize
from kerbline.sources import files

_NODE_SCHEMA = "_id bigint, _lat double, _lon double"
_WAY_SCHEMA = "_id bigint, nd array<struct<_ref: bigint>>, tag array<struct<_k: string, _v: string>>"


def read_map_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read each way's `way_id`, `geometry` and `tags` from an extract, or a folder of extracts from the same date.

    Each file is read by a single task, so split a large map into regional extracts, which may overlap. A vertex
    whose node is missing from all files has null coordinates.
    """
    files.require_paths(spark, path)

    def read_elements(row_tag: str, schema: str) -> DataFrame:
        reader = spark.read.schema(schema).options(
            rowTag=row_tag, mode="FAILFAST", ignoreSurroundingSpaces=False
        )
        return materialize(reader.xml(path).dropDuplicates(["_id"]))

    ways = read_elements("way", _WAY_SCHEMA).withColumnRenamed("_id", "way_id")
    nodes = read_elements("node", _NODE_SCHEMA).toDF("node", "lat", "lon")
    way_nodes = ways.select("way_id", posexplode("nd._ref").alias("place", "node"))
    # The collected lists are bounded because OpenStreetMap limits a way to 2,000 nodes.
    geometries = (
        skew_join(way_nodes, nodes, ["node"], "left", left_id=["way_id"])
        .groupBy("way_id")
        .agg(sort_array(collect_list(struct("place", "lat", "lon"))).alias("stops"))
        .selectExpr(
            "way_id",
            "transform(stops, stop -> struct(stop.lat AS lat, stop.lon AS lon)) AS geometry",
        )
    )
    return ways.join(geometries, "way_id", "left").select(
        "way_id", "geometry", map_from_entries("tag").alias("tags")
    )
