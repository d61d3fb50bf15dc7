"""Tag profiling across all ways on the map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from kerbline.functions.tags import speed_kmh, speed_token, tag
from kerbline.operators import frequencies, statistics
from kerbline.operators.sketches import distinct_estimate
from kerbline.operators.widening import COLUMNS_PER_GROUP, WideTable
from kerbline.sources import files
from kerbline.sources.tables import read_table, write_table


@files.writes_output
def widen_tags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_columns: int = COLUMNS_PER_GROUP,
) -> DataFrame:
    """Pivot the way tags into `wide_ways`, one column per tag key, and report each column's completeness.

    The table is for tools that cannot read map columns. Keys beyond the `table_columns` most frequent overflow
    into `wide_ways_1`, `wide_ways_2` and so on, joinable on `way_id`. `tag_columns` maps each key to its location.

    Returns one row per `tag_key` with its `column_name` and the `filled`, `nulls` and `distinct_values` counts.
    """
    ways = read_table(spark, data_dir, "ways")
    wide_table = WideTable(ways, "way_id", "tags", table_columns)
    stats_path = files.create_scratch_folder(spark)
    for group in range(wide_table.groups):
        table_name = f"wide_ways_{group}" if group else "wide_ways"
        group_df = write_table(wide_table.group(group), files.join(output, table_name))
        group_stats = statistics.describe_string_columns(
            group_df, group_df.columns[1:]
        ).withColumn("table_name", lit(table_name))
        group_stats.write.mode("append").parquet(stats_path)
    key_stats = wide_table.keys.join(
        spark.read.schema(group_stats.schema).parquet(stats_path), "column_name"
    )
    metric_exprs = ["n AS filled", f"{ways.count()}L - n AS nulls", "distinct_values"]
    report = key_stats.selectExpr(
        "key AS tag_key", "column_name", *metric_exprs, "table_name"
    )
    return write_table(report, files.join(output, "tag_columns")).drop("table_name")


def top_tag_values(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the most frequent values of each tag key, counting a missing tag as null.

    Returns up to `count` rows per `tag_key`, with `rank`, `tag_value` and the way count `n`.
    """
    counts = frequencies.count_map_values(read_table(spark, data_dir, "ways"), "tags")
    return frequencies.top_values(counts, count).selectExpr(
        "column_name AS tag_key", "rank", "value AS tag_value", "n"
    )


def speed_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of the speed limits of all ways, without unit conversion.

    Returns every `bin` with its `lower_edge`, `upper_edge` and count `n`, or no rows if no way has a speed.
    """
    speeds = read_table(spark, data_dir, "ways").select(
        speed_token(tag("maxspeed")).alias("speed")
    )
    return statistics.histogram(speeds, "speed", bins)


def speed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the batch job and the profiling job parse each distinct `maxspeed` string.

    The batch job converts mph and extracts digits anywhere; profiling parses whole tokens without conversion.
    Returns one row per `maxspeed` with `way_count`, the parsed `maxspeed_kmh` and `maxspeed_numeric`, and `agree`.
    """
    return (
        read_table(spark, data_dir, "ways")
        .groupBy(tag("maxspeed").alias("maxspeed"))
        .agg(F.count("*").alias("way_count"))
        .filter("maxspeed IS NOT NULL")
        .withColumns(
            {
                "maxspeed_kmh": speed_kmh("maxspeed"),
                "maxspeed_numeric": speed_token("maxspeed"),
            }
        )
        .withColumn("agree", expr("maxspeed_kmh <=> maxspeed_numeric"))
    )


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each tag key in bounded memory.

    Helps distinguish candidate dimensions from free-text tags. Returns one row per `tag_key` with the exact
    `way_count` and a `distinct_estimate` with a standard error under 1%.
    """
    return (
        read_table(spark, data_dir, "ways")
        .select(explode("tags").alias("tag_key", "value"))
        .filter("value IS NOT NULL")
        .groupBy("tag_key")
        .agg(
            F.count("*").alias("way_count"),
            distinct_estimate("value").alias("distinct_estimate"),
        )
    )
