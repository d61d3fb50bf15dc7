"""Jobs that build or append to individual dimensions and assign surrogate keys to new facts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from kerbline.fields import LABEL_COLUMNS, ROAD_TAGS
from kerbline.functions import prevent_filter_pushdown
from kerbline.functions.tags import extract_tags, tag
from kerbline.functions.text import clean_label
from kerbline.functions.times import extract_date_parts, parse_timestamp
from kerbline.operators.columns import unpivot_columns
from kerbline.operators.dimensions import (
    find_new_members,
    build_dimension,
    distinct_with_first_position,
    next_id,
)
from kerbline.operators.numbering import add_row_numbers, add_group_row_numbers
from kerbline.operators.staging import (
    run_concurrently,
    materialize,
    materialize_if_large,
    repartition_if_small,
)
from kerbline.plans.etl.roads import road_measure_columns
from kerbline.plans.roads.map import filter_roads
from kerbline.plans.warehouse.load import road_attribute_columns
from kerbline.plans.warehouse.model import (
    LABEL_DIMENSIONS,
    ROAD_DIMENSION,
    TIME_DIMENSION,
    read_stored_table,
    split_label_dimensions,
)
from kerbline.sources import files
from kerbline.sources.tables import is_complete, read_table, write_table


def extract_labels(accidents: DataFrame) -> DataFrame:
    """Return `dim_name`, the cleaned `label_text` and the first `seq` for each distinct raw label."""
    unpivoted = unpivot_columns(accidents, LABEL_COLUMNS, "string", keep=["seq"]).toDF(
        "seq", "dim_name", "label_text"
    )
    raw_labels = distinct_with_first_position(
        unpivoted, ["dim_name", "label_text"], "seq"
    )
    cleaned = raw_labels.withColumn(
        "label_text", prevent_filter_pushdown(clean_label("label_text"))
    )
    return cleaned.filter("label_text IS NOT NULL")


def extract_road_attributes(ways: DataFrame) -> DataFrame:
    """Return `way_id` and the six road dimension attributes for every road on the map."""
    road_tags = filter_roads(ways).select(
        "way_id", tag("name").alias("road_name"), *extract_tags(ROAD_TAGS)
    )
    return (
        road_tags.withColumns(road_measure_columns())
        .withColumns(road_attribute_columns())
        .select("way_id", *ROAD_DIMENSION.names)
    )


def extract_time_attributes(accidents: DataFrame) -> DataFrame:
    """Return `seq` and the time dimension attributes for accidents with a valid date and hour.

    Hour and weekday are kept as reported, even if they are inconsistent with the date.
    """
    valid_hours = repartition_if_small(accidents, "seq").filter(
        "crash_hour BETWEEN 0 AND 23"
    )
    parsed = valid_hours.withColumn(
        "crash_time", prevent_filter_pushdown(parse_timestamp("crash_date"))
    )
    return (
        parsed.filter("crash_time IS NOT NULL")
        .withColumns(extract_date_parts("crash_time"))
        .select("seq", *TIME_DIMENSION.names)
    )


def label_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the five label dimensions from the raw accidents, one table each.

    Returns every cleaned `label_text` with its source column as `dim_name`, its first occurrence as `first_seq`,
    and a `label_id` numbered from 1 in `first_seq` order within each dimension.
    """
    output_dir = files.resolve_output_folder(spark, output)
    labels = extract_labels(read_table(spark, data_dir, "accidents"))
    distinct_labels = distinct_with_first_position(
        labels, ["dim_name", "label_text"], "seq"
    )
    labels_with_ids = materialize(
        add_group_row_numbers(
            distinct_labels, ["dim_name"], ["seq"], "label_id"
        ).selectExpr("dim_name", "label_text", "label_id", "seq AS first_seq")
    )
    tables = split_label_dimensions(labels_with_ids)
    write_tasks = [
        partial(
            write_table,
            tables[dimension].toDF(*dimension.stored_columns),
            files.join(output_dir, dimension.table),
        )
        for dimension in LABEL_DIMENSIONS
    ]
    run_concurrently(spark, *write_tasks)
    return labels_with_ids


@files.writes_output
def road_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build `dim_road` for the whole map, with one row per distinct combination of the six road attributes.

    Null attributes compare as equal. Returns the dimension with each row's `first_way_id`, which determines
    the order of `road_id`.
    """
    roads = build_dimension(
        extract_road_attributes(read_table(spark, data_dir, "ways")),
        ROAD_DIMENSION.names,
        "way_id",
        ROAD_DIMENSION.key,
    )
    dimension = roads.selectExpr(
        ROAD_DIMENSION.key, *ROAD_DIMENSION.names, "way_id AS first_way_id"
    )
    return write_table(dimension, files.join(output, ROAD_DIMENSION.table))


@files.writes_output
def time_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build `dim_time`, with one row per observed combination of date, hour and weekday.

    Hours without accidents are not filled in, and a null weekday is treated as a distinct value. `time_id` is
    assigned in order of first appearance.
    """
    times = build_dimension(
        extract_time_attributes(read_table(spark, data_dir, "accidents")),
        TIME_DIMENSION.names,
        "seq",
        TIME_DIMENSION.key,
    )
    return write_table(
        times.select(TIME_DIMENSION.key, *TIME_DIMENSION.names),
        files.join(output, TIME_DIMENSION.table),
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to all accidents in time order, starting after the warehouse's highest id.

    Emulates a database sequence without moving all rows to a single partition. Returns `seq`,
    `crash_time` and `id_fact`. Accidents without a valid time sort last, and ties are broken by `seq`.
    """
    first_id = next_id(read_stored_table(spark, data_dir, "stored_facts"), "id_fact")
    accidents = repartition_if_small(read_table(spark, data_dir, "accidents"), "seq")
    crash_times = accidents.select(
        "seq", parse_timestamp("crash_date").alias("crash_time")
    )
    return add_row_numbers(
        materialize_if_large(crash_times),
        [asc_nulls_last("crash_time"), "seq"],
        "id_fact",
        first_id,
    )


@files.writes_output
def insert_absent_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new accident labels into a copy of the stored labels at `labels`, preserving existing ids.

    Previously loaded facts stay valid, and the job is idempotent. Returns the whole table, with
    `is_new` set on the inserted rows.
    """
    incoming = extract_labels(read_table(spark, data_dir, "accidents"))
    path = files.join(files.resolve_output_folder(spark, output), "labels")
    return extend_dimension_copy(
        read_stored_table(spark, data_dir, "stored_labels"),
        path,
        incoming,
        ["dim_name", "label_text"],
        "seq",
    )


@files.writes_output
def insert_absent_roads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new roads from the map into a copy of the stored roads at `roads`, preserving existing ids.

    An existing road name with a changed attribute is inserted rather than updated, so old facts keep their
    historical attributes. Returns the whole table, with `is_new` set on the inserted rows.
    """
    incoming = extract_road_attributes(read_table(spark, data_dir, "ways"))
    path = files.join(files.resolve_output_folder(spark, output), "roads")
    return extend_dimension_copy(
        read_stored_table(spark, data_dir, "stored_roads"),
        path,
        incoming,
        ROAD_DIMENSION.names,
        "way_id",
    )


def extend_dimension_copy(
    original: DataFrame,
    path: str,
    incoming: DataFrame,
    attributes: Sequence[str],
    order_column: str,
) -> DataFrame:
    """Append new members to the copy of a dimension at `path`, creating the copy on first use.

    Returns the copy, with `is_new` set on rows that are not in `original`. The surrogate key must be the first column.
    """
    spark = original.sparkSession
    key_column = original.columns[0]
    reader = spark.read.schema(original.schema)
    if not is_complete(spark, path):
        write_table(original, path)
    new_members = find_new_members(
        reader.parquet(path), incoming, attributes, order_column, key_column
    )
    if not new_members.isEmpty():
        new_members.write.mode("append").parquet(path)
    return reader.parquet(path).withColumn(
        "is_new", col(key_column) >= next_id(original, key_column)
    )
