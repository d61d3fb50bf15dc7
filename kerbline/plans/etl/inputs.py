"""Read the raw input tables and validate their required columns."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.fields import REQUIRED_COLUMNS
from kerbline.operators.columns import require_columns
from kerbline.sources.tables import read_tables

INPUT_COLUMNS = {
    "accidents": ("seq", *REQUIRED_COLUMNS),
    "road_points": ("point_id", "road_name", "latitude", "longitude"),
    "ways": ("way_id", "geometry", "tags"),
    "ways_revised": ("way_id", "geometry", "tags"),
    "tag_responses": ("response_id", "point_id", "fetched_at", "status", "body"),
}


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named input tables, failing fast if a table or a required column is missing."""
    tables = read_tables(spark, data_dir, *table_names)
    return [
        require_columns(table, INPUT_COLUMNS[name], name)
        for name, table in zip(table_names, tables)
    ]
