"""Parse delivered CSV files, each with its own header, from a table of `line_id`, `file_id` and `line_text`.

The line with the lowest `line_id` in a file is its header. Every other line is joined to the header's
layout and parsed independently, so one huge file parallelizes as well as many small ones.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
)

from kerbline.functions import prevent_filter_pushdown, csv_fields
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, repartition_if_small
from kerbline.sources.csv_files import with_row_number

LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"

_LINE_KIND_SQL = "CASE WHEN line_text = '' THEN 'empty' WHEN array_size(fields) <= width THEN 'record' ELSE 'malformed' END"


def build_lines_table(text_df: DataFrame) -> DataFrame:
    """Build the lines table from the result of `spark.read.text(...)`. `file_id` is a hash of the file path."""
    lines_df = text_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id", "value AS line_text", "_metadata"
    )
    return with_row_number(lines_df, "line_id").drop("_metadata")


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return each `file_id` with a `header` struct holding the `line_id` and `line_text` of its first line."""
    return lines_df.groupBy("file_id").agg(
        F.min(struct("line_id", "line_text")).alias("header")
    )


class Deliveries:
    """A set of delivered CSV files, validated against the names and types of the required and optional columns.

    `files` has one row per file, with its header's `columns`, its `missing_columns` and an `accepted`
    flag. A header with malformed quoting is treated as having no columns. If `lines_df` contains only parts
    of the files, pass the `get_header_lines` result for the complete files as `headers`.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        required: Mapping[str, str],
        optional: Mapping[str, str] | None = None,
        headers: DataFrame | None = None,
    ):
        self._lines = repartition_if_small(lines_df, "line_id")
        self._wanted = {**required, **(optional or {})}
        header_text = regexp_replace("header.line_text", r"\A\x{FEFF}", "")
        column_names = transform(
            csv_fields.split_line(header_text), lambda field: csv_fields.unquote(field)
        )
        self.files = materialize(
            (get_header_lines(lines_df) if headers is None else headers)
            .withColumns(
                {
                    "header_id": col("header.line_id"),
                    "columns": coalesce(column_names, array()),
                }
            )
            .drop("header")
            .withColumn(
                "missing_columns", array_except(lit(sorted(required)), "columns")
            )
            .withColumn("accepted", size("missing_columns") == 0)
        )

    def refused_files(self) -> DataFrame:
        """Return the files rejected for lacking required columns, each with its `missing_columns`."""
        return self.files.filter("NOT accepted").select("file_id", "missing_columns")

    def body_lines(self) -> DataFrame:
        """Return the non-header lines with their parsed `fields` and their `kind`: empty, malformed or record."""
        column_positions = array(
            *(array_position("columns", name).cast("int") for name in self._wanted)
        )
        layouts_df = self.files.select(
            "file_id",
            "header_id",
            "accepted",
            size("columns").alias("width"),
            column_positions.alias("places"),
        )
        return (
            skew_join(self._lines, layouts_df, ["file_id"], left_id=["line_id"])
            .filter("line_id != header_id")
            .withColumn(
                "fields", prevent_filter_pushdown(csv_fields.split_line("line_text"))
            )
            .withColumn("kind", expr(_LINE_KIND_SQL))
        )

    def records(self) -> DataFrame:
        """Return `line_id`, `file_id` and the typed columns of each record in an accepted file. Missing fields are null."""
        field_exprs = [
            f"get(fields, places[{index}] - 1) AS {name}"
            for index, name in enumerate(self._wanted)
        ]
        typed_columns = {
            name: csv_fields.cast_field(csv_fields.field_value(name), data_type)
            for name, data_type in self._wanted.items()
        }
        valid_df = self.body_lines().filter("accepted AND kind = 'record'")
        return valid_df.selectExpr("line_id", "file_id", *field_exprs).withColumns(
            typed_columns
        )

    def quarantined(self) -> DataFrame:
        """Return the non-empty body lines that are malformed or belong to a rejected file, with the `reason`."""
        return (
            self.body_lines()
            .filter("kind = 'malformed' OR (kind = 'record' AND NOT accepted)")
            .selectExpr(
                "line_id",
                "file_id",
                "line_text",
                "IF(accepted, 'malformed_line', 'refused_file') AS reason",
            )
        )

    def column_types(self) -> DataFrame:
        """Return the `position`, `column_name`, `inferred_type` and null count (`nulls`) of each column in each file."""
        column_stats_df = (
            self.body_lines()
            .filter("kind = 'record'")
            .selectExpr(
                "file_id",
                "concat(fields, array_repeat('', width - size(fields))) AS padded",
            )
            .select("file_id", posexplode("padded").alias("index", "field"))
            .withColumn("value", csv_fields.field_value("field"))
            .groupBy("file_id", "index")
            .agg(
                csv_fields.inferred_type("value").alias("inferred_type"),
                expr("count_if(value IS NULL) AS nulls"),
            )
        )
        return (
            self.files.select(
                "file_id", posexplode("columns").alias("index", "column_name")
            )
            .join(column_stats_df, ["file_id", "index"], "left")
            .fillna({"inferred_type": "empty", "nulls": 0})
            .selectExpr(
                "file_id",
                "index + 1 AS position",
                "column_name",
                "inferred_type",
                "nulls",
            )
        )
