"""Jobs for accident CSV files: extraction, delivery audits and export."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count_if,
    lit,
    sort_array,
)

from kerbline.fields import OPTIONAL_CATEGORICAL_COLUMNS, REQUIRED_COLUMNS
from kerbline.operators.staging import run_concurrently, repartition_if_small
from kerbline.sources import files
from kerbline.sources.csv_files import read_csv, write_csv
from kerbline.sources.deliveries import Deliveries
from kerbline.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@files.writes_output
def extract_accidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the nine required columns from the delivered CSV files.

    Each file has its own header, so fields are resolved by name. A file missing a required column is
    rejected entirely. Empty lines are skipped and short lines are padded; tokens such as `NA` and
    non-integer numbers become null.

    Writes the records as CSV to `extract`, the rejected files and their missing columns to `refused_files`, and
    their lines plus all malformed lines to `quarantine`. Returns the extract as written, one row per `line_id`.
    """
    deliveries = _read_deliveries(spark, data_dir)
    records_df = deliveries.records().drop("file_id")
    _, _, rejected_count = run_concurrently(
        spark,
        lambda: write_csv(records_df, files.join(output, "extract")),
        lambda: write_table(deliveries.quarantined(), files.join(output, "quarantine")),
        lambda: write_table(
            deliveries.refused_files(), files.join(output, "refused_files")
        ).count(),
    )
    if rejected_count:
        log.warning(
            "%d files lack required columns; see %s",
            rejected_count,
            files.join(output, "refused_files"),
        )
    return read_csv(spark, files.join(output, "extract"), records_df.schema)


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and count its valid, malformed and empty lines.

    The report is intended as feedback for the data provider. Returns one row per `file_id`: whether it is
    `accepted`; its `missing_required`, `missing_optional` and `extra_columns` as sorted comma-separated lists;
    and its `records`, `malformed_lines` and `empty_lines`, which sum to the number of lines after the header.
    """
    deliveries = _read_deliveries(spark, data_dir)
    kind_by_column = {
        "records": "record",
        "malformed_lines": "malformed",
        "empty_lines": "empty",
    }
    line_counts_df = (
        deliveries.body_lines()
        .groupBy("file_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in kind_by_column.items()
            )
        )
    )
    optional_columns = lit(list(OPTIONAL_CATEGORICAL_COLUMNS))
    known_columns = lit([*REQUIRED_COLUMNS, *OPTIONAL_CATEGORICAL_COLUMNS])
    headers_df = deliveries.files.select(
        "file_id",
        "accepted",
        _to_sorted_csv(col("missing_columns")).alias("missing_required"),
        _to_sorted_csv(array_except(optional_columns, "columns")).alias(
            "missing_optional"
        ),
        _to_sorted_csv(array_except("columns", known_columns)).alias("extra_columns"),
    )
    return headers_df.join(line_counts_df, "file_id", "left").fillna(
        0, list(kind_by_column)
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift.

    Scans all values without sampling, including rejected files. Returns one row per `file_id` and `position` with
    the `column_name`, the `inferred_type` (empty, bigint, double or string) and the number of `nulls`.
    """
    return _read_deliveries(spark, data_dir).column_types()


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all accidents as CSV to `accidents_csv` and return them as read back.

    Quotes, backslashes, line breaks and surrounding whitespace are preserved; only empty strings and NaN are read
    back as null. The export is written twice, so the result also shows that it overwrites an earlier export.
    """
    path = files.join(files.resolve_output_folder(spark, output), "accidents_csv")
    accidents_df = repartition_if_small(read_table(spark, data_dir, "accidents"), "seq")
    for _ in range(2):
        write_csv(accidents_df, path, empty_as_null=True)
    return read_csv(spark, path, accidents_df.schema)


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(read_table(spark, data_dir, "accident_lines"), REQUIRED_COLUMNS)


def _to_sorted_csv(names: Column) -> Column:
    return array_join(sort_array(names), ",")
