"""Read and write CSV files with headers: lossless round trips and ingestion of third-party files."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from kerbline.functions import quoted
from kerbline.functions.csv_fields import NULL_TOKENS, inferred_type, cast_field
from kerbline.operators.columns import replace_nan_with_null
from kerbline.operators.numbering import add_row_numbers
from kerbline.sources import files

# Follow RFC 4180. By default Spark escapes quotes with backslashes, trims whitespace and drops NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit the file size, because multiline CSV files are not splittable and each is read by a single task.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, empty_as_null: bool = False) -> None:
    """Write a directory of CSV files, overwriting any existing output.

    Null and NaN become empty fields. Empty strings are written as `""`, or as empty fields with `empty_as_null`.
    """
    writer = (
        replace_nan_with_null(df)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    )
    writer.csv(path, lineSep="\n", emptyValue="" if empty_as_null else '""')


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. Only empty fields are null; a header mismatch or malformed row is an error."""
    files.require_paths(spark, path)
    # Spark requires a null marker. Using one that cannot occur in the data preserves `""` as an empty string.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        path, lineSep="\n", multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    position: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share the same header, treating tokens such as `NA` as null.

    Columns in `column_types` are cast to the given type, with invalid values set to null. Other
    column types are inferred from all values. If set, `position` names an added row number column.
    `multi_line` allows line breaks inside fields, but limits parallelism to one task per file.
    """
    files.require_paths(spark, path)
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=multi_line, enforceSchema=False
    )
    cleaned_columns = {
        name: when(~col(quoted(name)).isin(*NULL_TOKENS), col(quoted(name)))
        for name in raw_df.columns
    }
    cleaned_df = (
        with_row_number(raw_df, position) if position else raw_df
    ).withColumns(cleaned_columns)

    column_types = {
        name: data_type
        for name, data_type in (column_types or {}).items()
        if name in cleaned_columns
    }
    untyped_columns = [name for name in cleaned_columns if name not in column_types]
    if untyped_columns:
        inferred_types = cleaned_df.agg(
            *(inferred_type(quoted(name)) for name in untyped_columns)
        ).first()
        column_types |= {
            name: data_type
            for name, data_type in zip(untyped_columns, inferred_types)
            if data_type != "empty"
        }
    return cleaned_df.withColumns(
        {
            name: cast_field(quoted(name), data_type)
            for name, data_type in column_types.items()
        }
    )


def with_row_number(scan_df: DataFrame, column_name: str) -> DataFrame:
    """Prepend a 1-based row number column to a file scan, ordered by file path and position within the file."""
    sort_columns = {
        "_file": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    return add_row_numbers(
        scan_df.withColumns(sort_columns), list(sort_columns), column_name
    ).select(column_name, *map(quoted, scan_df.columns))
