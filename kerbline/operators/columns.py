"""Column-level DataFrame operators: validation, selection, pruning, union by name and unpivoting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from kerbline.functions import quoted
from kerbline.functions.numbers import nan_to_null
from kerbline.sources.tables import literal_table


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: Sequence[str]):
        super().__init__(f"{table} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "the table"
) -> DataFrame:
    """Return `df` if it has all the given columns; otherwise raise MissingColumnsError listing every missing one."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the given column names that exist in `df`. Useful for optional columns."""
    present = set(df.columns)
    return [name for name in columns if name in present]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return df.withColumns(
        {name: nan_to_null(quoted(name)) for name in float_columns(df)}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value` rows alongside the `keep` columns, retaining null values."""
    if not columns:
        return df.selectExpr(
            *keep, "'' AS column_name", f"CAST(NULL AS {data_type}) AS value"
        ).limit(0)
    cast_df = df.selectExpr(
        *keep,
        *(f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}" for name in columns),
    )
    return cast_df.unpivot(list(keep), None, "column_name", "value")


def fill_missing_summaries(
    summary: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return a summary row for each of `columns`. Missing rows get 0 in `count_columns` and null elsewhere."""
    column_names_df = literal_table(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(summary, "column_name", "left").fillna(
        0, list(count_columns)
    )


def count_per_column(
    df: DataFrame, conditions: Mapping[str, str], output_col: str
) -> DataFrame:
    """Count the rows that match each column's SQL condition in a single pass.

    Returns one row per column with `column_name`, a 1-based `position`, `row_count` and the count in `output_col`.
    """
    counts_sql = ", ".join(
        f"count_if({condition})" for condition in conditions.values()
    )
    return (
        df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS counts")
        .select("row_count", posexplode("counts").alias("index", output_col))
        .select(
            get(lit(list(conditions)), "index").alias("column_name"),
            (col("index") + 1).alias("position"),
            "row_count",
            output_col,
        )
    )


def prune_zero_columns(
    df: DataFrame, keep: Iterable[str] = ()
) -> tuple[DataFrame, dict[str, int]]:
    """Drop numeric columns that are 0 in every row, and return the result with each column's zero count.

    Columns that contain a null or are listed in `keep` are retained. No columns are dropped from an empty DataFrame.
    """
    numeric_names = set(numeric_columns(df))
    zero_conditions = {
        name: f"{quoted(name)} = 0" if name in numeric_names else "false"
        for name in df.columns
    }
    zero_counts = count_per_column(df, zero_conditions, "zeros").collect()
    all_zero_columns = {
        row.column_name for row in zero_counts if 0 < row.row_count == row.zeros
    }
    return df.drop(*all_zero_columns.difference(keep)), {
        row.column_name: row.zeros for row in zero_counts
    }
