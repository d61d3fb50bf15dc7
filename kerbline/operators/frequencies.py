"""Value counts, duplicate detection and frequent itemsets.

Most operators here take value counts: rows of `column_name`, `value` and `n`. Counting first allows
map-side partial aggregation, so a dominant value costs no more than a rare one.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from kerbline.functions import quoted
from kerbline.functions.numbers import total
from kerbline.operators.columns import (
    float_columns,
    unpivot_columns,
    replace_nan_with_null,
)
from kerbline.operators.joins import skew_join
from kerbline.operators.numbering import top_n_per_group
from kerbline.operators.staging import materialize, materialize_if_large
from kerbline.session import get_shuffle_partitions


def count_values(
    df: DataFrame, columns: Sequence[str], keep_nulls: bool = False
) -> DataFrame:
    """Return value counts for the given columns, with values cast to string."""
    unpivoted_df = unpivot_columns(df, columns, "string")
    if not keep_nulls:
        unpivoted_df = unpivoted_df.filter("value IS NOT NULL")
    return unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("n"))


def count_map_values(
    df: DataFrame, column: str, row_count: int | None = None
) -> DataFrame:
    """Return value counts for a map column, treating each key as a column. Missing keys count as null."""
    row_count = df.count() if row_count is None else row_count
    entries_df = df.select(explode(column).alias("column_name", "value"))
    counts_df = materialize(
        entries_df.groupBy("column_name", "value").agg(count("*").alias("n"))
    )
    non_null_count = total(when(col("value").isNotNull(), col("n")))
    null_counts_df = (
        counts_df.groupBy("column_name")
        .agg((row_count - non_null_count).alias("n"))
        .filter("n > 0")
    )
    return counts_df.filter("value IS NOT NULL").unionByName(
        null_counts_df, allowMissingColumns=True
    )


def summarize_counts(counts_df: DataFrame) -> DataFrame:
    """Return each column's non-null count `n`, `distinct_values`, and mode as `top_value` and `top_count`."""
    return counts_df.groupBy("column_name").agg(
        expr("sum(IF(value IS NULL, 0L, n))").alias("n"),
        count("value").alias("distinct_values"),
        expr("min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL)").alias(
            "top_value"
        ),
        expr("max(IF(value IS NULL, 0L, n))").alias("top_count"),
    )


def top_values(counts_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each column's most frequent values with their `rank`. Ties sort by code point, nulls first."""
    return top_n_per_group(
        counts_df, ["column_name"], [desc("n"), asc_nulls_first("value")], limit
    )


def count_duplicates(df: DataFrame) -> int:
    """Count duplicate rows across all columns (null-safe), excluding the first occurrence of each."""
    duplicate_counts_df = df.groupBy(*map(quoted, df.columns)).agg(
        (count("*") - 1).alias("_repeats")
    )
    return duplicate_counts_df.agg(total("_repeats")).first()[0]


def find_duplicate_rows(df: DataFrame, position_col: str) -> DataFrame:
    """Return the position of each duplicate row, with the position of its `first` occurrence and the `group_size`.

    Rows are compared on all columns except `position_col`, with NaN treated as null. The comparison
    uses a SHA-256 digest, so long strings are never shuffled.
    """
    compare_cols = [quoted(name) for name in df.columns if name != position_col]
    # Adding zero normalizes -0.0 to 0.0, so that both produce the same digest.
    normalized_df = replace_nan_with_null(df).withColumns(
        {name: col(quoted(name)) + 0.0 for name in float_columns(df)}
    )
    timestamp_options = dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS[XXX]"
    )
    digest = unhex(sha2(to_json(struct(*compare_cols), timestamp_options), 256))
    digests_df = materialize(normalized_df.select(position_col, digest.alias("digest")))
    groups_df = digests_df.groupBy("digest").agg(
        F.min(position_col).alias("first"), count("*").alias("group_size")
    )
    duplicates_df = skew_join(
        digests_df,
        materialize_if_large(groups_df.filter("group_size > 1")),
        ["digest"],
        left_id=[position_col],
    )
    return duplicates_df.filter(col(position_col) > col("first")).drop("digest")


def frequent_combinations(
    df: DataFrame, columns: Sequence[str], flag_col: str, min_support: Fraction
) -> DataFrame:
    """Return every combination of non-null column values found in at least `min_support` of the rows.

    Columns outside a combination are null. `n` counts its rows and `flagged` those where `flag_col`
    is true. An infrequent value cannot be part of a frequent combination (Apriori pruning), so such
    values are set to null before the cube. At most 1 / `min_support` values per column remain.
    """
    sum_aggs = F.sum("n").alias("n"), F.sum("flagged").alias("flagged")
    counts_df = materialize(
        df.groupBy(*columns).agg(
            count("*").alias("n"), count_if(flag_col).alias("flagged")
        )
    )
    row_count = counts_df.agg(total("n")).first()[0]
    is_frequent = (
        col("n") * min_support.denominator >= row_count * min_support.numerator
    )

    items_df = unpivot_columns(counts_df, columns, "string", keep=["n"]).filter(
        "value IS NOT NULL"
    )
    frequent_items = (
        items_df.groupBy("column_name", "value")
        .agg(sum_aggs[0])
        .filter(is_frequent)
        .collect()
    )
    pruned_cols = {
        name: when(
            col(name).isin(
                [row.value for row in frequent_items if row.column_name == name]
            ),
            col(name),
        )
        for name in columns
    }
    # In the cube output, a null can mean either a rolled-up column or a missing value.
    non_null_count = expr(
        " + ".join(f"INT({quoted(name)} IS NOT NULL)" for name in columns)
    )
    # The cube multiplies the row count, so use more partitions than the input size suggests.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        counts_df.withColumns(pruned_cols)
        .groupBy(*columns)
        .agg(*sum_aggs)
        .repartition(num_partitions)
        .cube(*columns)
        .agg(*sum_aggs, (len(columns) - bit_count(grouping_id())).alias("set_size"))
        .filter(
            is_frequent & (col("set_size") > 0) & (col("set_size") == non_null_count)
        )
    )
