"""DataFrame helpers shared by the corpus operators.

All operators that compare rows handle ids the same way. Ids are integers. Rows with the same id are deduplicated, so
each id is processed and returned once. Rows with a null id are excluded from comparisons and returned with null
results. Other columns pass through, except that a result column overwrites an input column of the same name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from kerbline.functions import quoted
from kerbline.operators.staging import repartition_if_small

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return col(quoted(name))


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per id, choosing the one whose JSON representation sorts last. All rows with a null id are kept.

    If there are no duplicates, only the id column is read and shuffled.
    """
    key = column(id_col)
    id_count, distinct_id_count = df.agg(count(key), count_distinct(key)).first()
    if id_count == distinct_id_count:
        return df
    keyed_rows = df.filter(key.isNotNull()).select(
        key.alias("id"), struct("*").alias("row")
    )
    deduplicated = keyed_rows.groupBy("id").agg(
        max_by("row", to_json("row")).alias("row")
    )
    return deduplicated.select("row.*").union(df.filter(key.isNull()))


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `id` and `text` for documents with a non-null id, repartitioning small inputs for parallelism."""
    texts = docs.select(
        column(id_col).cast("bigint").alias("id"),
        column(text_col).cast("string").alias("text"),
    )
    return repartition_if_small(texts.filter("id IS NOT NULL"), "id")


def join_results(
    df: DataFrame, id_col: str, results: DataFrame, **defaults: Column
) -> DataFrame:
    """Left join `results`, which must have at most one row per `id`. Unmatched non-null ids get the `defaults`.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    result_cols = [name for name in results.columns if name != "id"]
    df = df.drop(*result_cols)
    joined = df.join(
        results.withColumnRenamed("id", id_col).hint("shuffle_hash"), id_col, "left"
    )
    filled_cols = {
        name: when(column(id_col).isNotNull(), coalesce(name, value))
        for name, value in defaults.items()
    }
    return joined.select(*map(column, [*df.columns, *result_cols])).withColumns(
        filled_cols
    )


def empty_spans() -> Column:
    """Return an empty array of type `SPANS_SCHEMA`."""
    return array().cast(SPANS_SCHEMA)


def merge_spans(spans: DataFrame, name: str) -> DataFrame:
    """Merge each `id`'s overlapping or adjacent [`start`, `end`) spans into a sorted array column called `name`."""
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    islands = spans.withColumn("opening", island_start).select(
        "id", F.max("opening").over(window_spec).alias("start"), "end"
    )
    merged = islands.groupBy("id", "start").agg(F.max("end").alias("end"))
    return merged.groupBy("id").agg(
        sort_array(collect_list(struct("start", "end"))).cast(SPANS_SCHEMA).alias(name)
    )


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
