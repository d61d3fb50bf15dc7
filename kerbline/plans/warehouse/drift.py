"""Label drift detection between incoming accidents and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide

from kerbline.fields import LABEL_COLUMNS
from kerbline.functions.numbers import total
from kerbline.functions.text import clean_label
from kerbline.operators.columns import unpivot_columns, union_all
from kerbline.operators.frequencies import count_values
from kerbline.operators.staging import materialize
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.reports.facts import compute_subtotals
from kerbline.plans.warehouse.store import open_star


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the label distributions of the incoming accidents and the warehouse's facts.

    When a source renames or splits a category, every trend spanning that date breaks; this detects it before
    the load. Returns the `stored` and `incoming` counts, their shares and the `divergence` per `column_name` and
    `label`. Summed over a column, `divergence` is the Jensen-Shannon divergence: 0 for identical distributions,
    1 for disjoint ones. Blank labels and orphan keys are counted under a null label.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    incoming_counts = count_values(
        accidents, LABEL_COLUMNS, keep_nulls=True
    ).withColumn("value", clean_label("value"))
    stored_counts = unpivot_columns(
        compute_subtotals(open_star(spark, data_dir), LABEL_COLUMNS),
        LABEL_COLUMNS,
        "string",
        keep=["facts"],
    )
    counts = materialize(
        union_all([stored_counts, incoming_counts])
        .groupBy("column_name", col("value").alias("label"))
        .agg(total("facts").alias("stored"), total("n").alias("incoming"))
    )
    count_columns = ("stored", "incoming")
    row_counts = (
        counts.filter(col("column_name") == LABEL_COLUMNS[0])
        .agg(*map(total, count_columns))
        .first()
    )
    share_exprs = {
        f"{name}_share": try_divide(name, lit(row_count))
        for name, row_count in zip(count_columns, row_counts)
    }
    mean_share_sql = "(stored_share + incoming_share) / 2"
    divergence_sql = " + ".join(
        f"IF({share} = 0, 0, {share} * log2({share} / ({mean_share_sql})) / 2)"
        for share in share_exprs
    )
    return counts.withColumns(share_exprs).withColumn(
        "divergence", expr(divergence_sql)
    )
