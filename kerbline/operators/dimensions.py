"""Build dimension tables with surrogate keys, extend them, and sample from distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, when

from kerbline.functions.numbers import seeded_choice
from kerbline.operators.joins import enrich, equi_join, skew_join
from kerbline.operators.numbering import add_row_numbers
from kerbline.operators.staging import is_broadcastable, materialize


def distinct_with_first_position(
    df: DataFrame, attributes: Sequence[str], position: str
) -> DataFrame:
    """Deduplicate on the attributes (null-safe), keeping the minimum `position` of each combination."""
    return df.groupBy(*attributes).agg(F.min(position).alias(position))


def build_dimension(
    df: DataFrame,
    attributes: Sequence[str],
    position: str,
    key_col: str,
    start: int = 1,
) -> DataFrame:
    """Assign a surrogate key to each distinct attribute combination, in order of first appearance."""
    return add_row_numbers(
        distinct_with_first_position(df, attributes, position),
        [position],
        key_col,
        start,
    )


def build_dimensions(
    df: DataFrame,
    attributes_by_key: Mapping[str, Sequence[str]],
    order_by: Sequence[str],
) -> dict[str, DataFrame]:
    """Build several dimensions with one scan and one sort, and return them by surrogate key name.

    Members are numbered from 1, sorted by their minimum of each `order_by` column. This matches the order of first
    appearance if each member's minimums all occur in the same row. Dimensions must not share attributes.
    """
    all_attributes = [
        name for columns in attributes_by_key.values() for name in columns
    ]
    key_name = coalesce(
        *(
            when(grouping(columns[0]) == 0, key)
            for key, columns in attributes_by_key.items()
        )
    )
    min_aggs = [F.min(name).alias(name) for name in order_by]
    members_df = materialize(
        df.groupingSets(list(attributes_by_key.values()), *all_attributes).agg(
            key_name.alias("_key"), *min_aggs
        )
    )
    numbered_df = add_row_numbers(members_df, ["_key", *order_by], "_number")
    offsets = dict(numbered_df.groupBy("_key").agg(F.min("_number")).collect())
    id_exprs = {
        key: (col("_number") - offsets.get(key, 0) + 1).alias(key)
        for key in attributes_by_key
    }
    return {
        key: numbered_df.filter(col("_key") == key).select(id_exprs[key], *columns)
        for key, columns in attributes_by_key.items()
    }


def next_id(df: DataFrame, key_col: str) -> int:
    """Return the maximum id plus one, or 1 if the table is empty."""
    max_id = df.agg(F.max(key_col)).first()[0]
    return 1 if max_id is None else max_id + 1


def prefilter_dimension(
    dimension_df: DataFrame, batch_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Semi-join a large dimension to a small batch to avoid shuffling it. Otherwise return it unfiltered."""
    if is_broadcastable(dimension_df) or not is_broadcastable(batch_df):
        return dimension_df
    return equi_join(
        dimension_df,
        batch_df.select(*attributes).distinct(),
        attributes,
        "left_semi",
        nulls_match=True,
    )


def find_new_members(
    dimension_df: DataFrame,
    batch_df: DataFrame,
    attributes: Sequence[str],
    position: str,
    key_col: str,
) -> DataFrame:
    """Return the batch's attribute combinations that are missing from the dimension (null-safe), ready to append.

    New ids continue from the dimension's maximum, ordered by first appearance and then by value.
    """
    incoming_df = distinct_with_first_position(batch_df, attributes, position)
    existing_df = (
        prefilter_dimension(dimension_df, batch_df, attributes)
        .select(*attributes)
        .distinct()
    )
    new_df = equi_join(
        incoming_df, existing_df, attributes, "left_anti", nulls_match=True
    )
    return add_row_numbers(
        new_df, [position, *attributes], key_col, next_id(dimension_df, key_col)
    ).select(*dimension_df.columns)


def build_key_lookup(
    dimension_df: DataFrame, attributes: Sequence[str], key_col: str
) -> DataFrame:
    """Deduplicate a dimension on its attributes, returning the minimum id and the row count as `matches`."""
    return dimension_df.groupBy(*attributes).agg(
        F.min(key_col).alias(key_col), count("*").alias("matches")
    )


class SeededSampler:
    """Sample uniformly, with replacement, from the distinct non-null values of a column.

    Values are indexed in order of first appearance and each row selects an index by hashing its id,
    so the result depends only on the data and the seed.
    """

    def __init__(self, candidates_df: DataFrame, column: str, position: str, seed: int):
        non_null_df = candidates_df.filter(col(column).isNotNull())
        self._values = build_dimension(
            non_null_df, [column], position, "_lot", start=0
        ).select("_lot", column)
        self._count = self._values.count()
        self._column = column
        self._seed = seed
        if not self._count:
            raise ValueError(f"there is no {column} to draw from")

    def assign(self, df: DataFrame, row_id: str) -> DataFrame:
        """Assign a sampled value to each row, overwriting any existing value."""
        return skew_join(
            self._with_lot(df, row_id), self._values, ["_lot"], left_id=[row_id]
        ).drop("_lot")

    def assign_and_enrich(
        self,
        df: DataFrame,
        row_id: str,
        lookup_df: DataFrame,
        lookup_id: str,
        suffixes: tuple[str, str],
    ) -> DataFrame:
        """`assign`, then `enrich` on the drawn value, at the cost of one join of the rows instead of two."""
        indexed_lookup_df = materialize(
            skew_join(lookup_df, self._values, [self._column], left_id=[lookup_id])
        )
        indexed_df = self._with_lot(df, row_id)
        return enrich(
            indexed_df,
            indexed_lookup_df,
            ["_lot"],
            row_id=[row_id],
            lookup_id=[lookup_id],
            suffixes=suffixes,
        ).drop("_lot")

    def tally(self, df: DataFrame, row_id: str) -> DataFrame:
        """Return the `count` of rows assigned to each sampled value."""
        return (
            self._with_lot(df, row_id)
            .groupBy("_lot")
            .count()
            .join(self._values, "_lot")
            .drop("_lot")
        )

    def _with_lot(self, df: DataFrame, row_id: str) -> DataFrame:
        return df.drop(self._column).withColumn(
            "_lot", seeded_choice(row_id, self._seed, self._count)
        )
