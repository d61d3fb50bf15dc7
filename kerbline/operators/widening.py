"""Pivot a map column into one column per key, for any number of keys.

File formats and query plans cannot handle unlimited columns, so they are split into groups, each a table keyed by row ID.
The first group holds the most frequent keys and includes every row. Later groups include only rows with one of their keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    left,
    lit,
    lower,
    map_from_entries,
    md5,
    regexp_replace,
    struct,
    when,
)

from kerbline.operators.joins import skew_join
from kerbline.operators.numbering import add_row_numbers
from kerbline.operators.staging import materialize

COLUMNS_PER_GROUP = 250


class WideTable:
    """A map column pivoted into `groups` column groups. `keys` maps each `key` to its `column_name` and `group`."""

    def __init__(
        self,
        df: DataFrame,
        row_id: str,
        column: str,
        columns_per_group: int = COLUMNS_PER_GROUP,
    ):
        self._row_id = row_id
        self._rows = df.select(row_id, col(column).alias("entries"))
        entries_df = self._rows.select(row_id, explode("entries").alias("key", "value"))
        ranked_keys_df = add_row_numbers(
            materialize(entries_df.groupBy("key").count()),
            [desc("count"), "key"],
            "rank",
            start=0,
        )
        self.keys = ranked_keys_df.select(
            "key",
            _key_to_column_name("key"),
            expr(f"rank DIV {columns_per_group} AS group"),
        )
        self.groups = max(math.ceil(ranked_keys_df.count() / columns_per_group), 1)
        if self.groups > 1:
            rare_entries_df = skew_join(
                entries_df, self.keys.filter("group > 0"), ["key"], left_id=[row_id]
            )
            entries_map = map_from_entries(collect_list(struct("key", "value"))).alias(
                "entries"
            )
            rare_entries_df = materialize(
                rare_entries_df.groupBy("group", row_id).agg(entries_map)
            )
            # Sort by group so that reading one group can skip the other groups' files.
            self._rare = materialize(rare_entries_df.orderBy("group", row_id))

    def group(self, group_index: int) -> DataFrame:
        """Return the row ID and the columns of one group, with null where a row lacks the key."""
        keys = (
            self.keys.filter(col("group") == group_index)
            .select("column_name", F.hex("key"))
            .collect()
        )
        group_df = (
            self._rare.filter(col("group") == group_index)
            if group_index
            else self._rows
        )
        value_exprs = (
            f"try_element_at(entries, CAST(X'{hex_key}' AS STRING)) AS {name}"
            for name, hex_key in sorted(keys)
        )
        return group_df.selectExpr(self._row_id, *value_exprs)


def _key_to_column_name(key: str) -> Column:
    """Derive a safe column name from the key alone, appending a hash to avoid collisions if it needs sanitizing."""
    sanitized = left(regexp_replace(lower(key), "[^a-z0-9]", "_"), lit(60))
    hashed = concat_ws("_", lit("key"), sanitized, left(md5(key), lit(16)))
    return (
        when(sanitized == col(key), concat(lit("tag_"), sanitized))
        .otherwise(hashed)
        .alias("column_name")
    )
