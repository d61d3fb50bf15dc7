"""Load stage: write merged rows to the warehouse and validate the result."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from kerbline.fields import DATE_PART_COLUMNS, LABEL_COLUMNS, MERGED_SORT_COLUMNS
from kerbline.functions.numbers import flag_to_boolean, nan_to_null
from kerbline.functions.times import try_make_hour_timestamp, is_valid_date
from kerbline.operators.dimensions import (
    find_new_members,
    build_dimensions,
    build_key_lookup,
    prefilter_dimension,
)
from kerbline.operators.joins import skew_join
from kerbline.operators.numbering import add_row_numbers
from kerbline.operators.staging import (
    run_concurrently,
    is_safely_broadcastable,
    materialize,
)
from kerbline.plans.warehouse.integrity import find_violations
from kerbline.plans.warehouse.model import (
    ATTRIBUTES,
    DIMENSIONS,
    ROAD_DIMENSION,
    Dimension,
    StarSchema,
)
from kerbline.plans.warehouse.store import Warehouse
from kerbline.sources import files
from kerbline.sources.tables import HIGH_COMPRESSION_CODEC, write_table

log = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """Raised when a newly written warehouse violates a key constraint."""


def with_reject_flags(
    merged_df: DataFrame, drop_unknown_oneway: bool = False
) -> DataFrame:
    """Add a boolean column per rejection rule, and a `reason` column naming the first rule that matches."""
    reject_conditions = {
        "bad_date": ~is_valid_date(*DATE_PART_COLUMNS),
        "bad_hour": expr("(crash_hour BETWEEN 0 AND 23) IS NOT TRUE"),
        "blank_label": expr(" OR ".join(f"{name} IS NULL" for name in LABEL_COLUMNS)),
    }
    if drop_unknown_oneway:
        reject_conditions["unknown_oneway"] = isnull("oneway_bin")
    reason = coalesce(*(when(col(name), name) for name in reject_conditions))
    return merged_df.withColumns(reject_conditions).withColumn("reason", reason)


def road_attribute_columns() -> dict[str, Column]:
    """Return the expressions that map cleaned road columns to road dimension attributes."""
    return {
        "highway_type": col("highway"),
        "maxspeed_kmh": nan_to_null("maxspeed_kmh"),
        "lit": flag_to_boolean("lit_bin"),
        "oneway": flag_to_boolean("oneway_bin"),
    }


def select_accepted_rows(flagged_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Filter out rejected rows and select the sort columns and the columns the warehouse needs."""
    return (
        flagged_df.filter("reason IS NULL")
        .withColumns(road_attribute_columns())
        .select(*order_by, "num_units", *ATTRIBUTES)
    )


def assign_fact_ids(
    flagged_df: DataFrame, order_by: Sequence[str], first_id: int = 1
) -> DataFrame:
    """Return the accepted rows with a sequential `id_fact` assigned in `order_by` order."""
    return add_row_numbers(
        select_accepted_rows(flagged_df, order_by), order_by, "id_fact", first_id
    )


def with_dimension_keys(
    rows: DataFrame, key_lookups: Mapping[Dimension, DataFrame], row_id: Sequence[str]
) -> DataFrame:
    """Add each dimension's surrogate key with a null-safe join on all its attributes. Unmatched rows are dropped.

    Each lookup table must be unique on its dimension's attributes.
    """
    keyed_df = rows
    for dimension, lookup_df in key_lookups.items():
        # A hash table keyed on the six nullable road attributes is many times larger than the same data on disk.
        can_broadcast = dimension != ROAD_DIMENSION or is_safely_broadcastable(
            lookup_df
        )
        keyed_df = skew_join(
            keyed_df,
            lookup_df,
            dimension.names,
            left_id=row_id,
            nulls_match=True,
            keys_like=rows,
            may_broadcast=can_broadcast,
        )
    return keyed_df


def build_fact_table(
    rows: DataFrame, key_lookups: Mapping[Dimension, DataFrame], row_id: Sequence[str]
) -> DataFrame:
    """Replace the attributes of accepted rows with the seven dimension keys and an hour-precision `crash_date`."""
    facts_df = with_dimension_keys(rows, key_lookups, row_id).withColumn(
        "crash_date", try_make_hour_timestamp(*DATE_PART_COLUMNS, "crash_hour")
    )
    return facts_df.drop(*ATTRIBUTES)


def build_fact_table_with_ids(
    rows: DataFrame,
    key_lookups: Mapping[Dimension, DataFrame],
    order_by: Sequence[str],
    first_id: int = 1,
) -> DataFrame:
    """Build the fact table from accepted rows and assign a sequential `id_fact` in `order_by` order."""
    facts_df = materialize(
        build_fact_table(rows, key_lookups, order_by), HIGH_COMPRESSION_CODEC
    )
    return add_row_numbers(
        facts_df, order_by, "id_fact", first_id, HIGH_COMPRESSION_CODEC
    )


def load_warehouse(
    merged_df: DataFrame,
    order_by: Sequence[str],
    folder: str,
    drop_unknown_oneway: bool = False,
) -> StarSchema:
    """Overwrite the folder's `warehouse` with a full load of the merged rows and return the stored tables.

    Invalid rows are written to `rejects` with their reasons, so the fact and reject counts add up to the
    merged row count. The written tables are then validated and the violations saved to `integrity_report.json`.
    Strings too long for a relational database are only reported; key violations fail the load.
    """
    spark = merged_df.sparkSession
    warehouse = Warehouse(spark, files.join(folder, "warehouse"))
    flagged_df = with_reject_flags(merged_df, drop_unknown_oneway)
    accepted_df = select_accepted_rows(flagged_df, order_by)
    watermark_observation = Observation()
    rejected_df = flagged_df.observe(
        watermark_observation, F.max(order_by[0]).alias(order_by[0])
    ).filter("reason IS NOT NULL")
    with files.scratch_scope(spark):
        # Each accident is joined to every point with its road name, so a member's minimum `seq` and
        # minimum `point_id` occur in the same row.
        dimension_dfs, _ = run_concurrently(
            spark,
            lambda: build_dimensions(
                accepted_df, {dim.key: dim.names for dim in DIMENSIONS}, order_by
            ),
            lambda: write_table(rejected_df, files.join(folder, "rejects")),
        )
        warehouse.restart({dim: dimension_dfs[dim.key] for dim in DIMENSIONS})
        warehouse.fill(
            build_fact_table_with_ids(
                accepted_df, warehouse.read().dimensions, order_by
            ),
            watermark_observation.get,
        )
    star = warehouse.read()
    violations = [
        row.asDict() for row in find_violations(star).filter("violations > 0").collect()
    ]
    files.write_json(
        spark, files.join(folder, "integrity_report.json"), {"findings": violations}
    )
    for violation in violations:
        log.warning("%(check_name)s in %(subject)s: %(violations)d", violation)
    if any(violation["check_name"] != "too_long" for violation in violations):
        raise IntegrityError(
            f"the warehouse in {folder} breaks its key constraints: {violations}"
        )
    return star


def append_rows(warehouse: Warehouse, rows: DataFrame, load_name: str) -> None:
    """Append the output of `assign_fact_ids` as the facts of a load, inserting missing dimension rows first.

    Existing rows are never updated. A retry reuses the dimension rows already inserted and overwrites its own facts.
    """
    key_lookups = run_concurrently(
        rows.sparkSession,
        *(partial(extended_index, warehouse, dim, rows) for dim in DIMENSIONS),
    )
    warehouse.add_facts(
        build_fact_table(rows, dict(zip(DIMENSIONS, key_lookups)), ["id_fact"]),
        load_name,
    )


def append_merged(warehouse: Warehouse, flagged_df: DataFrame, load_name: str) -> None:
    """Like `append_rows`, but for merged rows from `with_reject_flags`. Fact ids continue after those of other loads.

    Dimension keys are resolved before fact ids are assigned, which keeps string columns out of the sort.
    """
    accepted_df = select_accepted_rows(flagged_df, MERGED_SORT_COLUMNS)
    # Each accident is joined to every point with its road name, so a member's minimum `seq` and
    # minimum `point_id` occur in the same row.
    dimension_dfs = build_dimensions(
        accepted_df, {dim.key: dim.names for dim in DIMENSIONS}, MERGED_SORT_COLUMNS
    )

    def extend_dimension(dimension: Dimension) -> DataFrame:
        ranked_df = dimension_dfs[dimension.key].withColumnRenamed(
            dimension.key, "appearance"
        )
        return extended_index(warehouse, dimension, ranked_df, "appearance")

    key_lookups = run_concurrently(
        accepted_df.sparkSession,
        *(partial(extend_dimension, dim) for dim in DIMENSIONS),
    )
    facts_df = build_fact_table_with_ids(
        accepted_df,
        dict(zip(DIMENSIONS, key_lookups)),
        MERGED_SORT_COLUMNS,
        warehouse.first_id_of(load_name),
    )
    warehouse.add_facts(facts_df, load_name)


def extended_index(
    warehouse: Warehouse,
    dimension: Dimension,
    rows: DataFrame,
    position: str = "id_fact",
) -> DataFrame:
    """Insert new members from `rows` into a dimension in `position` order and return an attributes-to-key lookup."""
    existing_df = warehouse.members(dimension)
    new_members_df = find_new_members(
        existing_df, rows, dimension.names, position, dimension.key
    )
    if not new_members_df.isEmpty():
        warehouse.add_members(dimension, new_members_df)
    current_df = prefilter_dimension(existing_df, rows, dimension.names).unionByName(
        new_members_df
    )
    return build_key_lookup(current_df, dimension.names, dimension.key).drop("matches")
