"""Warehouse integrity checks that count violations of the constraints a database would enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get, lit, posexplode, shiftright

from kerbline.operators.columns import union_all
from kerbline.plans.warehouse.model import (
    DIMENSIONS,
    FACT_TABLE,
    DIMENSION_KEYS,
    STORED_TABLES,
    StarSchema,
    read_stored_table,
    read_stored_star,
)
from kerbline.sources.tables import literal_table

_LENGTH_LIMITED_ATTRIBUTES = [
    (dimension, attribute)
    for dimension in DIMENSIONS
    for attribute in dimension.attributes
    if attribute.max_length
]


def find_violations(
    star: StarSchema,
    dimension_tables: Mapping[str, DataFrame] | None = None,
    fact_table: str = FACT_TABLE,
) -> DataFrame:
    """Count the `violations` per `check_name` and `subject`, including zero counts.

    Pass `dimension_tables` when the stored tables differ from the star schema's seven dimensions.
    Each must have its id as the first column.
    """
    dimensions = dimension_tables or {
        dimension.table: star.dimensions[dimension] for dimension in DIMENSIONS
    }
    tables = {**dimensions, fact_table: star.facts}
    subjects_by_check = {
        "duplicate_id": tables,
        "duplicate_natural_key": dimensions,
        "null_key": DIMENSION_KEYS,
        "orphan_key": DIMENSION_KEYS,
        "too_long": [attribute.name for _, attribute in _LENGTH_LIMITED_ATTRIBUTES],
    }
    zero_counts = literal_table(
        star.facts.sparkSession,
        [
            (check, subject, 0)
            for check, subjects in subjects_by_check.items()
            for subject in subjects
        ],
        "check_name string, subject string, violations bigint",
    )
    violation_counts = [
        zero_counts,
        _count_duplicate_ids(tables),
        _count_duplicate_members(dimensions),
        _count_orphan_keys(star),
        _count_length_violations(star),
    ]
    return (
        union_all(violation_counts)
        .groupBy("check_name", "subject")
        .agg(F.sum("violations").alias("violations"))
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of the stored warehouse's key, uniqueness and length constraints.

    File storage enforces no constraints, so this shows whether the copy is reliable for reporting. Returns the
    `violations` per `check_name` and `subject`, including zero counts:

        duplicate_id           per table, rows that duplicate an id
        duplicate_natural_key  per dimension table, rows that duplicate all non-id columns (null-safe)
        null_key, orphan_key   per foreign key, facts where it is null or missing from its dimension
        too_long               per text attribute, rows that exceed the database column length
    """
    *dimension_names, fact_table = STORED_TABLES
    dimension_tables = {
        name: read_stored_table(spark, data_dir, name) for name in dimension_names
    }
    return find_violations(
        read_stored_star(spark, data_dir), dimension_tables, fact_table
    )


def _count_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows that duplicate an id. Uses 64-bit bitmaps, so up to 64 consecutive ids shuffle as one row."""
    ids = union_all(
        table.selectExpr(f"'{name}' AS subject", f"{table.columns[0]} AS id")
        for name, table in tables.items()
    )
    distinct_count_sql = "coalesce(bit_count(bit_or(shiftleft(1L, INT(id & 63)))), 1)"
    return (
        ids.groupBy("subject", shiftright("id", 6))
        .agg(expr(f"count(*) - {distinct_count_sql} AS violations"))
        .selectExpr("'duplicate_id' AS check_name", "subject", "violations")
    )


def _count_duplicate_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows that duplicate a natural key (all non-id columns), using one shuffle for all tables."""
    natural_keys = union_all(
        table.selectExpr(f"'{name}' AS subject", *table.columns[1:])
        for name, table in tables.items()
    )
    duplicates = natural_keys.groupBy(*natural_keys.columns).count().filter("count > 1")
    return duplicates.selectExpr(
        "'duplicate_natural_key' AS check_name", "subject", "count - 1 AS violations"
    )


def _count_orphan_keys(star: StarSchema) -> DataFrame:
    """Count facts per null or orphan foreign key value, covering all seven keys in one scan."""
    foreign_key_counts = (
        star.facts.select(posexplode(array(*DIMENSION_KEYS)).alias("place", "id"))
        .groupBy("place", "id")
        .count()
    )
    dimension_ids = union_all(
        star.dimensions[dimension].selectExpr(
            f"{index} AS place", f"{dimension.key} AS id"
        )
        for index, dimension in enumerate(DIMENSIONS)
    )
    return (
        foreign_key_counts.join(dimension_ids, ["place", "id"], "left_anti")
        .withColumn("subject", get(lit(list(DIMENSION_KEYS)), "place"))
        .selectExpr(
            "IF(id IS NULL, 'null_key', 'orphan_key') AS check_name",
            "subject",
            "count AS violations",
        )
    )


def _count_length_violations(star: StarSchema) -> DataFrame:
    return union_all(
        star.dimensions[dimension]
        .filter(f"char_length({attribute.name}) > {attribute.max_length}")
        .selectExpr(
            "'too_long' AS check_name",
            f"'{attribute.name}' AS subject",
            "1L AS violations",
        )
        for dimension, attribute in _LENGTH_LIMITED_ATTRIBUTES
    )
