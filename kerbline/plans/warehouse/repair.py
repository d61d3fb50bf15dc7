"""Repair a warehouse that was loaded without constraints so that it satisfies a relational database's key constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.operators.dimensions import build_key_lookup
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import run_concurrently, materialize
from kerbline.plans.warehouse.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    DIMENSION_KEYS,
    Dimension,
    StarSchema,
)
from kerbline.plans.warehouse.store import Warehouse, open_star
from kerbline.sources import files
from kerbline.sources.tables import write_table


def warehouse_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate dimension rows, keeping the lowest id, remap the facts' foreign keys, and quarantine broken facts.

    Writes `repaired_warehouse`. Facts with a null or orphaned key are written unchanged to `broken_facts`.
    Returns each distinct fact with its `status` (kept, repointed or broken) and its final keys.
    """
    folder = files.resolve_output_folder(spark, output)
    star = open_star(spark, data_dir, by_id_alone=False)
    mapped_dimensions = dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                spark, *(partial(_with_canonical_id, star, dim) for dim in DIMENSIONS)
            ),
        )
    )

    facts_df = star.facts.distinct()
    for dimension, members_df in mapped_dimensions.items():
        key_mapping_df = members_df.select(dimension.key, f"new_{dimension.key}")
        facts_df = skew_join(
            facts_df,
            key_mapping_df,
            [dimension.key],
            "left",
            left_id=["id_fact"],
            keys_like=star.facts,
        )
    is_broken = " OR ".join(f"new_{key} IS NULL" for key in DIMENSION_KEYS)
    is_remapped = " OR ".join(f"new_{key} != {key}" for key in DIMENSION_KEYS)
    facts_df = materialize(
        facts_df.withColumn(
            "status",
            expr(f"IF({is_broken}, 'broken', IF({is_remapped}, 'repointed', 'kept'))"),
        )
        .withColumns(
            {
                key: expr(f"IF(status = 'broken', {key}, new_{key})")
                for key in DIMENSION_KEYS
            }
        )
        .select(*FACT_COLUMNS, "status")
    )

    deduped_dimensions = {
        dim: members_df.filter(f"{dim.key} = new_{dim.key}")
        for dim, members_df in mapped_dimensions.items()
    }
    repaired_star = StarSchema(
        deduped_dimensions, facts_df.filter("status != 'broken'")
    )
    Warehouse(spark, files.join(folder, "repaired_warehouse")).replace(repaired_star)
    write_table(
        facts_df.filter("status = 'broken'").drop("status"),
        files.join(folder, "broken_facts"),
    )
    return facts_df


def _with_canonical_id(star: StarSchema, dimension: Dimension) -> DataFrame:
    members_df = star.dimensions[dimension]
    canonical_ids_df = build_key_lookup(
        members_df, dimension.names, dimension.key
    ).withColumnRenamed(dimension.key, f"new_{dimension.key}")
    return materialize(
        skew_join(
            members_df,
            canonical_ids_df,
            dimension.names,
            left_id=[dimension.key],
            nulls_match=True,
        )
    )
