"""Apply a new map version to an existing warehouse without reloading the accidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws

from kerbline.operators.joins import skew_join
from kerbline.operators.staging import run_concurrently, materialize
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M, clean_roads, tag_roads
from kerbline.plans.warehouse.build import build_warehouse
from kerbline.plans.warehouse.load import (
    IntegrityError,
    extended_index,
    road_attribute_columns,
    with_dimension_keys,
)
from kerbline.plans.warehouse.model import ROAD_DIMENSION
from kerbline.plans.warehouse.store import FACT_PARTITIONS, Warehouse
from kerbline.sources import files


def update_roads(
    warehouse: Warehouse,
    points_df: DataFrame,
    ways: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Update each fact's `road_id` to match the attributes of its road point on the given map.

    The road dimension is append-only, and new rows are inserted before the facts that reference them. Only
    partitions with a changed fact are rewritten, and facts whose point is not in `points_df` keep their road. The
    update is idempotent, even after an interrupted run. Returns the `id_fact` and `old_road_id` of the changed facts.
    """
    warehouse.recover()
    facts_df = warehouse.facts()
    used_points_df = facts_df.groupBy("point_id").agg(
        F.min("id_fact").alias("id_fact"),
        F.min("road_id").alias("lowest_id"),
        F.max("road_id").alias("highest_id"),
    )
    roads_df = clean_roads(tag_roads(points_df, ways, radius_m)).withColumns(
        road_attribute_columns()
    )
    used_roads_df = materialize(
        roads_df.join(used_points_df, "point_id").select(
            *used_points_df.columns, *ROAD_DIMENSION.names
        )
    )
    keyed_df = with_dimension_keys(
        used_roads_df,
        {ROAD_DIMENSION: extended_index(warehouse, ROAD_DIMENSION, used_roads_df)},
        ["point_id"],
    )
    # Join only the points with an outdated fact. When there are few of them, the fact table needs no shuffle.
    outdated_df = keyed_df.filter("road_id != lowest_id OR road_id != highest_id")
    new_ids_df = materialize(
        outdated_df.selectExpr("point_id", "road_id AS new_road_id")
    )

    def with_new_road_id(df: DataFrame) -> DataFrame:
        return skew_join(df, new_ids_df, ["point_id"], "left", left_id=["id_fact"])

    changed_facts_df = with_new_road_id(facts_df).filter("new_road_id != road_id")
    changes_df = materialize(
        changed_facts_df.selectExpr(
            "id_fact", "road_id AS old_road_id", *FACT_PARTITIONS
        )
    )
    partition_key = concat_ws("/", *FACT_PARTITIONS)
    expected_count = facts_df.count()
    if affected_partitions := [
        row[0] for row in changes_df.select(partition_key).distinct().collect()
    ]:
        affected_facts_df = with_new_road_id(
            facts_df.filter(partition_key.isin(affected_partitions))
        )
        warehouse.correct_facts(
            affected_facts_df.withColumn("road_id", coalesce("new_road_id", "road_id"))
        )
    _check_fact_integrity(warehouse, expected_count)
    return changes_df.drop(*FACT_PARTITIONS)


def warehouse_map_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Update the road keys of the warehouse's facts to match the `ways_revised` map.

    If the output folder has no `warehouse`, one is first built from `ways`. Returns every stored fact after the
    update, with its `point_id`, its `old_road_id`, and its current `road_id` and road attributes.
    """
    folder = files.resolve_output_folder(spark, output)
    points_df, revised_ways_df = read_inputs(
        spark, data_dir, "road_points", "ways_revised"
    )
    warehouse = Warehouse(spark, files.join(folder, "warehouse"))
    if not warehouse.is_filled():
        build_warehouse(spark, data_dir, folder, radius_m)
    changes_df = update_roads(warehouse, points_df, revised_ways_df, radius_m)
    facts_df = warehouse.read().describe(
        warehouse.facts().join(changes_df, "id_fact", "left"), ROAD_DIMENSION.names
    )
    old_road_id = coalesce("old_road_id", "road_id").alias("old_road_id")
    return facts_df.select(
        "id_fact",
        "point_id",
        "crash_date",
        "num_units",
        old_road_id,
        "road_id",
        *ROAD_DIMENSION.names,
    )


def _check_fact_integrity(warehouse: Warehouse, expected: int) -> None:
    facts_df = warehouse.facts()
    used_keys_df = facts_df.filter("point_id IS NOT NULL").select("road_id").distinct()
    orphan_keys_df = used_keys_df.join(
        warehouse.members(ROAD_DIMENSION), "road_id", "anti"
    )
    fact_count, orphan_count = run_concurrently(
        warehouse.spark, facts_df.count, orphan_keys_df.count
    )
    if fact_count != expected or orphan_count:
        raise IntegrityError(
            f"{warehouse.path} has {fact_count} of {expected} facts and {orphan_count} unknown road keys"
        )
