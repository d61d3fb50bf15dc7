"""Jobs for the initial build, incremental load and full refresh of the warehouse."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kerbline.fields import MERGED_COLUMN_TYPES, MERGED_SORT_COLUMNS
from kerbline.functions.numbers import total
from kerbline.operators.staging import run_concurrently, materialize
from kerbline.plans.etl.accidents import DEFAULT_SEED, clean_accidents
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.merge import (
    assign_and_join_roads,
    assign_and_join_cleaned_roads,
    publish_rows,
    read_merge_inputs,
    get_reports_after,
    write_merged,
)
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M, get_cached_roads
from kerbline.plans.etl.validation import require_valid
from kerbline.plans.profiling.roads import (
    enrich_points_with_tags,
    export_most_complete,
    read_road_list,
)
from kerbline.plans.warehouse.load import (
    append_merged,
    load_warehouse,
    with_reject_flags,
)
from kerbline.plans.warehouse.model import (
    FACT_COLUMNS,
    ROAD_DIMENSION,
    OUTPUT_ATTRIBUTES,
    read_stored_star,
)
from kerbline.plans.warehouse.store import Warehouse, get_or_create_warehouse
from kerbline.sources import files
from kerbline.sources.messages import decode_messages, open_message_archive
from kerbline.sources.tables import HIGH_COMPRESSION_CODEC, literal_table, write_table
from kerbline.sources.topics import FolderTopic, Topic


@files.writes_output
def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
    drop_unknown_oneway: bool = False,
    max_share: float | None = None,
) -> DataFrame:
    """Build the warehouse from raw accidents, road points and ways.

    Merged rows with an invalid date or hour, or a blank label, are rejected with a reason, as are rows on a road
    of unknown direction if `drop_unknown_oneway` is set. The rest are loaded as facts. All surrogate keys start
    at 1 in order of first appearance, so the output is deterministic. If more than `max_share` of the reports
    violate any one validation rule, the job fails before writing anything.

    Overwrites `merged`, `rejects`, `warehouse` and two reports. Returns the stored facts, one row per
    `id_fact`, joined to their dimension attributes.
    """
    accidents, points, ways = read_inputs(
        spark, data_dir, "accidents", "road_points", "ways"
    )
    require_valid(accidents, max_share)
    cleaned = clean_accidents(accidents)
    merged = write_merged(
        assign_and_join_roads(cleaned, points, ways, radius_m, seed), cleaned, output
    )
    star = load_warehouse(merged, MERGED_SORT_COLUMNS, output, drop_unknown_oneway)
    return star.describe(star.facts, OUTPUT_ATTRIBUTES).select(
        *FACT_COLUMNS, *OUTPUT_ATTRIBUTES
    )


@files.writes_output
def warehouse_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
    max_share: float | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Incrementally load and publish the accidents reported since the last build or append.

    A full build rewrites the whole history; this merges and writes only the reports above the `seq` high-water
    mark, then publishes their merged rows, by default to the `topic` folder. An interrupted run is retried with
    the same reports, and newer ones are deferred to the next run. An output folder without a `warehouse` is
    initialised from a copy of the stored one. The road lookup is recomputed only if the map or the road list has
    changed. If more than `max_share` of the new reports violate any one validation rule, nothing is loaded.

    Invalid rows are written to `load_rejects`. Returns this run's facts, joined to their dimension attributes.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    load_id, new_reports = get_reports_after(
        accidents, Warehouse(spark, files.join(output, "warehouse")).reached("seq")
    )
    require_valid(new_reports, max_share)
    warehouse = get_or_create_warehouse(spark, data_dir, output)

    if (max_seq := new_reports.agg(F.max("seq")).first()[0]) is not None:
        load_plan = warehouse.begin(
            load_id, {"seq": max_seq, "publication": uuid.uuid4().hex}
        )
        cleaned = clean_accidents(new_reports.filter(col("seq") <= load_plan["seq"]))
        merged = materialize(
            assign_and_join_cleaned_roads(
                cleaned, get_cached_roads(spark, output, data_dir, radius_m), seed
            ),
            HIGH_COMPRESSION_CODEC,
        )
        flagged = with_reject_flags(merged)
        write_table(
            flagged.filter("reason IS NOT NULL"),
            files.join(output, "load_rejects", f"load={load_id}"),
        )
        append_merged(warehouse, flagged, load_id)
        publish_rows(
            merged,
            topic or FolderTopic(spark, files.join(output, "topic")),
            load_plan["publication"],
        )
        warehouse.finish(load_id, {"seq": load_plan["seq"]})
    appended = warehouse.read().describe(
        warehouse.facts().filter(col("load") == load_id), OUTPUT_ATTRIBUTES
    )
    return appended.select("id_fact", "crash_date", "num_units", *OUTPUT_ATTRIBUTES)


@files.writes_output
def warehouse_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite a copy of the stored warehouse with one rebuilt from the archived messages.

    This is a full refresh: all existing rows are dropped and ids restart at 1. Returns each
    `table_name` with its `rows_before`, `rows_after` and new `max_id`.
    """
    warehouse = Warehouse(spark, files.join(output, "warehouse"))

    def restore_warehouse() -> dict[str, tuple[int, int | None]]:
        warehouse.replace(read_stored_star(spark, data_dir))
        return warehouse.sizes()

    sizes_before, merged = run_concurrently(
        spark,
        restore_warehouse,
        lambda: materialize(
            decode_messages(
                open_message_archive(spark, data_dir).read(), MERGED_COLUMN_TYPES
            )
        ),
    )
    load_warehouse(merged, ["message_id"], output)
    rows = [
        (name, sizes_before[name][0], *size_after)
        for name, size_after in warehouse.sizes().items()
    ]
    return literal_table(
        spark,
        rows,
        "table_name string, rows_before bigint, rows_after bigint, max_id bigint",
    )


@files.writes_output
def top_roads_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the 50 most completely tagged roads, then build the warehouse with that file as the road list.

    Chains the profiling job and the batch job so that every accident is assigned a road with full attributes.
    Returns the road dimension with the `facts` and `units` totals for each road.
    """
    accidents, points, ways = read_merge_inputs(spark, data_dir)
    export_most_complete(enrich_points_with_tags(points, ways), output)
    merged = write_merged(
        assign_and_join_roads(accidents, read_road_list(spark, output), ways),
        accidents,
        output,
    )
    star = load_warehouse(merged, MERGED_SORT_COLUMNS, output)
    road_totals = star.facts.groupBy(ROAD_DIMENSION.key).agg(
        count("*").alias("facts"), total("num_units").alias("units")
    )
    return star.dimensions[ROAD_DIMENSION].join(road_totals, ROAD_DIMENSION.key)


@files.writes_output
def fact_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report every merged row that a strict load rejects, including those on roads of unknown direction.

    Writes the full rows to `rejects`. Returns the flags `bad_date`, `bad_hour`, `blank_label` and
    `unknown_oneway` per `seq` and `point_id`, with the name of the first flag that is set as `reason`.
    """
    path = files.join(output, "rejects")
    merged = assign_and_join_roads(*read_merge_inputs(spark, data_dir), radius_m, seed)
    rejects = write_table(
        with_reject_flags(merged, drop_unknown_oneway=True).filter(
            "reason IS NOT NULL"
        ),
        path,
    )
    return rejects.select(
        *MERGED_SORT_COLUMNS,
        "reason",
        "bad_date",
        "bad_hour",
        "blank_label",
        "unknown_oneway",
    )
