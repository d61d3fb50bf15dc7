"""The merge and publish stages: join cleaned accidents to cleaned roads, write the result and publish it as messages.

Road names are not unique in the road list, so the join fans out each accident to every road with its assigned name.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object

from kerbline.fields import MERGED_COLUMN_TYPES, MERGED_SORT_COLUMNS
from kerbline.operators.columns import existing_columns
from kerbline.operators.documents import encode_rows
from kerbline.operators.joins import enrich
from kerbline.operators.staging import run_concurrently
from kerbline.plans.etl.accidents import (
    DEFAULT_SEED,
    clean_accidents,
    build_road_name_sampler,
)
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.roads import (
    DEFAULT_RADIUS_M,
    clean_roads,
    get_cached_roads,
    tag_roads,
)
from kerbline.sources import files
from kerbline.sources.tables import HIGH_COMPRESSION_CODEC, write_table
from kerbline.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

# On a column name collision, suffix the accident column, because downstream stages need the road column.
_SUFFIXES = ("_x", "")


def read_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the cleaned accidents, the road points and the ways from a data folder."""
    accidents_df, points_df, ways_df = read_inputs(
        spark, data_dir, "accidents", "road_points", "ways"
    )
    return clean_accidents(accidents_df), points_df, ways_df


def join_roads(accidents_df: DataFrame, roads_df: DataFrame) -> DataFrame:
    """Join roads to accidents that already have a `road_name` assigned."""
    return enrich(
        accidents_df,
        roads_df,
        ["road_name"],
        row_id=["seq"],
        lookup_id=["point_id"],
        suffixes=_SUFFIXES,
    )


def assign_and_join_roads(
    accidents_df: DataFrame,
    points_df: DataFrame,
    ways_df: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each cleaned accident a sampled road and add the road columns, joining the accidents only once."""
    sampler, roads_df = run_concurrently(
        accidents_df.sparkSession,
        lambda: build_road_name_sampler(points_df, seed),
        lambda: clean_roads(tag_roads(points_df, ways_df, radius_m)),
    )
    return sampler.assign_and_enrich(
        accidents_df, "seq", roads_df, "point_id", _SUFFIXES
    )


def assign_and_join_cleaned_roads(
    accidents_df: DataFrame, roads_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the same result as `assign_and_join_roads`, for roads that are already tagged and cleaned."""
    return build_road_name_sampler(roads_df, seed).assign_and_enrich(
        accidents_df, "seq", roads_df, "point_id", _SUFFIXES
    )


def write_merged(merged: DataFrame, accidents_df: DataFrame, folder: str) -> DataFrame:
    """Write `merged`, and record the before and after row counts and the added columns in `merge_report.json`."""
    spark = merged.sparkSession
    written_df = write_table(
        merged, files.join(folder, "merged"), HIGH_COMPRESSION_CODEC
    )
    rows_before, rows_after = run_concurrently(
        spark, accidents_df.count, written_df.count
    )
    added_columns = sorted(
        set(merged.columns).difference(accidents_df.columns, ["road_name"])
    )
    log.info(
        "the merge made %d rows of %d and added %s",
        rows_after,
        rows_before,
        ", ".join(added_columns),
    )
    report = {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "columns_added": added_columns,
    }
    files.write_json(spark, files.join(folder, "merge_report.json"), report)
    return written_df


def publish_rows(merged: DataFrame, topic: Topic, name: str) -> int:
    """Publish each row as a keyless JSON message and return the message count. `name` identifies the publication."""
    sent_count = topic.publish(encode_rows(merged), name)
    log.info("sent %d messages", sent_count)
    return sent_count


def publish_merged_table(
    spark: SparkSession, folder: str, topic: Topic, name: str
) -> int:
    """Publish a folder's `merged` table, failing if it is missing, and record the count in `publish_report.json`."""
    path = files.join(folder, "merged")
    files.require_paths(spark, path)
    sent_count = publish_rows(spark.read.parquet(path), topic, name)
    files.write_json(
        spark,
        files.join(folder, "publish_report.json"),
        {"publication": name, "sent": sent_count},
    )
    return sent_count


def publish_new_rows(
    spark: SparkSession, data_dir: str, folder: str, topic: FolderTopic
) -> None:
    """Incrementally merge and publish the reports above the topic's high-water mark (its highest `seq`).

    Each publication is named after its starting offset, and the next offset is read from its stored
    messages. A run interrupted at any point therefore neither duplicates nor skips rows.
    """
    (accidents_df,) = read_inputs(spark, data_dir, "accidents")
    files.make_folder(spark, topic.path)
    checkpoint_path = files.join(topic.path, "_reached.json")
    while True:
        name, reports_df = get_reports_after(
            accidents_df, (files.read_json(spark, checkpoint_path) or {}).get("seq")
        )
        if reports_df.isEmpty():
            return
        with files.scratch_scope(spark):
            publish_rows(
                assign_and_join_cleaned_roads(
                    clean_accidents(reports_df),
                    get_cached_roads(spark, folder, data_dir),
                ),
                topic,
                name,
            )
        seq = get_json_object(col("payload").cast("string"), "$.seq").cast("bigint")
        files.write_json(
            spark, checkpoint_path, {"seq": topic.read(name).agg(F.max(seq)).first()[0]}
        )


def get_reports_after(
    accidents_df: DataFrame, last_seq: int | None
) -> tuple[str, DataFrame]:
    """Return a publication name and the reports after `last_seq`, or all reports if it is None."""
    if last_seq is None:
        return "first-reports", accidents_df
    return f"reports-after-{last_seq}", accidents_df.filter(col("seq") > last_seq)


@files.writes_output
def merge_accidents_roads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Join the cleaned accidents to the cleaned roads on their sampled road name.

    The result feeds both the warehouse and the stream, so nothing is filtered out here. Writes `merged` with
    all pass-through columns, and the before and after row counts to `merge_report.json`. Returns the
    standard columns, one row per `seq` and `point_id`.
    """
    accidents_df, points_df, ways_df = read_merge_inputs(spark, data_dir)
    written_df = write_merged(
        assign_and_join_roads(accidents_df, points_df, ways_df, radius_m, seed),
        accidents_df,
        output,
    )
    return written_df.select(
        *existing_columns(written_df, [*MERGED_SORT_COLUMNS, *MERGED_COLUMN_TYPES])
    )


def publish_merged_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
    topic: Topic | None = None,
) -> DataFrame:
    """Merge the inputs and publish each merged row as a JSON message, by default to the `topic` folder.

    Each message is a flat JSON object with no message key and explicit nulls for missing values. Returns this
    run's messages as read back: `seq`, `point_id`, the `payload`, its field count (`members`) and its
    null field count (`null_members`).
    """
    folder = files.resolve_output_folder(spark, output)
    topic = topic or FolderTopic(spark, files.join(folder, "topic"))
    merge_accidents_roads(spark, data_dir, folder, radius_m, seed)
    publication_id = uuid.uuid4().hex
    publish_merged_table(spark, folder, topic, publication_id)
    return (
        topic.read(publication_id)
        .selectExpr("CAST(payload AS STRING) AS payload")
        .selectExpr("payload", "from_json(payload, 'map<string, string>') AS content")
        .selectExpr(
            *(
                f"CAST(content['{name}'] AS BIGINT) AS {name}"
                for name in MERGED_SORT_COLUMNS
            ),
            "payload",
            "size(content) AS members",
            "size(content) - size(array_compact(map_values(content))) AS null_members",
        )
    )
