"""Streaming jobs for road data: accident episodes, the latest tags, and counts per road class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_interval,
    session_window,
    timestamp_diff,
    trunc,
)

from kerbline.fields import DATE_PART_COLUMNS
from kerbline.functions import prevent_filter_pushdown
from kerbline.functions.numbers import total
from kerbline.functions.tags import extract_tags
from kerbline.functions.text import clean_labels
from kerbline.functions.times import try_make_hour_timestamp
from kerbline.operators.spatial import LOCATION_COLUMNS, WayIndex, join_way_matches
from kerbline.operators.staging import materialize, repartition_if_small
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M
from kerbline.plans.roads.map import filter_roads
from kerbline.sources import files
from kerbline.sources.messages import decode_messages, open_message_archive
from kerbline.sources.responses import get_latest_tags
from kerbline.sources.tables import stream_table, table_path
from kerbline.sources.versions import KeyedTable, SnapshotTable
from kerbline.streaming.jobs import StreamJob, UpsertJob, aggregate_first_seen_groups

_PARTITION_KEY = ["month", "road_name"]


class RoadEpisodes(StreamJob):
    """Sessionizes each road's accidents into `episodes`, with at most `gap_hours` between consecutive accidents.

    A message may arrive years late and bridge two old episodes, which a watermarked streaming session window
    cannot handle. Partial episodes are therefore stored by road and month, including single accidents. Each batch
    counts its new accidents per road and hour and rewrites only the affected roads and months, so its cost is
    independent of a road's history and a busy road is spread across tasks. Reads merge episodes across months.
    """

    def __init__(self, messages_df: DataFrame, target: str, gap_hours: int = 6):
        accidents = (
            decode_messages(
                messages_df, ["row_id", "road_name", *DATE_PART_COLUMNS, "crash_hour"]
            )
            .select(
                "row_id",
                "road_name",
                prevent_filter_pushdown(
                    try_make_hour_timestamp(*DATE_PART_COLUMNS, "crash_hour")
                ).alias("hour"),
            )
            .dropna(subset=["road_name", "hour"])
        )
        super().__init__(
            aggregate_first_seen_groups(accidents, accidents.columns),
            target,
            large_state=True,
        )
        self._gap_hours = gap_hours
        time_columns_ddl = "first_time timestamp_ntz, last_time timestamp_ntz"
        schema = (
            f"month date, road_name string, {time_columns_ddl}, accident_count bigint"
        )
        self._parts = KeyedTable(
            self.spark, self.path("episodes"), schema, _PARTITION_KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        month = trunc(col("hour").cast("date"), "month")
        hourly_counts_df = materialize(
            batch_df.withColumn("month", month).groupBy(*_PARTITION_KEY, "hour").count()
        )
        affected_months = [
            row.month for row in hourly_counts_df.select("month").distinct().collect()
        ]
        # Partial episodes are written sorted by month, so this filter benefits from data skipping.
        existing_df = self._parts.read(before=batch_id).filter(
            col("month").isin(affected_months)
        )
        intervals_df = existing_df.join(hourly_counts_df, _PARTITION_KEY, "semi").union(
            hourly_counts_df.select(*_PARTITION_KEY, "hour", "hour", "count")
        )
        self._parts.write(
            self._joined(intervals_df, _PARTITION_KEY).sortWithinPartitions("month"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._joined(self._parts.read(), ["road_name"]).filter(
            "accident_count >= 2"
        )

    def _joined(self, intervals_df: DataFrame, group_columns: list[str]) -> DataFrame:
        duration_hours = timestamp_diff("HOUR", "first_time", "last_time")
        session_gap = make_interval(hours=duration_hours + self._gap_hours, secs=lit(1))
        episodes_df = intervals_df.groupBy(
            *group_columns, session_window("first_time", session_gap)
        ).agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("accident_count").alias("accident_count"),
        )
        return episodes_df.drop("session_window")


class RoadClassCounts(StreamJob):
    """Maintains accident and unit totals in `counts`, grouped by the nearest road's class and injury severity.

    The spatial index is built once when the job is created and reused for every batch.
    """

    def __init__(
        self,
        accidents: DataFrame,
        ways: DataFrame,
        target: str,
        radius_m: float = DEFAULT_RADIUS_M,
    ):
        super().__init__(
            accidents.select(*LOCATION_COLUMNS, "most_severe_injury", "num_units"),
            target,
        )
        roads_df = filter_roads(ways)
        self._index = WayIndex(roads_df, radius_m).store()
        self._classes = roads_df.select("way_id", *extract_tags(["highway"]))
        schema = "highway string, most_severe_injury string, accident_count bigint, units bigint"
        self._counts = SnapshotTable(self.spark, self.path("counts"), schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        location_counts_df = materialize(
            batch_df.withColumns(clean_labels(["most_severe_injury"]))
            .groupBy(*LOCATION_COLUMNS, "most_severe_injury")
            .agg(count("*").alias("accident_count"), total("num_units").alias("units"))
        )
        previous_df = self._counts.read(before=batch_id)
        classified_df = join_way_matches(
            location_counts_df,
            ["most_severe_injury"],
            self._index.nearest(location_counts_df),
            self._classes,
        )
        counts_df = (
            classified_df.select(*previous_df.columns)
            .unionByName(previous_df)
            .groupBy("highway", "most_severe_injury")
            .agg(
                F.sum("accident_count").alias("accident_count"),
                F.sum("units").alias("units"),
            )
        )
        self._counts.write(counts_df, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


def create_tag_cache_job(responses_df: DataFrame, target: str) -> UpsertJob:
    """Create a job that upserts each road point's latest valid response into `tags`, regardless of arrival order."""
    return UpsertJob(
        get_latest_tags(responses_df), target, "tags", ["point_id"], large_state=True
    )


def stream_road_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect episodes of consecutive accidents on the same road that are at most six hours apart.

    An episode suggests a temporary cause, such as ice or road works. Resent rows are deduplicated. Returns each
    episode of two or more accidents with its `road_name`, `first_time`, `last_time` and `accident_count`.
    """
    job = RoadEpisodes(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return job.catch_up().read()


def stream_tag_cache(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each road point's latest valid tags as lookup responses arrive out of order.

    Failed, duplicate and stale responses are ignored. Returns the `response_id`, `fetched_at` and the five
    road tags per `point_id`.
    """
    path = table_path(data_dir, "tag_responses")
    responses_df = repartition_if_small(
        stream_table(spark, path), size=files.size(spark, path)
    )
    return (
        create_tag_cache_job(responses_df, files.resolve_output_folder(spark, output))
        .catch_up()
        .read()
    )


def stream_road_class_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match incoming accidents to the nearest road and maintain running counts per road class and injury severity.

    Returns `highway`, `most_severe_injury`, `accident_count` and `units`. Accidents without a nearby road
    are counted under a null class.
    """
    (ways,) = read_inputs(spark, data_dir, "ways")
    accidents = stream_table(spark, table_path(data_dir, "accidents"))
    return (
        RoadClassCounts(accidents, ways, files.resolve_output_folder(spark, output))
        .catch_up()
        .read()
    )
