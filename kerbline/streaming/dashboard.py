"""Tables backing the live dashboard: the latest messages and the frequency panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kerbline.fields import (
    LABEL_COLUMNS,
    MERGED_SORT_COLUMNS,
    ORDERED_PANEL_COLUMNS,
    PANEL_COLUMNS,
)
from kerbline.operators.columns import unpivot_columns
from kerbline.operators.documents import parse_json_document, extract_json_fields
from kerbline.operators.frequencies import count_values
from kerbline.operators.numbering import last_rows, top_n
from kerbline.operators.staging import run_concurrently, materialize
from kerbline.plans.etl.merge import publish_new_rows
from kerbline.sources import files
from kerbline.sources.messages import (
    MESSAGE_FIELDS,
    decode_messages,
    open_message_archive,
    filter_valid_messages,
)
from kerbline.sources.tables import to_schema_ddl
from kerbline.sources.topics import FolderTopic
from kerbline.sources.versions import SnapshotTable
from kerbline.streaming.consumer import MessageLog
from kerbline.streaming.jobs import StreamJob, UpsertJob

WINDOW_SIZE = 500
MAX_DISPLAY_ROWS = 100


class MessageWindow(SnapshotTable):
    """Snapshot of the latest `size` messages by `order`, with their raw text and all decoded fields.

    Spark has no count-based streaming window, so each batch's latest messages are merged with the
    previous snapshot. Only messages that can enter the window are decoded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        size: int,
        order: Sequence[str] = ("message_id",),
    ):
        self._kept = {
            "message_id": "bigint",
            "sent_at": "timestamp_ntz",
            "message": "string",
        }
        self._kept |= dict.fromkeys(order, "bigint")
        self._size = size
        self._order = order
        super().__init__(spark, path, to_schema_ddl(self._kept | MESSAGE_FIELDS))

    def advance(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of valid messages into the window and return the updated snapshot."""
        latest_df = last_rows(valid_df.select(*self._kept), self._order, self._size)
        decoded_df = extract_json_fields(
            parse_json_document(latest_df, "message"), MESSAGE_FIELDS
        ).select(*self._kept, *MESSAGE_FIELDS)
        return self.write(
            last_rows(
                decoded_df.unionByName(self.read(before=batch_id)),
                self._order,
                self._size,
            ),
            batch_id,
        )


class LatestMessages(StreamJob):
    """Maintains the latest valid messages in the `window` table.

    Parsing is expensive, so the latest messages of a batch are validated first. The full batch is validated
    only if those do not fill the window.
    """

    def __init__(self, messages: DataFrame, target: str, size: int = WINDOW_SIZE):
        super().__init__(messages, target)
        self._size = size
        self._window = MessageWindow(self.spark, self.path("window"), size)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(
            filter_valid_messages(
                last_rows(batch_df, ["message_id"], 2 * self._size)
            ).drop("document")
        )
        self._window.advance(
            (
                latest_df
                if latest_df.count() >= self._size
                else filter_valid_messages(batch_df)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._window.read()


class LiveSummary(MessageLog):
    """Logs messages and refreshes the `window`, `panels` and `last_rows` tables after each batch.

    Recency is determined by `message_id`, or by the integer JSON fields named in `order`.
    """

    def __init__(
        self,
        messages: DataFrame,
        target: str,
        size: int = WINDOW_SIZE,
        order: Sequence[str] = (),
    ):
        super().__init__(messages, target, indexed=order)
        self._order = [*order, "message_id"]
        self.window = MessageWindow(self.spark, self.path("window"), size, self._order)
        self.panels = SnapshotTable(
            self.spark, self.path("panels"), "panel string, value string, n bigint"
        )
        self.last_rows = SnapshotTable(
            self.spark, self.path("last_rows"), self.window.schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        window_df = self.window.advance(self.append(batch_df, batch_id), batch_id)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.panels.write(compute_panel_counts(window_df), batch_id),
            lambda: self.last_rows.write(
                last_rows(window_df, self._order, MAX_DISPLAY_ROWS), batch_id
            ),
        )


def compute_panel_counts(window_df: DataFrame) -> DataFrame:
    """Return the count `n` per `panel` and `value`, plus the total row count as the `messages` panel."""
    counts_df = count_values(
        window_df.withColumn("messages", lit("all")), [*PANEL_COLUMNS, "messages"]
    )
    return counts_df.withColumnRenamed("column_name", "panel")


def running_panels(messages: DataFrame, target: str) -> UpsertJob:
    """Create a job that upserts each panel value's running count and latest message ID into `panels`."""
    counts_df = (
        unpivot_columns(
            decode_messages(messages, PANEL_COLUMNS),
            PANEL_COLUMNS,
            "string",
            keep=["message_id"],
        )
        .filter("value IS NOT NULL")
        .groupBy(col("column_name").alias("panel"), "value")
        .agg(count("*").alias("n"), F.max("message_id").alias("last_message_id"))
    )
    return UpsertJob(counts_df, target, "panels", ["panel", "value"])


def live_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = WINDOW_SIZE,
) -> DataFrame:
    """Consume and log messages, and maintain eight frequency panels over the latest 500.

    Writes `log` and `rejects`, and refreshes `window`, `panels` and `last_rows` after each batch. Returns the
    panels as rows of `panel`, `value` and `n`; the `messages` panel holds the window's row count.
    """
    job = LiveSummary(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
        size,
    )
    return job.catch_up().panels.read()


def etl_to_live_panels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = WINDOW_SIZE,
) -> DataFrame:
    """Merge the raw inputs, publish the new rows to `topic`, consume them and return the dashboard counts.

    Tasks publish concurrently, so the latest rows are determined by `seq` and `point_id` rather than by
    arrival order. Returns the panels in the same format as `live_summary`.
    """
    output_dir = files.resolve_output_folder(spark, output)
    topic = FolderTopic(spark, files.join(output_dir, "topic"))
    publish_new_rows(spark, data_dir, output_dir, topic)
    return (
        LiveSummary(topic.subscribe(), output_dir, size, MERGED_SORT_COLUMNS)
        .catch_up()
        .panels.read()
    )


def stream_last_n(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = WINDOW_SIZE,
) -> DataFrame:
    """Maintain a snapshot of the latest 500 messages and flag the last 100, which the dashboard displays.

    The snapshot in `window` has all fields. Returns the main fields, with each message's `position` (oldest
    first) and an `in_table` flag for the displayed rows.
    """
    job = LatestMessages(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
        size,
    )
    window_df = job.catch_up().read()
    is_displayed = col("position") > window_df.count() - MAX_DISPLAY_ROWS
    return top_n(window_df, ["message_id"], size, "position").select(
        "message_id",
        "position",
        is_displayed.alias("in_table"),
        "road_name",
        *ORDERED_PANEL_COLUMNS,
        *LABEL_COLUMNS,
        "num_units"
    )


def stream_running_panels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the dashboard's eight frequency panels over the full message history.

    Returns `panel`, `value`, its count `n`, and the `last_message_id` with that value.
    """
    job = running_panels(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return job.catch_up().read()
