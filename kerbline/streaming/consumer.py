"""Message topic consumers that log, decode, quarantine and deduplicate messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    current_timestamp,
    expr,
    json_object_keys,
    size,
    struct,
)

from kerbline.fields import MERGED_COLUMN_TYPES
from kerbline.operators.documents import extract_json_fields
from kerbline.operators.staging import materialize_if_large
from kerbline.sources import files
from kerbline.sources.messages import (
    validate_messages,
    decode_messages,
    open_message_archive,
)
from kerbline.sources.versions import BatchTable
from kerbline.streaming.jobs import AppendJob, StreamJob, UpsertJob

_REJECT_COLUMNS = ("message_id", "sent_at", "reason", "payload_bytes", "payload")
_SUMMARY_FIELDS = ("road_name", "most_severe_injury", "num_units")


class MessageLog(StreamJob):
    """Appends valid messages to `log`, which is retained indefinitely, and invalid ones to `rejects`.

    `indexed` lists integer JSON fields that are also stored as columns in the log.
    """

    def __init__(self, messages: DataFrame, target: str, indexed: Sequence[str] = ()):
        validated_df = extract_json_fields(
            validate_messages(messages), dict.fromkeys(indexed, "bigint")
        ).drop("document")
        # Valid messages are stored as text, so the raw payload is only needed for rejects.
        super().__init__(
            validated_df.withColumn(
                "payload", expr("IF(reason IS NULL, NULL, payload)")
            ),
            target,
        )
        log_df = validated_df.select("message_id", "sent_at", "message", *indexed)
        self._log = BatchTable(self.spark, self.path("log"), log_df.schema)
        self.rejects = BatchTable(
            self.spark,
            self.path("rejects"),
            validated_df.select(*_REJECT_COLUMNS).schema,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.append(batch, batch_id)

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the messages appended to the log.

        Caching would hold each task's messages as plain text, at many times their stored size. They are written
        directly to the log instead, and the batch is read a second time only if it contains rejects.
        """
        observation = Observation()
        observed_df = batch.observe(observation, count("reason").alias("rejects"))
        log_df = self._log.write(observed_df.filter("reason IS NULL"), batch_id)
        self.rejects.write(
            (
                batch.filter("reason IS NOT NULL")
                if observation.get["rejects"]
                else batch.limit(0)
            ),
            batch_id,
        )
        return log_df

    def read(self) -> DataFrame:
        return self._log.read()


class MessageDeduplicator(AppendJob):
    """Appends to `rows` the message with the lowest id per `row_id`, and every message without a `row_id`.

    Duplicates are combined before the shuffle, and state is never evicted. A message that arrives after one with a
    higher id, as can happen when reading an archive, is appended with `is_correction` set and supersedes that one.
    """

    def __init__(self, messages: DataFrame, target: str):
        # In a streaming query this is the micro-batch timestamp, which stays the same when the batch is replayed.
        decoded_df = decode_messages(messages).withColumn(
            "batch_time", current_timestamp()
        )
        aggregated_df = decoded_df.groupBy(
            "row_id", expr("IF(row_id IS NULL, message_id, NULL) AS lone_id")
        ).agg(
            F.min(struct(*decoded_df.columns)).alias("lowest"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        changed_df = aggregated_df.filter("lowest.batch_time = last_seen")
        deduplicated_df = changed_df.selectExpr(
            "lowest.*", "first_seen < last_seen AS is_correction"
        ).drop("batch_time")
        super().__init__(deduplicated_df, target, "rows", large_state=True)

    def read(self) -> DataFrame:
        df = super().read()
        corrections = (
            df.filter("is_correction").groupBy("row_id").agg(F.min("message_id"))
        )
        corrections = materialize_if_large(
            corrections.toDF("corrected_id", "lowest_id")
        )
        is_superseded = expr("row_id = corrected_id AND message_id > lowest_id")
        keyed_df = df.filter("row_id IS NOT NULL").join(
            corrections, is_superseded, "anti"
        )
        return keyed_df.union(df.filter("row_id IS NULL")).drop("is_correction")


def decoded_rows(messages: DataFrame, target: str) -> AppendJob:
    """Create a job that appends the typed fields of each valid message to `rows`."""
    return AppendJob(decode_messages(messages).drop("sent_at"), target, "rows")


def rejected_messages(messages: DataFrame, target: str) -> AppendJob:
    """Create a job that appends each invalid message to `rejects`, with its reject reason and raw payload."""
    return AppendJob(
        validate_messages(messages)
        .filter("reason IS NOT NULL")
        .select(*_REJECT_COLUMNS),
        target,
        "rejects",
    )


def current_rows(messages: DataFrame, target: str) -> UpsertJob:
    """Create a job that upserts each `row_id`'s latest version, first message id and version count into `rows`."""
    aggregated_df = (
        decode_messages(messages)
        .filter("row_id IS NOT NULL")
        .groupBy("row_id")
        .agg(
            F.max(struct("message_id", *MERGED_COLUMN_TYPES)).alias("latest"),
            F.min("message_id").alias("first_message_id"),
            count("*").alias("versions"),
        )
    )
    latest_df = aggregated_df.select(
        "row_id", "first_message_id", "versions", "latest.*"
    )
    return UpsertJob(latest_df, target, "rows", ["row_id"], large_state=True)


def stream_append_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every valid archived message to a log, across a consumer restart.

    The consumer stops after its first micro-batch and a new one resumes from the checkpoint, as does any later run
    with the same output. Returns the log: one row per `message_id`, with `sent_at`, the `message` and its count of
    distinct top-level keys as `members`.
    """
    folder = files.resolve_output_folder(spark, output)
    archive = open_message_archive(spark, data_dir)
    MessageLog(archive.subscribe(), folder).catch_up(max_batches=1)
    consumer = MessageLog(archive.subscribe(), folder).catch_up()
    return consumer.read().withColumn(
        "members", size(array_distinct(json_object_keys("message")))
    )


def stream_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the JSON message stream into typed merged rows, skipping malformed messages.

    A missing or wrongly typed field becomes null without affecting the others. Returns `message_id`,
    the producer's `row_id` and the merged fields.
    """
    job = decoded_rows(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return job.catch_up().read()


def stream_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their raw payloads so they can be reported to the producer.

    Returns `message_id`, `sent_at`, `payload_bytes` and the `reason`: empty, bad_utf8, bad_json or
    not_object.
    """
    job = rejected_messages(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return job.catch_up().read().drop("payload")


def stream_replay_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate messages resent by a producer rerun, emitting each merged row once.

    Returns the summary fields of the first message per `row_id`, and of every message without one, regardless of
    the order in which the archive's files are read.
    """
    job = MessageDeduplicator(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return (
        job.catch_up()
        .read()
        .select("message_id", "row_id", "sent_at", *_SUMMARY_FIELDS)
    )


def stream_latest_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert resent rows into a table of current rows, so that a later message replaces an earlier one.

    Returns one row per `row_id` with the summary fields of its latest message, its `first_message_id` and its
    number of `versions`.
    """
    job = current_rows(
        open_message_archive(spark, data_dir).subscribe(),
        files.resolve_output_folder(spark, output),
    )
    return (
        job.catch_up()
        .read()
        .select(
            "row_id", "message_id", "first_message_id", "versions", *_SUMMARY_FIELDS
        )
    )
