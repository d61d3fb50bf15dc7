"""Message topics backed by Kafka, or by a Parquet folder that archives or substitutes for a Kafka topic.

Both return rows of `message_id` (higher means later), `sent_at` and the binary `payload`.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    struct,
)

from kerbline.operators.dimensions import next_id
from kerbline.operators.staging import repartition_if_small
from kerbline.sources import files, tables

DEFAULT_TOPIC = "merged_rows"

MESSAGE_SCHEMA = "message_id bigint, sent_at timestamp_ntz, payload binary"

_BATCH_MESSAGES_PER_CORE = 500_000
_PUBLICATION_HEADER = "publication"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files under a path."""

    spark: SparkSession
    path: str

    def publish(self, payloads: DataFrame, name: str) -> int:
        """Append the payloads as new messages and return the message count once all are committed.

        Retries are idempotent: a completed publication with the same `name` is not written again.
        """
        folder = files.join(self.path, name)
        if not tables.is_complete(self.spark, folder):
            first_id = self._next_id()
            observation = Observation()
            message_id_col = (monotonically_increasing_id() + first_id).alias(
                "message_id"
            )
            messages = payloads.select(
                message_id_col, localtimestamp().alias("sent_at"), "payload"
            )
            tables.write_table(
                messages.observe(observation, F.max("message_id").alias("last")),
                folder,
                tables.HIGH_COMPRESSION_CODEC,
            )
            metadata = {
                "parts": self._parts(),
                "next_id": (observation.get["last"] or first_id) + 1,
            }
            files.write_json(self.spark, self._note(), metadata)
        return self._stored(folder).count()

    def read(self, name: str | None = None) -> DataFrame:
        """Read all messages, or only those of the named publication."""
        path = files.join(self.path, name) if name else self.path
        files.require_paths(self.spark, path)
        return repartition_if_small(self._stored(path), "message_id")

    def subscribe(self) -> DataFrame:
        """Stream the messages, starting from the earliest or resuming from the consumer's checkpoint."""
        stream = tables.stream_table(self.spark, self.path, MESSAGE_SCHEMA)
        return repartition_if_small(
            stream, "message_id", size=files.size(self.spark, self.path)
        )

    def _stored(self, path: str) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )

    def _next_id(self) -> int:
        """Return the next message id from the metadata file, scanning the topic only if that file is stale."""
        metadata = files.read_json(self.spark, self._note()) or {
            "parts": 0,
            "next_id": 1,
        }
        return (
            metadata["next_id"]
            if metadata["parts"] == self._parts()
            else next_id(self._stored(self.path), "message_id")
        )

    def _parts(self) -> int:
        return len(files.matching(self.spark, files.join(self.path, "[^_.]*")))

    def _note(self) -> str:
        return files.join(self.path, "_next_id.json")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package; `options` are passed to that connector."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads: DataFrame, name: str) -> int:
        """Send the payloads without keys and return the message count once all replicas have acknowledged them.

        The publication's `name` is stored in a header. Kafka does not deduplicate on it, so a retry may send duplicates.
        """
        observation = Observation(name)
        records = payloads.select(
            col("payload").alias("value"),
            array(_publication_header(name)).alias("headers"),
        )
        observed_df = records.observe(observation, count("*").alias("messages"))
        observed_df.write.format("kafka").options(
            **self._settings(), topic=self.name
        ).option("kafka.acks", "all").save()
        return observation.get["messages"]

    def read(self, name: str | None = None) -> DataFrame:
        """Read all messages retained by the brokers, or only those of the named publication."""
        reader = self.spark.read.format("kafka").options(
            **self._settings(), subscribe=self.name, includeHeaders=True
        )
        records = reader.load()
        return from_kafka_records(
            records.filter(array_contains("headers", _publication_header(name)))
            if name
            else records
        )

    def subscribe(self) -> DataFrame:
        """Stream the messages, starting from the earliest or resuming from the consumer's checkpoint."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=_BATCH_MESSAGES_PER_CORE
            * self.spark.sparkContext.defaultParallelism,
        )
        return from_kafka_records(reader.options(**self._settings()).load())

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids increase with the offset and are unique across up to 65,536 partitions."""
    return records.selectExpr(
        "shiftleft(`offset`, 16) + `partition` AS message_id",
        "CAST(`timestamp` AS TIMESTAMP_NTZ) AS sent_at",
        "value AS payload",
    )


def _publication_header(publication: str) -> Column:
    return struct(
        lit(_PUBLICATION_HEADER).alias("key"), lit(publication.encode()).alias("value")
    )
