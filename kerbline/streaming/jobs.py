"""Base class for streaming jobs, with generic append and upsert implementations."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions import ColumnOrName
from kerbline.session import is_local, session_defaults
from kerbline.sources import files
from kerbline.sources.versions import BatchTable, KeyedTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A checkpointed streaming query that passes each micro-batch to `process`.

    Spark may replay the last batch after a restart, so `process` must be idempotent. For streaming
    aggregations, a batch contains the updated groups. Set `large_state` if state grows with data volume;
    it is then stored in RocksDB rather than on the heap, unless the session configures a state store provider.
    """

    def __init__(self, stream_df: DataFrame, target: str, large_state: bool = False):
        self.spark = stream_df.sparkSession
        self._stream = stream_df
        self._target = target
        self._large_state = large_state
        self._batches_left = math.inf

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `10 seconds`), or with `availableNow` if omitted."""
        writer = self._stream.writeStream.outputMode("update").foreachBatch(
            self._process_and_tidy
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        defaults = dict(_ROCKSDB_STATE_SETTINGS) if self._large_state else {}
        if is_local(self.spark):
            # Stateful shuffle partitions are never coalesced, and the default of 200 is excessive in local mode.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_defaults(self.spark, defaults):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.path("_checkpoint"))
                .start()
            )

    def catch_up(self, max_batches: float = math.inf) -> Self:
        """Process all available data, up to `max_batches` micro-batches, then stop."""
        self._batches_left = max_batches
        try:
            self.start().awaitTermination()
        except StreamingQueryException:
            if self._batches_left >= 0:
                raise
        finally:
            self._batches_left = math.inf
        return self

    def path(self, name: str) -> str:
        """Return the path of `name` under the target directory."""
        return files.join(self._target, name)

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        self._batches_left -= 1
        if self._batches_left < 0:
            # Raising here ends the query on a batch boundary, which an external stop() cannot guarantee.
            raise InterruptedError(f"batch {batch_id} is left for the next start")
        with files.scratch_scope(self.spark):
            self.process(batch_df, batch_id)


def aggregate_first_seen_groups(
    stream_df: DataFrame, keys: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Emit each group once, in the micro-batch where it first appears, aggregated over its rows in that batch.

    Unlike `dropDuplicates`, this combines duplicates before the shuffle, so a hot key does not overload a
    single task. Duplicates may arrive at any time, so state is never evicted.
    """
    # In a streaming query this is the micro-batch timestamp, which stays the same when the batch is replayed.
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    aggregated_df = timestamped_df.groupBy(*keys).agg(
        *aggregates, expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return aggregated_df.filter("_is_new").drop("_is_new")


class AppendJob(StreamJob):
    """Appends the rows of a stream to a table with exactly-once semantics."""

    def __init__(
        self, stream_df: DataFrame, target: str, table: str, large_state: bool = False
    ):
        super().__init__(stream_df, target, large_state)
        self._table = BatchTable(self.spark, self.path(table), stream_df.schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class UpsertJob(StreamJob):
    """Upserts the results of a streaming aggregation into a table by `key`."""

    def __init__(
        self,
        stream_df: DataFrame,
        target: str,
        table: str,
        key: Sequence[str],
        large_state: bool = False,
    ):
        super().__init__(stream_df, target, large_state)
        self._table = KeyedTable(self.spark, self.path(table), stream_df.schema, key)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
