"""Parquet tables written in numbered batches, such as the micro-batches of a stream.

Each batch has its own folder, which becomes visible to readers only once it is complete. Rewriting a batch
overwrites that folder, so output stays exactly-once when a stream replays its last batch.
"""

from collections.abc import Collection, Container, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from kerbline.sources import files
from kerbline.sources.tables import COMPLETION_MARKER, literal_table, write_table

# Compaction runs inside a micro-batch, so limit it to roughly the size of one.
_COMPACTION_BYTES_PER_CORE = 256 << 20


class _BatchFolders:
    """Base class that manages a table's per-batch folders."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._created: dict[str, int] = {}

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored rows."""
        return self._store(df, self._folder(batch_id), batch_id)

    def _store(self, df: DataFrame, folder: str, last_batch_id: int) -> DataFrame:
        if not files.exists(self._spark, folder):
            self._created[folder] = last_batch_id
        return write_table(df.select(*self.schema.names), folder)

    def _batches(self, before: int | None = None) -> list[int]:
        markers = files.matching(
            self._spark, files.join(self._path, "batch=*", COMPLETION_MARKER)
        )
        batch_ids = sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            return literal_table(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*map(self._folder, batch_ids))
        )

    def _discard_before(self, batch_id: int, keep: Container[str] = ()) -> None:
        """Delete the superseded folders created by this instance. Folders from earlier runs are not deleted."""
        for stale_folder in [
            folder
            for folder, last_id in self._created.items()
            if last_id < batch_id and folder not in keep
        ]:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self._spark, stale_folder
            )
            file_system.delete(hadoop_path, True)
            del self._created[stale_folder]

    def _folder(self, batch_id: int) -> str:
        return files.join(self._path, f"batch={batch_id}")


class BatchTable(_BatchFolders):
    """An append-only table containing the union of all its batches.

    Compaction is tiered: every `merge_every` folders of one tier are compacted into one folder of the next, up to a
    size limit. The number of folders to read therefore grows with the table's size rather than its age.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_every: int = 100,
    ):
        super().__init__(spark, path, schema)
        self._merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored rows. All earlier batches must be final."""
        width = 1
        while batch_id and batch_id % (width * self._merge_every) == 0:
            width *= self._merge_every
        if width > 1:
            self._merge_before(batch_id, width)
        return super().write(df, batch_id)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._rows_in(self._live_folders())

    def _merge_before(self, batch_id: int, width: int) -> None:
        live_folders = self._live_folders()
        # Folders superseded by the previous compaction were retained until now for in-flight readers.
        self._discard_before(batch_id, keep=live_folders)
        max_bytes = (
            _COMPACTION_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        while (
            len(
                candidates := [
                    folder
                    for folder, first_id in live_folders.items()
                    if batch_id - width <= first_id < batch_id
                ]
            )
            > 1
        ):
            if (
                sum(files.size(self._spark, candidate) for candidate in candidates)
                <= max_bytes
            ):
                compacted_folder = files.join(
                    self._path, f"batch={batch_id - width}-{batch_id - 1}"
                )
                self._store(self._rows_in(candidates), compacted_folder, batch_id - 1)
                return
            width //= self._merge_every

    def _live_folders(self) -> dict[str, int]:
        """Map each complete folder that has not been superseded by compaction to its first batch id."""
        batch_ranges = []
        for marker in files.matching(
            self._spark, files.join(self._path, "batch=*", COMPLETION_MARKER)
        ):
            folder_name = marker.split("/")[-2]
            bounds = [
                int(bound) for bound in folder_name.removeprefix("batch=").split("-")
            ]
            batch_ranges.append(
                (bounds[0], bounds[-1], files.join(self._path, folder_name))
            )
        live_folders, max_covered_id = {}, -1
        for first_id, last_id, folder in sorted(
            batch_ranges, key=lambda batch_range: (batch_range[0], -batch_range[1])
        ):
            if first_id > max_covered_id:
                live_folders[folder], max_covered_id = first_id, last_id
        return live_folders

    def _rows_in(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return literal_table(self._spark, [], self.schema)
        return self._spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )


class SnapshotTable(_BatchFolders):
    """A small table rewritten in full by each batch. The previous snapshot is kept for replays and in-flight readers."""

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a snapshot and return the stored rows. `batch_id` defaults to the latest batch id plus one."""
        if batch_id is None:
            batch_id = max(self._batches(), default=-1) + 1
        stored_df = super().write(df, batch_id)
        self._discard_before(batch_id - 1)
        return stored_df

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or the latest one preceding batch `before`."""
        return self._read(self._batches(before)[-1:]).drop("batch")


class KeyedTable(_BatchFolders):
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same key.

    A batch writes only its changes, so its cost does not grow with the table. Every `compact_every`
    batches a full snapshot is written instead, which bounds the number of versions a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 100,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._compact_every = compact_every

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the rows by key and return the rows stored for this batch."""
        if batch_id == 0 or batch_id % self._compact_every:
            return super().write(df, batch_id)
        existing_df = self._read(self._live_batches(before=batch_id))
        stored_df = super().write(
            self._newest(
                existing_df.unionByName(df.withColumn("batch", lit(batch_id)))
            ),
            batch_id,
        )
        self._discard_before(batch_id - self._compact_every)
        return stored_df

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest rows for each key, optionally considering only batches preceding `before`."""
        batch_ids = self._live_batches(before)
        versions = self._read(batch_ids)
        return (self._newest(versions) if len(batch_ids) > 1 else versions).drop(
            "batch"
        )

    def _live_batches(self, before: int | None = None) -> list[int]:
        batch_ids = self._batches(before)
        last_snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self._compact_every == 0),
            default=0,
        )
        return [batch_id for batch_id in batch_ids if batch_id >= last_snapshot_id]

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc("batch"))
        )
        return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
