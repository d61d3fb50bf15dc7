"""Warehouse storage as eight Parquet tables in one folder. Concurrent writers are not supported."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from kerbline.operators.columns import union_all
from kerbline.operators.dimensions import next_id
from kerbline.operators.staging import run_concurrently
from kerbline.plans.warehouse.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    LINEAGE_COLUMNS,
    Dimension,
    StarSchema,
    read_stored_star,
)
from kerbline.sources import files
from kerbline.sources.tables import (
    HIGH_COMPRESSION_CODEC,
    literal_table,
    to_schema_ddl,
    write_table,
)

# A load's high watermark: the maximum ingested value of each position column, such as `seq`.
Position = dict[str, int | None]

FACT_PARTITIONS = {"load": "string", "crash_year": "int"}

_STORED_FACT_SCHEMA = to_schema_ddl(FACT_COLUMNS | LINEAGE_COLUMNS | FACT_PARTITIONS)
_FULL_LOAD = "full"
_CORRECTION_LOAD = "correction"


@dataclass(frozen=True)
class Warehouse:
    """A Parquet-backed warehouse whose fact table is partitioned by `load` and `crash_year`.

    Each load's watermark file is stored in its partition directory, so the two are overwritten together.
    """

    spark: SparkSession
    path: str

    def replace(self, star: StarSchema, watermark: Position | None = None) -> None:
        """Overwrite all tables. Old facts are deleted first and new facts written last, so none is ever orphaned."""
        self.restart(star.dimensions)
        self.fill(star.facts, watermark)

    def restart(self, dimensions: Mapping[Dimension, DataFrame]) -> None:
        """Truncate the fact table and overwrite the dimensions. This is the first step of `replace`."""
        empty_facts_df = literal_table(
            self.spark, [], to_schema_ddl(FACT_COLUMNS | {"load": "string"})
        )
        _overwrite_all_partitions(empty_facts_df, self._table(FACT_TABLE), "load")
        write_tasks = [
            partial(self._write_members, dim, dimensions[dim], "overwrite")
            for dim in DIMENSIONS
        ]
        run_concurrently(self.spark, *write_tasks)

    def fill(self, facts_df: DataFrame, watermark: Position | None = None) -> None:
        """Write the facts and mark the full load as complete. This is the second step of `replace`."""
        self.add_facts(facts_df, _FULL_LOAD)
        self.finish(_FULL_LOAD, watermark or {})

    def is_filled(self) -> bool:
        """Return whether the latest `replace` completed."""
        return files.read_json(self.spark, self._note(_FULL_LOAD)) is not None

    def add_members(self, dimension: Dimension, members_df: DataFrame) -> None:
        """Append rows to a dimension."""
        self._write_members(dimension, members_df, "append")

    def add_facts(self, facts_df: DataFrame, load_name: str) -> None:
        """Write the facts of the named load, overwriting any left by a previous attempt."""
        column_types = FACT_COLUMNS | {
            name: data_type
            for name, data_type in LINEAGE_COLUMNS.items()
            if name in facts_df.columns
        }
        typed_df = facts_df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in column_types.items()
            )
        )
        _overwrite_all_partitions(
            typed_df.withColumn("crash_year", year("crash_date")),
            self._load(load_name),
            "crash_year",
        )

    def correct_facts(self, facts_df: DataFrame) -> None:
        """Overwrite the fact partitions present in `facts_df`, which must have the columns of `facts()`.

        The rows are staged and marked as pending first, so `recover` can complete an interrupted overwrite.
        """
        write_table(facts_df, self._table(_CORRECTION_LOAD), HIGH_COMPRESSION_CODEC)
        files.write_json(
            self.spark, self._work_note(_CORRECTION_LOAD), {"pending": True}
        )
        self.recover()

    def recover(self) -> None:
        """Apply the pending correction, if there is one."""
        if not (
            files.read_json(self.spark, self._work_note(_CORRECTION_LOAD)) or {}
        ).get("pending"):
            return
        staged_df = self.spark.read.schema(_STORED_FACT_SCHEMA).parquet(
            self._table(_CORRECTION_LOAD)
        )
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self._table(FACT_TABLE),
            partitionBy=list(FACT_PARTITIONS),
            compression=HIGH_COMPRESSION_CODEC,
        )
        files.write_json(
            self.spark, self._work_note(_CORRECTION_LOAD), {"pending": False}
        )
        write_table(
            literal_table(self.spark, [], _STORED_FACT_SCHEMA),
            self._table(_CORRECTION_LOAD),
        )

    def begin(self, load_name: str, plan: dict) -> dict:
        """Save and return a load's plan. If a previous attempt already saved a plan, return that one instead."""
        saved_plans = files.read_json(self.spark, self._work_note("begun")) or {}
        if load_name not in saved_plans:
            files.write_json(
                self.spark, self._work_note("begun"), saved_plans := {load_name: plan}
            )
        return saved_plans[load_name]

    def finish(self, load_name: str, watermark: Position) -> None:
        """Mark a load as complete by writing its high watermark."""
        files.write_json(self.spark, self._note(load_name), watermark)

    def reached(self, column: str) -> int | None:
        """Return the high watermark of a position column across all completed loads."""
        watermarks = [
            files.read_json(self.spark, path) or {}
            for path in files.matching(self.spark, self._note("*"))
        ]
        return max(
            (
                watermark[column]
                for watermark in watermarks
                if watermark.get(column) is not None
            ),
            default=None,
        )

    def members(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table, renaming its columns to the dimension's key and attribute names."""
        stored_df = self.spark.read.schema(
            to_schema_ddl(dimension.stored_columns)
        ).parquet(self._table(dimension.table))
        return stored_df.toDF(dimension.key, *dimension.names)

    def facts(self) -> DataFrame:
        """Read the fact table, including `load` and `crash_year`. Filters on these columns prune partitions."""
        return self.spark.read.schema(_STORED_FACT_SCHEMA).parquet(
            self._table(FACT_TABLE)
        )

    def first_id_of(self, load_name: str) -> int:
        """Return the first fact id for a load: the maximum id of all other loads plus one."""
        return next_id(self.facts().filter(col("load") != load_name), "id_fact")

    def read(self) -> StarSchema:
        """Read the current state of all tables."""
        return StarSchema(
            {dim: self.members(dim) for dim in DIMENSIONS},
            self.facts().select(*FACT_COLUMNS),
        )

    def sizes(self) -> dict[str, tuple[int, int | None]]:
        """Return the row count and maximum id of each table."""
        ids_by_table = {
            dimension.table: self.members(dimension).select(dimension.key)
            for dimension in DIMENSIONS
        }
        ids_by_table[FACT_TABLE] = self.facts().select("id_fact")
        all_ids_df = union_all(
            df.toDF("id").withColumn("table", lit(name))
            for name, df in ids_by_table.items()
        )
        table_stats = all_ids_df.groupBy("table").agg(count("*"), F.max("id")).collect()
        return dict.fromkeys(ids_by_table, (0, None)) | {
            name: (row_count, max_id) for name, row_count, max_id in table_stats
        }

    def _write_members(
        self, dimension: Dimension, members_df: DataFrame, mode: str
    ) -> None:
        columns = zip(
            [dimension.key, *dimension.names], dimension.stored_columns.items()
        )
        typed_df = members_df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS `{stored_name}`"
                for name, (stored_name, data_type) in columns
            )
        )
        typed_df.write.mode(mode).parquet(self._table(dimension.table))

    def _table(self, name: str) -> str:
        return files.join(self.path, name)

    def _load(self, load_name: str) -> str:
        return files.join(self.path, FACT_TABLE, f"load={load_name}")

    def _work_note(self, name: str) -> str:
        # State files for in-progress work are stored in the fact table directory so that `replace` clears them.
        return files.join(self.path, FACT_TABLE, f"_{name}.json")

    def _note(self, load_name: str) -> str:
        return files.join(self._load(load_name), "_reached.json")


def open_star(spark: SparkSession, folder: str, by_id_alone: bool = True) -> StarSchema:
    """Read the folder's `warehouse` if it is fully loaded, otherwise fall back to the folder's warehouse snapshot."""
    warehouse = Warehouse(spark, files.join(folder, "warehouse"))
    return (
        warehouse.read()
        if warehouse.is_filled()
        else read_stored_star(spark, folder, by_id_alone)
    )


def get_or_create_warehouse(
    spark: SparkSession, data_dir: str, folder: str
) -> Warehouse:
    """Return the folder's `warehouse`, initializing it from the snapshot in `data_dir` on first use."""
    warehouse = Warehouse(spark, files.join(folder, "warehouse"))
    if not warehouse.is_filled():
        warehouse.replace(read_stored_star(spark, data_dir))
    return warehouse


def _overwrite_all_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite all partitions at a path, even if the session uses dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(
        path, partitionBy=partition_column, compression=HIGH_COMPRESSION_CODEC
    )
