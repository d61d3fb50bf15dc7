"""Incremental ingestion of delivered CSV files into the warehouse and the topic, processing each file once.

A run first stages its results in `runs/<number>`, then commits by writing its entries to `files`. Only then does it
load and publish, from the staged tables. A run interrupted after the commit is resumed by the next call, with the
same rows and ids; one interrupted before the commit has no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from kerbline.fields import (
    LABEL_COLUMNS,
    MERGED_COLUMN_TYPES,
    MERGED_SORT_COLUMNS,
    OPTIONAL_CATEGORICAL_COLUMNS,
    REQUIRED_COLUMNS,
)
from kerbline.operators.documents import extract_json_fields
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import run_concurrently, materialize
from kerbline.plans.etl.accidents import DEFAULT_SEED, clean_accidents
from kerbline.plans.etl.merge import assign_and_join_cleaned_roads, publish_rows
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M, get_cached_roads
from kerbline.plans.etl.validation import DEFAULT_MAX_SHARE, find_blocking_rules
from kerbline.plans.warehouse.load import (
    append_rows,
    assign_fact_ids,
    with_reject_flags,
)
from kerbline.plans.warehouse.model import create_empty_star
from kerbline.plans.warehouse.store import Warehouse
from kerbline.sources import files
from kerbline.sources.deliveries import Deliveries
from kerbline.sources.messages import filter_valid_messages
from kerbline.sources.tables import read_table, write_table
from kerbline.sources.topics import FolderTopic, Topic
from kerbline.sources.versions import BatchTable

# Fields that order this job's messages, so that messages from a later run sort as newer.
MESSAGE_ORDER = ("run", "line_id", "point_id")

_OUTPUT_FACT_COLUMNS = ("id_fact", "crash_date", "road_id", "time_id")
_OUTPUT_MESSAGE_FIELDS = (
    *LABEL_COLUMNS,
    "num_units",
    *OPTIONAL_CATEGORICAL_COLUMNS,
    "road_name",
    "highway",
)


class DeliveryLoader:
    """Maintains a `warehouse` in the target folder and logs each file's `run`, `outcome` and `reasons` in `files`.

    A file is `refused` if it lacks required columns, `stopped` if more than `max_share` of its records violate any
    one validation rule, and `accepted` otherwise. Each run's folder holds its `merged` rows, its `quarantine`
    lines and the `rejects` from its load.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        topic: Topic,
        max_share: float = DEFAULT_MAX_SHARE,
    ):
        self._spark = spark
        self._target = target
        self._topic = topic
        self._max_share = max_share
        self.warehouse = Warehouse(spark, files.join(target, "warehouse"))
        schema = "file_id bigint, run int, outcome string, reasons array<string>"
        self.files = BatchTable(spark, files.join(target, "files"), schema)

    def take(
        self, lines: DataFrame, roads: DataFrame, seed: int = DEFAULT_SEED
    ) -> None:
        """Resume any interrupted run, then validate new files, join them to the cleaned roads, load and publish."""
        if not self.warehouse.is_filled():
            self.warehouse.replace(create_empty_star(self._spark))
        processed_files = self.files.read()
        run = (self.warehouse.reached("run") or 0) + 1
        with files.scratch_scope(self._spark):
            if not processed_files.filter(col("run") == run).isEmpty():
                self._load_and_publish(run)
                run += 1
            new_files = materialize(
                lines.select("file_id")
                .distinct()
                .join(processed_files, "file_id", "anti")
            )
            if not new_files.isEmpty():
                self._prepare(
                    run,
                    materialize(
                        skew_join(lines, new_files, ["file_id"], left_id=["line_id"])
                    ),
                    roads,
                    seed,
                )
                self._load_and_publish(run)

    def report(self) -> DataFrame:
        """Return one row per published message, with its stored fact if any, and one per refused or stopped file."""
        id_types = {
            "file_id": "bigint",
            "line_id": "bigint",
            "point_id": "bigint",
            "run": "int",
        }
        field_types = id_types | {
            name: MERGED_COLUMN_TYPES[name] for name in _OUTPUT_MESSAGE_FIELDS
        }
        messages = extract_json_fields(
            filter_valid_messages(self._topic.read()), field_types
        ).select(*field_types)
        facts = self.warehouse.facts().selectExpr(
            "seq AS line_id", "point_id", *_OUTPUT_FACT_COLUMNS
        )
        outcome_sql = "IF(id_fact IS NULL, 'rejected', 'loaded') AS outcome"
        published = messages.join(facts, ["line_id", "point_id"], "left")
        failed_files = self.files.read().filter("outcome != 'accepted'").drop("reasons")
        return published.selectExpr(
            *id_types, outcome_sql, *_OUTPUT_FACT_COLUMNS, *_OUTPUT_MESSAGE_FIELDS
        ).unionByName(failed_files, True)

    def _prepare(self, run: int, lines: DataFrame, roads: DataFrame, seed: int) -> None:
        deliveries = Deliveries(
            lines,
            REQUIRED_COLUMNS,
            dict.fromkeys(OPTIONAL_CATEGORICAL_COLUMNS, "string"),
        )
        records = materialize(deliveries.records().withColumnRenamed("line_id", "seq"))
        stopped_files = materialize(
            find_blocking_rules(records, self._max_share, "file_id")
        )
        accepted_records = (
            skew_join(records, stopped_files, ["file_id"], "left", left_id=["seq"])
            .filter("rules IS NULL")
            .drop("rules")
        )

        stopped_lines = skew_join(
            lines, stopped_files, ["file_id"], left_id=["line_id"]
        )
        invalid_lines = skew_join(
            deliveries.quarantined(),
            stopped_files,
            ["file_id"],
            "left",
            left_id=["line_id"],
            keys_like=lines,
        )
        quarantine = invalid_lines.filter("rules IS NULL").unionByName(
            stopped_lines.withColumn("reason", lit("stopped_file"))
        )
        run_concurrently(
            self._spark,
            lambda: write_table(
                assign_and_join_cleaned_roads(
                    clean_accidents(accepted_records), roads, seed
                ),
                self._path(run, "merged"),
            ),
            lambda: write_table(
                quarantine.drop("rules"), self._path(run, "quarantine")
            ),
        )
        file_outcomes = deliveries.files.join(
            stopped_files, "file_id", "left"
        ).selectExpr(
            "file_id",
            f"{run} AS run",
            "CASE WHEN NOT accepted THEN 'refused' WHEN rules IS NULL THEN 'accepted' ELSE 'stopped' END AS outcome",
            "coalesce(rules, missing_columns) AS reasons",
        )
        self.files.write(file_outcomes, run)

    def _load_and_publish(self, run: int) -> None:
        load_id = f"run-{run}"
        merged = self._spark.read.parquet(self._path(run, "merged"))
        flagged = with_reject_flags(merged)
        fact_rows, _ = run_concurrently(
            self._spark,
            lambda: assign_fact_ids(
                flagged, MERGED_SORT_COLUMNS, self.warehouse.first_id_of(load_id)
            ),
            lambda: write_table(
                flagged.filter("reason IS NOT NULL"), self._path(run, "rejects")
            ),
        )
        append_rows(self.warehouse, fact_rows, load_id)
        publish_rows(
            merged.withColumnRenamed("seq", "line_id").withColumn("run", lit(run)),
            self._topic,
            load_id,
        )
        self.warehouse.finish(load_id, {"run": run})

    def _path(self, run: int, name: str) -> str:
        return files.join(self._target, "runs", str(run), name)


def deliveries_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
    topic: Topic | None = None,
    max_share: float = DEFAULT_MAX_SHARE,
    installments: int = 2,
) -> DataFrame:
    """Validate newly delivered files, load the accepted ones into the warehouse and publish only their rows.

    The file id range is split into `installments` batches, each a separate run, so a failure retries only one batch.
    Messages are published to the `topic` folder by default and include their `run`.

    Returns one row per message read back from the topic, with an `outcome` of `loaded` (along with its fact's ids
    and time) or `rejected`, plus one row per `refused` or `stopped` file.
    """
    output_dir = files.resolve_output_folder(spark, output)
    if topic is None:
        topic = FolderTopic(spark, files.join(output_dir, "topic"))
        files.make_folder(spark, topic.path)
    lines = read_table(spark, data_dir, "accident_lines").select(
        "line_id", "file_id", "line_text"
    )
    roads = get_cached_roads(spark, output_dir, data_dir, radius_m)
    loader = DeliveryLoader(spark, output_dir, topic, max_share)
    min_file_id, max_file_id = lines.agg(
        zeroifnull(F.min("file_id")), zeroifnull(F.max("file_id"))
    ).first()
    for batch_number in range(1, installments + 1):
        loader.take(
            lines.filter(
                col("file_id")
                <= min_file_id
                + (max_file_id - min_file_id) * batch_number // installments
            ),
            roads,
            seed,
        )
    return loader.report()
