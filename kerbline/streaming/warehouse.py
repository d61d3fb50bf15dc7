"""Incremental loading of the message stream into an already populated warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.fields import MERGED_COLUMN_TYPES
from kerbline.operators.staging import run_concurrently, materialize
from kerbline.plans.warehouse.load import (
    append_rows,
    assign_fact_ids,
    with_reject_flags,
)
from kerbline.plans.warehouse.model import OUTPUT_ATTRIBUTES
from kerbline.plans.warehouse.store import Warehouse, get_or_create_warehouse
from kerbline.sources import files
from kerbline.sources.messages import decode_messages, open_message_archive
from kerbline.sources.versions import BatchTable
from kerbline.streaming.jobs import StreamJob


class WarehouseStreamLoader(StreamJob):
    """Appends a fact for every valid message, after inserting any missing dimension rows.

    Invalid rows go to `rejects`, and `fact_sources` maps each fact to its source message. A batch's facts are
    stored under the load ID `<name>-<batch_id>`, so streams writing to the same warehouse need unique names.
    """

    def __init__(
        self,
        messages_df: DataFrame,
        target: str,
        warehouse: Warehouse,
        name: str = "stream",
    ):
        flagged_df = with_reject_flags(
            decode_messages(messages_df, MERGED_COLUMN_TYPES)
        )
        super().__init__(flagged_df, target)
        self._warehouse = warehouse
        self._name = name
        self._first_ids: dict[int, int] = {}
        self._sources = BatchTable(
            self.spark, self.path("fact_sources"), "message_id bigint, id_fact bigint"
        )
        self.rejects = BatchTable(self.spark, self.path("rejects"), flagged_df.schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{self._name}-{batch_id}"
        flagged_df = materialize(batch_df)
        # The fact table is scanned for its max ID only in the first batch after startup.
        first_id = self._first_ids.get(batch_id) or self._warehouse.first_id_of(load_id)
        facts_df = assign_fact_ids(flagged_df, ["message_id"], first_id)
        appended_count, *_ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._sources.write(facts_df, batch_id).count(),
            lambda: append_rows(self._warehouse, facts_df, load_id),
            lambda: self.rejects.write(
                flagged_df.filter("reason IS NOT NULL"), batch_id
            ),
        )
        self._first_ids = {batch_id + 1: first_id + appended_count}

    def read(self) -> DataFrame:
        """Return the appended facts with their source message IDs and dimension attributes."""
        star_schema = self._warehouse.read()
        appended_df = self._warehouse.facts().filter(
            col("load").startswith(f"{self._name}-")
        )
        denormalized_df = star_schema.describe(
            appended_df.join(self._sources.read(), "id_fact"), OUTPUT_ATTRIBUTES
        )
        return denormalized_df.select(
            "message_id", "id_fact", "crash_date", "num_units", *OUTPUT_ATTRIBUTES
        )


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the message stream into a copy of the stored warehouse, inserting dimension rows and appending facts.

    This keeps the warehouse current between full loads without modifying existing rows. Returns each appended
    fact with its `message_id` and dimension attributes.
    """
    output_dir = files.resolve_output_folder(spark, output)
    warehouse = get_or_create_warehouse(spark, data_dir, output_dir)
    return (
        WarehouseStreamLoader(
            open_message_archive(spark, data_dir).subscribe(), output_dir, warehouse
        )
        .catch_up()
        .read()
    )
