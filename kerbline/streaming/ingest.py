"""Streaming ingestion of accident CSV files."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.fields import LABEL_COLUMNS, REQUIRED_COLUMNS
from kerbline.functions.text import clean_labels
from kerbline.functions.times import parse_timestamp
from kerbline.operators.staging import run_concurrently
from kerbline.sources import files
from kerbline.sources.deliveries import (
    LINES_SCHEMA,
    Deliveries,
    get_header_lines,
    build_lines_table,
)
from kerbline.sources.tables import (
    create_file_stream_reader,
    to_schema_ddl,
    stream_table,
    table_path,
)
from kerbline.sources.versions import BatchTable
from kerbline.streaming.jobs import StreamJob, UpsertJob

_REJECTED_FILE_SCHEMA = "file_id bigint, missing_columns array<string>"


class LineIngest(StreamJob):
    """Appends cleaned records from incoming files to `accidents`.

    Files missing required columns are recorded in `refused_files`; their lines and all malformed lines go to
    `quarantine`. `lines_df` is a stream of the lines table in which no file spans multiple micro-batches.
    """

    def __init__(self, lines_df: DataFrame, target: str):
        super().__init__(lines_df, target)
        column_types = {
            "line_id": "bigint",
            "file_id": "bigint",
            "crash_time": "timestamp_ntz",
            **REQUIRED_COLUMNS,
        }
        self._accidents = BatchTable(
            self.spark, self.path("accidents"), to_schema_ddl(column_types)
        )
        self.quarantine = BatchTable(
            self.spark, self.path("quarantine"), f"{LINES_SCHEMA}, reason string"
        )
        self.refused_files = BatchTable(
            self.spark, self.path("refused_files"), _REJECTED_FILE_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = Deliveries(
            batch_df, REQUIRED_COLUMNS, headers=self._headers(batch_df)
        )
        line_keys_df = batch_df.selectExpr("file_id", "line_id AS header_id")
        # Record a rejected file only in the batch that contains its header.
        rejected_files_df = (
            deliveries.files.filter("NOT accepted")
            .join(line_keys_df, ["file_id", "header_id"])
            .distinct()
        )
        records_df = deliveries.records()
        cleaned_df = records_df.withColumns(
            {"crash_time": parse_timestamp("crash_date"), **clean_labels(LABEL_COLUMNS)}
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._accidents.write(cleaned_df, batch_id),
            lambda: self.quarantine.write(deliveries.quarantined(), batch_id),
            lambda: self.refused_files.write(rejected_files_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self._accidents.read()

    def _headers(self, batch_df: DataFrame) -> DataFrame:
        return get_header_lines(batch_df)


class TableIngest(LineIngest):
    """Ingests a stored lines table, where a source file may span multiple Parquet files and thus micro-batches.

    A second stream, which catches up before each batch, stores every file's first line in `headers`.
    """

    def __init__(self, spark: SparkSession, path: str, target: str):
        super().__init__(stream_table(spark, path, LINES_SCHEMA), target)
        headers_df = get_header_lines(stream_table(spark, path, LINES_SCHEMA))
        self._header_job = UpsertJob(
            headers_df, self.path("headers"), "rows", ["file_id"], large_state=True
        )

    def _headers(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.select("file_id")
            .distinct()
            .join(self._header_job.catch_up().read(), "file_id")
        )


class FileIngest(LineIngest):
    """Ingests CSV files moved into a landing directory. `line_id` is unique within a file."""

    def __init__(self, spark: SparkSession, inbox: str, target: str):
        super().__init__(
            create_file_stream_reader(spark).text(inbox).select("value", "_metadata"),
            target,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(build_lines_table(batch_df), batch_id)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivered accident files as a stream: validate, clean and append each file exactly once.

    Invalid files and lines are quarantined and never fail the stream. Returns each record's `line_id` and
    `file_id`, its parsed `crash_time`, its five cleaned labels and `num_units`.
    """
    job = TableIngest(
        spark,
        table_path(data_dir, "accident_lines"),
        files.resolve_output_folder(spark, output),
    )
    return (
        job.catch_up()
        .read()
        .select("line_id", "file_id", "crash_time", *LABEL_COLUMNS, "num_units")
    )
