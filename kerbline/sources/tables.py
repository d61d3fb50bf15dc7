"""Read and write Parquet tables. A data folder stores each input as `<name>.parquet`, either a file or a folder."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbline.sources import files

# Spark writes this file last, after all task output has been committed.
COMPLETION_MARKER = "_SUCCESS"

# Used for the largest tables, whose increasing ids and repetitive text compress poorly with Snappy.
HIGH_COMPRESSION_CODEC = "zstd"

BATCH_BYTES_SETTING = "spark.kerbline.stream.batchBytes"
_BATCH_BYTES_PER_CORE = 256 << 20


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, raising a single error that lists all missing ones."""
    paths = [table_path(data_dir, name) for name in names]
    files.require_paths(spark, *paths)
    return [spark.read.parquet(path) for path in paths]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, raising an error if it is missing."""
    return read_tables(spark, data_dir, name)[0]


def write_table(frame: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back. `codec` defaults to the session's codec."""
    writer = frame.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `write_table` finished writing to the path."""
    return files.exists(spark, files.join(path, COMPLETION_MARKER))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches, sized to the cluster by default."""
    default_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_batch_bytes))
    # The default `maxFileAge` would skip files more than a week older than the latest one.
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def stream_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    files.require_paths(spark, path)
    reader = (
        create_file_stream_reader(spark)
        .schema(schema or spark.read.parquet(path).schema)
        .option("recursiveFileLookup", True)
    )
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        folder, _, file_name = path.rpartition("/")
        path = files.join(folder or ".", f"{{{file_name}}}")
    return reader.parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of metadata, such as column names, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
