"""JDBC reads and writes for tables with a unique integer key.

Statements issued outside Spark's JDBC data source use only SQL supported by Derby, MariaDB and MySQL.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_timestamp_ntz
from pyspark.sql.types import StructType, TimestampNTZType

from kerbline.operators.columns import replace_nan_with_null
from kerbline.session import is_local
from kerbline.sources.tables import literal_table

SETTINGS_PREFIX = "spark.kerbline.jdbc."

_TIME_PARTS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
_TEXT_TO_TIMESTAMP_SQL = "TIMESTAMP(CAST({} AS CHAR(26)))"
_CONSTRAINT_VIOLATION_SQLSTATE_CLASS = "23"
_MAX_STAGING_ATTEMPTS = 3
_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class Database:
    """A JDBC database used by at most `connections` concurrent tasks. `properties` holds the user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 5_000
    transaction_rows: int = 1_000_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database in `spark.kerbline.jdbc.url`; further settings with that prefix are its properties.

        Without one, a local session gets a new in-memory Derby database inside its own process.
        Executors in other processes cannot see such a database, so a cluster must name a real one.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in settings:
            return cls(spark, settings.pop("url"), settings)
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def create(self, table: str, schema: StructType, key: str) -> None:
        """Create an empty table with a unique index on `key`, replacing any existing table."""
        self._write(literal_table(self.spark, [], schema.toNullable()), table)
        with self._statement() as (statement, quote):
            statement.execute(
                f"CREATE UNIQUE INDEX {table}_key ON {table} ({quote}{key}{quote})"
            )

    def append(self, df: DataFrame, table: str, key: str) -> int:
        """Insert the rows whose key is not yet in the table and return the inserted row count.

        Rows are written to a staging table, then inserted by key range, at most `transaction_rows` per transaction.
        The load is idempotent, so rerunning it completes an interrupted one. If a task retried after committing
        stages duplicates, the unique index rejects them and the data is staged again.
        Timestamps are sent as strings because JDBC would convert them using each machine's time zone.
        """
        timestamp_cols = _get_timestamp_columns(df.schema)
        staging_df = replace_nan_with_null(df).withColumns(
            {name: col(name).cast("string") for name in timestamp_cols}
        )
        inserted_count = 0
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex}"
            self._write(staging_df, staging_table)
            with self._statement() as (statement, quote):
                quoted_cols = {name: quote + name + quote for name in df.columns}
                select_exprs = [
                    (
                        _TEXT_TO_TIMESTAMP_SQL.format(sql)
                        if name in timestamp_cols
                        else sql
                    )
                    for name, sql in quoted_cols.items()
                ]
                try:
                    for predicate in self._key_ranges(
                        statement, staging_table, quoted_cols[key]
                    ):
                        inserted_count += statement.executeLargeUpdate(
                            f"INSERT INTO {table} ({', '.join(quoted_cols.values())}) "
                            f"SELECT {', '.join(select_exprs)} FROM {staging_table} staged WHERE {predicate} AND NOT EXISTS "
                            f"(SELECT 1 FROM {table} held WHERE held.{quoted_cols[key]} = staged.{quoted_cols[key]})"
                        )
                    return inserted_count
                except Py4JJavaError as error:
                    if not str(error.java_exception.getSQLState()).startswith(
                        _CONSTRAINT_VIOLATION_SQLSTATE_CLASS
                    ):
                        raise
                    constraint_error = error
                finally:
                    statement.execute(f"DROP TABLE {staging_table}")
        raise ValueError(
            f"the rows break a constraint of {table}"
        ) from constraint_error

    def replace(self, df: DataFrame, table: str, key: str) -> int:
        """Overwrite the table with `df` and return the inserted row count."""
        self.create(table, df.schema, key)
        return self.append(df, table, key)

    def scan(self, table: str, schema: StructType, key: str) -> DataFrame:
        """Read the columns in `schema` in parallel, partitioned by key range."""
        timestamp_cols = _get_timestamp_columns(schema)
        with self._statement() as (statement, quote):
            bounds = statement.executeQuery(
                f"SELECT MIN({quote}{key}{quote}), MAX({quote}{key}{quote}) FROM {table}"
            )
            bounds.next()
            min_key = bounds.getLong(1)
            max_key = bounds.getLong(2)
        non_timestamp_cols = [
            quote + name + quote
            for name in dict.fromkeys([key, *schema.names])
            if name not in timestamp_cols
        ]
        time_part_exprs = [
            f"{part}({quote}{name}{quote}) AS {name}_{part}"
            for name in timestamp_cols
            for part in _TIME_PARTS
        ]
        df = self.spark.read.option("fetchsize", self.batch_rows).jdbc(
            self.url,
            f"(SELECT {', '.join(non_timestamp_cols + time_part_exprs)} FROM {table}) scanned",
            column=key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=self.connections,
            properties=self.properties,
        )
        timestamp_exprs = {
            name: make_timestamp_ntz(*(f"{name}_{part}" for part in _TIME_PARTS))
            for name in timestamp_cols
        }
        return df.withColumns(timestamp_exprs).select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )

    def _key_ranges(self, statement: Any, table: str, key: str) -> Iterator[str]:
        """Yield predicates that split a table, bisecting each key range until it fits `transaction_rows` or is one key."""
        pending = [_ALL_ROWS_PREDICATE]
        while pending:
            predicate = pending.pop()
            stats = statement.executeQuery(
                f"SELECT COUNT(*), MIN({key}), MAX({key}) FROM {table} WHERE {predicate}"
            )
            stats.next()
            row_count, min_key, max_key = map(stats.getLong, (1, 2, 3))
            if row_count <= self.transaction_rows or min_key == max_key:
                yield predicate
                continue
            if predicate == _ALL_ROWS_PREDICATE:
                statement.execute(f"CREATE INDEX {table}_key ON {table} ({key})")
            midpoint = (min_key + max_key) // 2
            pending += [
                f"{key} BETWEEN {midpoint + 1} AND {max_key}",
                f"{key} BETWEEN {min_key} AND {midpoint}",
            ]

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(
            batchsize=self.batch_rows, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "overwrite", self.properties)

    @contextmanager
    def _statement(self) -> Iterator[tuple[Any, str]]:
        """Yield a JDBC statement on a dedicated connection, along with the database's identifier quote string."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection.createStatement(), connection.getMetaData().getIdentifierQuoteString()
        finally:
            connection.close()


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [
        column.name
        for column in schema
        if isinstance(column.dataType, TimestampNTZType)
    ]
