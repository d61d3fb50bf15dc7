from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.tables import literal_table


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Provide a session with small Arrow batches and with auto broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return session


@pytest.fixture(scope="session")
def scattered(strained) -> Callable[..., DataFrame]:
    """Return a factory that creates a multi-partition DataFrame in the `strained` session."""

    def create_partitioned_df(
        rows: Iterable[Sequence], schema: str = "doc_id bigint, text string"
    ) -> DataFrame:
        return literal_table(strained, rows, schema).repartition(3)

    return create_partitioned_df
