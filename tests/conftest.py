import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kerbline.session import get_session
from kerbline.sources.tables import literal_table
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session that retries a failed task once and uses a time zone with daylight saving time."""
    cores = min(os.cpu_count(), 8)
    settings = {
        "spark.master": f"local[{cores},2]",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Chicago",
        # Tests are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Duser.timezone=Europe/Madrid"
        ),
    }
    session = get_session(cores, settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge(spark) -> SparkSession:
    """Provide a session that forces large-table plans by disabling auto broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan and input files of every Parquet write in a test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(
            "\n".join([get_physical_plan(writer._df), *writer._df.inputFiles()])
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
