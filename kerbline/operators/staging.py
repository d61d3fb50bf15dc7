"""Helpers for materializing intermediate results and controlling parallelism."""

import math
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbline.sources import files
from kerbline.sources.tables import write_table

# Range of input sizes per core in which `repartition_if_small` shuffles. Below it, task overhead
# outweighs the work; above it, the scan already has enough splits.
_MIN_PARTITION_BYTES = 64 << 10
_MAX_PARTITION_BYTES = 4 << 20


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute a DataFrame once and write it to a Parquet table in the shared checkpoint folder.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column pruning
    for each reader, and gives Spark an accurate size for join planning.
    """
    return write_table(df, files.create_scratch_folder(df.sparkSession), codec)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = files.create_scratch_folder(df.sparkSession)
        with files.scratch_scope(df.sparkSession):
            return write_table(operator(df, *args, **kwargs), path)

    return wrapper


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def is_safely_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is broadcastable even if underestimated 10x, as a few columns of a wide table can be."""
    return 10 * estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is small enough to broadcast.

    Use this on an expensive input that an operator reads twice, and on an aggregate that is joined back to
    its input. Spark estimates an aggregate to be as large as its input; once materialized, a small one can be
    broadcast.
    """
    return df if is_broadcastable(df) else materialize(df)


def repartition_if_small(
    df: DataFrame, *key_columns: str, size: int | None = None
) -> DataFrame:
    """Repartition an input that is too small for its scan to use all cores. Large inputs are returned unchanged.

    Call this right after reading a table, before expensive per-row work; only referenced columns are shuffled.
    Rows are hash-partitioned by `key_columns`, which should be unique, or round-robin if none are given. Pass
    `size` in bytes when Spark cannot estimate it, such as for a stream.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df) if size is None else size
    if not _MIN_PARTITION_BYTES < size < num_cores * _MAX_PARTITION_BYTES:
        return df
    # A stream may grow, so use all cores from the start.
    return df.repartition(
        (
            num_cores
            if df.isStreaming
            else min(num_cores, math.ceil(size / _MIN_PARTITION_BYTES))
        ),
        *key_columns
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.search(r"(-?\d+)([kmgt]?)", setting.lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
