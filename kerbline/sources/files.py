"""Path and small-file utilities for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import is_local

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def join(folder: str, *names: str) -> str:
    """Join a folder and one or more path segments."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise a single `FileNotFoundError` listing all missing paths, if there are any."""
    missing = [str(path) for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a path's file count, size and modification time for change detection, or None if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed at {modified_at}"


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, overwriting any existing one."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file. Return None if it is missing or was truncated by an interrupted write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the checkpoint root. It is deleted when the application exits."""
    path = join(get_checkpoint_root(spark), f"kerbline-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it ends, rather than when the application exits.

    DataFrames created inside the block may read from those folders, so they must not be used afterwards.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if it is set, otherwise a new scratch folder."""
    return str(output) if output else create_scratch_folder(spark)


def writes_output(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to resolve its output folder and delete its scratch folders when it returns.

    The returned DataFrame must therefore depend only on the job's inputs and output.
    """

    @wraps(job)
    def wrapper(
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        *args: Any,
        **kwargs: Any,
    ) -> DataFrame:
        folder = resolve_output_folder(spark, output)
        with scratch_scope(spark):
            return job(spark, data_dir, folder, *args, **kwargs)

    return wrapper
