"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from kerbline.statements import build_statement

Rows = DataFrame | pa.Table | Iterable[Sequence]

NAN = math.nan


@dataclass(frozen=True)
class DataFolder:
    """A directory of Parquet input tables, accessed without Spark."""

    path: str
    is_generated: bool = False

    @classmethod
    def generated(cls, scale: str) -> "DataFolder":
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("set TEST_DATA_DIR to the folder of the generated tables")
        return cls(os.path.join(os.environ["TEST_DATA_DIR"], scale), is_generated=True)

    @classmethod
    def holding(cls, path: Path, **tables: list[dict]) -> "DataFolder":
        """Write the given tables using the schemas of the generated data. Columns omitted from a row are null."""
        path.mkdir(parents=True, exist_ok=True)
        for name, rows in tables.items():
            schema = pq.read_schema(cls.generated("sf0.001").file(name))
            pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{name}.parquet")
        return cls(str(path))

    def file(self, table: str) -> str:
        return os.path.join(self.path, f"{table}.parquet")

    def records(self, table: str) -> list[dict]:
        return pq.read_table(self.file(table)).to_pylist()

    def stated(self, name: str, **overrides: pa.Table) -> pa.Table:
        """Run the named SQL statement in DuckDB and return the result, optionally overriding input tables."""
        with duckdb.connect() as connection:
            for path in Path(self.path).glob("*.parquet"):
                if path.stem in overrides:
                    connection.register(path.stem, overrides[path.stem])
                else:
                    connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            return connection.sql(build_statement(name)).to_arrow_table()


def parametrize_jobs(*names: str) -> pytest.MarkDecorator:
    """Run a test once for each named job."""
    return pytest.mark.parametrize("job", names)


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `compute` for each job that the selected tests need from the requesting fixture.

    On small tables a job mostly waits for Spark to plan its next stage, so several jobs run concurrently.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [
        params["job"]
        for params in test_params
        if params.get(request.fixturename) == getattr(request, "param", None)
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(compute, name) for name in dict.fromkeys(job_names)}
    finally:
        pool.shutdown(cancel_futures=True)


def to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats are compared with a small tolerance."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.7g}" if isinstance(value, float) else str(value)
        for value in row
    )
