"""Fixtures that run every job once on each of three datasets and share the results across tests."""

from collections.abc import Iterator
from concurrent.futures import Future

import pyarrow as pa
import pytest

from kerbline.catalog import jobs
from kerbline.operators import joins
from tests.odd_rows import make_edge_case_tables
from tests.support import DataFolder, computed_ahead


@pytest.fixture(scope="package", params=["generated", "odd", "empty"])
def runs(
    request, spark, huge, tmp_path_factory
) -> Iterator[tuple[DataFolder, dict[str, Future]]]:
    """Provide a dataset and a future for each job's result on it.

    The edge-case dataset runs with large-table plans and salted hot keys. The empty dataset keeps one road
    point, since the batch job requires at least one road to sample.
    """
    session, data_dir = spark, tmp_path_factory.mktemp(request.param)
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "generated":
            dataset = DataFolder.generated("sf0.01")
        elif request.param == "odd":
            session, dataset = huge, DataFolder.holding(
                data_dir, **make_edge_case_tables()
            )
            patch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
        else:
            tables = dict.fromkeys(make_edge_case_tables(), []) | {
                "road_points": [{"point_id": 1, "road_name": "Only Road"}]
            }
            dataset = DataFolder.holding(data_dir, **tables)
        with computed_ahead(
            request, lambda job: jobs()[job](session, dataset.path).toArrow()
        ) as futures:
            yield dataset, futures


@pytest.fixture
def data(runs) -> DataFolder:
    return runs[0]


@pytest.fixture
def result(runs, job) -> pa.Table:
    return runs[1][job].result()
