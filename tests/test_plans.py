"""Tests for the physical plans of the jobs that scan the largest tables."""

import re

import pytest

from kerbline.catalog import jobs
from kerbline.functions import geo
from kerbline.sources.messages import decode_messages, open_message_archive
from kerbline.sources.tables import read_table
from tests.support import DataFolder, get_physical_plan


@pytest.fixture
def data_dir() -> str:
    return DataFolder.generated("sf0.001").path


def test_coordinate_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(
        read_table(spark, data_dir, "accidents").filter(geo.is_valid_coordinate())
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(latitude,-85", plan)


def test_messages_are_parsed_once_regardless_of_filters(spark, data_dir):
    decoded_df = decode_messages(open_message_archive(spark, data_dir).read()).filter(
        "row_id > 0 AND lit = 'yes'"
    )
    assert get_physical_plan(decoded_df).count("from_json(") == 1
