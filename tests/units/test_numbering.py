"""Tests for row numbering and running totals across multiple range partitions."""

import random
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc

from kerbline.operators import numbering
from kerbline.operators.dimensions import (
    SeededSampler,
    find_new_members,
    prefilter_dimension,
)
from kerbline.sources.tables import literal_table
from tests.support import assert_rows_equal, get_physical_plan

# Sorted by group and key. The middle group holds most of the rows, so it spans all range partitions.
ROWS = [
    (None if key < 20 else "hot" if key < 180 else "rest", key, key * 37 % 101 - 30)
    for key in range(200)
]


@pytest.fixture
def shuffled(huge):
    return literal_table(
        huge,
        random.Random(0).sample(ROWS, len(ROWS)),
        "grp string, key int, amount bigint",
    )


def test_row_numbering_avoids_single_partition_sort(shuffled):
    numbered_df = numbering.add_row_numbers(shuffled, ["key"], "id", start=2**40)
    assert len(
        numbered_df.inputFiles()
    ) > 1 and "SinglePartition" not in get_physical_plan(numbered_df)
    assert_rows_equal(
        numbered_df, [(*row, number) for number, row in enumerate(ROWS, 2**40)]
    )


def test_row_numbers_are_stable_under_task_retries(shuffled):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost on purpose")

    flaky_df = shuffled.repartition(2).mapInArrow(fail_first_attempt, shuffled.schema)
    assert_rows_equal(
        numbering.add_row_numbers(flaky_df, ["key"], "id"),
        [(*row, number) for number, row in enumerate(ROWS, 1)],
    )


def test_running_total(shuffled):
    expected = [
        (*row, total) for row, total in zip(ROWS, accumulate(row[2] for row in ROWS))
    ]
    assert_rows_equal(
        numbering.add_running_total(shuffled, ["key"], "amount", "so_far"), expected
    )


def test_row_numbers_within_groups(shuffled):
    group_extents = {None: (0, 20), "hot": (20, 160), "rest": (180, 20)}
    expected = [
        (*row, row[1] - group_extents[row[0]][0] + 1, *group_extents[row[0]])
        for row in ROWS
    ]
    assert_rows_equal(
        numbering.add_group_row_numbers(shuffled, ["grp"], ["key"], "place"), expected
    )


def test_offset_value_is_null_at_group_boundary(shuffled):
    lead_df = numbering.add_offset_value(
        shuffled, ["grp"], ["key"], col("key").alias("next"), 1
    )
    assert_rows_equal(
        lead_df,
        [(*row, None if row[1] in (19, 179, 199) else row[1] + 1) for row in ROWS],
    )


def test_top_n_per_group_applies_limit_before_shuffle(shuffled):
    top_df = numbering.top_n_per_group(shuffled, ["grp"], [desc("key")], 1)
    assert "Partial" in get_physical_plan(top_df)
    assert_rows_equal(top_df, [(*ROWS[key], 1) for key in (19, 179, 199)])
    assert [row.key for row in numbering.last_rows(shuffled, ["key"], 3).collect()] == [
        197,
        198,
        199,
    ]


@pytest.mark.parametrize("count", [5, 500])
def test_top_n_ranks_rows_with_limit_below_or_above_row_count(shuffled, count):
    ranked_df = numbering.top_n(shuffled.select("key").distinct(), [desc("key")], count)
    assert_rows_equal(
        ranked_df, [(200 - rank, rank) for rank in range(1, min(count, 200) + 1)]
    )


def test_only_new_dimension_members_get_surrogate_keys(table):
    dimension_df = table([(9, "a"), (4, None), (5, "a")], "id bigint, name string")
    batch_df = table(
        [(1, "c"), (2, None), (3, "b"), (4, "c"), (5, "a")], "seq int, name string"
    )
    new_members_df = find_new_members(dimension_df, batch_df, ["name"], "seq", "id")
    assert_rows_equal(new_members_df, [(10, "c"), (11, "b")])
    assert find_new_members(
        dimension_df.union(new_members_df), batch_df, ["name"], "seq", "id"
    ).isEmpty()


def test_prefilter_dimension_broadcasts_small_batch(spark, table):
    dimension_df = spark.range(3_000_000).selectExpr("id", "nullif(id, 7) AS code")
    filtered_df = prefilter_dimension(
        dimension_df, table([(5,), (None,), (-1,)], "code bigint"), ["code"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, [(5, 5), (7, None)])


def test_seeded_sampler_raises_without_candidates(table):
    with pytest.raises(ValueError, match="no name"):
        SeededSampler(table([(1, None)], "id int, name string"), "name", "id", seed=1)
