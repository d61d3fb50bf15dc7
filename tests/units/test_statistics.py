"""Tests for column operators and descriptive statistics."""

import math

import numpy as np
import pytest

from kerbline.operators import columns, frequencies, statistics
from kerbline.sources.tables import literal_table
from tests.support import NAN, assert_rows_equal


def test_require_columns_reports_all_missing_columns(table):
    with pytest.raises(columns.MissingColumnsError, match="b, C") as exc_info:
        columns.require_columns(table([], "a int, c int"), ["a", "b", "C"])
    assert exc_info.value.missing == ["b", "C"]


def test_only_all_zero_columns_are_pruned(table):
    schema = "`a.b` double, with_null int, with_nan double, text string, kept int"
    df = table([(0.0, 0, 0.0, "0", 0), (-0.0, None, NAN, "0", 0)], schema)
    pruned_df, zero_counts = columns.prune_zero_columns(df, keep=["kept"])
    assert pruned_df.columns == df.columns[1:] and list(zero_counts.values()) == [
        2,
        1,
        1,
        0,
        2,
    ]


def test_duplicate_detection_distinguishes_null_positions(table):
    rows = [
        (1, "a", None, NAN),
        (2, None, "a", None),
        (3, "a", None, None),
        (4, "a", "", None),
        (5, "a", None, None),
    ]
    df = table(rows, "seq int, x string, y string, z double")
    assert_rows_equal(
        frequencies.find_duplicate_rows(df, "seq"), [(3, 1, 3), (5, 1, 3)]
    )
    assert frequencies.count_duplicates(df.select("x", "y")) == 2


def test_quartiles_are_exact_for_long_tailed_tied_and_sparse_columns(huge):
    rng, row_count = np.random.default_rng(4), 20_002
    samples = {
        "long_tail": rng.lognormal(0, 3, row_count),
        "hot_value": np.where(
            rng.random(row_count) < 1 / 3, 0.0, rng.normal(size=row_count)
        ),
        "two_values": np.arange(row_count) % 2 * 10.0,
        "few": np.array([1, 2, 3, 10] + [NAN] * (row_count - 4)),
    }
    df = literal_table(
        huge, zip(*samples.values()), ", ".join(f"{name} double" for name in samples)
    )
    non_nan_samples = {
        name: values[~np.isnan(values)] for name, values in samples.items()
    }
    expected = [
        (
            name,
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, values in non_nan_samples.items()
    ]
    assert_rows_equal(statistics.describe_numeric_columns(df, list(samples)), expected)


def test_histogram_bin_edges(table):
    def get_bin_counts(*values: float | None) -> list[int]:
        return [
            row.n
            for row in sorted(
                statistics.histogram(table(zip(values), "x double"), "x").collect()
            )
        ]

    assert get_bin_counts(0, 21, 70, None, NAN, math.inf) == [
        1,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert get_bin_counts(50, 50) == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


def test_correlations_exclude_missing_values_pairwise(table):
    df = table(
        [(1, 3.0, 0.1), (2, 2.0, 0.1), (3, NAN, 0.1)], "a int, b double, flat double"
    )
    actual = {
        row[:2]: row[2:] for row in statistics.correlations(df, df.columns).collect()
    }
    assert (
        actual["b", "a"] == (2, pytest.approx(-1))
        and actual["a", "a"] == (3, 1)
        and actual["a", "flat"] == (3, None)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 3.0), (2, 2.5), (3, NAN), (None, math.inf), (7, -1.0)]]
)
def test_single_pass_aggregates_match_standalone_results(table, rows):
    df = table(rows, "a int, b double")
    correlations, bounds = df.agg(
        statistics.correlations_agg(df.columns), statistics.finite_range("b")
    ).first()
    assert_rows_equal(correlations, statistics.correlations(df, df.columns))
    assert_rows_equal(
        statistics.histogram(df, "b", bounds=bounds), statistics.histogram(df, "b")
    )
