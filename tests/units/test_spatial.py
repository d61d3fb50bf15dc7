"""Tests that the grid index returns the same results as a brute-force search over all point-segment pairs."""

import math
import random
from itertools import pairwise

import pytest

from kerbline.operators.spatial import WayIndex, explode_to_cells, explode_way_segments
from kerbline.sources.tables import literal_table
from tests.support import assert_rows_equal

WAYS_SCHEMA = "way_id bigint, geometry array<struct<lat: double, lon: double>>"
POINTS_SCHEMA = "latitude double, longitude double"


def distance_to_line_m(point: tuple, line: list[tuple]) -> float:
    projected = [
        complex((lon - point[1]) * math.cos(math.radians(point[0])), lat - point[0])
        for lat, lon in line
    ]
    closest = [
        start + (end - start) * min(max((-start / (end - start)).real, 0), 1)
        for start, end in pairwise(projected)
    ]
    return 111_195 * min(map(abs, closest + projected))


@pytest.mark.parametrize(
    "session, radius_m", [("spark", 51), ("huge", 51), ("spark", 8), ("spark", 400)]
)
def test_way_index_matches_brute_force_at_equator_and_near_poles(
    request, session, radius_m
):
    session = request.getfixturevalue(session)
    rng = random.Random(3)

    def jitter(centre: tuple, degrees: float) -> tuple:
        return tuple(coord + rng.uniform(-degrees, degrees) for coord in centre)

    centres = [(0, 0), (42, -47), (84.9, 179.9), (-84.9, -10)]
    shapes = [(1, 0.005), (2, 0.08), (4, 0.005)] * 4
    lines = [
        [jitter(centre, degrees) for _ in range(count)]
        for centre in centres
        for count, degrees in shapes
    ]
    points = [jitter(centre, 0.005) for centre in centres for _ in range(100)]
    pairs = [
        (*point, way_id, distance_to_line_m(point, line))
        for point in points
        for way_id, line in enumerate(lines)
    ]
    pairs = [
        (*pair[:3], 0.0 if pair[3] < 0.01 else pair[3])
        for pair in pairs
        if pair[3] <= radius_m
    ]

    index = WayIndex(
        literal_table(session, enumerate(lines), WAYS_SCHEMA), radius_m, every_way=True
    )
    points_df = literal_table(session, points * 2, POINTS_SCHEMA)
    assert_rows_equal(index.within(points_df), pairs)
    assert_rows_equal(
        index.first(points_df),
        {pair[:2]: pair[:3] for pair in reversed(pairs)}.values(),
    )
    farthest_first = sorted(pairs, key=lambda pair: -pair[3])
    assert_rows_equal(
        index.nearest(points_df), {pair[:2]: pair for pair in farthest_first}.values()
    )


def test_nearest_breaks_ties_within_one_millimetre_by_lowest_way_id(table):
    distances = {1: 10.0015, 2: 10.0009, 3: 10.0}
    ways_df = table(
        [
            (way_id, [(distance / 111_195, 0.0)])
            for way_id, distance in distances.items()
        ],
        WAYS_SCHEMA,
    )
    assert_rows_equal(
        WayIndex(ways_df, 51).nearest(table([(0.0, 0.0), (-0.0, 0.0)], POINTS_SCHEMA)),
        [(0.0, 0.0, 2, 10.0009)],
    )


def test_diagonal_segment_cell_count_scales_with_length_not_bounding_box(table):
    cells_df = explode_to_cells(
        explode_way_segments(table([(1, [(0.0, 0.0), (1.0, 1.0)])], WAYS_SCHEMA)), 51
    )
    assert 545 < cells_df.count() < 4 * 545


def test_negative_radius_raises(table):
    with pytest.raises(ValueError, match="radius"):
        WayIndex(table([], WAYS_SCHEMA), -1)
