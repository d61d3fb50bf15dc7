"""Spatial joins between points (`latitude`, `longitude`) and ways (`way_id`, `geometry`) within a radius.

Each way segment is indexed under every grid cell within the radius of it, so a point finds its
candidates through an equi-join on its own cell. Points are deduplicated by location before the lookup.
"""

from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    when,
)

from kerbline.functions import geo
from kerbline.operators.joins import JoinType, skew_join
from kerbline.operators.staging import (
    is_broadcastable,
    is_safely_broadcastable,
    materialize,
    repartition_if_small,
)

LOCATION_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_lat", "cell_lon")

_ENDPOINT_COLUMNS = ("lat1", "lon1", "lat2", "lon2")
_RADII_PER_CELL = 4
_MIN_CELL_M = 100.0
_TIE_TOLERANCE_M = 0.001
_ZERO_TOLERANCE_M = 0.01


def explode_way_segments(
    ways: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per segment between valid vertices, with `way_id`, `extra_columns` and both endpoints."""
    lines_df = repartition_if_small(ways, "way_id").withColumn(
        "geometry", geo.filter_valid_vertices()
    )
    return lines_df.select(
        "way_id", *extra_columns, inline(geo.vertices_to_segments("geometry"))
    )


def search_cell_id(radius_m: float) -> Column:
    """Return the ID of the cell containing a valid `latitude` and `longitude`, in the grid for the given radius."""
    return _encode_cell_id(*geo.grid_cell_columns(_cells_per_degree(radius_m)).values())


def forward_neighbour_cells(cell_column: str) -> Column:
    """Return the four of a cell's eight neighbours that have higher IDs, so each adjacent pair is listed once."""
    offsets = [(0, 1), (1, -1), (1, 0), (1, 1)]
    return array(
        *(
            col(cell_column) + _encode_cell_id(lit(d_row).cast("bigint"), lit(d_col))
            for d_row, d_col in offsets
        )
    )


def explode_to_cells(segments_df: DataFrame, radius_m: float) -> DataFrame:
    """Explode each segment into one row per `cell` that may contain a location within the radius of it.

    The segment is clipped to the part near each grid row, so the number of cells grows with
    the segment's length rather than with the area of its bounding box.
    """
    if radius_m < 0:
        raise ValueError("the radius must not be negative")
    cells_per_degree = _cells_per_degree(radius_m)
    radius_deg = (radius_m + _ZERO_TOLERANCE_M) / geo.METRES_PER_DEGREE
    lat1, lon1, lat2, lon2, row, column = map(
        col, (*_ENDPOINT_COLUMNS, "_row", "_column")
    )

    def explode_cell_range(
        start: Column, end: Column, margin: Column | float
    ) -> Column:
        low = least(start, end) - margin
        high = greatest(start, end) + margin
        return explode(
            sequence(floor(low * cells_per_degree), floor(high * cells_per_degree))
        )

    south = row / cells_per_degree
    north = (row + 1) / cells_per_degree
    max_abs_lat = least(greatest(F.abs(south), F.abs(north)), lit(geo.MAX_LATITUDE))
    delta_lon, delta_lat = lon2 - lon1, lat2 - lat1
    lon_range = {
        "_enters": lon1
        + delta_lon * geo.clamped_fraction(south - radius_deg - lat1, delta_lat, 0.0),
        "_leaves": lon1
        + delta_lon * geo.clamped_fraction(north + radius_deg - lat1, delta_lat, 1.0),
        "_margin": radius_deg / geo.longitude_scale(max_abs_lat),
    }
    return (
        segments_df.withColumn("_row", explode_cell_range(lat1, lat2, radius_deg))
        .withColumns(lon_range)
        .withColumn("_column", explode_cell_range(*map(col, lon_range)))
        .select(*segments_df.columns, _encode_cell_id(row, column).alias("cell"))
    )


class WayIndex:
    """A grid index of way segments that can be queried with any number of point tables.

    Queries return rows per location (`latitude`, `longitude`); `join_way_matches` joins them back to the points.
    Duplicate segments are kept only for their lowest `way_id`, since the others can never be the first or
    nearest match. Set `every_way` to keep them all.
    """

    def __init__(self, ways: DataFrame, radius_m: float, every_way: bool = False):
        self._segments = explode_way_segments(ways)
        self._cells = explode_to_cells(self._segments, radius_m)
        self._every_way = every_way
        self._is_stored = False
        self._radius_m = radius_m

    def store(self) -> Self:
        """Materialize the index, which is worthwhile if it is queried more than once."""
        if not self._is_stored:
            self._cells, self._is_stored = (
                materialize(self._without_copies(self._cells)),
                True,
            )
        return self

    def within(self, points_df: DataFrame) -> DataFrame:
        """Return every `way_id` within the radius of each location, with its minimum `distance_m`."""
        grouped = self._near_segments(points_df).groupBy(
            *LOCATION_COLUMNS, "cell", "way_id"
        )
        return materialize(
            grouped.agg(_snap_to_zero(F.min("distance_m")).alias("distance_m")).drop(
                "cell"
            )
        )

    def first(self, points_df: DataFrame) -> DataFrame:
        """Return the lowest `way_id` within the radius of each location."""
        grouped = self._near_segments(points_df).groupBy(*LOCATION_COLUMNS, "cell")
        return materialize(grouped.agg(F.min("way_id").alias("way_id")).drop("cell"))

    def nearest(
        self, points_df: DataFrame, aggregates: Sequence[Column] = ()
    ) -> DataFrame:
        """Return each location's nearest `way_id` and its `distance_m`. Ties within 1 mm go to the lowest ID.

        `aggregates` are computed over the points at each location and included in the result, which saves a join.
        """
        ordered_window = Window.partitionBy(*LOCATION_COLUMNS, "cell").orderBy(
            "way_id", "distance_m"
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return materialize(
            self._near_segments(points_df, aggregates)
            .withColumn("_least", F.min("distance_m").over(unbounded_window))
            .filter(col("distance_m") <= col("_least") + _TIE_TOLERANCE_M)
            .withColumn("_place", row_number().over(ordered_window))
            .filter("_place = 1")
            .withColumn("distance_m", _snap_to_zero(col("distance_m")))
            .drop("cell", "_least", "_place")
        )

    def _near_segments(
        self, points_df: DataFrame, aggregates: Sequence[Column] = ()
    ) -> DataFrame:
        """Return one row per location and segment within the radius. Also group by `cell` to reuse the join's shuffle."""
        valid_df = points_df.filter(geo.is_valid_coordinate())
        locations_df = (
            valid_df.groupBy(*LOCATION_COLUMNS).agg(*aggregates)
            if aggregates
            else valid_df.select(*LOCATION_COLUMNS).distinct()
        )
        if not is_safely_broadcastable(locations_df):
            locations_df = materialize(locations_df)
        indexed_df = locations_df.withColumns(
            {"cell": search_cell_id(self._radius_m), "_scale": geo.longitude_scale()}
        )
        candidates_df = self._candidates(indexed_df)
        distance = geo.distance_to_segment_m(
            LOCATION_COLUMNS, _ENDPOINT_COLUMNS[:2], _ENDPOINT_COLUMNS[2:], "_scale"
        )
        distances_df = candidates_df.select(
            *locations_df.columns, "cell", "way_id", distance.alias("distance_m")
        )
        return distances_df.filter(col("distance_m") <= self._radius_m)

    def _candidates(self, locations_df: DataFrame) -> DataFrame:
        """Join each location to the segments indexed under its cell."""
        if is_broadcastable(locations_df):
            return broadcast(locations_df).join(
                self._segments_in(locations_df.select("cell")), "cell"
            )
        join = partial(
            skew_join,
            locations_df,
            on=["cell"],
            left_id=LOCATION_COLUMNS,
            right_id=["way_id", *_ENDPOINT_COLUMNS],
        )
        if self._is_stored:
            return join(self._cells)
        occupied_cells_df = materialize(locations_df.select("cell").distinct())
        if is_safely_broadcastable(occupied_cells_df):
            return join(materialize(self._segments_in(occupied_cells_df)))
        # Deduplicate segments before exploding them to cells, so the exploded rows are shuffled only once.
        segments_df = explode_to_cells(
            self._without_copies(self._segments), self._radius_m
        )
        if is_broadcastable(occupied_cells_df):
            segments_df = segments_df.join(broadcast(occupied_cells_df), "cell", "semi")
        # Spark's size estimate ignores the explode, so materialize to get the actual size before it can broadcast.
        return (
            join(materialize(segments_df))
            if is_broadcastable(segments_df)
            else join(segments_df, right_keys_like=self._cells)
        )

    def _segments_in(self, cells_df: DataFrame) -> DataFrame:
        """Return a superset of the segments in a small set of cells, without shuffling the rest of the index."""
        if self._is_stored:
            return self._cells
        return self._without_copies(
            self._cells.join(broadcast(cells_df), "cell", "semi")
        )

    def _without_copies(self, segments_df: DataFrame) -> DataFrame:
        if self._every_way:
            return segments_df
        return segments_df.groupBy(*segments_df.drop("way_id").columns).agg(
            F.min("way_id").alias("way_id")
        )


def join_way_matches(
    points_df: DataFrame,
    point_id: Sequence[str],
    matches_df: DataFrame,
    ways: DataFrame,
    how: JoinType = "left",
) -> DataFrame:
    """Join the points to the matches for their locations, including all `ways` columns of the matched ways.

    A left join expects at most one way per location; an inner join allows any number.
    """
    enriched_df = skew_join(matches_df, ways, ["way_id"], left_id=LOCATION_COLUMNS)
    return skew_join(
        points_df,
        enriched_df,
        LOCATION_COLUMNS,
        how,
        left_id=point_id,
        right_id=["way_id"] if how == "inner" else (),
    )


def _cells_per_degree(radius_m: float) -> float:
    """Return the grid resolution for a radius. Finer cells replicate more segments; coarser ones test more pairs."""
    return geo.METRES_PER_DEGREE / max(_RADII_PER_CELL * radius_m, _MIN_CELL_M)


def _encode_cell_id(row: Column, column: Column) -> Column:
    return shiftleft(row, 32) + column


def _snap_to_zero(distance: Column) -> Column:
    return when(distance < _ZERO_TOLERANCE_M, 0.0).otherwise(distance)
