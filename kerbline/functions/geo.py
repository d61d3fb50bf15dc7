"""Planar (equirectangular) geometry in degrees, accurate for the short distances between a point and its road.

A way's geometry is an array of (lat, lon) vertices. Longitudes do not wrap around at the antimeridian.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    col,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sqrt,
    struct,
    try_divide,
)

from kerbline.functions import ColumnOrName, as_column

METRES_PER_DEGREE = 111195.0
MAX_LATITUDE = 85.0
MAX_LONGITUDE = 180.0

Position = tuple[ColumnOrName, ColumnOrName]


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are non-null and within bounds. Supports predicate pushdown to the Parquet scan."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & latitude.between(-MAX_LATITUDE, MAX_LATITUDE)
        & longitude.between(-MAX_LONGITUDE, MAX_LONGITUDE)
    )


def filter_valid_vertices(geometry: ColumnOrName = "geometry") -> Column:
    """Return the vertices with valid coordinates, preserving their order."""
    return F.filter(
        geometry,
        lambda vertex: (F.abs(vertex["lat"]) <= MAX_LATITUDE)
        & (F.abs(vertex["lon"]) <= MAX_LONGITUDE),
    )


def vertices_to_segments(vertices: ColumnOrName) -> Column:
    """Pair consecutive vertices as (lat1, lon1, lat2, lon2). A single vertex yields a zero-length segment."""
    num_vertices = array_size(vertices)
    num_segments = greatest(num_vertices - 1, lit(1))
    starts = F.slice(vertices, 1, num_segments)
    ends = F.slice(vertices, -num_segments, num_segments)
    return arrays_zip(starts["lat"], starts["lon"], ends["lat"], ends["lon"]).cast(
        "array<struct<lat1: double, lon1: double, lat2: double, lon2: double>>"
    )


def segment_length_m(segment: ColumnOrName) -> Column:
    """Return the length in metres of a segment from `vertices_to_segments`."""
    lat1, lon1, lat2, lon2 = (
        as_column(segment)[name] for name in ("lat1", "lon1", "lat2", "lon2")
    )
    return (
        hypot(lat2 - lat1, (lon2 - lon1) * longitude_scale((lat1 + lat2) / 2))
        * METRES_PER_DEGREE
    )


def length_m(vertices: ColumnOrName) -> Column:
    """Return the length of a polyline in metres, or 0 if it has fewer than two vertices."""
    total_m = aggregate(
        vertices_to_segments(vertices),
        lit(0.0),
        lambda acc, segment: acc + segment_length_m(segment),
    )
    return coalesce(total_m, lit(0.0))


def interpolate_vertex(segment: ColumnOrName, fraction: Column) -> Column:
    """Linearly interpolate the (lat, lon) at `fraction` of the way from a segment's start to its end."""
    segment = as_column(segment)
    endpoints = {
        axis: (segment[f"{axis}1"], segment[f"{axis}2"]) for axis in ("lat", "lon")
    }
    return struct(
        *(
            (start + (end - start) * fraction).alias(axis)
            for axis, (start, end) in endpoints.items()
        )
    )


def clamped_fraction(numerator: Column, denominator: Column, default: float) -> Column:
    """Return `numerator / denominator` clamped to [0, 1], using `default` if the denominator is 0."""
    return least(
        greatest(coalesce(try_divide(numerator, denominator), lit(default)), lit(0.0)),
        lit(1.0),
    )


def longitude_scale(latitude: ColumnOrName = "latitude") -> Column:
    """Return the length of a degree of longitude at `latitude`, relative to its length at the equator."""
    return cos(radians(latitude))


def distance_to_segment_m(
    point: Position, start: Position, end: Position, scale: ColumnOrName
) -> Column:
    """Return the shortest distance in metres from a point to a segment. Positions are (latitude, longitude).

    `scale` is the point's `longitude_scale`. In a join, precompute it once per point rather than once per pair.
    """
    lat, lon, lat1, lon1, lat2, lon2, scale = map(
        as_column, (*point, *start, *end, scale)
    )
    x1, y1 = (lon1 - lon) * scale, lat1 - lat
    dx, dy = (lon2 - lon1) * scale, lat2 - lat1
    fraction = clamped_fraction(-(x1 * dx + y1 * dy), dx * dx + dy * dy, 0.0)
    return (
        sqrt((x1 + fraction * dx) ** 2 + (y1 + fraction * dy) ** 2) * METRES_PER_DEGREE
    )


def grid_cell_columns(cells_per_degree: float) -> dict[str, Column]:
    """Return `cell_lat` and `cell_lon` expressions for `withColumns`. Assumes valid `latitude` and `longitude`."""
    return {
        "cell_lat": floor(col("latitude") * cells_per_degree),
        "cell_lon": floor(col("longitude") * cells_per_degree),
    }
