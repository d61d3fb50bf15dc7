"""Factories for individual input rows, used in small handwritten test cases."""

from kerbline.fields import LABEL_COLUMNS


def make_accident(seq: int, **overrides) -> dict:
    defaults = {
        "crash_date": "2023-07-09 13:05:00",
        "crash_hour": 13,
        "crash_day_of_week": 1,
        "num_units": 2,
    }
    return {
        "seq": seq,
        **defaults,
        **dict.fromkeys(LABEL_COLUMNS, "fatal"),
        **overrides,
    }


def way(way_id: int, name: str | None, latitude: float, *longitudes: float) -> dict:
    geometry = [{"lat": latitude, "lon": longitude} for longitude in longitudes]
    return {
        "way_id": way_id,
        "geometry": geometry,
        "tags": {"highway": "primary", "name": name, "maxspeed": "50"},
    }


def make_point(
    point_id: int,
    name: str | None,
    latitude: float | None = None,
    longitude: float | None = None,
) -> dict:
    return {
        "point_id": point_id,
        "road_name": name,
        "latitude": latitude,
        "longitude": longitude,
    }
