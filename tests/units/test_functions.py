"""Unit tests for column expressions using hand-picked inputs."""

import calendar
from datetime import datetime

import pytest
from pyspark.sql.functions import format_string, lit

from kerbline.functions import csv_fields, geo, numbers, tags, text, times
from tests.support import NAN

TEXT_CASES = {
    text.clean_label: {
        " rain\t": "RAIN",
        "\xa0a  b\u3000": "A  B",
        "fría": "FRÍA",
        "é": "É",
        "~x~": "~X~",
        "\u200bx": "\u200bX",
        "straße": "STRASSE",
        None: "NAN",
        "": None,
        " \u2003\n": None,
    },
    text.known_label: {"fog": "FOG", " nan": None, None: None, " ": None},
    text.is_severe: {
        " fatal\xa0": True,
        "Serious": True,
        "MINOR": False,
        "": False,
        None: False,
    },
    text.fold_name: {
        "Avenida Peñón": "avenida penon",
        "Łęgo": "łego",
        "ﬁn": "fin",
        "№\xa01 ": "No 1 ",
        None: None,
    },
    text.name_key: {" Vi\u0301a\t\xa0Ñu ": "via nu", "\u2028": None, None: None},
    times.parse_timestamp: {
        "2023-07-29 13:00:00": datetime(2023, 7, 29, 13),
        "07/29/2023 01:02:03 PM": datetime(2023, 7, 29, 13, 2, 3),
        "1/2/2023 12:00:00 AM": datetime(2023, 1, 2, 0),
        "12/12/2012 12:12:12 PM": datetime(2012, 12, 12, 12, 12, 12),
        "3/12/2023 2:30:00 AM": datetime(2023, 3, 12, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        **dict.fromkeys(
            [
                "2/30/2023 1:00:00 PM",
                "13/1/2023 1:00:00 PM",
                "1/1/2023 0:00:00 AM",
                "1/1/2023 1:00:00 pm",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-02-29 01:00:00",
                "2023-01-01 24:00:00",
                "2023-01-01 01:00:60",
                "2023-01-01T01:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-01-01 01:00:00\n",
                "0000-01-01 00:00:00",
                "2023-1-1 01:00:00",
                "2023-01-01",
            ]
        ),
        **dict.fromkeys(["junk", "", None]),
    },
    tags.speed_kmh: {
        **{
            "30 mph": 48.3,
            "25 MPH": 40.2,
            "35mph": 56.3,
            "50 mph": 80.5,
            "150 mph": 241.4,
        },
        **{
            "50;70": 50,
            "7.5": 7,
            "-5": 5,
            "1" + "0" * 40: 1e40,
            "none": None,
            "mph": None,
            "٥٠": None,
            None: None,
        },
    },
    tags.speed_token: {
        "30 mph": 30,
        "a 7.5\xa020": 20,
        "35mph": None,
        "50;70": None,
        "": None,
        None: None,
    },
    tags.yes_flag: {"yes": 1, "Yes": 0, "yes ": 0, "no": 0, None: 0},
    tags.yes_no_flag: {"yes": 1, "no": 0, "-1": None, None: None},
    numbers.coerce_int: {"1": 1, "2.9": 2, "x": 0, "1e99": 0, None: 0},
    csv_fields.whole_number: {
        "2": 2,
        "-1": -1,
        "2.0": 2,
        "2.5": None,
        " 2": None,
        "2147483648": None,
        "two": None,
    },
    csv_fields.field_value: {
        '"a ""b"""': 'a "b"',
        " NA": " NA",
        "NA": None,
        '"N/A"': None,
        '""': None,
        "": None,
    },
    csv_fields.split_line: {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c': ['"a,b"', '""', "c"],
        '"' + 'x""' * 20_000 + '"': ['"' + 'x""' * 20_000 + '"'],
        **dict.fromkeys(['a,"b', 'a"b', '"a"b', ' "a"']),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(table, function):
    cases = TEXT_CASES[function]
    assert (
        dict(
            table(zip(cases), "given string")
            .select("given", function("given"))
            .collect()
        )
        == cases
    )


def test_timestamp_functions_accept_only_valid_calendar_dates(table):
    years = [1, 4, 100, 400, 1900, 2000, 2012, 2023, 2024, 2100, 9996]
    candidates = [
        (year, month, day) for year in years for month in range(14) for day in range(33)
    ]
    timestamps_df = table(candidates, "y int, m int, d int").select(
        times.parse_timestamp(
            format_string("%04d-%02d-%02d 21:00:00", "y", "m", "d")
        ).alias("dashed"),
        times.parse_timestamp(
            format_string("%d/%d/%04d 9:00:00 PM", "m", "d", "y")
        ).alias("slashed"),
        times.try_make_hour_timestamp("y", "m", "d", lit(21)).alias("built"),
    )
    for (year, month, day), row in zip(
        candidates, timestamps_df.collect(), strict=True
    ):
        is_valid_date = (
            1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]
        )
        assert set(row) == {datetime(year, month, day, 21) if is_valid_date else None}


def test_try_make_hour_timestamp_returns_null_for_invalid_parts(table):
    parts = [
        (2024, 2, 29, 23),
        (2023, 2, 29, 1),
        (2023, 1, 1, 24),
        (10_000, 1, 1, 1),
        (0, 1, 1, 1),
        (2023, None, 1, 1),
    ]
    result_df = table(parts, "y int, m int, d int, h int").select(
        times.try_make_hour_timestamp("y", "m", "d", "h")
    )
    assert [row[0] for row in result_df.collect()] == [
        datetime(2024, 2, 29, 23),
        *[None] * 5,
    ]


def test_speed_band_upper_bounds_are_inclusive(table):
    bands_df = table(zip([30.0, 30.1, 60.0, 60.1, NAN, None]), "kmh double").select(
        tags.speed_band("kmh")
    )
    assert [row[0] for row in bands_df.collect()] == [
        "low",
        "medium",
        "medium",
        "high",
        None,
        None,
    ]


def test_seeded_choice_is_uniform_and_depends_on_seed(spark):
    counts = (
        spark.range(20_000)
        .groupBy(*(numbers.seeded_choice("id", seed, 3) for seed in (1, 2)))
        .count()
        .collect()
    )
    assert [row["count"] for row in counts] == pytest.approx([20_000 / 9] * 9, rel=0.1)


@pytest.mark.parametrize(
    "start, end, degrees",
    [
        ((60.001, 9), (60.001, 11), 0.001),
        ((60, 10.004), (60, 11), 0.002),
        ((59.997, 10), (59.997, 10), 0.003),
    ],
    ids=["beside the middle", "beyond an end", "a single vertex"],
)
def test_distance_to_segment(spark, start, end, degrees):
    positions = [
        tuple(lit(float(coord)) for coord in point) for point in ((60, 10), start, end)
    ]
    distance = geo.distance_to_segment_m(*positions, geo.longitude_scale(lit(60)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        degrees * geo.METRES_PER_DEGREE
    )
