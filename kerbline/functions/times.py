"""Date and time expressions. All results are timezone-naive, so time zones and daylight saving do not affect them.

Inputs are validated up front. Spark's `try_` functions throw and catch an exception for each invalid value,
which costs as much as parsing hundreds of valid ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    last_day,
    lit,
    make_date,
    make_timestamp_ntz,
    substring,
    substring_index,
    when,
)

from kerbline.fields import DATE_PART_COLUMNS
from kerbline.functions import ColumnOrName, as_column

_YEAR_PATTERN = r"(?!0000)\d{4}"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:0[48]|[2468][048]|[13579][26])00"
)

# (year, month, day) patterns that together match all valid calendar dates.
_VALID_DATE_PATTERNS = (
    (_YEAR_PATTERN, "0?[1-9]|1[0-2]", r"0?[1-9]|1\d|2[0-8]"),
    (_YEAR_PATTERN, "0?[13-9]|1[0-2]", "29|30"),
    (_YEAR_PATTERN, "0?[13578]|1[02]", "31"),
    (_LEAP_YEAR_PATTERN, "0?2", "29"),
)
_DASHED_DATE_PATTERN = "|".join(
    f"(?:{year})-(?:{month})-(?:{day})" for year, month, day in _VALID_DATE_PATTERNS
)
_SLASHED_DATE_PATTERN = "|".join(
    f"(?:{month})/(?:{day})/(?:{year})" for year, month, day in _VALID_DATE_PATTERNS
)
_TIMESTAMP_24H_PATTERN = rf"\A(?=\d{{4}}-\d\d-\d\d)(?:{_DASHED_DATE_PATTERN}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_TIMESTAMP_12H_PATTERN = (
    rf"\A(?:{_SLASHED_DATE_PATTERN}) (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Read `2023-07-09 13:05:00` or `7/9/2023 1:05:00 PM`; other text and impossible times give null.

    Spark's pattern parser either raises on bad text or goes through the session's time zone, so the
    form is checked first and the parts are then cut out of the text.
    """
    text = as_column(text)
    month, day = (
        substring_index(substring_index(text, "/", position), "/", -1)
        for position in (1, 2)
    )
    year = _substring_from_end(substring_index(text, " ", 1), 4, 4)
    hour, minute, second = (
        _substring_from_end(text, offset, 2).cast("int") for offset in (11, 8, 5)
    )
    hour_of_day = hour % 12 + when(text.endswith("PM"), 12).otherwise(0)
    parsed_12h = make_timestamp_ntz(
        *(part.cast("int") for part in (year, month, day)), hour_of_day, minute, second
    )
    return when(text.rlike(_TIMESTAMP_12H_PATTERN), parsed_12h).when(
        text.rlike(_TIMESTAMP_24H_PATTERN), text.cast("timestamp_ntz")
    )


def extract_date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return year, month and day expressions keyed by `DATE_PART_COLUMNS`, for use with `withColumns`."""
    return dict(
        zip(
            DATE_PART_COLUMNS,
            (F.year(timestamp), F.month(timestamp), dayofmonth(timestamp)),
        )
    )


def is_valid_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Check whether the parts form a valid date in the years 1 to 9999. Never returns null."""
    year, month, day = map(as_column, (year, month, day))
    is_valid_day = (day <= 28) | (
        day <= dayofmonth(last_day(make_date(year, month, lit(1))))
    )
    return when(
        year.between(1, 9999) & month.between(1, 12) & (day >= 1), is_valid_day
    ).otherwise(False)


def try_make_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Build a date from its parts, returning null if it is invalid."""
    return when(is_valid_date(year, month, day), make_date(year, month, day))


def try_make_hour_timestamp(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, hour: ColumnOrName
) -> Column:
    """Build a timestamp at the start of the hour. Return null if the date is invalid or the hour is outside 0-23."""
    return when(
        is_valid_date(year, month, day), _make_hour_timestamp(year, month, day, hour)
    )


def truncate_and_set_hour(timestamp: ColumnOrName, hour: ColumnOrName) -> Column:
    """Truncate a timestamp to the day and set its hour. Return null if the hour is outside 0-23."""
    return _make_hour_timestamp(*extract_date_parts(timestamp).values(), hour)


def time_band(hour: ColumnOrName) -> Column:
    """Bucket an hour into one of four six-hour bands, or `unknown` if it is null or out of range."""
    hour = as_column(hour)
    return (
        when(hour.between(0, 5), "night")
        .when(hour.between(6, 11), "morning")
        .when(hour.between(12, 17), "afternoon")
        .when(hour.between(18, 23), "evening")
        .otherwise("unknown")
    )


def _make_hour_timestamp(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, hour: ColumnOrName
) -> Column:
    return when(
        as_column(hour).between(0, 23),
        make_timestamp_ntz(year, month, day, hour, lit(0), lit(0)),
    )


def _substring_from_end(ascii_text: Column, offset: int, length: int) -> Column:
    """Return the substring starting `offset` bytes from the end. Byte indexing is O(1); character indexing is O(n)."""
    return substring(ascii_text.cast("binary"), -offset, length).cast("string")
