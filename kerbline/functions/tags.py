"""Parsing of the free-text tags on OpenStreetMap ways."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    nullif,
    regexp_extract,
    try_element_at,
    when,
)

from kerbline.functions import ColumnOrName, as_column
from kerbline.functions.text import WHITESPACE

KM_PER_MILE = Decimal("1.609")


def tag(key: str, tags: ColumnOrName = "tags") -> Column:
    """Look up a tag by exact key, returning null if it is absent."""
    return try_element_at(tags, lit(key))


def extract_tags(keys: Iterable[str], tags: ColumnOrName = "tags") -> list[Column]:
    """Return one column per tag, aliased to its key."""
    return [tag(key, tags).alias(key) for key in keys]


def speed_kmh(text: ColumnOrName) -> Column:
    """Parse the first digit sequence as km/h. If the text contains mph, convert and round to one decimal place.

    The conversion uses decimal arithmetic to guarantee half-up rounding.
    """
    digits = nullif(regexp_extract(text, "[0-9]+", 0), lit(""))
    speed = digits.cast("double")
    converted_kmh = F.round(
        digits.try_cast("decimal(30,0)") * lit(KM_PER_MILE), 1
    ).cast("double")
    is_mph = as_column(text).rlike("(?i)mph")
    return when(is_mph, coalesce(converted_kmh, speed * float(KM_PER_MILE))).otherwise(
        speed
    )


def speed_token(text: ColumnOrName) -> Column:
    """Parse the first whitespace-delimited, all-digit token as a number, without unit conversion."""
    token = regexp_extract(text, f"(?<![^{WHITESPACE}])[0-9]++(?![^{WHITESPACE}])", 0)
    return nullif(token, lit("")).cast("double")


def speed_band(kmh: ColumnOrName) -> Column:
    """Bucket a speed as `low` (up to 30 km/h), `medium` (up to 60) or `high`. Return null for a missing speed."""
    kmh = as_column(kmh)
    return (
        when(kmh <= 30, "low")
        .when(kmh <= 60, "medium")
        .when(~isnan(kmh) & (kmh > 60), "high")
    )


def yes_flag(text: ColumnOrName) -> Column:
    """Return 1 for exactly `yes` and 0 for anything else, including null."""
    return as_column(text).eqNullSafe("yes").cast("int")


def yes_no_flag(text: ColumnOrName) -> Column:
    """Return 1 for exactly `yes`, 0 for exactly `no` and null otherwise."""
    text = as_column(text)
    return when(text == "yes", 1).when(text == "no", 0)
