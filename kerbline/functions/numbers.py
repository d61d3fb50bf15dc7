"""Numeric conversions, null-safe sums and deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    md5,
    nanvl,
    substring,
    when,
)

from kerbline.functions import ColumnOrName, as_column


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def coerce_int(value: ColumnOrName, default: int = 0) -> Column:
    """Cast a boolean, number or numeric string to an integer, using `default` for null or non-numeric input."""
    return coalesce(as_column(value).try_cast("double").try_cast("int"), lit(default))


def flag_to_boolean(flag: ColumnOrName) -> Column:
    """Map 1 to true, 0 to false and anything else to null."""
    flag = as_column(flag)
    return when(flag.isin(0, 1), flag == 1)


def total(number: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(number), lit(0))


def seeded_digest(key: ColumnOrName, seed: int) -> Column:
    """Return the hex MD5 of `<seed>:<key>`, a pseudorandom value that is stable across partitioning and retries."""
    return md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))


def seeded_choice(key: ColumnOrName, seed: int, num_choices: int) -> Column:
    """Hash a key to an integer in [0, `num_choices`) using the first 32 bits of its seeded digest."""
    return (
        conv(substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("bigint")
        % num_choices
    )
