"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and requires the same header in all files. Each delivery
has its own header and malformed lines must be detected, so lines are split with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from kerbline.functions import ColumnOrName, as_column

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# Candidate types for schema inference, narrowest first. Each can represent all values of the preceding types.
INFERRED_TYPES = ("empty", "bigint", "double", "string")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_line(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), fields
    )


def unquote(field: ColumnOrName) -> Column:
    """Strip the enclosing quotes from a `split_line` field and unescape doubled quotes."""
    field = as_column(field)
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def field_value(field: ColumnOrName) -> Column:
    """Unquote a `split_line` field, converting quoted and unquoted null tokens to null."""
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    return when(
        ~as_column(field).rlike(rf"\A(?:{'|'.join(null_tokens)})\z"), unquote(field)
    )


def whole_number(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a string like `2`, `-1` or `2.0` as an integer. Return null for other input or on overflow."""
    digits = regexp_extract(text, r"\A(-?[0-9]++)(?:\.0++)?\z", 1)
    return nullif(digits, lit("")).try_cast(data_type)


def cast_field(text: ColumnOrName, data_type: str) -> Column:
    """Cast a field to the given type, returning null if the cast fails."""
    if data_type in ("int", "bigint"):
        return whole_number(text, data_type)
    return as_column(text).try_cast(data_type)


def inferred_type(text: ColumnOrName) -> Column:
    """Aggregate function: return the narrowest of `INFERRED_TYPES` that can represent all non-null values."""
    text = as_column(text)
    type_index = (
        when(text.isNull(), 0)
        .when(~text.rlike(_DECIMAL_PATTERN), 3)
        .when(text.rlike(r"\A[+-]?[0-9]++\z") & text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return get(lit(list(INFERRED_TYPES)), coalesce(F.max(type_index), lit(0)))
