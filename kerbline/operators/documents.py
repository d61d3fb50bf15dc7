"""Strict JSON validation, typed field extraction and row serialization.

With a typed schema, `from_json` coerces numbers to strings and rejects `13.0` as an integer, so
documents are parsed to Spark's variant type, which preserves the type of each field.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    from_json,
    isnotnull,
    lit,
    rlike,
    struct,
    to_json,
    try_variant_get,
)

from kerbline.functions import prevent_filter_pushdown, quoted
from kerbline.operators.columns import replace_nan_with_null

# Spark's JSON reader allows both of these by default, though the JSON spec does not.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a JSON string column, adding the variant column `document` and the flag `is_object`.

    `document` is null unless the string is exactly one JSON value. For duplicate keys, the last value
    is kept. Spark supports that only through a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first value. To detect trailing content, parse
    # `[text, hash of text]` and check that the second element is the hash.
    json_col = quoted(json_col)
    parsed_pair = from_json(
        expr(f"concat('[', {json_col}, ',', xxhash64({json_col}), ']')"),
        "array<variant>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = (
        f"try_variant_get(get(_pair, 1), '$', 'bigint') = xxhash64({json_col})"
    )
    return (
        df.withColumn("_pair", prevent_filter_pushdown(parsed_pair))
        .withColumn(
            "document",
            prevent_filter_pushdown(expr(f"IF({is_single_value}, _pair[0], NULL)")),
        )
        .withColumn(
            "is_object", isnotnull("document") & rlike(json_col, lit(r"\A\s*+\{"))
        )
        .drop("_pair")
    )


def extract_json_fields(
    df: DataFrame, field_types: Mapping[str, str], path: str = "$"
) -> DataFrame:
    """Extract fields of the object at `path` in `document` as string, int, bigint or double columns.

    A field that is missing or has the wrong JSON type becomes null without affecting the others.
    Integer columns accept any whole number in range, regardless of notation.
    """
    numeric_fields = [
        name for name, data_type in field_types.items() if data_type != "string"
    ]
    # Only JSON strings can be cast to binary, which distinguishes them from numbers with the same text.
    for struct_col, field_names, data_type in (
        ("_strings", field_types, "binary"),
        ("_spelled", numeric_fields, "string"),
    ):
        if field_names:
            fields = try_variant_get(
                "document", path, _struct_ddl(field_names, data_type)
            )
            df = df.withColumn(struct_col, prevent_filter_pushdown(fields))
    field_exprs = [
        f"{_json_field_sql(quoted(name), data_type)} AS {quoted(name)}"
        for name, data_type in field_types.items()
    ]
    return df.selectExpr("*", *field_exprs).drop("_strings", "_spelled")


def encode_rows(df: DataFrame) -> DataFrame:
    """Serialize each row as a flat JSON object in a UTF-8 `payload`, writing null and NaN as explicit nulls."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return replace_nan_with_null(df).select(row_json.cast("binary").alias("payload"))


def _struct_ddl(field_names: Iterable[str], data_type: str) -> str:
    return (
        f"struct<{', '.join(f'{quoted(name)}: {data_type}' for name in field_names)}>"
    )


def _json_field_sql(name: str, data_type: str) -> str:
    if data_type == "string":
        return f"CAST(_strings.{name} AS STRING)"
    number_sql = f"try_cast(_spelled.{name} AS {data_type})"
    if data_type != "double":
        # A number in scientific notation is formatted as a double, which a direct integer cast rejects.
        decimal_sql = f"try_cast(_spelled.{name} AS DECIMAL(38, 18))"
        is_integral = f"{decimal_sql} % 1 = 0 AND {decimal_sql} = try_cast(_spelled.{name} AS DOUBLE)"
        number_sql = f"coalesce({number_sql}, IF({is_integral}, try_cast({decimal_sql} AS {data_type}), NULL))"
    return f"IF(_strings.{name} IS NULL, {number_sql}, NULL)"
