"""Validate and decode accident messages. Each payload is one merged row serialized as a flat JSON object."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.fields import MERGED_COLUMN_TYPES
from kerbline.operators.documents import parse_json_document, extract_json_fields
from kerbline.sources.tables import table_path
from kerbline.sources.topics import FolderTopic

# `row_id` is the producer's id for the merged row and is stable across resends.
MESSAGE_FIELDS = {"row_id": "bigint", **MERGED_COLUMN_TYPES}

_REJECT_REASON_SQL = """
    CASE WHEN payload_bytes = 0 THEN 'empty'
         WHEN message IS NULL THEN 'bad_utf8'
         WHEN document IS NULL THEN 'bad_json'
         WHEN NOT is_object THEN 'not_object'
    END
"""

_JSON_TYPE_SQL = """
    CASE WHEN opening = '"' THEN 'string'
         WHEN opening = '{' THEN 'object'
         WHEN opening = '[' THEN 'array'
         WHEN opening IN ('t', 'f') THEN 'boolean'
         WHEN opening = 'n' THEN 'null'
         ELSE 'number'
    END
"""


def open_message_archive(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the `accident_messages` table in a data folder as a topic."""
    return FolderTopic(spark, table_path(data_dir, "accident_messages"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add `payload_bytes`, the decoded `message` text, the parsed `document` and a reject `reason` (null if valid).

    A message is valid if its payload is UTF-8 text containing exactly one strict JSON object.
    """
    decoded_df = messages.selectExpr(
        "*",
        "coalesce(length(payload), 0) AS payload_bytes",
        "try_validate_utf8(CAST(payload AS STRING)) AS message",
    )
    return (
        parse_json_document(decoded_df, "message")
        .withColumn("reason", expr(_REJECT_REASON_SQL))
        .drop("is_object")
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that pass `validate_messages`."""
    return validate_messages(messages).filter("reason IS NULL")


def explode_message_fields(messages: DataFrame) -> DataFrame:
    """Return one row of `sent_at`, `field` and `json_type` per top-level field of each valid message."""
    return (
        filter_valid_messages(messages)
        .selectExpr(
            "sent_at",
            "explode(CAST(document AS MAP<STRING, VARIANT>)) AS (field, member)",
        )
        .selectExpr("sent_at", "field", "left(to_json(member), 1) AS opening")
        .selectExpr("sent_at", "field", f"{_JSON_TYPE_SQL} AS json_type")
    )


def decode_messages(
    messages: DataFrame, fields: Iterable[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Return `message_id`, `sent_at` and the given fields of each valid message. Supports batch and streaming input."""
    field_types = {name: MESSAGE_FIELDS[name] for name in fields}
    return extract_json_fields(filter_valid_messages(messages), field_types).select(
        "message_id", "sent_at", *field_types
    )
