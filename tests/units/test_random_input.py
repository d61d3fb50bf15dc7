"""Fuzz tests that compare the strict parsers with Python reference behaviour on randomly corrupted synthetic input."""

import json
import random
from decimal import Decimal

from kerbline.functions import csv_fields
from kerbline.functions.text import WHITESPACE, clean_label
from kerbline.sources.csv_files import read_csv, write_csv
from kerbline.sources.messages import validate_messages, decode_messages
from kerbline.sources.topics import MESSAGE_SCHEMA
from tests.support import assert_rows_equal


def texts(alphabet: str, count: int, longest: int = 7) -> list[str]:
    rng = random.Random(alphabet)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def generate_corrupted_messages(count: int) -> list[str]:
    rng = random.Random(6)
    valid_json = r'{"row_id": 120.0, "lit": "a\nñ", "x": [null, {"lit": true}], "num_units": -31, "maxspeed_kmh": 4.5}'
    messages = []
    for _ in range(count):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", *"{}[]\",:\\' \t\f\0\xa0-+.0019eE/"])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        messages.append(text)
    return messages


def test_message_validation_and_decoding_match_python_json(table):
    def to_exact_int(value: object, bits: int) -> int | None:
        in_range = isinstance(value, Decimal) and -(2 ** (bits - 1)) <= value < 2 ** (
            bits - 1
        )
        return int(value) if in_range and value == int(value) else None

    payloads = generate_corrupted_messages(4000)
    reasons = []
    rows = []
    for message_id, text in enumerate(payloads):
        try:
            fields = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            reasons.append((message_id, "bad_json"))
            continue
        reasons.append((message_id, None))
        lit = fields.get("lit")
        speed = fields.get("maxspeed_kmh")
        typed_values = [
            lit if isinstance(lit, str) else None,
            float(speed) if isinstance(speed, Decimal) else None,
        ]
        rows.append(
            (
                message_id,
                None,
                to_exact_int(fields.get("row_id"), 64),
                to_exact_int(fields.get("num_units"), 32),
                *typed_values,
            )
        )

    messages_df = table(
        [(message_id, None, text.encode()) for message_id, text in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    assert 500 < len(rows) < 3500
    assert_rows_equal(
        validate_messages(messages_df).select("message_id", "reason"), reasons
    )
    assert_rows_equal(
        decode_messages(messages_df, ["row_id", "num_units", "lit", "maxspeed_kmh"]),
        rows,
    )


def test_csv_round_trip_preserves_arbitrary_strings(spark, table, tmp_path):
    values = iter(
        texts('"",,\\\r\n \t#\'a\0\x1a\x85\u2028\ufeff\uffff\U0001f6a7', 15_000)
    )
    rows = list(zip(values, values, values))
    df = table(rows, "a string, b string, c string")
    write_csv(df, str(tmp_path / "export"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "export"), df.schema), rows)


def test_split_line_recovers_original_fields(table):
    def encode_field(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set('",q') else field
        )

    values = iter(texts('",\\ qa\r\u2028\U0001f6a7', 9000, longest=4))
    rows = list(zip(values, values, values))
    lines_df = table(
        [(",".join(map(encode_field, row)),) for row in rows], "line string"
    )
    fields_df = lines_df.select(csv_fields.split_line("line").alias("fields")).filter(
        "size(fields) = 3"
    )
    assert_rows_equal(
        fields_df.select(
            *(csv_fields.unquote(fields_df.fields[index]) for index in range(3))
        ),
        rows,
    )


def test_clean_label_matches_python_strip_and_upper(table):
    labels = texts(
        WHITESPACE + "\0\x1f!~\x7f\u200b\ufeffaaZßﬁıİǆŉΐς\u0301\U00010428",
        5000,
        longest=4,
    )
    cleaned_df = table(zip(labels), "label string").select(
        "label", clean_label("label")
    )
    assert_rows_equal(
        cleaned_df,
        [(label, label.strip(WHITESPACE).upper() or None) for label in labels],
    )
