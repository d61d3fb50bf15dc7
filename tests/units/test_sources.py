"""Tests for reading and writing messages, CSV, maps, databases and batch tables. All test data is synthetic."""

import dataclasses
import os
from datetime import datetime

import pytest

from kerbline.sources import files
from kerbline.sources.csv_files import read_csv, scan_csv, write_csv
from kerbline.sources.jdbc import Database
from kerbline.sources.map_files import read_map_xml
from kerbline.sources.messages import validate_messages, decode_messages
from kerbline.sources.responses import parse_responses
from kerbline.sources.tables import read_tables
from kerbline.sources.topics import MESSAGE_SCHEMA, FolderTopic, from_kafka_records
from kerbline.sources.versions import BatchTable, KeyedTable, SnapshotTable
from tests.support import NAN, assert_rows_equal

PAYLOADS_BY_REASON = {
    None: [
        b"{}",
        b' {"a": {"b": 1, "b": 2}}\n',
        b'{"a": 1e999}',
        b'{"a": "\\ud800"}',
        b'{"a": ' + b"9" * 90 + b"}",
    ],
    "empty": [None, b""],
    "bad_utf8": [b"\xff", b'{"a": "\xc0\xaf"}', b'{"a": "\xed\xa0\x80"}'],
    "bad_json": [
        *(
            b" ",
            b"{oops",
            b"{'a': 1}",
            b'{"a": 1,}',
            b'{"a": NaN}',
            b'{"a": 01}',
            b'{"a": "\t"}',
            b'{"a": "\\x"}',
        ),
        *(
            b"{} x",
            b"{}{}",
            b"{},{}",
            b"{},1]",
            b"{}]",
            b"{} // note",
            b"\xef\xbb\xbf{}",
            b"{}\x00",
        ),
    ],
    "not_object": [b"[{}]", b'"{}"', b"5", b"true", b"null"],
}

FIELD_DECODING_CASES = {
    '{"row_id": 9007199254740993.0, "crash_hour": 1.3e1, "maxspeed_kmh": 5e1}': (
        2**53 + 1,
        13,
        None,
        50.0,
    ),
    '{"row_id": -9223372036854775808, "crash_hour": 10.0, "lit": "\\u00f1\\n"}': (
        -(2**63),
        10,
        "ñ\n",
        None,
    ),
    '{"row_id": 9223372036854775808, "crash_hour": 2147483648, "lit": ""}': (
        None,
        None,
        "",
        None,
    ),
    '{"row_id": 9007199254740993.5, "crash_hour": 1e-30, "maxspeed_kmh": 48.3}': (
        None,
        None,
        None,
        48.3,
    ),
    '{"row_id": "1", "crash_hour": true, "lit": 1, "maxspeed_kmh": "NaN"}': (
        None,
        None,
        None,
        None,
    ),
    '{"row_id": [1], "Crash_Hour": 1, "lit": {"lit": "x"}, "maxspeed_kmh": true}': (
        None,
        None,
        None,
        None,
    ),
    '{"row_id": 1, "row_id": 2, "lit": "x", "lit": null, "crash_hour": -0.0}': (
        2,
        0,
        None,
        None,
    ),
}

EDGE_CASE_STRINGS = [
    " a ",
    "\t",
    "NA",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "a\r\nb",
    "a\rb\n",
    "\n",
    "#x",
    "\ufeffx",
    "ñ" * 99_999,
]


def test_validate_messages_accepts_only_strict_json_objects(table):
    cases = [
        (payload, reason)
        for reason, payloads in PAYLOADS_BY_REASON.items()
        for payload in payloads
    ]
    validated_df = validate_messages(table(cases, "payload binary, expected string"))
    assert (
        not validated_df.filter("NOT reason <=> expected")
        .select("payload", "reason")
        .collect()
    )


def test_decode_messages_casts_each_field_independently(table):
    messages_df = table(
        [(i, None, text.encode()) for i, text in enumerate(FIELD_DECODING_CASES)],
        MESSAGE_SCHEMA,
    )
    decoded_df = decode_messages(
        messages_df, ["row_id", "crash_hour", "lit", "maxspeed_kmh"]
    )
    assert sorted(decoded_df.collect()) == [
        (i, None, *values) for i, values in enumerate(FIELD_DECODING_CASES.values())
    ]


def test_parse_responses_handles_duplicate_and_malformed_tags(table):
    bodies = [
        '{"elements": [{"tags": {"lit": "no", "lit": "yes", "Lit": 1, "highway": null}}]}'
    ]
    bodies += ['{"elements": [{"tags": ["lit"]}]}', '{"elements": "[1]"}']
    schema = "response_id int, point_id int, fetched_at timestamp_ntz, status int, body string"
    parsed_df = parse_responses(
        table([(1, 1, None, 200, body) for body in bodies], schema)
    )
    expected = [
        ("ok", True, 3, "yes"),
        ("no_tags", True, 0, None),
        ("no_elements", False, 0, None),
    ]
    assert_rows_equal(
        parsed_df.select("outcome", "is_good", "tag_count", "lit"), expected
    )


def test_publish_is_idempotent_and_assigns_increasing_ids(spark, table, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for name in ("b", "b", "a"):
        assert topic.publish(table([(name.encode(),)] * 2, "payload binary"), name) == 2
    assert [row.payload for row in sorted(topic.read().collect())] == [
        b"b",
        b"b",
        b"a",
        b"a",
    ]


def test_kafka_records_get_unique_ids_in_offset_order(table):
    records = [(0, 0), (0, 5), (1, 0), (70_000, 2)]
    schema = "offset bigint, partition int, timestamp timestamp, value binary"
    ids = [
        row.message_id for row in from_kafka_records(table(records, schema)).collect()
    ]
    assert ids == sorted(set(ids))


def test_write_csv_preserves_strings_and_overwrites_previous_export(
    spark, table, tmp_path
):
    rows = [(text, 0.1 + 0.2, text) for text in [*EDGE_CASE_STRINGS, "", None]]
    df = table([*rows, (None, NAN, None)], "first string, number double, last string")
    for export_df in (df.limit(1), df):
        write_csv(export_df, str(tmp_path / "export"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "export"), df.schema),
        [*rows, (None, None, None)],
    )


def test_scan_csv_infers_schema_and_adds_row_numbers(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        'units,cost,count,a.b\n2.0,1,NA,"x, ""y"""\ntwo,2.5,7, z\n'
    )
    (tmp_path / "2.csv").write_text("units,cost,count,a.b\n3,,8,null\n")
    df = scan_csv(spark, str(tmp_path), {"units": "int"}, position="seq")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "int",
        "double",
        "bigint",
        "string",
    ]
    assert_rows_equal(
        df,
        [(1, 2, 1.0, None, 'x, "y"'), (2, None, 2.5, 7, " z"), (3, 3, None, 8, None)],
    )


def test_error_lists_all_missing_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="accidents.*ways"):
        read_tables(spark, str(tmp_path), "accidents", "ways")
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent"), "a int")


def test_read_map_xml_deduplicates_ways_across_overlapping_extracts(spark, tmp_path):
    shared_xml = '<node id="1" lat="1.5" lon="-2"/><way id="7"><nd ref="2"/><nd ref="1"/><nd ref="9"/><nd ref="2"/>'
    shared_xml += '<tag k="name" v=" A &amp; B"/></way>'
    (tmp_path / "north.osm").write_text(
        f'<osm><node id="2" lat="3" lon="4"><tag k="a" v="b"/></node>{shared_xml}</osm>'
    )
    (tmp_path / "south.osm").write_text(
        f'<?xml version="1.0"?>\n<osm>{shared_xml}<way id="8"/></osm>'
    )
    assert sorted(read_map_xml(spark, str(tmp_path)).collect()) == [
        (7, [(3, 4), (1.5, -2), (None, None), (3, 4)], {"name": " A & B"}),
        (8, None, None),
    ]


def test_database_loads_are_lossless_idempotent_and_atomic(spark, table):
    schema = "id bigint, seen timestamp_ntz, name string, speed double, lit boolean"
    # Both timestamps fall in a daylight saving gap: one in the session time zone, the other in the JVM time zone.
    initial_rows = [
        (2**62, datetime(2021, 3, 14, 2, 30, 1, 5), "ñ" * 400 + " ", 48.3, True),
        (-1, None, None, None, None),
    ]
    new_rows = [(0, datetime(2021, 3, 28, 2), "", 0.0, False)]
    database = Database.from_settings(spark)

    assert database.replace(table(initial_rows, schema), "roads", "id") == 2
    assert database.append(table(initial_rows + new_rows, schema), "roads", "id") == 1
    with pytest.raises(ValueError, match="constraint"):
        database.append(table([(5,), (6,), (6,)], schema), "roads", "id")

    assert_rows_equal(
        database.scan("roads", table([], schema).schema, "id"), initial_rows + new_rows
    )


def test_large_database_load_is_batched_by_key_range(spark, table):
    database = dataclasses.replace(Database.from_settings(spark), transaction_rows=7)
    df = table(zip([-(2**62), *range(40), 2**62]), "id bigint")
    assert database.replace(df.filter("id BETWEEN 5 AND 14"), "ranges", "id") == 10
    assert database.append(df, "ranges", "id") == 32
    assert_rows_equal(database.scan("ranges", df.schema, "id"), df)


def test_database_reads_session_config_and_omits_password_from_repr(spark):
    session = spark.newSession()
    # Dummy credentials for this test only.
    session.conf.set("spark.kerbline.jdbc.url", "jdbc:mariadb://db.invalid/accidents")
    session.conf.set("spark.kerbline.jdbc.password", "not-a-secret")
    database = Database.from_settings(session)
    assert database.properties == {
        "password": "not-a-secret"
    } and "not-a-secret" not in repr(database)


def test_batch_table_is_idempotent_and_skips_uncommitted_batches(
    spark, table, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), "n int")
    assert batch_table.read().isEmpty()
    for batch_id in (0, 1, 1):
        batch_table.write(table([(batch_id,)], "n int"), batch_id)
    uncommitted_writer = table([(2,)], "n int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(str(tmp_path / "batch=2"))
    assert_rows_equal(batch_table.read(), [(0,), (1,)])


def test_batch_table_compacts_across_replays_and_restarts(spark, table, tmp_path):
    for batch_ids in (range(10), range(9, 31)):
        batch_table = BatchTable(spark, str(tmp_path), "n int", merge_every=3)
        for batch_id in batch_ids:
            batch_table.write(table([(batch_id,)], "n int"), batch_id)
        assert_rows_equal(batch_table.read(), zip(range(batch_ids.stop)))
    assert {path.split("/")[-2] for path in batch_table.read().inputFiles()} == {
        "batch=0-26",
        "batch=27-29",
        "batch=30",
    }
    assert len(os.listdir(tmp_path)) < 15


def test_keyed_table_upserts_across_compactions_and_replays(spark, table, tmp_path):
    schema, expected = "key string, n int", {}
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    for batch_id, keys in [
        (0, ["a", None]),
        (1, ["a", "b"]),
        (2, [None]),
        (2, [None]),
        (3, []),
        (4, ["c"]),
    ]:
        keyed_table.write(table([(key, batch_id) for key in keys], schema), batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert_rows_equal(keyed_table.read(), expected.items())
    assert not (tmp_path / "batch=0").exists()


def test_snapshot_table_retains_snapshots_from_previous_runs(spark, table, tmp_path):
    for versions in ([0], [1, 2, 3]):
        snapshot_table = SnapshotTable(spark, str(tmp_path), "n int")
        for version in versions:
            snapshot_table.write(table([(version,)], "n int"))
    assert sorted(os.listdir(tmp_path)) == ["batch=0", "batch=2", "batch=3"]
    assert_rows_equal(snapshot_table.read(before=3), [(2,)])


def test_scratch_scope_uses_checkpoint_root_and_removes_only_its_own_folders(spark):
    unscoped_path = files.create_scratch_folder(spark)
    with files.scratch_scope(spark):
        scoped_path = files.create_scratch_folder(spark)
    assert scoped_path.startswith(files.get_checkpoint_root(spark))
    assert files.exists(spark, unscoped_path) and not files.exists(spark, scoped_path)
