import gzip
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from kerbline.llm import warc
from kerbline.llm.warc import read_warc, write_warc
from tests.llm.samples import words
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAGE_ROWS = [
    (
        page_id,
        f"http://example.org/{page_id}",
        " ".join(words(150, page_id % 3 and page_id + 99)),
    )
    for page_id in range(-20, 130)
]
SMALL_FILE_OPTIONS = {"file_bytes": 6000, "shard_bytes": 30_000}


def read_warc_bytes(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def members(data: bytes) -> list[bytes]:
    gzip_members = []
    while data:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return gzip_members


@pytest.fixture(scope="module")
def archive(scattered, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("web archive")
    write_warc(scattered(PAGE_ROWS, PAGES_SCHEMA), str(folder), **SMALL_FILE_OPTIONS)
    return folder


def test_round_trip_stores_duplicates_as_revisit_records(spark, archive):
    records = {row.record_id: row for row in read_warc(spark, str(archive)).collect()}
    payload_records = {
        row.page_id: records[row.refers_to_record or row.record_id]
        for row in records.values()
    }
    assert_rows_equal(
        [
            (row.page_id, row.url, payload_records[row.page_id].payload.decode())
            for row in records.values()
        ],
        PAGE_ROWS,
    )
    assert {page_id: row.page_id for page_id, row in payload_records.items()} == {
        page_id: page_id if page_id % 3 else -18 for page_id, _, _ in PAGE_ROWS
    }


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_warc_bytes(archive)
    manifest = warc.read_manifest(spark, str(archive)).collect()
    expected_manifest = [
        (name, len(members(data)) - 1, len(data), sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_rows_equal(
        [(row.file, row.records, row.bytes, row.sha256) for row in manifest],
        expected_manifest,
    )
    assert (
        len(manifest) > len({row.shard for row in manifest}) > 3
        and max(map(len, files.values())) <= 6000
    )
    assert {path.name for path in archive.iterdir()} == {*files, warc.MANIFEST_NAME}

    page_ids = []
    for record in (record for data in files.values() for record in members(data)):
        header_block, _, body = record.partition(b"\r\n\r\n")
        version, *header_lines = header_block.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in header_lines)
        assert (version, body[int(headers["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        page_ids += (
            [int(headers["Page-ID"])] if headers["WARC-Type"] != "warcinfo" else []
        )
    assert page_ids == [page_id for page_id, _, _ in PAGE_ROWS]


def test_output_is_deterministic_across_partitioning_and_task_retries(
    table, archive, tmp_path, monkeypatch
):
    original_page_record = warc._page_record

    def fail_once(page: dict, date: str) -> bytes:
        if page["id"] == 70 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "_of_another_writer.open").touch()
            raise OSError("the executor is lost")
        return original_page_record(page, date)

    monkeypatch.setattr(warc, "_page_record", fail_once)
    manifest_df = write_warc(
        table(PAGE_ROWS[::-1], PAGES_SCHEMA), str(tmp_path), **SMALL_FILE_OPTIONS
    )
    assert [path.name for path in tmp_path.glob("*.open")] == [
        "_of_another_writer.open"
    ]
    assert read_warc_bytes(tmp_path) == read_warc_bytes(archive)
    assert sum(row.records for row in manifest_df.collect()) == len(PAGE_ROWS)


def test_edge_cases(spark, table, tmp_path):
    delimiter_text = "é\0\r\n\r\nWARC/1.1\r\n"
    long_text = " ".join(words(400_000, 1))
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/é b\r\nX: y", delimiter_text),
        (4, "u", delimiter_text),
        (4, "u", delimiter_text),
    ]
    rows += [(None, "u", delimiter_text), (5, "u", long_text), (5, "u", long_text)]
    pages_df = table(rows, PAGES_SCHEMA).selectExpr("*", "1 AS shard", "2 AS payload")
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=1, file_bytes=5000)
    records = read_warc(spark, str(tmp_path)).collect()
    expected = [
        (1, "about:blank", b""),
        (2, "about:blank", b""),
        *[(4, "u", None), (5, "u", long_text.encode())] * 2,
    ]
    expected += [
        (3, "http://a/%C3%A9%20b%0D%0AX:%20y", delimiter_text.encode()),
        (None, "u", delimiter_text.encode()),
    ]
    assert_rows_equal(
        [(row.page_id, row.url, row.payload) for row in records], expected
    )
    assert len({row.record_id for row in records}) == len(rows)


def test_read_requires_committed_archive_and_write_never_overwrites(
    spark, table, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert (
        write_warc(table([], PAGES_SCHEMA), str(tmp_path)).collect()
        == read_warc(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(table(PAGE_ROWS, PAGES_SCHEMA), str(tmp_path))


@pytest.mark.parametrize("page", [(1, "u", "intact"), (1, "intact", "html")])
def test_read_fails_on_corrupt_file(spark, table, tmp_path, page):
    path = (
        tmp_path / write_warc(table([page], PAGES_SCHEMA), str(tmp_path)).first().file
    )
    # Corrupt either the payload or a header that is not covered by any digest.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"intact", b"broken"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()
