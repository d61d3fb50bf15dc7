"""Read and write pages as sharded, compressed WARC archives.

Output is deterministic: the same pages and settings produce the same file names and bytes, regardless of input
partitioning. Shards are id ranges split on exact cumulative sizes, and no header depends on the current time or on
random values. Each file is written under a temporary name and renamed when complete, so task retries are
idempotent. The manifest is committed last by a rename, and readers accept only files that it lists with a matching
checksum.

Tasks access the folder through PyArrow, so it must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    isnull,
    last,
    length,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.frames import column
from kerbline.llm.warc_records import (
    BLANK_LINE,
    IDENTICAL_PAYLOAD_PROFILE,
    decode_records,
    digest,
    encode_record,
    record_id,
)
from kerbline.operators.joins import skew_join
from kerbline.operators.numbering import add_running_total
from kerbline.operators.staging import materialize
from kerbline.sources import files
from kerbline.sources.tables import is_complete, write_table

MANIFEST_NAME = "manifest"

_MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string"
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "file",
            "record_id",
            "record_type",
            "refers_to_record",
            "url",
            "payload_digest",
        ),
        pa.string(),
    )
    | {"page_id": pa.int64(), "payload": pa.binary()}
)
_PAGE_ID_HEADER = "Page-ID"
# Characters that are not percent-encoded in a URL, in addition to letters, digits and "_.-~".
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_HEADER_BYTES = 500
_MIN_SHARD_BYTES = 1 << 20
_MAX_SHARD_BYTES = 1 << 30
_USUAL_SHARDS, _MAX_SHARDS = 64, 1 << 20
_READ_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 << 20,
    shard_bytes: int | None = None,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per page, ordered by integer id, and return the file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is stored as a
    response and the others as revisits of it. The writer rolls over to a new file before the compressed size would
    exceed `file_bytes`; an oversized record gets its own file. Each shard holds about `shard_bytes` uncompressed,
    by default 1/64 of the total, clamped to between 1 MB and 1 GB. Raises FileExistsError if the folder already
    contains a complete archive.

    Null payloads are treated as empty. URLs are percent-encoded, and null or empty URLs become `about:blank`. Pages
    with a null id sort first and are always responses. Every row is written, including rows with duplicate ids, and
    empty input produces an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    manifest_path = files.join(folder, MANIFEST_NAME)
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"there is an archive in {folder} already")
    normalized_pages = pages.select(
        column(id_col).cast("bigint").alias("id"),
        column(url_col).cast("string").cast("binary").alias("url"),
        coalesce(column(payload_col).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    files.make_folder(spark, folder)
    # The suffix is unique to this call and identifies all of its temporary files.
    suffix = f"{uuid.uuid4().hex}.open"
    write_shards = partial(
        _write_shards,
        folder=_qualify_path(spark, folder),
        suffix=suffix,
        file_bytes=file_bytes,
        date=date,
    )
    staging_path = files.join(folder, f"{MANIFEST_NAME}.{suffix}")
    with files.scratch_scope(spark):
        page_index = materialize(
            normalized_pages.withColumn("size", length("payload")).drop("payload")
        )
        page_index = _add_revisit_targets(page_index, min_revisit_bytes)
        write_table(
            _partition_by_shard(normalized_pages, page_index, shard_bytes).mapInArrow(
                write_shards, _MANIFEST_SCHEMA
            ),
            staging_path,
        )
    file_system, hadoop_path = files.resolve_hadoop_path(spark, staging_path)
    if not file_system.rename(
        hadoop_path, files.resolve_hadoop_path(spark, manifest_path)[1]
    ):
        raise OSError(f"could not commit {manifest_path}")
    for orphaned_path in files.matching(spark, files.join(folder, f"_*.{suffix}")):
        file_system.delete(files.resolve_hadoop_path(spark, orphaned_path)[1], False)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a complete archive's manifest: each `file` with its `shard`, page `records` count, `bytes` and `sha256`."""
    manifest_path = files.join(folder, MANIFEST_NAME)
    if not is_complete(spark, manifest_path):
        raise FileNotFoundError(f"there is no complete archive in {folder}")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's response and revisit records. Revisits have a null `payload` and set `refers_to_record`.

    Files are streamed, one task per file. A record digest or file checksum mismatch fails the read.
    """
    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    read_files = partial(_read_files, folder=_qualify_path(spark, folder))
    return partitioned_manifest.mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _add_revisit_targets(page_index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the id and URL of the page that a revisit refers to. It is null for responses."""
    by_content = page_index.where(
        f"id IS NOT NULL AND size >= {min_revisit_bytes}"
    ).groupBy("content")
    originals = by_content.agg(
        F.min(struct("id", "url")).alias("original"), F.count("*").alias("count")
    )
    revisit_targets = materialize(originals.where("count > 1").drop("count"))
    joined = skew_join(page_index, revisit_targets, ["content"], "left", left_id=["id"])
    return materialize(
        joined.selectExpr(
            "id", "content", "size", "IF(id > original.id, original, NULL) AS original"
        )
    )


def _partition_by_shard(
    pages: DataFrame, page_index: DataFrame, shard_bytes: int | None
) -> DataFrame:
    """Attach `original` to the pages and repartition them into one sorted partition per shard.

    Revisit metadata is unioned with the pages instead of joined, so payloads are shuffled only once.
    """
    shard_col, num_shards = _compute_shard_ranges(page_index, shard_bytes)
    revisit_metadata = page_index.where("original IS NOT NULL").drop("size")
    combined = pages.unionByName(revisit_metadata, allowMissingColumns=True)
    partitioned = combined.withColumn("shard", shard_col).repartitionById(
        num_shards, "shard"
    )
    page_window = Window.partitionBy("shard", "id", "content").orderBy(
        isnull("payload"), "url"
    )
    unbounded_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = partitioned.withColumns(
        {
            "original": last("original").over(unbounded_window),
            "copy": row_number().over(page_window),
        }
    )
    return annotated.where("payload IS NOT NULL").sortWithinPartitions(
        "shard", "id", "content", isnull("payload"), "url"
    )


def _compute_shard_ranges(
    page_index: DataFrame, shard_bytes: int | None
) -> tuple[Column, int]:
    """Return a column that maps `id` to its shard, and the number of shards.

    Collects the first id of each shard to the driver, which is safe because the number of shards is capped.
    """
    sizes = page_index.selectExpr(
        "id", f"IF(original IS NULL, size, 0) + {_HEADER_BYTES}L AS size"
    ).where("id IS NOT NULL")
    total_bytes = sizes.agg(zeroifnull(F.sum("size"))).first()[0]
    shard_bytes = shard_bytes or min(
        max(total_bytes // _USUAL_SHARDS, _MIN_SHARD_BYTES), _MAX_SHARD_BYTES
    )
    shard_bytes = max(shard_bytes, total_bytes // _MAX_SHARDS)
    cumulative_sizes = add_running_total(sizes, ["id", "size"], "size", "reached")
    shard_start_ids = cumulative_sizes.groupBy(
        expr(f"(reached - size) DIV {shard_bytes}")
    ).agg(F.min("id").alias("id"))
    boundaries = np.unique(shard_start_ids.toArrow()["id"].to_numpy())[1:]

    @arrow_udf("int")
    def find_shard(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries, ids.fill_null(-(1 << 63)).to_numpy(), side="right"
            ),
            pa.int32(),
        )

    return find_shard("id"), len(boundaries) + 1


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    suffix: str,
    file_bytes: int,
    date: str,
) -> Iterator:
    file_system, root = _resolve_filesystem(folder)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, shard_pages in groupby(pages, lambda page: page["shard"]):
        records = (_page_record(page, date) for page in shard_pages)
        record = next(records)
        for file_index in count():
            name = f"pages-{shard:07d}-{file_index:05d}.warc.gz"
            temp_path = f"{root}/_{name}.{uuid.uuid4().hex}.{suffix}"
            checksum, record_count = (
                hashlib.sha256(warcinfo := _build_warcinfo_record(name, record, date)),
                0,
            )
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                bytes_written = stream.write(warcinfo)
                while record and (
                    not record_count or bytes_written + len(record) <= file_bytes
                ):
                    bytes_written += stream.write(record)
                    checksum.update(record)
                    record_count, record = record_count + 1, next(records, None)
            file_system.move(temp_path, f"{root}/{name}")
            manifest_entry = [
                [name],
                pa.array([shard], pa.int32()),
                [record_count],
                [bytes_written],
                [checksum.hexdigest()],
            ]
            yield pa.record_batch(
                manifest_entry, ["file", "shard", "records", "bytes", "sha256"]
            )
            if record is None:
                break


def _build_warcinfo_record(name: str, first_record: bytes, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(name, digest(first_record)),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        headers, b"software: kerbline\r\nformat: WARC File Format 1.1\r\n"
    )


def _page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page["id"], page["content"], page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest(payload),
        _PAGE_ID_HEADER: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id(original["id"], page["content"], 1),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return encode_record(
        headers, http_headers + BLANK_LINE + (b"" if original else payload)
    )


def _target_uri(url: bytes | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    manifest_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(
        _read_file(folder, entry["file"], entry["sha256"]) for entry in manifest_entries
    ):
        rows.append(row)
        buffered_bytes += len(row["payload"] or b"") + _HEADER_BYTES
        if buffered_bytes >= _READ_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(folder: str, name: str, expected_sha256: str) -> Iterator[dict]:
    file_system, root = _resolve_filesystem(folder)
    checksum = hashlib.sha256()

    def update_checksum(data: pa.Buffer) -> pa.Buffer:
        checksum.update(data)
        return data

    raw_stream = pa.TransformInputStream(
        file_system.open_input_stream(f"{root}/{name}", compression=None),
        update_checksum,
    )
    with io.BufferedReader(
        pa.CompressedInputStream(raw_stream, "gzip"), 1 << 20
    ) as stream:
        for headers, block in decode_records(stream):
            if headers["WARC-Type"] == "warcinfo":
                continue
            payload = (
                block.partition(BLANK_LINE)[2]
                if headers["WARC-Type"] == "response"
                else None
            )
            if (
                payload is not None
                and digest(payload) != headers["WARC-Payload-Digest"]
            ):
                raise ValueError(
                    f"the payload of record {headers['WARC-Record-ID']} is damaged"
                )
            yield {
                "file": name,
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "refers_to_record": headers.get("WARC-Refers-To"),
                "page_id": (
                    int(headers[_PAGE_ID_HEADER])
                    if _PAGE_ID_HEADER in headers
                    else None
                ),
                "url": headers["WARC-Target-URI"],
                "payload_digest": headers["WARC-Payload-Digest"],
                "payload": payload,
            }
    if checksum.hexdigest() != expected_sha256:
        raise ValueError(
            f"{name} is damaged: it does not have the checksum that the manifest lists"
        )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
