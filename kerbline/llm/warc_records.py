"""Encode and decode individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = zlib.MAX_WBITS | 16


def digest(data: bytes) -> str:
    """Return the base32 SHA-1 digest with a `sha1:` prefix, as commonly used in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: object) -> str:
    """Return a deterministic record id derived from the given values."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, repr(parts))}>"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member, adding the block's digest and length and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        VERSION_LINE + header_text.encode() + BLANK_LINE + block + BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in a decompressed stream. Raises ValueError on a corrupt record."""
    while line := stream.readline():
        if line != VERSION_LINE:
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or digest(block) != headers.get(
            "WARC-Block-Digest"
        ):
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is damaged")
        yield headers, block
