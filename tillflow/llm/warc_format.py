"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import gzip
import io
from collections.abc import Iterator, Mapping

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSION_LEVEL = 3


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so readers can seek to it. Omit null fields."""
    all_fields = {**fields, "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    record = b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (lowercase keys) and content block. Raise on corrupt input."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    for line in filter(bytes.strip, iter(stream.readline, b"")):
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, found {line[:40]!r}"
            )
        fields = {}
        while field := stream.readline().decode().strip():
            name, _, value = field.partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the trailing blank line, and its payload."""
    head, blank_line, payload = block.partition(_BLANK_LINE)
    return head + blank_line, payload
