"""Read and write WARC archives with deduplicated payloads.

A capture has a ``page_id``, a ``url``, the response's ``http_head`` and its ``payload``. Only
capture metadata is grouped by payload digest. The first capture of a payload is written as a
response record and its duplicates as revisit records, which readers join back to that response.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.corpus import text_or_empty
from tillflow.llm.warc_format import serialize_record, parse_records, split_http
from tillflow.operators.joins import broadcast_if_small, skew_join
from tillflow.paths import SharedPath
from tillflow.session import run_concurrently
from tillflow.workspace import materialize

RESPONSE = "response"
REVISIT = "revisit"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "stated_digest string, original_id string, http_head binary, payload binary"
)

# The standard WARC profile for a revisit whose payload matches that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 2**23


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to captures with one timestamp. Null HTML is empty."""
    payload = text_or_empty("html").cast("binary")
    headers = concat(
        lit(_HTTP_HEADER_PREFIX), length(payload).cast("string"), lit("\r\n\r\n")
    )
    return pages.select(
        col("page_id").cast("long"),
        "url",
        lit(_format_warc_date(captured_at)).alias("captured_at"),
        headers.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**26,
) -> None:
    """Write one record per capture to ``.warc.gz`` files in a new directory.

    Among duplicate payloads of at least ``min_revisit_bytes``, the lowest ``page_id`` becomes the
    response. Captures that share that ID or have a null ID are also responses. WARC headers and
    record IDs are regenerated. URL characters that are invalid in a header are percent-encoded,
    and a null URL becomes ``urn:page:ID``. Files roll over once they reach ``archive_bytes``.
    """
    with_digest = captures.select(
        "page_id", "url", "captured_at", "http_head", "payload"
    ).withColumn("digest", sha2("payload", 256))
    originals = (
        with_digest.where(
            (length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url", "captured_at")).alias("original"),
            F.max("page_id").alias("last_page"),
        )
        .where(col("last_page") > col("original.page_id"))
        .drop("last_page")
    )
    originals = materialize(originals, "originals")
    with_original = skew_join(with_digest, originals, ["digest"], ["page_id"], "left")
    serialize_partition = partial(
        _build_archives, edition=path, archive_bytes=archive_bytes
    )
    _write_files(with_original.mapInArrow(serialize_partition, "archive binary"), path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from plain or gzipped archives of up to 2 GB each.

    A revisit has no payload; its ``original_id`` is the ``record_id`` of its response.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        partial(_parse_archives, schema=to_arrow_schema(schema)), schema
    )


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Join each revisit to its response, adding the payload and the page ID as ``refers_to``.

    If named expressions over ``payload`` are given, only their results are kept and joined. The
    join key is the referenced record ID, or the digest if absent. Unmatched revisits get nulls.
    """
    payload_exprs = payload_exprs or {"payload": col("payload")}
    projected = records.select(
        *StructType.fromDDL(RECORD_SCHEMA).fieldNames()[:-1],
        *(expr.alias(name) for name, expr in payload_exprs.items()),
    )
    is_revisit = col("record_type") == REVISIT
    join_key = coalesce("original_id", "stated_digest").alias("link")
    projected = materialize(projected, "records")
    responses = projected.where(~is_revisit)
    revisits = projected.where(is_revisit).select("*", join_key)

    referenced_keys = broadcast_if_small(revisits.select("link").distinct())
    originals = (
        responses.withColumn("link", explode(array("record_id", "stated_digest")))
        .join(referenced_keys, "link", "left_semi")
        .groupBy("link")
        .agg(
            F.min(struct(col("page_id").alias("refers_to"), *payload_exprs)).alias(
                "first"
            )
        )
        .select("link", "first.*")
    )
    resolved = skew_join(
        revisits.drop(*payload_exprs), originals, ["link"], ["record_id"], "left"
    )
    return responses.unionByName(resolved.drop("link"), allowMissingColumns=True)


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives in ``source`` to ``target``, deduplicating payloads across all files."""
    missing_response_error = raise_error(
        format_string("the revisit %s has no response", "record_id")
    )
    captures = resolve_revisits(read_archives(spark, source)).withColumns(
        {
            "page_id": coalesce("page_id", xxhash64("record_id")),
            "payload": coalesce("payload", missing_response_error),
        }
    )
    write_archives(captures, target)


def _write_files(archives: DataFrame, path: str) -> None:
    """Write one file per row using Spark's writer, which commits safely on any file system.

    The text format passes bytes through but appends a line separator to each row. An archive's
    last byte is zero (the high byte of its short final record's length), so it is the separator.
    """
    all_but_last_byte = substring("archive", 1, length("archive") - 1).cast("string")
    writer = archives.select(all_but_last_byte).write.option("maxRecordsPerFile", 1)
    writer.text(path, compression="none", lineSep="\0")

    def finalize_file(file: SharedPath) -> None:
        if file.size():
            file.move_to(file.parent / f"{file.name.removesuffix('.txt')}.warc.gz")
        else:
            file.remove()

    spark = archives.sparkSession
    run_concurrently(spark, finalize_file, SharedPath(spark, path).children())


def _build_archives(
    batches: Iterator[pa.RecordBatch], edition: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    def finalize_archive(records: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {"archive": [b"".join([*records, _build_closing_record(len(records))])]}
        )

    records, buffered_bytes = [], 0
    for batch in batches:
        for capture in batch.to_struct_array():
            records.append(_build_capture_record(capture.as_py(), edition))
            buffered_bytes += len(records[-1])
            if buffered_bytes >= archive_bytes:
                yield finalize_archive(records)
                records, buffered_bytes = [], 0
    if records:
        yield finalize_archive(records)


def _build_capture_record(capture: dict, edition: str) -> bytes:
    def build_uri(page: dict) -> str:
        return quote(page["url"] or f"urn:page:{page['page_id']}", _URL_SAFE_CHARS)

    def build_record_id(page: dict) -> str:
        name = f"{edition} {page['page_id']} {build_uri(page)} {page['captured_at']} {capture['digest']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": capture["captured_at"],
        "WARC-Target-URI": build_uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    original = capture["original"]
    if not original or capture["page_id"] in (None, original["page_id"]):
        return serialize_record(fields, capture["http_head"] + capture["payload"])
    fields |= {
        "WARC-Type": REVISIT,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_uri(original),
        "WARC-Refers-To-Date": original["captured_at"],
        "WARC-Truncated": "length",
    }
    return serialize_record(fields, capture["http_head"])


def _build_closing_record(capture_count: int) -> bytes:
    fields = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": _format_warc_date(),
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        fields, f"software: tillflow\r\ncaptures: {capture_count}\r\n".encode()
    )


def _format_warc_date(timestamp: datetime | None = None) -> str:
    return f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _parse_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    archives = (content.as_py() for batch in batches for content in batch["content"])
    for fields, block in (
        record for archive in archives for record in parse_records(archive)
    ):
        record_type = fields.get("warc-type")
        page_id = fields.get("warc-page-id", "")
        if record_type not in (RESPONSE, REVISIT):
            continue
        http_head, payload = split_http(block)
        rows.append(
            {
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "url": fields.get("warc-target-uri"),
                "captured_at": fields.get("warc-date"),
                "stated_digest": fields.get("warc-payload-digest"),
                "original_id": fields.get("warc-refers-to"),
                "http_head": http_head,
                "payload": payload if record_type == RESPONSE else None,
            }
        )
        buffered_bytes += len(block)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
