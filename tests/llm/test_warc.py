"""Tests for WARC reading, writing and deduplication. All pages and archives are synthetic."""

import gzip
import zlib
from collections import Counter

import pytest

from tests.stated import assert_matches_sql
from tillflow.llm import warc
from tillflow.llm.jobs import archive_pages
from tillflow.llm.sql import ARCHIVED_PAGES
from tillflow.llm.warc_format import parse_records

PAGE_SCHEMA = "page_id long, url string, html string"
# Page content that mimics a WARC record boundary.
WARC_INJECTION_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00" * 3
)
EDGE_CASE_PAGES = [
    (9, "http://a.example/ü x\r\nWARC-Type: revisit", WARC_INJECTION_PAYLOAD),
    (-4, None, WARC_INJECTION_PAYLOAD),
    (-4, None, WARC_INJECTION_PAYLOAD),
    (None, "http://nameless.example", WARC_INJECTION_PAYLOAD),
    (1, "", None),
    (2, "http://empty.example", ""),
    (3, "http://long.example", "long " * 300_000),
    *((page_id, "http://short.example", "x" * 99) for page_id in (10, 11)),
    *((page_id, "http://just.example", "é" * 50) for page_id in (12, 13)),
    *(
        (page_id, f"http://hot.example/{page_id}", "hot " * 40)
        for page_id in range(100, 180)
    ),
]


def build_external_record(record_type, name, block, *extra_headers):
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:x:{name}>",
        *extra_headers,
    ]
    headers += [
        "WARC-Date: 2020-01-02T03:04:05Z",
        f"WARC-Target-URI: http://{name}.example",
    ]
    return "\r\n".join(
        [*headers, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


@pytest.mark.usefixtures("any_size")
def test_archive_pages_matches_sql_on_edge_cases(spark, tmp_path):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    pages_df.toPandas().astype({"page_id": "Int64"}).to_parquet(
        tmp_path / "pages.parquet"
    )
    assert_matches_sql(
        archive_pages(spark, tmp_path), ARCHIVED_PAGES, tmp_path, ["pages"]
    )


def test_archive_pages_matches_sql_on_sample(spark, sample_extract):
    archived_df = archive_pages(spark, sample_extract)
    assert_matches_sql(archived_df, ARCHIVED_PAGES, sample_extract, ["pages"])


def test_payloads_are_deduplicated_and_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    captures_df = warc.pages_to_captures(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(2)
    )
    warc.write_archives(captures_df, str(archive_dir), archive_bytes=5_000)

    resolved = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir))
    ).collect()
    expected = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert Counter((row.page_id, row.payload) for row in resolved) == expected

    archives = [path.read_bytes() for path in archive_dir.glob("[!.]*.warc.gz")]
    assert len(archives) > 2
    assert (
        sum(gzip.decompress(archive).count(b"hot " * 40) for archive in archives) == 1
    )
    for remaining in archives:
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            assert (
                len(list(parse_records(decompressor.decompress(remaining)))) == 1
                and decompressor.eof
            )
            remaining = decompressor.unused_data


def test_external_archives_are_deduplicated_across_files(spark, tmp_path):
    http_header = "HTTP/1.0 200 OK\r\n\r\n"
    body = "same " * 30
    digest = "WARC-Payload-Digest: sha1:AB"
    (source := tmp_path / "source").mkdir()
    first_archive = build_external_record("response", "a", http_header + body, digest)
    first_archive += build_external_record("request", "r", "")
    second_archive = build_external_record("response", "b", http_header + body)
    second_archive += build_external_record("revisit", "c", http_header, digest)
    (source / "one.warc").write_bytes(first_archive)
    (source / "two.warc.gz").write_bytes(gzip.compress(second_archive))

    warc.deduplicate_archives(spark, str(source), f"{tmp_path}/target")
    records = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/target")
    ).collect()
    assert sorted(row.record_type for row in records) == [
        "response",
        "revisit",
        "revisit",
    ]
    assert {(row.payload.decode(), row.captured_at) for row in records} == {
        (body, "2020-01-02T03:04:05Z")
    }
    assert (
        len(
            {row.record_id for row in records if row.record_id.startswith("<urn:uuid:")}
        )
        == 3
    )


@pytest.mark.parametrize(
    "damaged", [b"no archive", build_external_record("response", "a", "xxx")[:-6]]
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(parse_records(damaged))
