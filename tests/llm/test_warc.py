"""Test WARC parsing and revisit resolution on synthetic archives, including corrupt ones."""

import gzip
import random

import pytest
from pyspark.errors import PythonException

from holdfast.llm import jobs, revisits, warc
from tests.comparing import assert_rows
from tests.llm.building import make_df, add_conflicting_columns

URL = "http://example.org/a"


def make_warc_record(
    record_id, second, status, headers=(), body=b"", url=URL, fields=()
) -> bytes:
    http_block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    warc_headers = [
        "WARC/1.1",
        f"warc-type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2025-01-01T00:00:{second:02}Z",
        f"Content-Length: {len(http_block)}",
        *fields,
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_block


def resolved(spark, records):
    raw_df = add_conflicting_columns(
        make_df(spark, [(r,) for r in records], "record binary"), "url", "declared"
    )
    parsed_df = warc.parse_records(raw_df)
    return revisits.resolve_revisits(
        add_conflicting_columns(parsed_df, "revisit", "position", "outcome")
    )


def test_archive_payloads_round_trip_byte_for_byte(spark, tmp_path):
    bodies = [
        b"",
        bytes(range(256)) * 4_000,
        b"\r\n\r\n" + make_warc_record("inner", 0, 200),
        "é😀".encode(),
    ]
    records = [
        make_warc_record(i, 1, 200, ["X: é"], body) + b"\r\n\r\n"
        for i, body in enumerate(bodies)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    parsed_df = warc.parse_records(warc.read_records(spark, str(tmp_path)))
    result_df = parsed_df.selectExpr(
        "record_id", "unix_seconds(captured_at)", "is_whole", "payload"
    )
    assert_rows(
        result_df,
        2 * [(str(i), 1_735_689_601, True, body) for i, body in enumerate(bodies)],
    )


def test_revisit_resolves_to_original_in_another_archive(spark, tmp_path):
    (tmp_path / "january.warc.gz").write_bytes(
        gzip.compress(make_warc_record("a", 1, 200, body=b"page"))
    )
    (tmp_path / "february.warc").write_bytes(make_warc_record("b", 2, 304))
    assert_rows(
        jobs.archive_revisits(spark, str(tmp_path)).select("payload"), [(b"page",)]
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("a", 1, 200, body=b"page")[:-2]
    )
    with pytest.raises(PythonException, match="cut.warc is not a whole web archive"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_canonical_urls(spark):
    cases = [
        (
            " HTTPS://me@WWW.Example.org:443/A/?b=2&utm_source=x&a=1#top",
            "example.org/A?a=1&b=2",
        ),
        ("http://example.org?gclid=1", "example.org"),
        ("http://example.org:8080/", "example.org:8080"),
        ("http://m.example.org/x@y", "m.example.org/x@y"),
        ("http://example.org/a/./b/../%7ec/.d?q=%41%2f", "example.org/a/~c/.d?q=A%2F"),
        ("http://example.org/../x/%2E%2e/y/..", "example.org"),
        (
            "http://example.org/caf%c3%a9/100%/%zz%2541",
            "example.org/caf%C3%A9/100%/%zz%2541",
        ),
        ("", ""),
        (None, None),
    ]
    urls_df = make_df(spark, cases, "url string")
    assert_rows(urls_df.select("url", warc.canonical_url("url")), cases)


def test_http_validators_determine_revisit_outcome(spark):
    last_modified = "Last-Modified: Mon, 30 Dec 2024 00:00:00 GMT"
    records = [
        make_warc_record("old", 10, 200, ['ETag: "1"'], b"old"),
        make_warc_record(
            "new",
            20,
            200,
            ['ETag: "2"', last_modified],
            b"new",
            "https://www.example.org/a/",
        ),
        make_warc_record("error", 21, 500, body=b"error"),
        make_warc_record("cut", 22, 200, body=b"cut short")[:-3],
        make_warc_record(
            "marked", 23, 200, body=b"part", fields=["WARC-Truncated: length"]
        ),
        make_warc_record("too early", 10, 304, ['ETag: "1"']),
        make_warc_record("weak tag", 15, 304, ['etag: W/"1"']),
        make_warc_record("stale tag", 30, 304, ['ETag: "1"', last_modified]),
        make_warc_record("by date", 30, 304, [last_modified]),
        make_warc_record("bare", 30, 304),
        make_warc_record("elsewhere", 30, 304, url="http://example.org/b"),
        make_warc_record("no url", 30, 304, url=""),
        make_warc_record("no time", 99, 304),
        *(None, b"", b"\xff\xfe garbled", b"WARC/1.1\r\nContent-Length: -9\r\n\r\n"),
    ]
    expected = [
        ("too early", None, "no_original", None),
        ("weak tag", "old", "verified", b"old"),
        ("stale tag", "new", "mismatch", None),
        ("by date", "new", "verified", b"new"),
        ("bare", "new", "unverified", b"new"),
        *(
            (record_id, None, "no_original", None)
            for record_id in ("elsewhere", "no url", "no time")
        ),
    ]
    result_df = resolved(spark, 2 * records).select(
        "record_id", "original_id", "outcome", "payload"
    )
    assert_rows(result_df, 2 * expected)
    assert resolved(spark, []).collect() == []


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Length: 4",
        "Content-Type: text/html",
        "Link: a",
        "Link: b",
        "Server: s",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "LINK: c,",
        " d",
        "Connection: X-Hop",
        "X-Hop: 1",
        "Age:1:2",
    ]
    records = [
        make_warc_record("a", 1, 200, original_headers, b"page"),
        make_warc_record("b", 2, 304, revisit_headers),
    ]
    row = resolved(spark, records).first()
    assert [": ".join(header) for header in row.headers] == [
        "content-length: 4",
        "content-type: text/html",
        "server: s",
        "link: c, d",
        "age: 1:2",
    ]
