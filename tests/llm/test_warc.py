"""Tests for writing and reading WARC archives. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import warc_format
from tallyhouse.llm.warc_format import (
    WarcFormatError,
    decode_chunked,
    encode_chunked,
    format_record,
)
from tallyhouse.llm.warc_reading import read_warc, resolve_revisits
from tallyhouse.llm.warc_writing import RecordLayout, write_warc
from tests.llm.corpus import generate_text, sha256, table, with_conflicting_columns
from tests.support import assert_same_rows, configured

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE = b"HTTP/1.1 404 No\r\ntransfer-encoding: Chunked\r\n\r\n2;x=y\r\nab\r\n1\r\nc\r\n0\r\n\r\n"


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trip(body, size):
    assert decode_chunked(encode_chunked(body, size)) == body


@pytest.mark.parametrize(
    "framed", [b"5\r\nab", b"2\r\nabc\r\n0\r\n\r\n", b"x\r\n", b"1\r\na\r\n"]
)
def test_malformed_chunks_raise_format_error(framed):
    with pytest.raises(WarcFormatError):
        decode_chunked(framed)


def test_verify_digest_supports_base32():
    warc_format.verify_digest("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", b"")
    with pytest.raises(WarcFormatError):
        warc_format.verify_digest("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", b"x")


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, either_plan, tmp_path
):
    nested = (
        "a\r\n\r\n"
        + format_record({"WARC-Type": "response"}, "é\0".encode()).decode() * 3
    )
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(0, 40_000)
    responses = [
        (1, "u", nested),
        (2, "http://a/ b\r\nX: é", long_html),
        (3, None, None),
        (4, "", ""),
    ]
    responses += [
        (5, "u", short_html),
        (6, "u", short_html),
        (-7, "u", duplicate_html),
        (1, "u", nested),
    ]
    revisits = [(page_id, "u", duplicate_html) for page_id in (None, *range(10, 40))]
    pages = with_conflicting_columns(table(spark, revisits + responses, PAGES_SCHEMA))
    write_warc(
        pages, str(tmp_path / "out"), RecordLayout(segment_bytes=150, chunk_bytes=70)
    )

    records = read_warc(spark, str(tmp_path / "out"))
    assert_same_rows(
        resolve_revisits(records, "page_id", "payload").selectExpr(
            "page_id",
            "record_type",
            "original.page_id",
            "string(nvl(payload, original.payload))",
        ),
        [(page_id, "response", None, html or "") for page_id, _, html in responses]
        + [(page_id, "revisit", -7, duplicate_html) for page_id, _, _ in revisits],
    )
    longest = records.filter("page_id = 2").first()
    assert (longest.url, longest.http_status) == ("http://a/%20b%0D%0AX:%20%C3%A9", 200)
    assert longest.segments > 1000 and records.filter("error IS NOT NULL").isEmpty()


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages = table(
        spark, [(1, "http://a/", "hi"), (2, "http://b/", "ho")], PAGES_SCHEMA
    ).coalesce(1)
    write_warc(pages, str(tmp_path / "out"))
    (content,) = (file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    header, _, body = zlib.decompressobj(31).decompress(content).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (
        header.endswith(b"Content-Length: %d" % (len(body) - 4))
        and sha256("hi") in header.decode()
    )
    assert body.endswith(b"chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n\r\n\r\n")
    assert gzip.decompress(content).count(b"WARC/1.1") == 2


def segments(record_id: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    first = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": record_id}
    last = {**continuation, "WARC-Segment-Total-Length": total}
    parts = zip(
        (first, continuation, last),
        (CHUNKED_RESPONSE[:20], CHUNKED_RESPONSE[20:55], CHUNKED_RESPONSE[55:]),
    )
    return [
        format_record({**headers, "WARC-Segment-Number": number}, block)
        for number, (headers, block) in enumerate(parts, 1)
    ]


def test_reassembles_segments_across_files_and_reports_all_errors(spark, tmp_path):
    complete = segments("whole")
    conflicting = segments("clash")
    corrupt = [
        *segments("gap")[::2],
        *segments("endless")[:2],
        *segments("short", total=5),
    ]
    corrupt += [
        *conflicting,
        conflicting[1].replace(b"Chunked", b"chunked"),
        *segments("headless")[1:],
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join([complete[2], *corrupt, complete[0]]))
    )
    resource = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "a\r\n note"}, b"text"
    )
    truncated = format_record({"WARC-Record-ID": "cut"}, b"0123456789")[:-9]
    (tmp_path / "b.warc").write_bytes(
        complete[1] + b"noise\nnoise\n" + resource + truncated
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path))["record_id", "http_status", "payload", "error"],
        [
            ("whole", 404, b"abc", None),
            ("a note", None, b"text", None),
            ("gap", None, None, "missing segment"),
            ("endless", None, None, "missing segment"),
            (None, None, None, "missing segment"),
            ("short", None, None, "total length differs"),
            ("clash", None, None, "conflicting segments"),
            (None, None, None, "bytes outside any record"),
            ("cut", None, None, "truncated record"),
        ],
    )


def test_selected_columns_are_materialized_to_avoid_rereading_archives(spark, tmp_path):
    resource = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "note"}, b"text"
    )
    (tmp_path / "a.warc").write_bytes(b"".join([resource, *segments("long")]))
    records = read_warc(
        spark, str(tmp_path), ["record_id", F.sha2("payload", 256).alias("origin")]
    )
    (tmp_path / "a.warc").write_bytes(b"")
    assert records.columns == ["record_id", "origin"]
    assert_same_rows(records, [("note", sha256("text")), ("long", sha256("abc"))])


@pytest.mark.parametrize("split_bytes", [97, 500])
def test_large_uncompressed_archive_can_be_split_inside_embedded_records(
    spark, tmp_path, split_bytes
):
    embedded = b"\r\n\r\n" + format_record({"WARC-Type": "response"}, b"quoted")
    blocks = [(str(n), embedded * (n % 3) + b"x" * n) for n in range(9)]
    archive = b"".join(
        format_record({"WARC-Record-ID": record_id}, block)
        for record_id, block in blocks
    )
    for filename in ("a.warc", "b.warc"):
        (tmp_path / filename).write_bytes(archive)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        records = read_warc(spark, str(tmp_path), whole_file_bytes=100)
        assert_same_rows(records["record_id", "payload"], blocks * 2)
