"""Write web pages as WARC archives, using revisit records to deduplicate payloads."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_blocks
from tallyhouse.llm.warc_format import encode_chunked, format_headers, format_record
from tallyhouse.operators.combining import join_salted
from tallyhouse.session import map_concurrently
from tallyhouse.sources.files import Location

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RESPONSE_HEADERS = format_headers(
    "HTTP/1.1 200 OK",
    {"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": "chunked"},
)

# Spark's text writer appends a separator to each value. Up to this uncompressed size, a gzip member
# ends in a zero byte (the high byte of its size field), so a NUL separator can supply that byte.
_MEMBER_BYTES = 2**24 - 1


@dataclass(frozen=True)
class RecordLayout:
    """Options for serializing pages as WARC records.

    Payloads are encoded in chunks of `chunk_bytes`. Blocks longer than `segment_bytes` are split
    using continuation records. Payloads shorter than `min_revisit_bytes` are not deduplicated.
    """

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4 * 1024
    min_revisit_bytes: int = 100
    compression_level: int = 1
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def _record_id(page: dict, digest: str, segment_number: int = 1) -> str:
    """Return a deterministic record ID that is stable across retries and derivable by revisits."""
    name = repr((page["page_id"], page["url"], digest, segment_number))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _format_page_records(
    page: dict, layout: RecordLayout, warc_date: str
) -> Iterator[bytes]:
    record_id = _record_id(page, page["digest"])
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": _target_uri(page)}
    fields = {
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
        yield format_record(
            {"WARC-Type": "revisit", **fields, **revisit_fields}, _RESPONSE_HEADERS
        )
        return

    block = _RESPONSE_HEADERS + encode_chunked(page["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    first_segment, *continuations = (
        block[offset : offset + size] for offset in range(0, len(block), size)
    )
    segment_fields = {"WARC-Segment-Number": 1 if continuations else None}
    yield format_record(
        {"WARC-Type": "response", **fields, **segment_fields}, first_segment
    )
    for segment_number, segment in enumerate(continuations, 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, page["digest"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(continuations) else None
            ),
        }
        yield format_record(continuation_fields, segment)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page's `payload` and `digest`, plus the `original` page for duplicate payloads."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    page_key = F.struct(F.col("page_id").isNull().alias("without_id"), "page_id", "url")
    duplicate_digests = (
        hashed_pages.filter(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_salted(
        hashed_pages,
        duplicate_digests,
        "digest",
        size="copies",
        vary=page_key,
        how="left",
    )
    return joined.withColumn("original", F.nullif(F.col("original"), page_key)).drop(
        "copies"
    )


def write_warc(pages: DataFrame, path: str, layout: RecordLayout | None = None) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory of `.warc.gz` files.

    Among pages with identical payloads, the one with the smallest ID is written as a response and
    the rest as revisits. Each record is a separate gzip member. Output goes through Spark's writer,
    so any file system Spark supports works and task retries do not produce duplicates.

    A null `html` becomes an empty payload. A null or empty `url` becomes "about:blank", and
    characters not allowed in a URI are percent-encoded. Null IDs sort last and ties are broken by
    URL. Duplicate rows are written as identical records.
    """
    layout = layout or RecordLayout()
    warc_date = f"{layout.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def compress_batch(batch: pa.RecordBatch) -> Iterator[list]:
        members = [
            zlib.compress(
                record[offset : offset + _MEMBER_BYTES],
                layout.compression_level,
                wbits=31,
            )[:-1]
            for page in batch.to_pylist()
            for record in _format_page_records(page, layout, warc_date)
            for offset in range(0, len(record), _MEMBER_BYTES)
        ]
        yield [members]

    prepared_pages = _with_originals(pages, layout.min_revisit_bytes)
    compressed = map_blocks(
        prepared_pages, compress_batch, "member binary", weigh="payload"
    )
    compressed.select(F.col("member").cast("string")).write.text(
        path, "none", lineSep="\0"
    )
    map_concurrently(
        pages.sparkSession,
        lambda file: file.rename(f"{file.name.removesuffix('.txt')}.warc.gz"),
        Location(pages.sparkSession, path).children(),
    )
