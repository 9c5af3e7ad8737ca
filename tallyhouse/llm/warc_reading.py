"""Read WARC archives into one row per logical record.

Archives are streamed once, each file by a single task. Unsegmented records are decoded in the task
that reads them. A segmented record may span files, so only segments are shuffled: they are grouped
by origin ID, sorted by segment number and validated against the declared total length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, repeat
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_rows
from tallyhouse.llm.warc_format import (
    BLANK_LINE,
    RECORD_START,
    WarcFormatError,
    HeaderFields,
    number,
    parse_records,
    parse_response,
    verify_digest,
)
from tallyhouse.operators.combining import join_salted, union_all
from tallyhouse.sources.workspace import materialize, materialize_table

RECORD_SCHEMA = """archive string, record_id string, record_type string, page_id long, url string,
    date string, refers_to string, segments int, http_status int, content_type string,
    payload binary, error string"""

# Segment rows carry these extra columns and hold their undecoded block in `payload`.
_SEGMENT_SCHEMA = "origin string, number long, fields map<string, string>"
_SEGMENT_COLUMNS = ("origin", "number", "fields")

_RECORD_BOUNDARY = BLANK_LINE + RECORD_START

# Uncompressed archives up to this size are read as a single value.
WHOLE_FILE_BYTES = 16 * 1024**2


def _pieces(spark: SparkSession, path: str, whole_file_bytes: int) -> DataFrame:
    """Read archives as roughly record-sized byte chunks, contiguous and ordered within each file.

    Spark never splits a compressed file. It may split an uncompressed one inside a payload that
    embeds a WARC record, so the chunks of large uncompressed files are regrouped by archive.
    """

    def read_files(pattern: str, **options: object) -> DataFrame:
        files = spark.read.text(
            path, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return files.selectExpr(
            "_metadata.file_path AS archive",
            "binary(value) AS piece",
            "_metadata.file_block_start AS split",
            f"_metadata.file_size > {whole_file_bytes} AS is_large",
        )

    split_options = {"lineSep": _RECORD_BOUNDARY.decode()}
    small_files = read_files("*.warc", wholetext=True).filter("NOT is_large")
    large_files = (
        read_files("*.warc", **split_options)
        .filter("is_large")
        .withColumn("place", F.monotonically_increasing_id())
        .repartition("archive")
        .sortWithinPartitions("archive", "split", "place")
        .drop("place")
    )
    return union_all(
        [read_files("*.warc.gz", **split_options), small_files, large_files]
    ).select("archive", "piece")


def _parse_physical_records(
    pieces: Iterator[dict],
) -> Iterator[tuple[str, HeaderFields, bytes | WarcFormatError]]:
    def restore_boundaries(rows: Iterable[dict]) -> Iterator[bytes]:
        for index, row in enumerate(rows):
            yield _RECORD_BOUNDARY + row["piece"] if index else row["piece"]

    for archive, rows in groupby(pieces, itemgetter("archive")):
        for fields, block in parse_records(restore_boundaries(rows)):
            yield archive, fields, block


def _get_segment_origin_id(fields: HeaderFields) -> str | None:
    """Return the ID of the record this segment belongs to, or None if it is not a segment."""
    record_id = (
        fields.get("warc-record-id") if "warc-segment-number" in fields else None
    )
    return fields.get("warc-segment-origin-id", record_id)


def _decode_record(
    archive: str,
    fields: HeaderFields,
    block: bytes | WarcFormatError,
    segments: int = 1,
) -> dict:
    row = {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": number(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "segments": segments,
        "content_type": fields.get("content-type"),
    }
    try:
        if isinstance(block, WarcFormatError):
            raise block
        is_http = (row["content_type"] or "").startswith("application/http")
        if block and is_http and row["record_type"] in ("response", "revisit"):
            row["http_status"], http_fields, block = parse_response(block)
            row["content_type"] = http_fields.get("content-type")
        if row["record_type"] == "response":
            verify_digest(fields.get("warc-payload-digest"), block)
        row["payload"] = None if row["record_type"] == "revisit" else block
    except WarcFormatError as exc:
        row["error"] = str(exc)
    return row


def _parse_records_and_segments(pieces: Iterator[dict]) -> Iterator[dict]:
    for archive, fields, block in _parse_physical_records(pieces):
        if (origin_id := _get_segment_origin_id(fields)) is None:
            yield _decode_record(archive, fields, block)
        else:
            yield {
                "origin": origin_id,
                "number": number(fields.get("warc-segment-number")),
                "archive": archive,
                "fields": fields,
                **(
                    {"error": str(block)}
                    if isinstance(block, WarcFormatError)
                    else {"payload": block}
                ),
            }


def _reassemble_segments(segments: Iterator[dict]) -> Iterator[dict]:
    """Reassemble records from segments already sorted by origin ID and segment number."""
    for _, record_segments in groupby(segments, itemgetter("origin")):
        first_segment = None
        blocks = []
        total_length = None
        copy_count = 0
        error = None
        for segment in record_segments:
            first_segment = first_segment or segment
            copy_count += segment["number"] == 1
            if segment["error"]:
                error = error or segment["error"]
            elif segment["number"] == len(blocks) + 1:
                blocks.append(segment["payload"])
                total_length = number(
                    dict(segment["fields"]).get("warc-segment-total-length")
                )
            elif not blocks or segment["number"] != len(blocks):
                error = error or "missing segment"
            elif segment["payload"] != blocks[-1]:
                error = error or "conflicting segments"
        if total_length != sum(map(len, blocks)):
            error = error or (
                "missing segment" if total_length is None else "total length differs"
            )
        block = WarcFormatError(error) if error else b"".join(blocks)
        record = _decode_record(
            first_segment["archive"], dict(first_segment["fields"]), block, len(blocks)
        )
        yield from repeat(record, max(copy_count, 1))


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[Column | str] = (),
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all `.warc.gz` and `.warc` files under `path` into rows matching `RECORD_SCHEMA`.

    `payload` is the dechunked body of an HTTP response, or the block of any other record. It is
    null for a revisit, where `refers_to` identifies the record holding the payload. Records that
    are truncated, miss a segment or fail length or digest validation have an `error` instead of a
    payload. Duplicate records are preserved. A corrupt gzip file fails the job. Uncompressed files
    larger than `whole_file_bytes` require a shuffle, but no additional memory.

    Archives are read eagerly and the result is materialized. If `columns` is given, only those
    columns are kept, so a job that needs only digests stores no payloads of unsegmented records.
    """
    pieces = _pieces(spark, path, whole_file_bytes)
    schema = f"{RECORD_SCHEMA}, {_SEGMENT_SCHEMA}"
    parsed = map_rows(pieces, _parse_records_and_segments, schema, weigh="payload")
    output_columns = columns or parsed.drop(*_SEGMENT_COLUMNS).columns
    is_segment = F.col("origin").isNotNull()
    record = F.when(~is_segment, F.struct(*output_columns))
    segment = F.when(
        is_segment, F.struct(*_SEGMENT_COLUMNS, "archive", "payload", "error")
    )
    materialized = materialize_table(
        parsed.select(record.alias("record"), segment.alias("segment")),
        segments=F.count("segment"),
    )
    records = materialized.table.filter("record IS NOT NULL").select("record.*")
    if not materialized.measures["segments"]:
        return records
    segments = materialized.table.filter("segment IS NOT NULL").select("segment.*")
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "archive"
    )
    reassembled = map_rows(
        sorted_segments, _reassemble_segments, RECORD_SCHEMA, weigh="payload"
    )
    return records.union(materialize(reassembled.select(*output_columns)))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record a revisit refers to, otherwise null.

    `records` is scanned several times, so it should be materialized, like the output of `read_warc`.
    """
    revisit_counts = (
        records.groupBy("refers_to").agg(F.count("*").alias("revisits")).dropna()
    )
    originals = (
        records.select(
            F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
        )
        .join(revisit_counts, "refers_to")
        .groupBy("refers_to", "revisits")
        .agg(F.min("original").alias("original"))
    )
    has_reference = F.col("refers_to").isNotNull()
    records = records.drop("original")
    resolved = join_salted(
        records.filter(has_reference),
        originals,
        "refers_to",
        "revisits",
        F.col("record_id"),
        "left",
    )
    resolved = resolved.select(*records.columns, "original")
    return resolved.unionByName(
        records.filter(~has_reference), allowMissingColumns=True
    )
