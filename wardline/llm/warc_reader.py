"""Read WARC archives and reassemble segmented records.

Each file is parsed by one task. Unsegmented records are decoded without a shuffle. Segments are
partitioned by origin record ID, so they can be spread across files in any order. Spark sorts them
and they are streamed through the decoder, so a segmented record does not have to fit in memory.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, repeat
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from wardline.errors import InputError
from wardline.functions.joins import salted_join
from wardline.llm.tasks import BLOCK_BYTES, Columns, map_blocks, map_partitions
from wardline.llm.warc_format import (
    FormatError,
    PayloadDigest,
    Record,
    parse_archive,
    read_response,
    read_remaining,
)
from wardline.llm.warc_segments import SegmentStream
from wardline.llm.warc_writer import PAGE_ID_FIELD

OK = "ok"
CONTINUED = "continued"
PART_BYTES = 16 << 20

# Maps output column names to WARC header fields.
_TEXT_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_HEADER_SCHEMA = f"archive string, {', '.join(f'{name} string' for name in _TEXT_HEADER_FIELDS)}, page_id bigint"
_SEGMENT_SCHEMA = f"origin string, number bigint, total bigint, header struct<{_HEADER_SCHEMA}>, block binary"
_RECORD_METADATA_SCHEMA = f"""
    header struct<{_HEADER_SCHEMA}>, part bigint, n_segments int, status string, http_status int,
    payload_bytes bigint, payload_digest string
"""
_NULL_PAYLOAD_FIELDS = {"payload": None, "payload_bytes": None, "payload_digest": None}
_BYTES_PER_HEADER = 1024


def read_warc(
    spark: SparkSession,
    path: str,
    part_bytes: int = PART_BYTES,
    with_payload: bool = True,
) -> DataFrame:
    """Read plain or gzipped WARC archives into a DataFrame with one row per logical record.

    Each row has `archive`, `record_id`, `record_type`, `url`, `captured_at`, `content_type`,
    `stated_digest`, `refers_to_record` and `page_id`; missing header fields are null. `payload` is
    the de-chunked body for an HTTP response, null for a revisit, and the content block otherwise.
    `payload_bytes` and `payload_digest` are computed from it. `n_segments` counts the distinct
    segments found. Corrupt input never fails the job: either `status` is `ok`, or `payload` is null
    and `status` is one of

    - `missing_segments`, `conflicting_segments` or `wrong_total_length`;
    - `broken_http`, or `wrong_digest` if the payload does not match the digest in the header;
    - `damaged_archive`: a single row representing the unreadable remainder of a file.

    Payloads larger than `part_bytes` are split across rows, numbered from 0 by `part`. All but the
    last have status `continued`. The last has the status, size and digest of the whole record.
    Spark cannot prune columns returned from Python, so pass `with_payload=False` to omit `payload`.
    Payloads are still decoded and validated, and their size and digest are still computed.

    Duplicate records are preserved, and input with no records returns an empty DataFrame. Each task
    holds one file in memory, and Spark limits the file size to 2 GiB.
    """
    if part_bytes < 1:
        raise InputError("part_bytes must be positive")
    schema = _RECORD_METADATA_SCHEMA + (", payload binary" if with_payload else "")
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    decode_unsegmented = partial(_read_unsegmented_records, part_bytes=part_bytes)
    decode_segmented = partial(_reassemble_records, part_bytes=part_bytes)
    # Parsing the archives twice is cheaper than persisting or shuffling every payload.
    unsegmented = map_blocks(archives, decode_unsegmented, schema, sized_by="content")
    segments = map_blocks(archives, _read_segments, _SEGMENT_SCHEMA, sized_by="content")
    reassembled = map_partitions(
        _sort_segments(segments), decode_segmented, schema, sized_by="block"
    )
    return unsegmented.union(reassembled).select("header.*", "*").drop("header")


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an `original` struct with `columns` from the record that each revisit refers to.

    The struct is null if there is no such record. `records` is scanned more than once, so persist
    it first. Any number of revisits can refer to the same original. For a multi-part original, the
    last part is used.
    """
    originals = (
        records.where((col("record_type") != "revisit") & (col("status") != CONTINUED))
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max(struct(*columns)).alias("original"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = salted_join(
        records.where(is_revisit), originals, ["refers_to_record"], "left"
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _sort_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, counting the copies, then partition by origin and sort by number."""
    deduplicated = segments.groupBy("origin", "number", "block").agg(
        F.min("header").alias("header"),
        F.max("total").alias("total"),
        count("*").alias("copies"),
    )
    return deduplicated.repartition("origin").sortWithinPartitions(
        "origin", "number", "block"
    )


def _read_unsegmented_records(
    archives: pa.RecordBatch, part_bytes: int
) -> Iterator[Columns]:
    def generate_rows() -> Iterator[dict]:
        for path, record in _parse_archives(archives):
            if record is None:
                yield _build_row({"archive": path}, "damaged_archive") | {
                    "n_segments": 0
                }
            elif not _is_segment(record):
                yield from _decode_record(
                    _extract_header(path, record), io.BytesIO(record.block), part_bytes
                )

    return _to_column_batches(generate_rows(), "payload")


def _read_segments(archives: pa.RecordBatch) -> Iterator[Columns]:
    rows = (
        {
            "origin": fields.get(
                "warc-segment-origin-id", fields.get("warc-record-id")
            ),
            "number": record.number("warc-segment-number") or 0,
            "total": record.number("warc-segment-total-length"),
            "header": _extract_header(path, record),
            "block": record.block,
        }
        for path, record in _parse_archives(archives)
        if record is not None and _is_segment(record) and (fields := record.fields)
    )
    return _to_column_batches(rows, "block")


def _reassemble_records(
    batches: Iterator[pa.RecordBatch], part_bytes: int
) -> Iterator[Columns]:
    segments = chain.from_iterable(batch.to_pylist() for batch in batches)
    records = (
        _reassemble_record(group, part_bytes)
        for _, group in groupby(segments, itemgetter("origin"))
    )
    return _to_column_batches(chain.from_iterable(records), "payload")


def _reassemble_record(segments: Iterator[dict], part_bytes: int) -> Iterator[dict]:
    """Yield one record's rows. Segment errors take precedence, as they are the root cause."""
    first_segment = next(segments)
    stream = SegmentStream(chain([first_segment], segments))
    n_copies = first_segment["copies"] if first_segment["number"] == 1 else 1
    header = first_segment["header"] | {"record_id": first_segment["origin"]}
    for row in _decode_record(header, io.BufferedReader(stream), part_bytes):
        if row["status"] != CONTINUED:
            if error_status := stream.finish():
                row = _build_row(header, error_status, row["part"])
            row["n_segments"] = stream.n_segments
        yield from repeat(row, n_copies)


def _parse_archives(archives: pa.RecordBatch) -> Iterator[tuple[str, Record | None]]:
    """Yield (path, record) pairs, with a single None record for a file's corrupt remainder."""
    for archive in archives.to_pylist():
        try:
            for record in parse_archive(archive["content"]):
                yield archive["path"], record
        except FormatError:
            yield archive["path"], None


def _is_segment(record: Record) -> bool:
    return (
        "warc-segment-number" in record.fields
        or "warc-segment-origin-id" in record.fields
    )


def _extract_header(path: str, record: Record) -> dict:
    header = {
        name: record.fields.get(field) for name, field in _TEXT_HEADER_FIELDS.items()
    }
    return header | {"archive": path, "page_id": record.number(PAGE_ID_FIELD.lower())}


def _build_row(
    header: dict, status: str, part: int = 0, http_status: int | None = None
) -> dict:
    row = {"header": header, "part": part, "status": status, "http_status": http_status}
    return (
        row | _NULL_PAYLOAD_FIELDS | {"n_segments": None if status == CONTINUED else 1}
    )


def _decode_record(header: dict, content: BinaryIO, part_bytes: int) -> Iterator[dict]:
    """Decode a record into one row per payload part. The last row has the final status."""
    if header["record_type"] == "revisit":
        yield _build_row(header, OK)
        return
    is_http = (header["content_type"] or "").lower().startswith("application/http")
    is_response = is_http and header["record_type"] == "response"
    digest = PayloadDigest(
        header["stated_digest"] if is_response or not is_http else None
    )
    part, http_status, buffer = 0, None, bytearray()
    try:
        http_status, chunks = (
            read_response(content) if is_response else (None, read_remaining(content))
        )
        for chunk in chunks:
            digest.update(chunk)
            buffer += chunk
            while len(buffer) > part_bytes:
                yield _build_row(header, CONTINUED, part, http_status) | {
                    "payload": buffer[:part_bytes]
                }
                del buffer[:part_bytes]
                part += 1
        status = "wrong_digest" if digest.is_contradicted() else OK
    except FormatError:
        status = "broken_http"
    payload_fields = {
        "payload": buffer,
        "payload_bytes": digest.size,
        "payload_digest": digest.label(),
    }
    yield _build_row(header, status, part, http_status) | (
        payload_fields if status == OK else _NULL_PAYLOAD_FIELDS
    )


def _to_column_batches(rows: Iterable[dict], sized_by: str) -> Iterator[Columns]:
    """Convert rows to bounded columnar batches, as a file can decompress to many times its size."""
    columns: dict[str, list] = {}
    batch_bytes = 0
    for row in rows:
        for name, value in row.items():
            columns.setdefault(name, []).append(value)
        batch_bytes += _BYTES_PER_HEADER + len(row[sized_by] or b"")
        if batch_bytes >= BLOCK_BYTES:
            yield columns
            columns, batch_bytes = {}, 0
    if columns:
        yield columns
