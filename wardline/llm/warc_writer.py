"""Write web pages as WARC archives with deduplicated payloads."""

from __future__ import annotations

import gzip
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from wardline.errors import InputError
from wardline.functions.joins import lookup_join
from wardline.llm.tasks import Columns, map_blocks
from wardline.llm.warc_format import Record, build_chunked_response, format_sha1_digest
from wardline.storage import files
from wardline.storage.scratch import materialized

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"

_MAX_SEGMENT_BYTES = 1 << 23


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for chunking and segmenting responses, and the records' UTC capture time.

    A reader holds one file in memory. Each record has at most `segment_bytes` of content, so a file
    has at most `records_per_file * segment_bytes`: 128 MiB by default, before compression.
    """

    segment_bytes: int = 16 << 10
    records_per_file: int = 8192
    chunk_bytes: int = 4 << 10
    gzip_level: int = 4
    captured_at: datetime = datetime(1970, 1, 1)

    def __post_init__(self) -> None:
        sizes = (self.segment_bytes, self.records_per_file, self.chunk_bytes)
        if min(sizes) < 1 or self.segment_bytes > _MAX_SEGMENT_BYTES:
            raise InputError(f"{self} is out of range")


def write_warc(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write a record for each row of `page_id`, `url` and `html` to `.warc.gz` files.

    `output_dir` must not exist. Among pages with identical HTML, the one with the largest ID is
    written as a response and the rest as revisits of it. Large responses are split into
    continuation records, so pages can be any size. Each record is a separate gzip member, as WARC
    indexing tools expect.

    Null `html` is treated as empty, null `url` defaults to `about:blank`, and null `page_id` sorts
    first. Ties on page ID are broken by record ID, which is a hash of the row, so duplicate rows
    produce identical records. Other columns are ignored, and empty input produces a directory with
    no records.
    """
    rows = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit(DEFAULT_URL)).cast("binary").alias("url"),
        coalesce(col("html").cast("string"), lit("")).alias("payload"),
    )
    # Deduplicate on SHA-256, since the SHA-1 used in the headers has known collisions.
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    rows = rows.withColumn("row", _row_hash())
    max_id_page = F.max(struct("page_id", "row"))
    originals = (
        rows.groupBy("content")
        .agg(max_id_page["row"].alias("original"), count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    with materialized(originals.drop("n_rows")) as originals_lookup:
        records = map_blocks(
            lookup_join(rows, originals_lookup, "content", "left").drop("content"),
            partial(_serialise_batch, layout=layout),
            "member binary",
            sized_by="payload",
        )
        # Spark's text writer preserves arbitrary bytes and commits files atomically. It appends a
        # separator to each value, so use NUL to restore the byte stripped from each gzip member.
        (
            records.select(col("member").cast("string"))
            .write.option("maxRecordsPerFile", layout.records_per_file)
            .text(output_dir, compression="none", lineSep="\0")
        )
    for name in files.list_names(pages.sparkSession, output_dir):
        if name.startswith("part-"):
            stem = f"{output_dir}/{name.removesuffix('.txt')}"
            files.move(pages.sparkSession, f"{output_dir}/{name}", f"{stem}.warc.gz")


def _row_hash() -> Column:
    page_id = concat(coalesce(col("page_id").cast("string"), lit("null")), lit(" "))
    row_key = concat(page_id.cast("binary"), "content", "url")
    return substring(unhex(sha2(row_key, 256)), 1, 16)


def _serialise_batch(batch: pa.RecordBatch, layout: ArchiveLayout) -> Iterator[Columns]:
    # Casting to binary in Arrow avoids copying payloads; Spark would copy every page twice.
    payloads = batch["payload"].cast(pa.large_binary())
    pages = batch.drop_columns("payload").append_column("payload", payloads)
    members = [
        gzip.compress(record.to_bytes(), layout.gzip_level, mtime=0)
        for page in pages.to_pylist()
        for record in _build_page_records(layout, **page)
    ]
    # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
    if any(member[-1] for member in members):
        raise InputError("a url makes its record larger than 16 MiB")
    yield {"member": [member[:-1] for member in members]}


def _build_page_records(
    layout: ArchiveLayout,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    row: bytes,
    original: bytes | None,
) -> Iterator[Record]:
    record_id = uuid.UUID(bytes=row, version=5)
    common_fields = {
        "WARC-Date": f"{layout.captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, safe=string.punctuation),
    }
    fields = common_fields | {
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = page_id

    if original not in (None, row):
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{uuid.UUID(bytes=original, version=5).urn}>"
        yield _build_record(
            "revisit",
            record_id,
            fields,
            build_chunked_response(None, layout.chunk_bytes),
        )
        return

    block = build_chunked_response(payload, layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    if len(block) > segment_bytes:
        fields["WARC-Segment-Number"] = 1
    yield _build_record("response", record_id, fields, block[:segment_bytes])
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        fields = common_fields | {
            "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
            "WARC-Segment-Number": segment_number,
        }
        if offset + segment_bytes >= len(block):
            fields["WARC-Segment-Total-Length"] = len(block)
        segment_id = uuid.uuid5(record_id, str(segment_number))
        yield _build_record(
            "continuation", segment_id, fields, block[offset : offset + segment_bytes]
        )


def _build_record(
    record_type: str, record_id: uuid.UUID, fields: dict, block: bytes
) -> Record:
    return Record(
        {"WARC-Type": record_type, "WARC-Record-ID": f"<{record_id.urn}>"} | fields,
        block,
    )
