"""All pages and records in these tests are synthetic, and any corruption is intentional."""

import gzip
import hashlib
import io
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    with_conflicting_columns,
)
from tests.support import tuples
from wardline.functions.frames import local_frame
from wardline.llm.warc_format import (
    FormatError,
    Record,
    build_chunked_response,
    parse_archive,
    read_response,
    format_sha1_digest,
)
from wardline.llm.warc_reader import read_warc, resolve_revisits
from wardline.llm.warc_segments import SegmentStream
from wardline.llm.warc_writer import ArchiveLayout, write_warc

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = CHUNKED_HEADERS + b"3\r\nabc\r\n2\r\n\xff\x00\r\n0\r\n\r\n"


def pages(spark, rows):
    return local_frame(spark, rows, "page_id bigint, url string, html string").coalesce(
        3
    )


def record(name, block, kind="response", **fields):
    warc_fields = {
        f"WARC-{field.replace('_', '-')}": value for field, value in fields.items()
    }
    header = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return Record(header | warc_fields, block).to_bytes()


def make_segment_records(
    name, total=len(CHUNKED_RESPONSE), middle=CHUNKED_RESPONSE[20:50]
):
    continuation = {"kind": "continuation", "Segment_Origin_ID": name}
    return [
        record(name, CHUNKED_RESPONSE[:20], Segment_Number=1),
        record(f"{name}2", middle, Segment_Number=2, **continuation),
        record(
            f"{name}3",
            CHUNKED_RESPONSE[50:],
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation,
        ),
    ]


def parse_response(message):
    status, chunks = read_response(io.BytesIO(message))
    return status, b"".join(chunks)


def split_record(name, block, size, **fields):
    first, *middle, last = (
        block[offset : offset + size] for offset in range(0, len(block), size)
    )
    continuation = {"kind": "continuation", "Segment_Origin_ID": name}
    return [
        record(name, first, Segment_Number=1, **fields),
        *(
            record("middle", segment, Segment_Number=i, **continuation)
            for i, segment in enumerate(middle, 2)
        ),
        record(
            "z",
            last,
            Segment_Number=len(middle) + 2,
            Segment_Total_Length=len(block),
            **continuation,
        ),
    ]


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert parse_response(build_chunked_response(payload, chunk_bytes)) == (
        200,
        payload,
    )


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    body = b"A ;note=1\r\n0\r\n\r\n56789\r\n000\r\nExpires: never\r\n\r\n"
    assert parse_response(CHUNKED_HEADERS + body) == (200, b"0\r\n\r\n56789")
    assert parse_response(b"HTTP/1.0 404 Gone\n\n3\r\nabc") == (404, b"3\r\nabc")


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n", b"ff\r\na", b"-1\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FormatError):
        parse_response(CHUNKED_HEADERS + body)


def test_parses_folded_header_field():
    archive = b"WARC/1.0\r\nNote: one\r\n\ttwo\r\ncontent-length: 2\r\n\r\nab\r\n\r\n"
    (parsed,) = parse_archive(archive)
    assert (parsed.fields["note"], parsed.block) == ("one two", b"ab")


def test_accepts_padded_or_unaligned_gzip_members_and_rejects_corrupt_ones():
    random_bytes = random.Random(0).randbytes(30_000)
    uncompressed = record("a", random_bytes) + record("b", bytes(100_000))
    first = gzip.compress(uncompressed[:20_000])
    second = gzip.compress(uncompressed[20_000:], 0)
    padded = first + bytes(20_000) + second + bytes(3)
    assert [parsed.block for parsed in parse_archive(padded)] == [
        random_bytes,
        bytes(100_000),
    ]
    for corrupt_member in (second[:-1], second[:-8] + bytes(8), second + b"rest"):
        with pytest.raises(FormatError):
            list(parse_archive(first + corrupt_member))


@pytest.mark.parametrize("layout", [ArchiveLayout(), ArchiveLayout(150, 9, 7)])
def test_pages_round_trip_byte_for_byte(spark, tmp_path, layout):
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
    bodies = [*EDGE_CASE_TEXTS[1:], warc_like_body, prose(1, 12 * layout.segment_bytes)]
    rows = [(i, f"http://example.org/é {i}\r\n", html) for i, html in enumerate(bodies)]
    write_warc(
        with_conflicting_columns(pages(spark, rows)), str(tmp_path / "out"), layout
    )

    actual = collect_by_id(read_warc(spark, str(tmp_path / "out")), "page_id")
    assert [actual[i]["payload"] for i in range(len(rows))] == [
        html.encode() for html in bodies
    ]
    assert {(row["status"], row["http_status"]) for row in actual.values()} == {
        ("ok", 200)
    }
    assert actual[0]["url"] == "http://example.org/%C3%A9%200%0D%0A"
    assert actual[len(rows) - 1]["n_segments"] > 10
    for path in (tmp_path / "out").glob("part-*"):
        assert path.name.endswith(".warc.gz")
        assert len(list(parse_archive(path.read_bytes()))) <= layout.records_per_file
        first_member = zlib.decompressobj(31).decompress(path.read_bytes())
        assert len(list(parse_archive(first_member))) == 1


@pytest.mark.usefixtures("no_broadcast")
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    long_text = prose(1, 5000)
    rows = [(page_id, "u", "same") for page_id in (None, *range(40))]
    rows += [
        (50, None, None),
        (51, "u", ""),
        *[(60, "u", long_text), (61, "u", "twice")] * 2,
    ]
    write_warc(pages(spark, rows), str(tmp_path / "out"))
    actual = resolve_revisits(
        read_warc(spark, str(tmp_path / "out")), ["page_id", "payload"]
    )
    assert tuples(actual["page_id", "record_type", "payload", "original.page_id"]) == [
        *((page_id, "revisit", None, 39) for page_id in (None, *range(39))),
        (39, "response", b"same", None),
        (50, "revisit", None, 51),
        (51, "response", b"", None),
        *[(60, "response", long_text.encode(), None)] * 2,
        *[(61, "response", b"twice", None)] * 2,
    ]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    first, second, third = make_segment_records("whole")
    corrupt_records = [
        *make_segment_records("gap")[::2],
        *make_segment_records("headless")[1:],
        *make_segment_records("endless")[:2],
        *make_segment_records("short", total=5),
        *make_segment_records("disputed"),
        make_segment_records("disputed", middle=b"other")[1],
        record("unframed", CHUNKED_HEADERS + b"9\r\nabc"),
        record(
            "altered", CHUNKED_RESPONSE, Payload_Digest=format_sha1_digest(b"other")
        ),
    ]
    (tmp_path / "a.warc").write_bytes(
        third + b"".join(corrupt_records) + second + b"WARC/1.1\r\nWARC-"
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(second + first) + gzip.compress(first)[:30]
    )
    (tmp_path / "c.warc").write_bytes(record("note", b"as it is", "metadata"))
    actual = read_warc(spark, str(tmp_path))["record_id", "status", "payload"]
    assert tuples(actual) == [
        *[(None, "damaged_archive", None)] * 2,
        ("altered", "wrong_digest", None),
        ("disputed", "conflicting_segments", None),
        ("endless", "missing_segments", None),
        ("gap", "missing_segments", None),
        ("headless", "missing_segments", None),
        ("note", "ok", b"as it is"),
        ("short", "wrong_total_length", None),
        ("unframed", "broken_http", None),
        ("whole", "ok", b"abc\xff\x00"),
    ]


@given(st.binary(max_size=60), st.integers(1, 20), st.integers(1, 20))
def test_segment_stream_handles_arbitrary_segment_boundaries(
    payload, chunk_bytes, size
):
    message = build_chunked_response(payload, chunk_bytes)
    blocks = [
        b"",
        *(message[offset : offset + size] for offset in range(0, len(message), size)),
    ]
    stream = SegmentStream(
        {
            "number": i,
            "block": block,
            "total": len(message) if i == len(blocks) else None,
        }
        for i, block in enumerate(blocks, 1)
    )
    assert b"".join(read_response(io.BufferedReader(stream))[1]) == payload
    assert (stream.finish(), stream.n_segments) == (None, len(blocks))


def test_segments_are_consumed_lazily():
    stream = SegmentStream(
        {"number": i, "block": b"abc", "total": 297} for i in range(1, 100)
    )
    assert (stream.read(3), stream.read(3), stream.n_segments) == (b"abc", b"abc", 2)
    assert (stream.finish(), stream.n_segments) == (None, 99)


def test_large_payload_is_split_with_final_status_on_last_part(spark, tmp_path):
    payload = random.Random(0).randbytes(3_000_000)
    part_bytes = 500_000
    message = build_chunked_response(payload, 70_000)
    sha256 = hashlib.sha256(payload).hexdigest()
    records = [
        record("whole", message),
        *split_record("joined", message, 999, Payload_Digest=f"sha256:{sha256}"),
        *split_record(
            "altered", message, 99_999, Payload_Digest=format_sha1_digest(b"other")
        ),
        *split_record("cut", message, 99_999)[:18],
    ]
    random.Random(1).shuffle(records)
    for i in range(4):
        (tmp_path / f"{i}.warc").write_bytes(b"".join(records[i::4]))
    rows = read_warc(spark, str(tmp_path), part_bytes).orderBy("part").collect()

    expected = {
        "whole": "ok",
        "joined": "ok",
        "altered": "wrong_digest",
        "cut": "missing_segments",
    }
    for name, expected_status in expected.items():
        *earlier, last = parts = [row for row in rows if row.record_id == name]
        assert [row.part for row in parts] == list(range(4 if name == "cut" else 6))
        assert {(row.status, len(row.payload)) for row in earlier} == {
            ("continued", part_bytes)
        }
        assert last.status == expected_status
        if expected_status == "ok":
            assert b"".join(row.payload for row in parts) == payload
            assert (last.payload_bytes, last.payload_digest) == (
                len(payload),
                format_sha1_digest(payload),
            )
        else:
            assert last.payload is last.payload_bytes is last.payload_digest is None


def test_revisit_resolves_payload_size_of_multipart_original(spark, tmp_path):
    write_warc(
        pages(spark, [(1, "u", "a" * 50), (2, "u", "a" * 50)]), str(tmp_path / "out")
    )
    records = read_warc(spark, str(tmp_path / "out"), part_bytes=20)
    revisits = resolve_revisits(records, ["payload", "payload_bytes"]).where(
        "page_id = 1"
    )
    assert tuples(revisits["record_type", "original.payload_bytes"]) == [
        ("revisit", 50)
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()
