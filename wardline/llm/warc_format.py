"""Parse and serialise WARC 1.1 records (ISO 28500) and the HTTP responses in them (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from wardline.errors import InputError

LINE_END = b"\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
# A compressed chunk of this size decompresses to about 8 MiB at most.
_DECOMPRESS_CHUNK_BYTES = 8 << 10
_READ_CHUNK_BYTES = 1 << 20
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


class FormatError(InputError):
    """Raised when WARC, HTTP or gzip data is malformed."""


class Record(NamedTuple):
    """A WARC record's header fields and content block. Field names are lowercased when parsed."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        return _serialise_headers("WARC/1.1", fields) + self.block + 2 * LINE_END

    def number(self, name: str) -> int | None:
        """Parse a header field as a 64-bit integer, returning None if it is missing or invalid."""
        value = self.fields.get(name, "")
        is_int64 = _INTEGER.fullmatch(value) and -(2**63) <= int(value) < 2**63
        return int(value) if is_int64 else None


class ChunkStream(io.RawIOBase):
    """A readable stream over byte chunks, each fetched lazily once the previous one is consumed."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._piece = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (size := self._piece.readinto(buffer)):
            chunk = next(self._pieces, None)
            if chunk is None:
                break
            self._piece = io.BytesIO(chunk)
        return size


class PayloadDigest:
    """The running size and digest of a streamed payload, to verify against `expected_digest`."""

    def __init__(self, expected_digest: str | None = None) -> None:
        self._algorithm, _, self._stated = (
            (expected_digest or "").lower().partition(":")
        )
        algorithms = {"sha1"} | ({self._algorithm} & {"md5", "sha256", "sha512"})
        self._hashes = {name: hashlib.new(name) for name in algorithms}
        self.size = 0

    def update(self, chunk: bytes) -> None:
        self.size += len(chunk)
        for hasher in self._hashes.values():
            hasher.update(chunk)

    def label(self) -> str:
        """Return the SHA-1 digest in WARC header format."""
        return f"sha1:{base64.b32encode(self._hashes['sha1'].digest()).decode()}"

    def is_contradicted(self) -> bool:
        """Check whether the expected digest (base32 or hex) differs from the computed one.

        Returns False for an unsupported algorithm, since the digest cannot be verified.
        """
        if self._algorithm not in self._hashes:
            return False
        digest = self._hashes[self._algorithm].digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        return self._stated.rstrip("=") not in encoded_digests


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    digest = PayloadDigest()
    digest.update(content)
    return digest.label()


def parse_archive(content: bytes) -> Iterator[Record]:
    """Yield records from a plain or gzipped archive, raising `FormatError` on reaching bad data."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(ChunkStream(_decompress_gzip(stream)))
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise FormatError("a record does not start with its version")
            record = Record(_read_fields(stream), b"")
            length = record.number("content-length")
            if length is None or length < 0:
                raise FormatError("a record does not state its length")
            yield record._replace(block=b"".join(_read_exactly(stream, length)))
    except zlib.error as error:
        raise FormatError("the compressed data is damaged") from error


def _decompress_gzip(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress a multi-member gzip stream. Faster than `gzip` for many small members."""
    decompressor = None
    while compressed := stream.read(_DECOMPRESS_CHUNK_BYTES):
        # Skip any zero padding between gzip members.
        while compressed := compressed if decompressor else compressed.lstrip(b"\0"):
            decompressor = decompressor or zlib.decompressobj(_GZIP_FORMAT)
            yield decompressor.decompress(compressed)
            compressed = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise FormatError("the compressed data is cut short")


def build_chunked_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response for an HTML page, omitting the body if `payload` is None."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Transfer-Encoding": "chunked",
    }
    headers = _serialise_headers("HTTP/1.1 200 OK", fields)
    if payload is None:
        return headers
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return headers + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def read_response(stream: BinaryIO) -> tuple[int, Iterator[bytes]]:
    """Return an HTTP response's status code and a lazy iterator over its payload.

    Chunked transfer encoding is decoded; any other encoding is left intact.
    """
    status = _STATUS_LINE.match(stream.readline(_READ_CHUNK_BYTES))
    if not status:
        raise FormatError("not an HTTP response")
    is_chunked = (
        _read_fields(stream).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return int(status[1]), (
        _read_chunks(stream) if is_chunked else read_remaining(stream)
    )


def read_remaining(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of a stream in chunks."""
    return iter(lambda: stream.read(_READ_CHUNK_BYTES), b"")


def _read_chunks(body: BinaryIO) -> Iterator[bytes]:
    """Decode a chunked body up to the zero-length chunk, ignoring extensions and trailers."""
    while size_line := _CHUNK_SIZE.fullmatch(body.readline(_READ_CHUNK_BYTES)):
        size = int(size_line[1], 16)
        if not size:
            return
        yield from _read_exactly(body, size)
        if not _CHUNK_END.fullmatch(body.readline(len(LINE_END))):
            break
    raise FormatError("the chunked framing is broken")


def _serialise_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to a blank line. An indented line continues the previous field."""
    fields: dict[str, str] = {}
    name = ""
    for raw_line in stream:
        line = raw_line.rstrip(LINE_END).decode(errors="replace")
        if not line:
            return fields
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    raise FormatError("a header is cut short")


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read exactly `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        yield chunk
        length -= len(chunk)
    if length:
        raise FormatError("the content is shorter than stated")
