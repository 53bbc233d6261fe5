"""Read the segments of a WARC record as a single stream, validating them on the fly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from wardline.llm.warc_format import ChunkStream


class SegmentStream(ChunkStream):
    """A stream over a record's segments that holds only one segment in memory at a time.

    Segments must be deduplicated and sorted by `number`. Each has a `block`, and the last declares
    the `total` length. The stream ends early at a missing or duplicate segment number.
    """

    def __init__(self, segments: Iterable[Mapping]) -> None:
        super().__init__(self._verified_blocks(segments))
        self.n_segments = 0
        self._fault: str | None = None

    def finish(self) -> str | None:
        """Consume any unread segments and return the record's error status, or None if valid."""
        for _ in self._pieces:
            pass
        return self._fault

    def _verified_blocks(self, segments: Iterable[Mapping]) -> Iterator[bytes]:
        actual_length = 0
        expected_length = None
        previous_number = None
        for segment in segments:
            self.n_segments += 1
            if segment["number"] == previous_number:
                self._fault = "conflicting_segments"
            elif segment["number"] != self.n_segments:
                self._fault = self._fault or "missing_segments"
            actual_length = actual_length + len(segment["block"])
            previous_number = segment["number"]
            expected_length = (
                expected_length if segment["total"] is None else segment["total"]
            )
            if not self._fault:
                yield segment["block"]
        if not self._fault and actual_length != expected_length:
            self._fault = (
                "missing_segments" if expected_length is None else "wrong_total_length"
            )
