"""Byte-level BPE encoding and decoding, with a two-tier lookup.

Text is split into pre-tokens. Those already in the vocabulary are resolved by a minimal perfect
hash. The rest go through BPE merges, lowest rank first, using a heap over a linked list so that
even very long pre-tokens take O(n log n). No shuffle is required.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from wardline.errors import InputError
from wardline.llm.arrays import lengths_to_offsets, segment_sums
from wardline.llm.documents import text_or_empty
from wardline.llm.perfect_hash import PerfectHash
from wardline.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from wardline.llm.tasks import Columns, map_blocks
from wardline.llm.texts import TextBatch, to_bytes
from wardline.llm.tokens import TOKEN_ID_DTYPE, TokenCache


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their ranks, ordered by perfect hash slot. A token's rank is also its ID."""

    digest: str
    pattern: str
    index: PerfectHash = field(compare=False)
    tokens: pa.Array = field(compare=False)
    ranks: np.ndarray = field(compare=False)

    @classmethod
    def from_rank_file(cls, content: bytes, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Parse one base64 token and rank per line. All 256 single-byte tokens are required."""
        lines = filter(None, map(bytes.split, content.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise InputError("the vocabulary lacks a token for some single byte")
        tokens = list(ranks)
        index = PerfectHash.build(tokens)
        slot_order = np.argsort(index.slots(tokens))
        return cls(
            hashlib.sha256(content).hexdigest(),
            pattern,
            index,
            pa.array(tokens, pa.large_binary()).take(slot_order),
            np.array(list(ranks.values()), TOKEN_ID_DTYPE)[slot_order],
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens` and `ids` (little-endian 32-bit integers).

    `decode_again` adds the `decoded` column from `decode`, for a round-trip check in the same pass.
    There are no special tokens, and equal-rank pairs merge leftmost first. Null text is treated as
    empty and yields no tokens; long texts and words are not truncated. Rows are processed
    independently, so null document IDs and duplicate rows pass through. Other columns are ignored,
    and empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_blocks(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text")),
        partial(_encode_block, vocabulary=broadcast_vocab, decode_again=decode_again),
        "doc_id bigint, n_tokens bigint, ids binary"
        + (", decoded binary" if decode_again else ""),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and the `decoded` bytes.

    The bytes may be invalid UTF-8 if the tokens start or end mid-character. `decoded` is null if
    `ids` is null, has a length that is not a multiple of the ID size, or contains an unknown ID.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    aligned_ids = when(length("ids") % TOKEN_ID_DTYPE.itemsize == 0, col("ids")).alias(
        "ids"
    )
    return map_blocks(
        encoded.select(col("doc_id").cast("bigint"), aligned_ids),
        partial(_decode_block, vocabulary=broadcast_vocab),
        "doc_id bigint, decoded binary",
        sized_by="ids",
    )


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a pre-token and return its IDs. Parts are indexed by start offset."""
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_pos[start]
        if middle >= end or next_pos[middle] != end:
            continue  # Stale heap entry: one of the two parts has already been merged.
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        prev_start = prev_pos[start]
        next_end = next_pos[end]
        if prev_start >= 0 and (rank := get_rank(piece[prev_start:end])) is not None:
            heapq.heappush(heap, (rank, prev_start, end))
        if next_end <= size and (rank := get_rank(piece[start:next_end])) is not None:
            heapq.heappush(heap, (rank, start, next_end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class _Codec:
    """Worker-side encoder and decoder, with lookup tables built from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._split = PreTokenizer(vocabulary.pattern).split
        self._ranks = dict(
            zip(vocabulary.tokens.tolist(), vocabulary.ranks.tolist(), strict=True)
        )
        self._merged = TokenCache(self._merge)
        # The last entry is a sentinel for IDs above the vocabulary's range.
        self._slot_of_id = np.full(int(vocabulary.ranks.max()) + 2, -1)
        self._slot_of_id[vocabulary.ranks] = np.arange(len(vocabulary.ranks))

    def encode(self, texts: TextBatch) -> TextBatch:
        pre_tokens = self._split(texts.strings())
        pieces = pa.array(
            list(chain.from_iterable(pre_tokens)), pa.large_binary()
        ).dictionary_encode()
        ids = TextBatch.of(self._look_up(pieces.dictionary).take(pieces.indices))
        return TextBatch(
            ids.data, ids.bounds[lengths_to_offsets(list(map(len, pre_tokens)))]
        )

    def decode(self, ids: TextBatch) -> pa.Array:
        slots = self._slot_of_id.take(ids.data.view(TOKEN_ID_DTYPE), mode="clip")
        offsets = ids.bounds // TOKEN_ID_DTYPE.itemsize
        token_bytes = TextBatch.of(self._vocabulary.tokens.take(np.maximum(slots, 0)))
        texts = TextBatch(token_bytes.data, token_bytes.bounds[offsets]).to_arrow()
        return pc.if_else(segment_sums(slots < 0, offsets) == 0, texts, None)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        slots = self._vocabulary.index.slots(to_bytes(pieces))
        ranks = self._vocabulary.ranks[slots]
        ids = TextBatch(
            ranks.view(np.uint8), TOKEN_ID_DTYPE.itemsize * np.arange(len(ranks) + 1)
        )
        is_miss = pc.not_equal(self._vocabulary.tokens.take(slots), pieces)
        return pc.replace_with_mask(
            ids.to_arrow(), is_miss, self._merged(pieces.filter(is_miss))
        )

    def _merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        return (
            np.array(merge_bytes(piece, self._ranks), TOKEN_ID_DTYPE).tobytes()
            for piece in pieces
        )


# Reuse the codec, including its cache of merged pre-tokens, across tasks on the same worker.
_cached_codec = lru_cache(maxsize=1)(_Codec)


def _encode_block(
    batch: pa.RecordBatch, vocabulary: Broadcast, decode_again: bool
) -> Iterator[Columns]:
    codec = _cached_codec(vocabulary.value)
    ids = codec.encode(TextBatch.of(batch["text"]))
    n_tokens = np.diff(ids.bounds) // TOKEN_ID_DTYPE.itemsize
    encoded = {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids.to_arrow()}
    yield encoded | {"decoded": codec.decode(ids)} if decode_again else encoded


def _decode_block(batch: pa.RecordBatch, vocabulary: Broadcast) -> Iterator[Columns]:
    decoded = _cached_codec(vocabulary.value).decode(TextBatch.of(batch["ids"]))
    yield {
        "doc_id": batch["doc_id"],
        "decoded": pc.if_else(batch["ids"].is_valid(), decoded, None),
    }
