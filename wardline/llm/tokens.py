"""Tokenize batches of texts. Token ids are stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardline.errors import InputError
from wardline.llm.arrays import Runs
from wardline.llm.texts import TextBatch, build_byte_mask, to_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MEMO_ENTRIES = 400_000
_MAX_CACHE_KEY_BYTES = 32
_TEXTS_PER_CALL = 2000
_WORDS_PER_TEXT = 64
_WORD_SEPARATOR = b"\x01"
_TRAILING_PUNCTUATION = b".,;:!?"
_WHITESPACE_PROBE = " One  word's\tend.\n\n(Next) 12 é \r\n"


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file on the driver. `directory` defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InputError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name).read_bytes()


class TokenCache:
    """A bounded cache of token ids for short text segments.

    When full, it evicts the newest entries, because a segment first seen late is likely rare.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, segments: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `segments`, encoding any cache misses."""
        ids = pa.array(
            list(map(self._known.get, to_bytes(segments))), pa.large_binary()
        )
        is_miss = ids.is_null()
        misses = to_bytes(segments.filter(is_miss))
        new_ids = list(self._encode(misses))
        entries = zip(misses, new_ids, strict=True)
        self._known.update(
            entry for entry in entries if len(entry[0]) <= _MAX_CACHE_KEY_BYTES
        )
        if len(self._known) > _MEMO_ENTRIES:
            while len(self._known) > _MEMO_ENTRIES * 3 // 4:
                self._known.popitem()
        return pc.replace_with_mask(ids, is_miss, pa.array(new_ids, pa.large_binary()))


class TextEncoder:
    """A `tokenizers.Tokenizer` wrapper that does not pad, truncate or add special tokens."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        (self._marker_ids,) = self._encode([_WORD_SEPARATOR])
        self._ends_word = _get_word_end_flags(self._tokenizer)
        self._parts_marks = self._encodes_marks_apart()
        self._word_ids = TokenCache(self._encode_words)

    def encode_whole(self, texts: TextBatch) -> TextBatch:
        """Tokenize each text in full and return its token ids as packed bytes."""
        ids = list(self._encode(to_bytes(texts.to_arrow())))
        return TextBatch.of(pa.array(ids, pa.large_binary()))

    def encode_by_word(self, texts: TextBatch) -> TextBatch:
        """Like `encode_whole`, but tokenize each distinct word only once.

        Only valid for tokenizers that discard whitespace.
        """
        spans = (
            _split_words_and_punctuation(texts) if self._parts_marks else texts.words
        )
        indices, words = texts.distinct(spans)
        ids = TextBatch.of(self._word_ids(words).take(indices))
        return TextBatch(ids.data, ids.bounds[spans.bounds])

    def drops_white_space(self) -> bool:
        """Check whether whole-text and per-word encoding agree on a text with mixed whitespace."""
        probe = TextBatch.of(pa.array([_WHITESPACE_PROBE]))
        return np.array_equal(
            self.encode_whole(probe).data, self.encode_by_word(probe).data
        )

    def _encodes_marks_apart(self) -> bool:
        """Check whether trailing punctuation gets the same ids after a letter as after a space."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.content.encode()[-1] in _TRAILING_PUNCTUATION
            for token in added_tokens
        ):
            return False
        attached_ids, spaced_ids = (
            list(
                self._encode(
                    [b"word%b%c" % (sep, char) for char in _TRAILING_PUNCTUATION]
                )
            )
            for sep in (b"", b" ")
        )
        return attached_ids == spaced_ids

    def _encode_words(self, words: list[bytes]) -> Iterable[bytes]:
        """Encode many words as one text and split the ids, to amortise the high per-text cost."""
        ids: dict[bytes, bytes] = {}
        if self._ends_word is not None:
            alpha_words = [
                word for word in words if word.decode(errors="replace").isalpha()
            ]
            ids.update(_encode_in_batches(self._split_at_word_ends, alpha_words))
        ids.update(
            _encode_in_batches(
                self._split_at_markers, [word for word in words if word not in ids]
            )
        )
        return map(ids.get, words)

    def _split_at_word_ends(self, words: list[bytes]) -> Iterable[bytes]:
        """Encode alphabetic words as one text and split the ids after each end-of-word token.

        Every word has at least one such token, so if the counts match, each has exactly one.
        """
        (joined_ids,) = self._encode([b" ".join(words)])
        ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(joined_ids, TOKEN_ID_DTYPE)])
            + 1
        )
        if len(ends) != len(words):
            return self._split_at_markers(words)
        offsets = [0, *(ends * TOKEN_ID_DTYPE.itemsize).tolist()]
        return [joined_ids[start:end] for start, end in pairwise(offsets)]

    def _split_at_markers(self, words: list[bytes]) -> Iterable[bytes]:
        """Encode words joined by a separator and split the result on the separator's ids.

        Works for any words, but each separator costs about half as much to encode as a word.
        """
        (joined_ids,) = self._encode([(b" %b " % _WORD_SEPARATOR).join(words)])
        ids = joined_ids.split(self._marker_ids) if self._marker_ids else []
        unambiguous = len(ids) == len(words) and not any(
            len(word_ids) % TOKEN_ID_DTYPE.itemsize for word_ids in ids
        )
        return ids if unambiguous else self._encode(words)

    def _encode(self, texts: list[bytes]) -> Iterable[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


@lru_cache(maxsize=1)
def task_encoder(definition: bytes) -> TextEncoder:
    """Return this Python worker's single-threaded encoder, whose cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _get_word_end_flags(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return an end-of-word flag per token id, or None if any byte lacks an end-of-word token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab()
    if not suffix or any(byte + suffix not in vocab for byte in ByteLevel.alphabet()):
        return None
    flags = np.zeros(max(vocab.values()) + 1, bool)
    flags[[token_id for token, token_id in vocab.items() if token.endswith(suffix)]] = (
        True
    )
    return flags


def _split_words_and_punctuation(texts: TextBatch) -> Runs:
    """Return word spans, splitting off trailing punctuation that follows an ASCII letter.

    This lets 'end.' reuse the token ids cached for 'end'.
    """
    starts, ends, bounds = texts.words
    punctuated = np.flatnonzero(
        build_byte_mask(_TRAILING_PUNCTUATION)[texts.data[ends - 1]]
        & (ends - starts > 1)
    )
    punctuated = punctuated[
        build_byte_mask(string.ascii_letters.encode())[texts.data[ends[punctuated] - 2]]
    ]
    split_offsets = ends[punctuated] - 1
    return Runs(
        np.insert(starts, punctuated + 1, split_offsets),
        np.insert(ends, punctuated, split_offsets),
        bounds + punctuated.searchsorted(bounds),
    )


def _encode_in_batches(
    encode: Callable[[list[bytes]], Iterable[bytes]], words: list[bytes]
) -> Iterator[tuple[bytes, bytes]]:
    for start in range(0, len(words), _WORDS_PER_TEXT):
        batch = words[start : start + _WORDS_PER_TEXT]
        yield from zip(batch, encode(batch), strict=True)
