"""Split texts into pre-tokens, the units within which byte-level BPE applies merges.

The `regex` package adopts new Unicode versions sooner than the tokenizer libraries, which treat
newly added letters and digits as unassigned and split them like symbols. This module does the
same; otherwise a corpus would get different token ids than the prompts seen at inference time.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTERS_OR_DIGITS = r"[\p{L}\p{N}]+"
_SYMBOL = "\N{REPLACEMENT CHARACTER}"


class PreTokenizer:
    """A regex pre-tokenizer that classifies letters and digits as the tokenizer libraries do."""

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        self._newest = _tokenizer_unknown_characters()
        self._newest_class = _character_class(self._newest)
        self._as_symbols = dict.fromkeys(map(ord, self._newest), _SYMBOL)

    def split(self, texts: list[str]) -> list[list[str]]:
        """Return each text's pattern matches, in order."""
        return [
            self._split_masked(text) if needs_masking else self._pattern.findall(text)
            for text, needs_masking in zip(texts, self._have_newest(texts), strict=True)
        ]

    def _have_newest(self, texts: list[str]) -> list[bool]:
        if not self._newest:
            return [False] * len(texts)
        column = pa.array(texts, pa.large_string())
        return pc.match_substring_regex(column, self._newest_class).tolist()

    def _split_masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._as_symbols))
        return [text[match.start() : match.end()] for match in matches]


def _tokenizer_unknown_characters() -> str:
    """Return the letters and digits known to `regex` but not `tokenizers`, in code point order."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(_LETTERS_OR_DIGITS, all_chars))
    return normalizers.Replace(Regex(_LETTERS_OR_DIGITS), "").normalize_str(
        alphanumerics
    )


def _character_class(characters: str) -> str:
    """Build a regex character class from sorted characters. Using ranges compiles much faster."""
    code_points = np.array(list(map(ord, characters)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{run[0]:c}-{run[-1]:c}" for run in runs if len(run)) + "]"
