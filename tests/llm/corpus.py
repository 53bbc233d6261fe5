"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.functions.frames import local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two Words",
    "  leading and trailing  ",
    "no break and　wide\x85spaces \x1c\x1f",
    "É İ ß ΣΑΣ K é 漢字かな 🙂🙂 ‍",
    "nul\x00byte and # * $ % & | < > symbols",
    "it's they'RE we'll 12345 3.14 <|endoftext|> x<|startoftext|>y",
    "line\nline\r\nline\r\n\n \nline\n",
    "x" * 5000,
    "again " * 300,
]

# Column names that collide with the operators' temporary and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row measures statistics cut kept score count first head repeated later fingerprint leader"
    " id_key text_key n_words length ids labels code content json place _salt _block odd.name"
).split()


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    return local_frame(spark, pairs, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def collect_by_id(df: DataFrame, key_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba ko mi ten ra sul ei no var di lun ge".split()
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        starts_sentence = not words or "." in words[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text: symbol-heavy, all caps, or pipe-delimited like a site menu."""
    words = prose(seed, n_words).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]
