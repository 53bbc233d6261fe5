"""Build training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

Each document's tokens are split into as many maximum-length sequences as fit, and the remainder
is split by the binary representation of its length. Sequences are bucketed by length, so batches
sampled from a bucket need no padding and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardline.errors import InputError
from wardline.functions.numbering import number_stored_rows
from wardline.llm.arrays import lengths_to_offsets
from wardline.llm.documents import text_or_empty
from wardline.llm.tasks import Columns, map_blocks
from wardline.llm.texts import TextBatch
from wardline.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, task_encoder
from wardline.storage.scratch import create_scratch_dir

_SEQUENCES_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids binary, length bigint"
)


@dataclass(frozen=True)
class PackingSettings:
    """Packing options: the end-of-document token id and the maximum sequence length.

    `by_word` encodes each distinct word once. This is much faster, and gives the same ids as long
    as the tokenizer splits on whitespace and discards it.
    """

    end_id: int
    max_length: int = 2048
    by_word: bool = False

    def __post_init__(self) -> None:
        if self.max_length < 1 or self.max_length.bit_count() != 1:
            raise InputError("max_length must be a power of two")


def pack_sequences(
    docs: DataFrame,
    tokenizer: bytes,
    settings: PackingSettings,
    output_dir: str | None = None,
) -> DataFrame:
    """Write sequences as Parquet to a new `output_dir`, partitioned by `length`, and return them.

    `tokenizer` is a `tokenizers` tokenizer serialized as JSON. Without `output_dir`, the files are
    kept for the lifetime of the application. Tokens are computed once and never shuffled.

    Each sequence has a `doc_id`, a `start` and `length` within the document's `doc_tokens` tokens,
    `ids` as little-endian unsigned 32-bit integers, and a `sequence_id`. Sequence ids are
    consecutive from 0, ordered by ascending bucket length and then by stored row order.

    Null or empty text yields one sequence containing only `end_id`; long text is never truncated.
    Every row is packed, including duplicates and rows with null ids. Other columns are ignored,
    and empty input gives empty output.
    """
    spark = docs.sparkSession
    if settings.by_word and not TextEncoder(tokenizer).drops_white_space():
        raise InputError(
            "this tokenizer encodes white space, so it cannot encode by word"
        )
    output_dir = output_dir or f"{create_scratch_dir(spark)}/sequences"
    chunk_block = partial(
        _tokenize_and_chunk_block,
        tokenizer=spark.sparkContext.broadcast(tokenizer),
        settings=settings,
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sequences = map_blocks(texts, chunk_block, _SEQUENCES_SCHEMA)
    sequences.write.parquet(output_dir, partitionBy="length", compression="zstd")
    numbered = number_stored_rows(
        spark.read.schema(_SEQUENCES_SCHEMA).parquet(output_dir), "sequence_id"
    )
    return numbered.withColumn("sequence_id", col("sequence_id") - 1)


def power_of_two_chunks(
    n_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, longest first within each document."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = n_tokens[:, None] // sizes
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(n_tokens)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(sizes, len(n_tokens)), counts.ravel())


def _tokenize_and_chunk_block(
    batch: pa.RecordBatch, tokenizer: Broadcast, settings: PackingSettings
) -> Iterator[Columns]:
    encoder = task_encoder(tokenizer.value)
    texts = TextBatch.of(batch["text"])
    encoded = (
        encoder.encode_by_word(texts)
        if settings.by_word
        else encoder.encode_whole(texts)
    )
    text_offsets = encoded.bounds // TOKEN_ID_DTYPE.itemsize
    ids = np.insert(
        encoded.data.view(TOKEN_ID_DTYPE), text_offsets[1:], settings.end_id
    )
    n_tokens = np.diff(text_offsets) + 1

    doc_indices, lengths = power_of_two_chunks(n_tokens, settings.max_length)
    chunk_offsets = lengths_to_offsets(lengths)
    yield {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": chunk_offsets[:-1] - lengths_to_offsets(n_tokens)[doc_indices],
        "doc_tokens": n_tokens[doc_indices],
        "ids": TextBatch(
            ids.view(np.uint8), chunk_offsets * TOKEN_ID_DTYPE.itemsize
        ).to_arrow(),
        "length": lengths,
    }
