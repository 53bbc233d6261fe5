"""Helpers for the document schema that the operators expect: an integer `doc_id` and a `text`.

IDs may be null or duplicated. When results are joined back to input rows, the join key is the ID
combined with a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOC_KEY = ["id_key", "text_key"]
DOC_KEY_SCHEMA = "id_key bigint, text_key bigint"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def key_columns() -> list[Column]:
    """Return the document key columns, which are non-null and sort by ID with missing IDs last."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("id_key"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns`, nesting the input columns in a `row` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)
