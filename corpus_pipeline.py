"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus
tables. All stages but the last preserve the input columns, regardless of their names. Null text is
treated as empty, so the first stage drops it. Long texts are not truncated. The third stage
deduplicates identical rows, and null ids are allowed but rank last in tie-breaking. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.jobs import PACKING, PACKING_TOKENIZER, quality_model, read_table
from wardline.llm.packing import pack_sequences
from wardline.llm.passages import remove_repeated_passages
from wardline.llm.quality import drop_low_quality
from wardline.llm.repetition import drop_repetitive
from wardline.llm.simhash import drop_near_duplicates
from wardline.llm.tokens import read_vocabulary
from wardline.storage.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short or repetitive documents."""
    return drop_repetitive(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-scoring documents using a model trained on the corpus's labelled documents."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping the first copy, and drop documents left empty."""
    return remove_repeated_passages(docs)


def packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into sequences whose lengths are powers of two."""
    return pack_sequences(
        docs, read_vocabulary(PACKING_TOKENIZER, tokenizer_dir), PACKING
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
