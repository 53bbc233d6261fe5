"""Classify document quality with a sparse rule ensemble over text statistics.

The model is fitted on a bounded sample of labelled documents. Scoring is a single scan with no
shuffle, and a document's score depends only on its text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from wardline.llm.documents import packed, text_or_empty
from wardline.llm.rule_ensemble import EnsembleSettings, RuleEnsemble, fit_rule_ensemble
from wardline.llm.text_statistics import STATISTICS, compute_text_statistics

MAX_TRAINING_ROWS = 20_000
KEEP_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Fit a classifier for `labels.quality` (1 = good, 0 = bad), joined to `docs` on `doc_id`.

    At most `max_training_rows` labelled documents are sampled by id hash, which also caps the rows
    broadcast and collected. Null ids are ignored, as are labels that are null, not 0 or 1, or have
    no matching document. Conflicting labels resolve to bad, and duplicate rows count once. With no
    labelled documents, every text scores 0.5.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", _statistics_column(docs))
        .select("doc_id", "quality", "statistics.*")
        .distinct()
        .orderBy(*sample_order, *STATISTICS)
        .limit(max_training_rows)
        .toArrow()
    )
    features = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
    return fit_rule_ensemble(
        features, examples["quality"].to_numpy(), STATISTICS, settings
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the text is good, for each input row.

    Null text is scored as empty, and long text is never truncated. Rows are scored independently,
    so null ids and duplicates pass through. Other columns are ignored, and empty input gives empty
    output.
    """
    score = model.probability(col("statistics")).alias("score")
    return docs.select("doc_id", _statistics_column(docs)).select("doc_id", score)


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all columns unchanged."""
    meets_threshold = model.probability(col("statistics")) >= threshold
    return packed(docs, _statistics_column(docs)).where(meets_threshold).select("row.*")


def _statistics_column(docs: DataFrame) -> Column:
    return compute_text_statistics(docs.sparkSession, text_or_empty()).alias(
        "statistics"
    )
