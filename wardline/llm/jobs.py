"""Preconfigured jobs that run on a directory of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
)

from wardline.llm.byte_bpe import Vocabulary, encode
from wardline.llm.expressions import sorted_set
from wardline.llm.license_rules import RULES
from wardline.llm.licenses import scan_licenses
from wardline.llm.packing import PackingSettings, pack_sequences
from wardline.llm.passages import find_repeated_passages
from wardline.llm.quality import KEEP_THRESHOLD, fit_quality_model, score_quality
from wardline.llm.repetition import RepetitionRules, measure_repetition
from wardline.llm.rule_ensemble import RuleEnsemble
from wardline.llm.simhash import near_duplicate_groups
from wardline.llm.tokens import read_vocabulary
from wardline.llm.vector_search import VectorIndex
from wardline.llm.warc_reader import CONTINUED, read_warc, resolve_revisits
from wardline.llm.warc_writer import write_warc
from wardline.storage.scratch import materialize, create_scratch_dir

BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING = PackingSettings(end_id=1, max_length=2048, by_word=True)
N_FOLDS = 5
QUERY_ID_STEP = 100
N_NEIGHBOURS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string")) % N_FOLDS == 0


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality classifier on the labelled documents outside the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules.

    `base_failed` flags documents that the word-count checks alone would reject.
    """
    rules = RepetitionRules()
    return measure_repetition(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        rules.fails_word_counts().alias("base_failed"),
        "kept",
        "repeat_chars",
        "n_maximal_repeats",
        "longest_repeat",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages of at least 50 words and its deduplicated text."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a manifest of the training sequences. Each is one chunk, so `offset` is always 0."""
    tokenizer = read_vocabulary(PACKING_TOKENIZER, tokenizer_dir)
    return pack_sequences(
        read_table(spark, data_dir, "documents"), tokenizer, PACKING
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("bigint").alias("offset"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = Vocabulary.from_rank_file(read_vocabulary(BYTE_RANKS, tokenizer_dir))
    return encode(
        read_table(spark, data_dir, "documents"), vocabulary, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and where it mentions the four most common families.

    These base mentions are counted and labelled even if a more specific detection suppresses them.
    """
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_hits = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_hits).cast("bigint").alias("n_base"),
        array_min(base_hits["start"]).cast("bigint").alias("first_word"),
        array_max(base_hits["start"]).cast("bigint").alias("last_word"),
        array_join(sorted_set(base_hits["label"]), ",").alias("base_labels"),
        array_join(sorted_set(concat("labels", base_hits["label"])), ",").alias(
            "labels"
        ),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return VectorIndex.build(vectors).search(queries, N_NEIGHBOURS)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata.

    A revisit record takes its payload size and digest from the page that it `refers_to`.
    """
    folder = folder or f"{create_scratch_dir(spark)}/archives"
    write_warc(read_table(spark, data_dir, "pages"), folder)
    last_segments = read_warc(spark, folder, with_payload=False).where(
        col("status") != CONTINUED
    )
    records = last_segments.select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "n_segments",
        "status",
        col("payload_bytes").alias("size"),
        substring_index("payload_digest", ":", -1).alias("sha1"),
    )
    return resolve_revisits(materialize(records), ["page_id", "size", "sha1"]).select(
        "page_id",
        coalesce("size", "original.size").alias("payload_bytes"),
        coalesce("sha1", "original.sha1").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "n_segments",
        "status",
    )
