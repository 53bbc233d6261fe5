import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import tuples
from wardline.functions.frames import local_frame
from wardline.llm.jobs import PACKING_TOKENIZER, read_table
from wardline.llm.tokens import read_vocabulary
from wardline.storage.scratch import materialize

PASSAGE = prose(1000, 60)
CLEAN_DOCS = [(i, prose(i, 60 + 5 * i)) for i in range(80)]
CLEAN_DOCS += [
    (80, f"{prose(80, 90)} first {PASSAGE}"),
    (None, prose(81, 90)),
    (82, prose(82, 170_000)),
]
SHARED_PASSAGE_DOCS = [(90, f"{prose(90, 40)} second {PASSAGE} end")]
DUPLICATE_DOCS = [
    (100, CLEAN_DOCS[70][1].replace(" ", "  ", 3)),
    (101, CLEAN_DOCS[3][1]),
    CLEAN_DOCS[4],
]
LOW_QUALITY_DOCS = [(i, junk(i, i)) for i in range(110, 150)]
REJECTED_DOCS = list(enumerate(EDGE_CASE_TEXTS, 200))


def write_corpus(spark, corpus_dir, rows):
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("bigint")}
    )
    with_conflicting_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(i, int(i < 110)) for i, _ in rows if i is not None and i < 140]
    labels_df = local_frame(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS
        + SHARED_PASSAGE_DOCS
        + DUPLICATE_DOCS
        + LOW_QUALITY_DOCS
        + REJECTED_DOCS,
    )
    cleaned = [*CLEAN_DOCS, (90, f"{prose(90, 40)} second end")]
    distinct = CLEAN_DOCS + SHARED_PASSAGE_DOCS
    expected_by_stage = [
        distinct + DUPLICATE_DOCS + LOW_QUALITY_DOCS,
        distinct + DUPLICATE_DOCS,
        distinct,
        cleaned,
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    docs = source_df = read_table(spark, corpus_dir, "documents")
    for (name, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == source_df.dtypes
        assert tuples(docs["doc_id", "text"]) == tuples(
            documents(spark, expected)
        ), name
    assert docs.where("n_chars <> length(text)").isEmpty()

    tokenizer = Tokenizer.from_buffer(read_vocabulary(PACKING_TOKENIZER))
    sequences = tuples(pack(spark, docs, corpus_dir)["doc_id", "start", "ids"])
    for doc_id, text in cleaned:
        ids = np.frombuffer(
            b"".join(row[2] for row in sequences if row[0] == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize(
    "rows",
    [[], CLEAN_DOCS[:5] + DUPLICATE_DOCS[1:] + REJECTED_DOCS],
    ids=["empty", "small"],
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    sequences_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert {row.doc_id for row in sequences_df.collect()} == {
        doc_id for doc_id, _ in rows[:5]
    }
