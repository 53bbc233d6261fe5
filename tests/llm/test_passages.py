import random

import pytest
from pyspark.sql.functions import length

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import session_settings, tuples
from wardline.errors import InputError
from wardline.llm.passages import find_repeated_passages, remove_repeated_passages
from wardline.llm.sparse_suffixes import PassageSettings


def assert_matches_brute_force(spark, texts, settings):
    actual = collect_by_id(find_repeated_passages(documents(spark, texts), settings))
    expected = brute_force.passages(texts, settings.min_words)
    for doc_id, (repeated, removed, cleaned_text) in expected.items():
        row = actual[doc_id]
        assert [tuple(span.values()) for span in row["repeated_spans"]] == repeated
        assert [tuple(span.values()) for span in row["removed_spans"]] == removed
        assert row["n_repeated_words"] == sum(end - start for start, end in repeated)
        assert row["n_removed_words"] == sum(end - start for start, end in removed)
        assert row["text"] == cleaned_text
    return actual


@pytest.mark.parametrize(
    "settings",
    [PassageSettings(14, 3), PassageSettings(14, 5, 60), PassageSettings(13, 13)],
    ids=["sparse", "crowded", "dense"],
)
def test_finds_all_repeated_windows_with_two_word_vocabulary(spark, settings):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices("ab", k=rng.randrange(90))) for i in range(80)}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert_matches_brute_force(spark, texts, settings)


def test_minimum_passage_length_is_fifty_words(spark):
    passage = prose(1, 50)
    too_short = prose(2, 49)
    long_text = prose(3, 170_000)
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        20: f"one {passage} two {too_short} three",
        21: f"four {too_short} five\n{'  '.join(passage.split())}\nsix",
        22: f"{long_text} {passage}",
        23: " ".join(long_text.split()[-500:]),
    }
    actual = assert_matches_brute_force(spark, texts, PassageSettings())
    assert (actual[20]["n_repeated_words"], actual[20]["text"]) == (50, texts[20])
    assert actual[21]["text"] == f"four {too_short} five\nsix"
    assert (actual[0]["text"], actual[23]["text"]) == (None, "")


@pytest.mark.usefixtures("no_broadcast")
def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage, duplicate = prose(0, 70), prose(1, 60)

    def make_docs_df(rows):
        return with_conflicting_columns(
            documents(spark, rows).withColumn("n_chars", length("text"))
        )

    unchanged = [
        (1, f"b1 {passage} a1"),
        (200, duplicate),
        (200, duplicate),
        (201, None),
        (202, ""),
    ]
    ids = [*range(2, 120), None]
    docs = make_docs_df(
        [*((i, f"b{i} {passage} é{i}") for i in ids), *unchanged, (203, passage)]
    )
    cleaned_df = remove_repeated_passages(
        docs, PassageSettings(max_suffixes_per_head=10)
    )
    assert cleaned_df.dtypes == docs.dtypes
    assert tuples(cleaned_df) == tuples(
        make_docs_df([*((i, f"b{i} é{i}") for i in ids), *unchanged])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_rejects_head_words_greater_than_min_words():
    with pytest.raises(InputError):
        PassageSettings(min_words=10, head_words=11)
