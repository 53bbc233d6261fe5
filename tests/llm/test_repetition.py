import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, tuples
from wardline.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from wardline.llm.suffix_arrays import lcp_array, maximal_repeats, suffix_array

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
sequence_strategy = st.lists(st.integers(0, 2), min_size=1, max_size=40)


def numbered(prefix, count):
    return " ".join(f"{prefix}{number:04}" for number in range(count))


@given(sequence_strategy)
def test_suffix_and_lcp_arrays_match_brute_force(tokens):
    order = suffix_array(np.array(tokens))
    assert order.tolist() == sorted(range(len(tokens)), key=lambda i: tokens[i:])
    for prev, curr, lcp in zip(
        order, order[1:], lcp_array(np.array(tokens), order)[1:]
    ):
        assert tokens[prev : prev + lcp] == tokens[curr : curr + lcp]
        assert tokens[prev : prev + lcp + 1] != tokens[curr : curr + lcp + 1]


@given(sequence_strategy, st.integers(1, 5))
def test_maximal_repeats_match_brute_force(tokens, min_length):
    padded = ["start", *tokens, "end"]
    expected = set()
    for length in range(min_length, len(tokens)):
        windows = brute_force.sliding_windows(tokens, length)
        for window in set(windows):
            positions = [i for i, other in enumerate(windows) if other == window]
            if all(
                len({padded[i + offset] for i in positions}) > 1
                for offset in (0, length + 1)
            ):
                expected.add(window)
    repeats = maximal_repeats(np.array(tokens), min_length)
    actual = [
        tuple(tokens[i : i + length])
        for i, length in zip(repeats.starts, repeats.lengths)
    ]
    assert sorted(actual) == sorted(expected)
    assert set(np.flatnonzero(repeats.covered)) == brute_force.repeated_positions(
        tokens, min_length
    )


def test_counts_match_brute_force_on_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30),
        prose(1, 30),
        prose(2, 100_000) * 2,
        "a " * 200_000,
    ]
    actual = collect_by_id(measure_repetition(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][name] for name in COUNT_COLUMNS
        ) == brute_force.repetition_counts(text)
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id]["kept"]] == [13, 14]


def test_thresholds_are_inclusive(spark):
    def make_repeated_text(repeat, n_filler_words):
        return f"{repeat} {numbered('o', n_filler_words)} {repeat}"

    cases = [
        (numbered("w", 20), True),
        (numbered("w", 19), False),
        (make_repeated_text(numbered("r", 15), 70), True),
        (make_repeated_text(numbered("r", 15), 69), False),
        (make_repeated_text(numbered("long", 15), 70), False),
        (make_repeated_text(numbered("r", 250), 2000), True),
        (make_repeated_text(numbered("r", 251), 2000), False),
    ]
    actual = collect_by_id(
        measure_repetition(documents(spark, enumerate(text for text, _ in cases)))
    )
    assert [actual[i]["kept"] for i in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert actual[2]["repeat_spans"] == [
        {"start": 0, "end": 15},
        {"start": 85, "end": 100},
    ]
    assert (actual[2]["n_maximal_repeats"], actual[2]["longest_repeat"]) == (1, 15)


def test_filter_preserves_schema_null_ids_and_duplicate_rows(spark):
    valid_rows = [(1, prose(1, 40)), (1, prose(1, 40)), (None, prose(2, 40))]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, (2, None), (3, "again " * 40)])
    )
    filtered_df = drop_repetitive(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert tuples(filtered_df) == tuples(
        with_conflicting_columns(documents(spark, valid_rows))
    )
    plan = physical_plan(filtered_df)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert measure_repetition(documents(spark, [])).isEmpty()
    assert drop_repetitive(documents(spark, []), RepetitionRules(min_words=0)).isEmpty()
