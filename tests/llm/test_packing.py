import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import tuples
from wardline.errors import InputError
from wardline.llm import tokens
from wardline.llm.packing import PackingSettings, power_of_two_chunks, pack_sequences
from wardline.llm.texts import TextBatch
from wardline.llm.tokens import TextEncoder, read_vocabulary

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [*"aZé7.,;!')İ漢\u0301\xa0\x01  \n", "'s", "word", "</w>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(read_vocabulary(WORD_TOKENIZER))


def assert_encoding_modes_match(encoder, texts):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    assert (
        encoder.encode_by_word(batch)
        .to_arrow()
        .equals(encoder.encode_whole(batch).to_arrow())
    )


@given(st.lists(st.integers(1, 200), max_size=8), st.sampled_from([1, 2, 16, 64]))
def test_chunks_are_max_length_then_descending_powers_of_two(n_tokens, max_length):
    doc_indices, lengths = power_of_two_chunks(np.array(n_tokens, int), max_length)
    for doc_index, total in enumerate(n_tokens):
        n_full, remainder = divmod(total, max_length)
        tail_lengths = [1 << bit for bit in reversed(range(8)) if remainder >> bit & 1]
        assert (
            lengths[doc_indices == doc_index].tolist()
            == [max_length] * n_full + tail_lengths
        )


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_concatenated_sequences_match_tokenizer_ids(spark, tmp_path, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        prose(1, 170_000 if by_word else 3000),
    ]
    tokenizer_json = read_vocabulary(name)
    output_dir = tmp_path / "packed"
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    settings = PackingSettings(end_id=1, by_word=by_word)
    sequences = pack_sequences(
        docs, tokenizer_json, settings, str(output_dir)
    ).collect()

    ids = defaultdict(list)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    for row in sorted(sequences, key=lambda row: row.start):
        assert row.start == len(ids[row.doc_id]) and len(row.ids) == 4 * row.length
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for doc_id, text in enumerate(texts):
        assert ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert all(row.doc_tokens == len(ids[row.doc_id]) for row in sequences)

    sequence_ids, lengths = zip(
        *sorted((row.sequence_id, row.length) for row in sequences)
    )
    assert list(sequence_ids) == list(range(len(sequences))) and list(
        lengths
    ) == sorted(lengths)
    assert set(lengths) <= {1 << bit for bit in range(12)}
    assert {path.name for path in output_dir.glob("length=*")} == {
        f"length={n}" for n in lengths
    }


def test_word_encoding_handles_cache_overflow_and_sentinel_in_text(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_ENTRIES", 40)
    encoder = TextEncoder(read_vocabulary(WORD_TOKENIZER))
    for text in [
        *(prose(seed, 150) for seed in range(4)),
        "one \x01 two\x01 \xa0 three",
    ]:
        batch = TextBatch.of(pa.array([text]))
        assert np.array_equal(
            encoder.encode_by_word(batch).data, encoder.encode_whole(batch).data
        )


@search_settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_word_encoding_matches_whole_text_encoding(word_encoder, texts):
    assert_encoding_modes_match(word_encoder, texts)


def test_word_encoding_matches_whole_text_encoding_across_unicode_scripts(word_encoder):
    letters = list(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    words = (
        f"{letter} a{letter}b, a{letter}."
        for letter in [*letters[:3000], *letters[::23]]
    )
    assert_encoding_modes_match(word_encoder, [" ".join(words)])


def test_added_token_keeps_trailing_punctuation():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER))
    tokenizer.add_tokens(["etc."])
    assert_encoding_modes_match(
        TextEncoder(tokenizer.to_str().encode()), ["one, two, etc. end."]
    )


def test_packs_null_ids_and_duplicate_rows(spark):
    docs = documents(spark, [(None, "a"), (3, None), (3, None)])
    df = pack_sequences(docs, read_vocabulary(WORD_TOKENIZER), PackingSettings(1))
    assert tuples(df["sequence_id", "doc_id", "length"]) == [
        (0, 3, 1),
        (1, 3, 1),
        (2, None, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    tokenizer_json = read_vocabulary(WORD_TOKENIZER)
    assert pack_sequences(
        documents(spark, []), tokenizer_json, PackingSettings(1)
    ).isEmpty()


def test_rejects_invalid_settings(spark):
    with pytest.raises(InputError, match="power of two"):
        PackingSettings(1, max_length=1000)
    by_word_settings = PackingSettings(1, by_word=True)
    with pytest.raises(InputError, match="white space"):
        pack_sequences(
            documents(spark, []), read_vocabulary(BYTE_TOKENIZER), by_word_settings
        )
