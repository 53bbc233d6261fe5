import sys

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import tuples
from wardline.errors import InputError
from wardline.functions.frames import local_frame
from wardline.llm.byte_bpe import Vocabulary, decode, encode, merge_bytes
from wardline.llm.perfect_hash import PerfectHash
from wardline.llm.tokens import read_vocabulary

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
pre_token_strategy = st.text("ab", min_size=1, max_size=24).map(str.encode)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(read_vocabulary(RANK_FILE))


@settings(deadline=None)
@given(st.lists(st.binary(max_size=6), min_size=1, max_size=200, unique=True))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    index = PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    assert 0 <= index.slots([b"none of the keys"])[0] < len(keys)


@given(
    pre_token_strategy,
    st.lists(pre_token_strategy.map(lambda token: token[:4]), max_size=20),
)
def test_heap_merge_matches_brute_force(pre_token, merges):
    ranks = {
        token: rank for rank, token in enumerate(dict.fromkeys([b"a", b"b", *merges]))
    }
    parts = [bytes([value]) for value in pre_token]
    while pairs := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_bytes(pre_token, ranks) == [ranks[part] for part in parts]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    encoding = load_tiktoken_encoding(read_vocabulary(RANK_FILE))
    code_points = [*range(0x500), *range(0x2000, 0x2070), 0x180E, 0x3000, 0xFEFF]
    unicode_text = "".join(
        f"a{char}1{char}.{char} {char}{char}  " for char in map(chr, code_points)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        prose(1, 200_000),
        "ab" * 20_000,
        " " * 3000 + "x",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    encoded_df = encode(docs, vocabulary, decode_again=True)
    actual = collect_by_id(encoded_df)
    decoded = collect_by_id(decode(encoded_df, vocabulary))
    for doc_id, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        assert np.frombuffer(actual[doc_id]["ids"], "<u4").tolist() == ids
        assert actual[doc_id]["n_tokens"] == len(ids)
        assert (
            actual[doc_id]["decoded"]
            == decoded[doc_id]["decoded"]
            == (text or "").encode()
        )


def test_pre_tokenization_matches_tiktoken_for_latest_unicode_alphanumerics(
    spark, vocabulary
):
    encoding = load_tiktoken_encoding(read_vocabulary(RANK_FILE))
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = ["".join(f"{char}'s " for char in characters[i::50]) for i in range(50)]
    actual = collect_by_id(encode(documents(spark, enumerate(texts)), vocabulary))
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(actual[doc_id]["ids"], "<u4")
        assert np.array_equal(ids, encoding.encode_ordinary(text))


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    unknown = np.array([0, 2**32 - 1], "<u4").tobytes()
    df = local_frame(
        spark, enumerate([None, b"abc", unknown, b""]), "doc_id bigint, ids binary"
    )
    assert tuples(decode(df, vocabulary)) == [(0, None), (1, None), (2, None), (3, b"")]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, vocabulary):
    encoded_df = encode(
        documents(spark, [(None, "a"), (1, None), (1, None)]), vocabulary
    )
    assert tuples(encoded_df["doc_id", "n_tokens"]) == [(None, 1), (1, 0), (1, 0)]
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(InputError, match="single byte"):
        Vocabulary.from_rank_file(b"YQ== 0\n")
