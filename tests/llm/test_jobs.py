"""Test the built-in jobs on the sample corpus against Python reference implementations."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import collect_by_id
from tests.support import tuples
from wardline.llm import jobs
from wardline.llm.__main__ import main
from wardline.llm.tokens import read_vocabulary


def read_column_by_key(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_key(sample_dir, "documents", "doc_id", "text")


def test_archived_pages(spark, sample_dir):
    pages = read_column_by_key(sample_dir, "pages", "page_id", "html")
    max_ids = {html: page_id for page_id, html in sorted(pages.items())}
    actual = collect_by_id(jobs.archived_pages(spark, sample_dir), "page_id")
    assert actual.keys() == pages.keys() and any(
        row["n_segments"] > 1 for row in actual.values()
    )
    for page_id, html in pages.items():
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        link = (
            ("response", None)
            if max_ids[html] == page_id
            else ("revisit", max_ids[html])
        )
        assert tuple(actual[page_id].values())[:5] == (
            page_id,
            len(html.encode()),
            digest,
            *link,
        )


def test_license_labels(spark, sample_dir, texts):
    labels = dict(zip(jobs.BASE_PHRASES, ["gpl", "apache", "cc-by", "mit"]))
    actual = collect_by_id(jobs.license_labels(spark, sample_dir))
    assert any(row["labels"] != row["base_labels"] != "" for row in actual.values())
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            i: label
            for phrase, label in labels.items()
            for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = (min(matches, default=None), max(matches, default=None))
        base = ",".join(sorted(set(matches.values())))
        assert tuple(actual[doc_id].values())[:6] == (
            doc_id,
            len(words),
            len(matches),
            *bounds,
            base,
        )
        assert set(matches.values()) <= set(actual[doc_id]["labels"].split(","))


def test_quality_scores_on_held_out_labels(spark, sample_dir, texts):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "quality")
    actual = collect_by_id(jobs.quality_scores(spark, sample_dir))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 0}
    assert {doc_id for doc_id in texts if actual[doc_id]["held_out"]} == held_out
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        test_ids = [doc_id for doc_id in held_out if labels.get(doc_id) == label]
        assert (
            np.mean([actual[doc_id]["predicted"] == label for doc_id in test_ids])
            >= min_recall
        )


def test_packed_sequences(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(jobs.PACKING_TOKENIZER))
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts.items()
    }
    chunks = tuples(jobs.packed_sequences(spark, sample_dir))
    assert sum(chunk[2] for chunk in chunks) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum, doc_tokens, _, offset in chunks:
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        assert (doc_tokens, offset) == (len(ids[doc_id]), 0)


def test_nearest_embeddings_recall(spark, large_sample_dir):
    vectors = read_column_by_key(large_sample_dir, "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = {
        (query, neighbour)
        for query in ids[ids % 100 == 0]
        for neighbour in ids[
            np.argsort(np.linalg.norm(matrix - vectors[query], axis=1))[1:11]
        ]
    }
    actual = set(
        tuples(jobs.nearest_embeddings(spark, large_sample_dir)["query_id", "vec_id"])
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_repeated_passages(spark, sample_dir, texts):
    actual = dict(tuples(jobs.repeated_passages(spark, sample_dir)["doc_id", "text"]))
    expected = {
        doc_id: text for doc_id, (*_, text) in brute_force.passages(texts, 50).items()
    }
    assert actual == expected != texts


def test_repetition_verdicts(spark, sample_dir, texts):
    actual = collect_by_id(jobs.repetition_verdicts(spark, sample_dir))
    for doc_id, text in texts.items():
        counts = brute_force.repetition_counts(text)
        failed = counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]
        assert tuple(actual[doc_id].values())[:7] == (doc_id, *counts, failed)
        assert not (failed and actual[doc_id]["kept"])


def test_token_round_trip(spark, sample_dir, texts):
    encoding = brute_force.load_tiktoken_encoding(read_vocabulary(jobs.BYTE_RANKS))
    actual = collect_by_id(jobs.token_round_trip(spark, sample_dir))
    for doc_id, text in texts.items():
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        assert tuple(actual[doc_id].values()) == (doc_id, len(ids), *digests)


def test_simhash_components(spark, sample_dir, texts):
    hashes = {doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()}
    components = brute_force.connected_components(hashes)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(texts)
    ]
    assert tuples(jobs.simhash_components(spark, sample_dir)) == expected


def test_cli_runs_job(spark, sample_dir, texts, tmp_path):
    main(["license_labels", "--data", sample_dir, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(texts)
