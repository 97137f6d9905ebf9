"""Test BPE encoding and decoding against the Hugging Face tokenizers library."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from logtally.llm import bpe, queries
from logtally.llm.corpus import resolve_tokenizer_path
from tests.comparing import rows
from tests.llm.corpora import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    collect_by_doc_id,
    documents,
)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    return bpe.BpeCodec(tokenizer_path)


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_equal_ranks_merge_leftmost_first_and_stale_entries_are_skipped():
    assert bpe.merge_by_priority([1, 1, 1], {(1, 1): (0, 5)}) == [5, 1]
    assert bpe.merge_by_priority([1, 2, 3], {(1, 2): (1, 6), (2, 3): (0, 7)}) == [1, 7]
    assert bpe.merge_by_priority(
        [1, 2, 3], {(1, 2): (1, 6), (2, 3): (0, 7), (1, 7): (2, 8)}
    ) == [8]
    assert bpe.merge_by_priority([], {}) == []


@settings(max_examples=200, deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_encode_matches_reference(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@settings(max_examples=100, deadline=None)
@given(
    strategies.lists(
        strategies.integers(0, 300) | strategies.integers(0, 60_000), max_size=12
    )
)
def test_decode_matches_reference(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_and_long_texts_match_reference(spark, tokenizer_path, library):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    encoded_df = bpe.encode(documents(spark, texts), tokenizer_path)
    expected = encode_with_reference(library, texts)
    assert collect_by_doc_id(encoded_df, "ids") == expected
    decoded = collect_by_doc_id(bpe.decode(encoded_df, tokenizer_path), "text")
    assert decoded == library.decode_batch(expected, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark):
    result_df = bpe.round_trip(
        documents(spark, EDGE_CASE_TEXTS),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
    )
    assert collect_by_doc_id(result_df, "text") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_null_and_unknown_ids_are_skipped(spark, tokenizer_path, library):
    encoded_df = spark.createDataFrame(
        [(0, None), (1, [None, 70, -4, 10**6, 71])], "doc_id long, ids array<int>"
    )
    assert collect_by_doc_id(bpe.decode(encoded_df, tokenizer_path), "text") == [
        "",
        library.decode([70, 71]),
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path, tokenizer_path):
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(str(tmp_path / "tokenizer.json"))


def test_sample_digests_match_reference(spark, sample_dir, sample_docs, sample_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc, ids in zip(sample_docs, encode_with_reference(tokenizer, sample_texts)):
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == expected
