"""Tests for token counts against the sentencepiece and tokenizers libraries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logtally.llm import queries
from logtally.llm.corpus import resolve_tokenizer_path
from logtally.llm.token_counts import (
    BpeTokenCounter,
    SentencePieceTokenCounter,
    count_tokens,
)
from tests.llm.corpora import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    collect_by_doc_id,
    documents,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def expected(path):
    processor = SentencePieceProcessor(model_file=path)
    return lambda texts: [len(processor.encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def counter(path):
    return SentencePieceTokenCounter(path)


@settings(max_examples=300, deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_counts_match_sentencepiece_for_arbitrary_texts(counter, expected, texts):
    assert counter.count(pa.array(texts)).to_pylist() == expected(texts)


def test_tied_ranks_merge_leftmost_first(counter, expected):
    texts = [
        " " * n_spaces + suffix
        for n_spaces in range(70)
        for suffix in ("", "the", "\n")
    ]
    assert counter.count(pa.array(texts)).to_pylist() == expected(texts)


def test_counts_tokens_and_bytes_for_edge_case_and_long_texts(spark, path, expected):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    counts = count_tokens(documents(spark, texts), path)
    assert collect_by_doc_id(counts, "n_tokens") == expected(texts)
    assert collect_by_doc_id(counts, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]


def test_bpe_counts_match_tokenizer_for_arbitrary_texts(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    counter = BpeTokenCounter(tokenizer_path)

    @settings(max_examples=200, deadline=None)
    @given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=8))
    def assert_counts_match(texts):
        encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert counter.count(pa.array(texts)).to_pylist() == list(map(len, encoded))

    assert_counts_match()


def test_bpe_counts_match_tokenizer_for_edge_case_long_and_sample_texts(
    spark, tokenizer_path, sample_texts
):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS + sample_texts
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert collect_by_doc_id(
        count_tokens(documents(spark, texts), tokenizer_path), "n_tokens"
    ) == list(map(len, encoded))


def test_sample_documents_are_counted_without_truncation(
    spark, sample_dir, sample_texts, expected
):
    result = queries.document_token_counts(spark, sample_dir)
    counts = expected(sample_texts)
    assert collect_by_doc_id(result, "n_tokens") == counts
    assert collect_by_doc_id(result, "over_limit") == [count > 4096 for count in counts]
