"""Tests for lossless range coding and document ordering in token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from logtally.llm import queries
from logtally.llm.corpus import resolve_tokenizer_path
from logtally.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from logtally.llm.token_files import TokenStore
from tests.comparing import rows
from tests.llm.corpora import LONG_TEXTS, EDGE_CASE_TEXTS, documents, generate_prose

RNG = np.random.default_rng(0)
TOKEN_STREAMS = {
    "one id": np.array([7]),
    "constant": np.full(100_000, 3),
    "uniform": RNG.integers(MAX_ID + 1, size=300_001),
    "skewed": np.minimum(RNG.zipf(1.3, 200_000), 50_000),
    "rare surprise": np.where(
        RNG.random(150_000) < 0.001, RNG.integers(40_000, size=150_000), 5
    ),
}


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


def expected_documents(path, doc_ids, texts):
    tokenizer = Tokenizer.from_file(path)
    encoded_docs = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(token_ids), token_ids.tobytes())
        for doc_id, offset, token_ids in zip(doc_ids, offsets, encoded_docs)
    ]


def bits_per_id(ids):
    return 8 * len(encode_block(ids)) / len(ids)


@pytest.mark.parametrize("name", TOKEN_STREAMS)
def test_blocks_round_trip(name):
    assert np.array_equal(
        decode_block(encode_block(TOKEN_STREAMS[name])), TOKEN_STREAMS[name]
    )


@settings(max_examples=40, deadline=None)
@given(
    strategies.lists(
        strategies.integers(0, 4) | strategies.integers(0, MAX_ID), min_size=1
    ),
    strategies.integers(1, 60),
)
def test_arbitrary_ids_round_trip(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_each_context_order_improves_compression():
    _, counts = np.unique(
        skewed := np.minimum(TOKEN_STREAMS["skewed"], 255), return_counts=True
    )
    assert (
        bits_per_id(skewed)
        < -(counts / len(skewed) * np.log2(counts / len(skewed))).sum() + 0.3
    )
    # Both streams are uniform over 256 IDs. An order-1 context predicts the first; the second needs order 2.
    assert bits_per_id(np.arange(200_000) % 256) < 1
    strides = np.concatenate(
        [np.arange(256) * stride % 256 for stride in range(1, 32, 2)]
    )
    assert bits_per_id(np.tile(strides[:-1], 50)) < 2


def test_detects_truncation_or_corruption_at_any_byte():
    block = encode_block(TOKEN_STREAMS["skewed"][:200])
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="between"):
        encode_block(np.array([MAX_ID + 1]))


def test_preserves_document_order_across_shards_and_blocks(
    spark, as_if_large, tmp_path, path
):
    texts = (
        EDGE_CASE_TEXTS + LONG_TEXTS + [generate_prose(seed, 60) for seed in range(30)]
    )
    doc_ids = [7 * i - 50 for i in range(len(texts))]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, texts[::-1], doc_ids[::-1]), path, end_id=2, block_bytes=1000
    )
    assert rows(store.read()) == expected_documents(path, doc_ids, texts)
    assert rows(store.read_range(doc_ids[30], doc_ids[40])) == rows(store.read())[30:41]
    assert (
        1 < store.blocks().select("shard").distinct().count() < store.blocks().count()
    )


def test_preserves_duplicate_rows_and_sorts_null_ids_last(spark, tmp_path, path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, ["c", "b b", "a", "b b"], [None, 5, 1, 5]), path, end_id=2
    )
    stored = sorted(rows(store.read()), key=lambda row: row[1])
    assert stored == expected_documents(path, [1, 5, 5, None], ["a", "b b", "b b", "c"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, ["again"]), path, end_id=2)


def test_read_fails_on_corrupt_file(spark, tmp_path, path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, ["some words"]), path, end_id=2)
    blocks = store.blocks().toArrow()
    truncated = blocks.drop_columns("payload").append_column(
        "payload", pa.array([blocks["payload"][0].as_py()[:-1]])
    )
    pq.write_table(truncated, tmp_path / "blocks" / "damaged.parquet")
    with pytest.raises(PythonException, match="checksum"):
        store.read().collect()


def test_sample_documents_round_trip(
    spark, sample_dir, sample_docs, sample_texts, path
):
    expected = expected_documents(
        path, [doc["doc_id"] for doc in sample_docs], sample_texts
    )
    assert rows(queries.stored_token_ids(spark, sample_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
