"""Tests that tokenizing with a chunk cache produces the same token IDs as the reference tokenizer."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, pre_tokenizers

from logtally.llm.batches import slices
from logtally.llm.chunks import ChunkCache, make_batched_encoder, split_chunks
from logtally.llm.tokenizing import encode_with_eos
from tests.llm.corpora import edge_case_text_strategy


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def assert_token_ids_match(tokenizer, path, texts):
    ids, offsets = encode_with_eos(pa.array(texts), path, end_id=2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=2, max_size=8))
def test_chunks_concatenate_to_original_text(texts):
    assert [
        "".join(chunks) for chunks in split_chunks(pa.array(texts)[1:]).to_pylist()
    ] == texts[1:]


@settings(max_examples=300, deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_token_ids_match_reference_for_arbitrary_texts(library, tokenizer_path, texts):
    assert_token_ids_match(library, tokenizer_path, texts)


def test_falls_back_to_full_text_when_tokenizer_crosses_chunk_boundaries(
    tmp_path, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    assert_token_ids_match(tokenizer, path, ["one line\nand another"])


def test_chunk_is_computed_once_until_cache_is_full():
    computed_chunks = []

    def compute_lengths(chunks):
        computed_chunks.extend(chunks.to_pylist())
        return pc.utf8_length(chunks)

    for limit, expected in ((10_000, ["a", "bb", "ccc"]), (1, ["a", "bb", "ccc", "a"])):
        computed_chunks.clear()
        cache = ChunkCache(compute_lengths, pa.int32(), limit)
        for chunks in (["a", "bb", "a"], ["ccc", "bb"], ["bb", "a", "ccc"]):
            assert cache.results(pa.array(chunks)).to_pylist() == list(map(len, chunks))
        assert computed_chunks == expected


def test_slices_preserve_rows_and_exceed_size_limit_by_at_most_one_row():
    texts = ["x" * size for size in (0, 0, 40, 40, 500, 0, 10, 90, 90, 0)]
    batches = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch({"text": texts})], "text", 100)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) <= 100 for batch in batches)


@pytest.mark.parametrize(
    "chunks",
    [
        [],
        ["!", " 12"],
        [" ab", "?", "\nçde*", " 0", "fgh"],
        [" " + "w" * n for n in range(2, 200)],
        [" ab", " c", " de"],
    ],
    ids=["none", "no words", "mixed", "several texts", "a word with the divider's id"],
)
def test_batched_encoding_matches_per_chunk_encoding(chunks):
    def encode_word_lengths(texts):
        return pa.array(
            [list(map(len, text.split())) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    chunks = pa.array(chunks, pa.string())
    assert (
        make_batched_encoder(encode_word_lengths)(chunks).to_pylist()
        == encode_word_lengths(chunks).to_pylist()
    )
