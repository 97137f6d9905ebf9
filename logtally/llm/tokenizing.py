"""Token ids from the ``tokenizers`` library, as the input of token files and of packing."""

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from logtally.llm.batches import from_bytes, map_slices
from logtally.llm.chunks import (
    ChunkCache,
    concat_chunk_lists,
    make_batched_encoder,
    split_chunks,
)
from logtally.llm.corpus import select_id_and_text

# Runs of ids travel as binary values of this item type, which a trainer can map without parsing.
ID_DTYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.int32())

# Every kind of word before everything at which a chunk may begin.
_PROBE_TEXT = "".join(
    map(
        "".join,
        product(
            ["Ab", "12", ".)", "it's", "é", "語"], [*' \n.,;:!?)"', "  ", " \n", "\n\n"]
        ),
    )
)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: the ids of the whole text and then ``end_id``, as binary of ``ID_TYPE``.

    No special tokens are added, and nothing is truncated or padded. A null or empty text gives the end
    id alone. There is one row for each input row.
    """

    def encode(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encode_with_eos(rows["text"], tokenizer_path, end_id)
        return pa.record_batch(
            {"doc_id": rows["doc_id"], "ids": from_bytes(ids, offsets, pa.binary())}
        )

    return map_slices(
        select_id_and_text(docs), "text", encode, "doc_id long, ids binary"
    )


def encode_with_eos(
    texts: pa.Array, tokenizer_path: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each text followed by ``end_id``, and the texts' offsets in it."""
    lists = _load_library_encoder(tokenizer_path)(texts)
    offsets = lists.offsets.to_numpy()
    ids = np.insert(lists.values.to_numpy().view(ID_DTYPE), offsets[1:], end_id)
    return ids, offsets + np.arange(len(offsets))


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation or padding, and on one thread as befits a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """The function that normalises a text and splits it into the pre-tokens that are merged separately."""
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer

    def pre_tokens(text: str) -> list[str]:
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [token for token, _ in splitter.pre_tokenize_str(text)]
        )

    return pre_tokens


def make_cached_encoder(
    tokenizer: Tokenizer,
    encode: Callable[[list[str]], Iterator[list[int]]],
    string_words: bool = False,
) -> Callable[[pa.Array], pa.ListArray]:
    """``encode`` for arrays of texts: by remembered chunks if that cannot change this tokenizer's ids.

    With ``string_words``, new chunks are encoded ``many_at_once``.
    """

    def whole(texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for own in encode(texts.to_numpy(zero_copy_only=False).tolist()):
            ids.fromlist(own)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))

    def by_chunks(texts: pa.Array) -> pa.ListArray:
        chunks = split_chunks(texts.cast(pa.string()))
        return concat_chunk_lists(chunks, cache.results(chunks.values))

    cache = ChunkCache(
        make_batched_encoder(whole) if string_words else whole, ID_LIST_TYPE
    )
    return by_chunks if _is_chunking_safe(tokenizer) else whole


def _is_chunking_safe(tokenizer: Tokenizer) -> bool:
    def chunks_of(text: str) -> list[str]:
        return split_chunks(pa.array([text])).values.to_pylist()

    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or len(chunks_of(token.content)) > 1
        ):
            return False
    pre_tokens = get_pre_tokenizer(tokenizer)
    return pre_tokens(_PROBE_TEXT) == [
        token for chunk in chunks_of(_PROBE_TEXT) for token in pre_tokens(chunk)
    ]


@lru_cache(maxsize=1)
def _load_library_encoder(path: str) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = load_tokenizer(path)

    def encode(texts: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    return make_cached_encoder(tokenizer, encode, string_words=True)
