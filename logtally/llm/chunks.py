"""Split texts into word-sized chunks and tokenize each distinct chunk only once.

A small set of distinct words makes up most of a corpus. A tokenizer that never merges across word
boundaries produces the same tokens for a text as for its chunks, so nearly all of its work can be cached.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtally.llm.batches import from_bytes, lengths_to_offsets, get_string_buffers

_CACHE_BYTES = 64 << 20
_CHUNKS_PER_CALL = 8192
# Chunks matching this pattern are split at both ends in any context, as is the separator between them.
_WORD_CHUNK = r"^[ \n]\pL[\pL\pP\pS]*$"
_DIVIDER = " 0"
_WORDS_PER_TEXT = 64
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"'))
# Non-ASCII whitespace characters, with the UTF-8 bytes of each packed into an integer.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts at word boundaries, preserving every byte.

    Splits occur before a space or line feed that follows a visible character, and before closing
    punctuation that follows a lowercase ASCII letter.
    """
    data, text_offsets = get_string_buffers(texts)
    prev_bytes = data[:-1]
    next_bytes = data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    punct_candidates = np.flatnonzero(
        (prev_bytes - ord("a") < 26) & (next_bytes - ord("!") <= ord("?") - ord("!"))
    )
    is_split[punct_candidates + 1] = _IS_CLOSING_PUNCTUATION[
        next_bytes[punct_candidates]
    ]
    after_multibyte = np.flatnonzero(is_split[1:-1] & (prev_bytes >= 0x80)) + 1
    tail = sum(
        data[after_multibyte - 1 - i].astype(np.int32) << 8 * i for i in range(3)
    )
    is_split[
        after_multibyte[
            np.isin(tail, _MULTIBYTE_SPACES) | np.isin(tail & 0xFFFF, _MULTIBYTE_SPACES)
        ]
    ] = False
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    return pa.ListArray.from_arrays(
        np.searchsorted(splits, text_offsets), from_bytes(data, splits, pa.string())
    )


def concat_chunk_lists(chunks: pa.ListArray, chunk_lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the per-chunk lists into one list per text."""
    offsets = lengths_to_offsets(pc.list_value_length(chunk_lists).to_numpy())
    return pa.ListArray.from_arrays(
        offsets[chunks.offsets.to_numpy()], chunk_lists.flatten()
    )


def make_batched_encoder(
    encode: Callable[[pa.Array], pa.ListArray],
) -> Callable[[pa.Array], pa.ListArray]:
    """Wrap ``encode`` to batch chunks, for tokenizers whose per-text overhead is as costly as encoding a word.

    Words are concatenated into longer texts, and the resulting ids are split on a separator's token id.
    If that id does not uniquely identify the separator, the chunks are encoded individually.
    """
    separator_ids = encode(pa.array([_DIVIDER])).values.to_numpy()

    def encode_batched(chunks: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(chunks, _WORD_CHUNK).to_numpy(
            zero_copy_only=False
        )
        data, offsets = get_string_buffers(
            pc.binary_join_element_wise(chunks.filter(is_word), _DIVIDER, "")
        )
        texts = from_bytes(
            data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1]), pa.string()
        )
        ids = encode(texts).values.to_numpy()
        ends = np.flatnonzero(ids == separator_ids[0])
        if len(ends) != is_word.sum():
            return encode(chunks)
        encoded_words = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        combined = pa.concat_arrays([encode(chunks.filter(~is_word)), encoded_words])
        return combined.take(np.argsort(np.argsort(is_word, kind="stable")))

    return encode_batched if len(separator_ids) == 1 else encode


class ChunkCache:
    """Caches a function's result for each chunk, within a fixed memory budget."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        max_bytes: int = _CACHE_BYTES,
    ):
        self._compute, self._limit = compute, max_bytes
        self._known = pa.schema({"chunk": pa.string(), "result": kind}).empty_table()

    def results(self, chunks: pa.Array) -> pa.Array:
        """Return the result for every chunk, calling the function only for cache misses."""
        dict_encoded = chunks.dictionary_encode()
        indices = pc.index_in(self._known["chunk"], dict_encoded.dictionary)
        hits = self._known.filter(indices.is_valid()).combine_chunks()
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_encoded.dictionary)), hit_indices)
        new_entries = self._computed(dict_encoded.dictionary.take(miss_indices))
        entries = pa.concat_tables([hits, new_entries])
        # When the cache is full, evict everything but the chunks just used, which include all the frequent ones.
        self._known = (
            entries
            if self._known.nbytes > self._limit
            else pa.concat_tables([self._known, new_entries])
        )
        row_indices = np.empty(len(entries), np.int32)
        row_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(entries)
        )
        return (
            entries["result"]
            .combine_chunks()
            .take(pc.take(row_indices, dict_encoded.indices))
        )

    def _computed(self, chunks: pa.Array) -> pa.Table:
        parts = (
            chunks.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        batches = [
            pa.record_batch([part, self._compute(part)], schema=self._known.schema)
            for part in parts
        ]
        return pa.Table.from_batches(batches, self._known.schema).combine_chunks()
