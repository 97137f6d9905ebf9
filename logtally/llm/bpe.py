"""Byte-pair encoding and decoding. Merges use a priority queue over a linked list of symbols.

Token ids and decoded texts match the ``tokenizers`` library for the same file. That library is used only for
the file's normalizer and pre-tokenizer, because the ids depend on its Unicode tables.
"""

import heapq
import json
import re
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import map_slices, lengths_to_offsets
from logtally.llm.corpus import select_id_and_text
from logtally.llm.tokenizing import (
    make_cached_encoder,
    load_tokenizer,
    get_pre_tokenizer,
)

# Maps a pair of adjacent symbols to (merge rank, merged symbol).
Merges = Mapping[tuple[int, int], tuple[int, int]]

_TOMBSTONE = -1
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full text of each input row, returning ``doc_id`` and ``ids``.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or empty
    text produces no ids. Runs in O(n log n) time for a text of any length.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces no rows.
    """

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _encode_batch(batch, tokenizer_path)

    return map_slices(
        select_id_and_text(docs), "text", kernel, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` by joining their vocabulary strings, returning ``doc_id`` and ``text``.

    Special tokens are kept. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _decode_batch(batch, tokenizer_path).drop_columns("ids")

    df = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return map_slices(df, "ids", kernel, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode in one pass, returning ``doc_id``, ``ids`` and the ``text`` that a model sees."""

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _decode_batch(_encode_batch(batch, tokenizer_path), tokenizer_path)

    return map_slices(
        select_id_and_text(docs),
        "text",
        kernel,
        "doc_id long, ids array<int>, text string",
    )


def merge_by_priority(symbols: list[int], merges: Merges) -> list[int]:
    """Repeatedly merge the lowest-ranked pair, leftmost first on ties, until no merge applies.

    A merge makes the heap entries for adjacent pairs stale. These are skipped when popped, since
    their position no longer holds their pair.
    """
    heap = [
        (merge[0], pos, pair)
        for pos, pair in enumerate(pairwise(symbols))
        if (merge := merges.get(pair))
    ]
    heapq.heapify(heap)
    # The trailing sentinel also precedes the first symbol, via index -1.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols)))
    while heap:
        _, pos, pair = heapq.heappop(heap)
        second_pos = next_pos[pos]
        if (symbols[pos], symbols[second_pos]) != pair:
            continue
        symbols[pos], symbols[second_pos] = merges[pair][1], _TOMBSTONE
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if merge := merges.get(pair := (symbols[left], symbols[pos])):
            heapq.heappush(heap, (merge[0], left, pair))
        if merge := merges.get(pair := (symbols[pos], symbols[right])):
            heapq.heappush(heap, (merge[0], pos, pair))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BpeCodec:
    """Encodes and decodes Arrow arrays using the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _require_supported(spec)
        model = spec["model"]
        self.tokenizer = load_tokenizer(path)
        self._ids = vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._word_end = model.get("end_of_word_suffix") or ""
        self._unknown = vocab.get(model.get("unk_token"))
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._decodes_bytes = spec["decoder"] is not None
        self._pre_tokens = get_pre_tokenizer(self.tokenizer)
        self._encode = make_cached_encoder(
            self.tokenizer, lambda texts: map(self._encode_one, texts)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Tokens are space-separated if the file specifies no decoder."""
        ids = id_lists.flatten()
        token_bytes = self._spellings
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
        tokens = token_bytes.take(pc.if_else(is_known, ids, None))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, b"" if self._decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def unmerged(self, text: str) -> Iterator[list[int]]:
        """Yield the symbols of each pre-token before any merges. A special token is a single symbol."""
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                yield [self._added[part]]
            elif part:
                for word in filter(None, self._pre_tokens(part)):
                    chars = (*word[:-1], word[-1] + self._word_end)
                    yield [
                        s
                        for char in chars
                        if (s := self._ids.get(char, self._unknown)) is not None
                    ]

    def _encode_one(self, text: str) -> list[int]:
        ids = []
        for symbols in self.unmerged(text):
            ids += (
                merge_by_priority(symbols, self.merges) if len(symbols) > 1 else symbols
            )
        return ids

    @cached_property
    def _spellings(self) -> pa.Array:
        char_to_byte = _byte_alphabet() if self._decodes_bytes else {}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (self._ids | self._added).items()
        }
        return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())


@lru_cache(maxsize=1)
def _codec(path: str) -> BpeCodec:
    return BpeCodec(path)


def _encode_batch(batch: pa.RecordBatch, path: str) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "ids": _codec(path).encode(batch["text"])}
    )


def _decode_batch(batch: pa.RecordBatch, path: str) -> pa.RecordBatch:
    return batch.append_column("text", _codec(path).decode(batch["ids"]))


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return visible | {chr(0x100 + i): byte for i, byte in enumerate(remapped)}


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    decoder = (spec["decoder"] or {}).get("type")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in spec["added_tokens"])
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"model {model['type']}")
    if decoder not in (None, "ByteLevel"):
        unsupported.append(f"decoder {decoder}")
    if unsupported:
        raise ValueError(
            f"the tokenizer file uses what is not supported: {', '.join(unsupported)}"
        )
