"""Count BPE tokens with vectorized merges over batches of pre-tokens, without materializing token IDs."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logtally.functions.columns import ColumnOrName
from logtally.llm.batches import (
    lengths_to_offsets,
    apply_text_kernel,
    get_string_buffers,
)
from logtally.llm.bpe import BpeCodec
from logtally.llm.chunks import ChunkCache, split_chunks
from logtally.llm.corpus import sanitize_text
from logtally.llm.step_merging import PairLookupTable, VectorizedMerger
from logtally.llm.tokenizing import make_cached_encoder

# Symbols 1 to 4 represent out-of-vocabulary characters by their UTF-8 byte length.
_FIRST_PIECE = 5
_UTF8_LENGTH_BOUNDARIES = [0, 0x80, 0x800, 0x10000]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each input row.

    Counts match the ``tokenizers`` library for a ``.json`` file and ``sentencepiece`` otherwise, excluding
    BOS and EOS tokens. Null or empty text has zero bytes and zero tokens. No shuffle is required.
    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        token_count("text", model_path).alias("n_tokens"),
    )


def token_count(text: ColumnOrName, model_path: str) -> Column:
    """Count the tokens in a text using a BPE tokenizer file or a SentencePiece BPE model."""
    return apply_text_kernel(
        lambda texts: _load_token_counter(model_path).count(texts), text, "long"
    )


class BpeTokenCounter:
    """Counts tokens using the ranked merge rules in a ``tokenizers`` file."""

    def __init__(self, tokenizer_path: str):
        self._codec = codec = BpeCodec(tokenizer_path)
        self._merger = VectorizedMerger(
            codec.merges, [1] * (max(codec.tokenizer.get_vocab().values()) + 1)
        )
        self._chunk_counts = make_cached_encoder(codec.tokenizer, self._count_chunks)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        counts = self._chunk_counts(texts)
        return pa.array(
            _segment_sums(counts.values.to_numpy(), counts.offsets.to_numpy())
        )

    def _count_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        symbols = pa.array(
            [list(self._codec.unmerged(chunk)) for chunk in chunks],
            pa.list_(pa.list_(pa.int32())),
        )
        counts = self._merger.count(
            symbols.values.values.to_numpy(), symbols.values.offsets.to_numpy()
        )
        return (
            [total]
            for total in _segment_sums(counts, symbols.offsets.to_numpy()).tolist()
        )


class SentencePieceTokenCounter:
    """Counts tokens using a SentencePiece model with byte fallback.

    Adjacent symbols that form a vocabulary piece are merged, highest score first.
    """

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        )
        scores = {
            _restore_spaces(model.id_to_piece(piece_id)): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        alphabet = sorted(set("".join(scores)))
        symbol_ids = {
            piece: n
            for n, piece in enumerate(dict.fromkeys([*alphabet, *scores]), _FIRST_PIECE)
        }

        self._symbol_of_code = np.digitize(
            np.arange(0x110000), _UTF8_LENGTH_BOUNDARIES
        ).astype(np.int32)
        self._symbol_of_code[list(map(ord, alphabet))] = [
            symbol_ids[char] for char in alphabet
        ]
        tokens_per_symbol = (
            1 if piece in scores else len(piece.encode()) for piece in symbol_ids
        )
        merges = {
            (symbol_ids[piece[:split]], symbol_ids[piece[split:]]): (
                ranks[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._merger = VectorizedMerger(
            merges, [*range(_FIRST_PIECE), *tokens_per_symbol]
        )
        self._joinable = PairLookupTable(
            sorted(
                {
                    pair
                    for piece in scores
                    for pair in pairwise(map(symbol_ids.get, piece))
                }
            )
        )
        self._cache = ChunkCache(self._count_chunks, pa.int64())
        self._require_supported(list(scores))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        normalized = [
            _restore_spaces(self._model.normalize(text)) for text in texts.to_pylist()
        ]
        chunks = split_chunks(pa.array(normalized, pa.string()))
        return pa.array(
            _segment_sums(
                self._cache.results(chunks.values).to_numpy(), chunks.offsets.to_numpy()
            )
        )

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        """Count tokens per chunk, splitting into pre-tokens at character pairs that occur in no piece."""
        code_points = np.frombuffer(
            get_string_buffers(chunks)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self._symbol_of_code[code_points].astype(np.int64)
        chunk_starts = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = (
            self._joinable.find(symbols[:-1], symbols[1:]) == self._joinable.absent
        )
        is_start[chunk_starts] = True
        starts = np.flatnonzero(is_start)
        return pa.array(
            _segment_sums(
                self._merger.count(symbols, starts),
                np.searchsorted(starts, chunk_starts),
            )
        )

    def _require_supported(self, pieces: list[str]) -> None:
        probe = "".join(pieces[::17]) + "\U0010fffd"
        spans_chunks = len(split_chunks(pa.array(pieces)).values) > len(pieces)
        if spans_chunks or self.count(pa.array([probe]))[0].as_py() != len(
            self._model.encode(probe)
        ):
            raise ValueError(
                "the model must be BPE with byte fallback, and its pieces must lie within words"
            )


def _segment_sums(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(counts)[offsets])


def _restore_spaces(text: str) -> str:
    return text.replace("▁", " ")


@lru_cache(maxsize=4)
def _load_token_counter(model_path: str) -> BpeTokenCounter | SentencePieceTokenCounter:
    return (
        BpeTokenCounter(model_path)
        if model_path.endswith(".json")
        else SentencePieceTokenCounter(model_path)
    )
