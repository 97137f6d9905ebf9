"""Vectorized BPE merging: each step applies the next merge to every sequence in a ragged array."""

from collections.abc import Sequence

import numpy as np

from logtally.llm.batches import lengths_to_offsets
from logtally.llm.bpe import Merges, merge_by_priority

# Sentinels: the end-of-sequence symbol and the rank of an unmergeable pair.
_END, _NO_RANK = -1, 2**31 - 1
# Each merge takes one vectorized step, so the cost is quadratic in sequence length.
_MAX_VECTORIZED_LENGTH = 1024


class VectorizedMerger:
    """Counts BPE tokens using merge rules stored as sorted arrays and a token count per symbol."""

    def __init__(self, merges: Merges, tokens_per_symbol: Sequence[int]):
        pairs = sorted(merges)
        self._merges = merges
        self._mergeable = PairLookupTable(pairs)
        self._rank, self._merged = np.array(
            [*map(merges.get, pairs), (_NO_RANK, _END)]
        ).T.copy()
        self._tokens_of_symbol = np.array([*tokens_per_symbol, 0])

    def count(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count after merging for each sequence delimited by ``offsets``."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets).astype(np.int64)
        counts = np.zeros_like(lengths)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for seq_idx in np.flatnonzero(~is_short):
            merged = merge_by_priority(
                symbols[offsets[seq_idx] : offsets[seq_idx + 1]].tolist(), self._merges
            )
            counts[seq_idx] = self._tokens_of_symbol[merged].sum()
        return counts

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge ragged sequences in lockstep and return their token counts.

        Each step merges the lowest-ranked pair in every sequence, taking the leftmost on ties. Only the two
        pairs adjacent to a merge are looked up again, and finished sequences are removed from the arrays.
        """
        counts = np.zeros_like(lengths)
        active = np.arange(len(lengths))
        symbols = np.insert(symbols, np.cumsum(lengths), _END)
        lengths = lengths + 1
        pairs = self._mergeable.find(symbols, np.roll(symbols, -1))
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            best = np.minimum.reduceat(
                self._rank[pairs] << 32 | np.arange(len(pairs)), starts
            )
            done = best >> 32 == _NO_RANK
            counts[active[done]] = np.add.reduceat(
                self._tokens_of_symbol[symbols], starts
            )[done]
            merge_idx = best[~done] & 0xFFFFFFFF
            symbols[merge_idx] = self._merged[pairs[merge_idx]]
            pairs[merge_idx - 1] = self._mergeable.find(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            pairs[merge_idx] = self._mergeable.find(
                symbols[merge_idx], symbols[merge_idx + 2]
            )
            keep_mask = np.repeat(~done, lengths)
            keep_mask[merge_idx + 1] = False
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            lengths = lengths[~done] - 1
            active = active[~done]
        return counts


class PairLookupTable:
    """Vectorized index lookup of symbol pairs in a sorted list of pairs."""

    def __init__(self, pairs: list[tuple[int, int]]):
        self.absent = len(pairs)
        self._keys = np.array(
            [*(left << 32 | right for left, right in pairs), np.iinfo(np.int64).max]
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, indices, self.absent)
