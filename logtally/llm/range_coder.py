"""An adaptive context-mixing range coder for blocks of token ids.

A block is split into lanes of consecutive ids. The lanes advance in lockstep, each with its own coder state, and
share one model. Each step is therefore vectorized across lanes, and model updates from one lane benefit the
others. The model is reset for every block and uses only integer arithmetic, so blocks can be decoded
independently on any platform.

Block layout (little-endian): the CRC-32 of the rest of the block; the header; the alphabet of distinct ids,
delta-encoded and zlib-compressed; and the coder's 32-bit digits in the order the decoder reads them.
"""

import struct
import zlib

import numpy as np

MAX_ID = 2**20 - 1

# Format tag, number of ids, compressed alphabet size in bytes, and CRC-32 of the ids as 32-bit integers.
_HEADER, _TAG = struct.Struct("<4sIII"), b"LTR1"
_WORD_DTYPE = np.dtype("<u4")
# Prime, so that lanes rarely align with repeating records and make redundant model updates.
_IDS_PER_LANE = 509
_DIGIT_BITS, _LEAST_SPAN = 32, 2**31
_WEIGHT_BITS = 8
_PAIR_SLOTS, _PAIR_FACTOR = 2**18, 162_013


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token ids between 0 and ``MAX_ID``."""
    if not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"token ids must lie between 0 and {MAX_ID}")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    lane_symbols = np.zeros(_lanes_and_steps(len(ids)), np.int32)
    lane_symbols.reshape(-1)[: len(ids)] = (
        np.cumsum(is_present, dtype=np.int32) - 1
    ).take(ids)
    alphabet_bytes = zlib.compress(
        np.diff(alphabet, prepend=0).astype(_WORD_DTYPE).tobytes()
    )
    header = _HEADER.pack(
        _TAG,
        len(ids),
        len(alphabet_bytes),
        zlib.crc32(np.ascontiguousarray(ids, _WORD_DTYPE)),
    )
    body = (
        header
        + alphabet_bytes
        + _encode_lanes(lane_symbols, len(alphabet)).astype(_WORD_DTYPE).tobytes()
    )
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if the format tag or either checksum is invalid."""
    body = block[4:]
    if not body.startswith(_TAG) or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("a token block does not match its checksum")
    _, n_ids, n_alphabet_bytes, checksum = _HEADER.unpack_from(body)
    digits_start = _HEADER.size + n_alphabet_bytes
    alphabet = np.cumsum(
        np.frombuffer(zlib.decompress(body[_HEADER.size : digits_start]), _WORD_DTYPE),
        dtype=_WORD_DTYPE,
    )
    digits = np.frombuffer(body[digits_start:], _WORD_DTYPE).astype(np.int64)
    ids = alphabet.take(
        _decode_lanes(digits, *_lanes_and_steps(n_ids), len(alphabet)).reshape(-1)[
            :n_ids
        ]
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


class _ContextMixer:
    """Predicts each lane's next symbol using a weighted mixture of three context models.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict the dominant successor of the
    previous one or two symbols, with a saturating confidence counter from 0 to 3. The weights are past hit
    rates in the same mixing context, defined by the two confidence levels and whether the predictions agree.

    Each symbol's coding interval is its order-0 frequency, preceded by extra mass for each order that predicts it.
    """

    _SITUATIONS = 32
    # The weights converge early, so after this many warm-up steps hit rates are sampled only every eighth step.
    _EAGER_STEPS = 16

    def __init__(self, n_symbols: int, n_lanes: int):
        self._share_bits = max(16, (n_symbols - 1).bit_length() + 2)
        self.bits = self._share_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        self._uncounted = []
        self._steps = 0
        # Entries are packed as prediction * 4 + confidence: one slot per symbol, then slots for hashed symbol pairs.
        self._table = np.zeros(n_symbols + _PAIR_SLOTS, np.int32)
        self._slots = np.repeat([[0], [n_symbols]], n_lanes, axis=1)
        # Hit counts per mixing context: neither order, order 1 only, order 2 only, or both.
        self._outcomes = np.zeros((self._SITUATIONS, 4), np.int64)
        self._last = np.zeros(n_lanes, np.int32)
        self._refresh()
        self._predict()

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose coding intervals contain the given points."""
        predictions, masses = self._guesses, self._spikes
        offsets = points - self._weight * self._before.take(predictions)
        offsets[0] -= masses[1] * (predictions[1] < predictions[0])
        offsets[1] -= masses[0] * (predictions[0] <= predictions[1])
        mass_below = np.minimum(np.maximum(offsets, 0), masses)
        return self._symbol_at.take(
            (points - mass_below[0] - mass_below[1]) // self._weight
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the start and width of each symbol's interval, then update the model with the symbols."""
        hits = self._guesses == symbols
        mass_below = self._spikes * (self._guesses < symbols)
        hit_mass = self._spikes * hits
        start = (
            self._weight * self._before.take(symbols) + mass_below[0] + mass_below[1]
        )
        width = self._weight * self._shares.take(symbols) + hit_mass[0] + hit_mass[1]
        self._learn(symbols, hits)
        self._predict()
        return start, width

    def _predict(self) -> None:
        self._entries = self._table.take(self._slots)
        self._guesses, self._trust = predictions, confidence = (
            self._entries >> 2,
            self._entries.astype(np.int8) & 3,
        )
        self._situation = (
            confidence[0] * 8 + confidence[1] * 2 + (predictions[0] == predictions[1])
        ).astype(np.intp)
        weights = self._weights.take(self._situation, axis=1)
        self._weight, self._spikes = weights[0], weights[1:]

    def _learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        if self._steps < self._EAGER_STEPS or self._steps % 8 == 0:
            outcomes = self._situation * 4 + hits[1] * 2 + hits[0]
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
        # Replace zero-confidence predictions with the observed symbol. If lanes share a slot, the last write wins.
        zero_confidence = self._trust == 0
        confidence_delta = (hits & (self._trust < 3)).view(np.int8) - ~(
            hits | zero_confidence
        )
        self._table[self._slots] = (
            self._entries
            + confidence_delta
            + zero_confidence * (symbols - self._guesses << 2)
        )
        self._slots[0] = symbols
        self._slots[1] = len(self._counts) + (
            self._last * _PAIR_FACTOR + symbols & _PAIR_SLOTS - 1
        )
        self._last = symbols
        self._uncounted.append(symbols)
        self._steps += 1
        if 4 * len(self._uncounted) >= self._steps:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._refresh()

    def _refresh(self) -> None:
        """Rebuild the frequency tables and mixing weights. Called whenever the counts have grown by a third."""
        remaining_mass = 2**self._share_bits - len(self._counts)
        self._shares = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._before = np.cumsum(self._shares, dtype=np.int32) - self._shares
        self._symbol_at = np.repeat(
            np.arange(len(self._shares), dtype=np.int32), self._shares
        )
        _, order1_only, order2_only, both = self._outcomes.T
        hit_rates = (np.array([order1_only, order2_only + both]) << _WEIGHT_BITS) // (
            self._outcomes.sum(axis=1) + 1
        )
        self._weights = np.array(
            [2**_WEIGHT_BITS - hit_rates.sum(axis=0), *hit_rates << self._share_bits],
            np.int32,
        )


def _lanes_and_steps(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(lane_symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Range-encode each lane, renormalizing with a new digit whenever its span drops below ``_LEAST_SPAN``.

    A lane's current digit may exceed 32 bits. Carries are propagated at the end.
    """
    n_lanes = n_digits = len(lane_symbols)
    model = _ContextMixer(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    span = np.full(n_lanes, 2**_DIGIT_BITS)
    digits, prev_pos = np.zeros((2, lane_symbols.size + n_lanes), np.int64)
    current_pos = np.arange(n_lanes)
    for symbols in np.ascontiguousarray(lane_symbols.T):
        start, width = model.advance(symbols)
        scale = span >> model.bits
        low += scale * start
        span = scale * width
        renorm_lanes = np.flatnonzero(span < _LEAST_SPAN)
        flush_pos = current_pos[renorm_lanes]
        next_pos = np.arange(n_digits, n_digits + len(renorm_lanes))
        digits[flush_pos], prev_pos[next_pos], current_pos[renorm_lanes] = (
            low[renorm_lanes],
            flush_pos,
            next_pos,
        )
        low[renorm_lanes] = 0
        span[renorm_lanes] <<= _DIGIT_BITS
        n_digits += len(renorm_lanes)
    digits[current_pos] = low
    digits = digits[:n_digits]
    while len(overflow_pos := np.flatnonzero(digits >> _DIGIT_BITS)):
        carry = digits[overflow_pos] >> _DIGIT_BITS
        digits &= 2**_DIGIT_BITS - 1
        digits[prev_pos[overflow_pos]] += carry
    return digits


def _decode_lanes(
    digits: np.ndarray, n_lanes: int, n_steps: int, n_symbols: int
) -> np.ndarray:
    model = _ContextMixer(n_symbols, n_lanes)
    code = digits[:n_lanes].copy()
    span = np.full(n_lanes, 2**_DIGIT_BITS)
    read_pos = n_lanes
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for symbols in decoded:
        scale = span >> model.bits
        symbols[:] = model.locate((code // scale).astype(np.int32))
        start, width = model.advance(symbols)
        code -= scale * start
        span = scale * width
        renorm_lanes = np.flatnonzero(span < _LEAST_SPAN)
        code[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS
            | digits[read_pos : read_pos + len(renorm_lanes)]
        )
        span[renorm_lanes] <<= _DIGIT_BITS
        read_pos += len(renorm_lanes)
    return decoded.T
