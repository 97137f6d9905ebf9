"""One-bit quantization of randomly rotated unit vectors, based on RaBitQ (Gao and Long, SIGMOD 2024).

A code holds the sign bits of the rotated vector. Its correction factor is the inner product of that vector
with its quantized unit vector. The code's inner product with another vector, divided by that factor, is
an unbiased estimate of the true inner product, with a known error bound.
"""

import math
from functools import lru_cache

import numpy as np

_WORD_BITS = 64


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero, finite rows, even when squaring their values would overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Apply a random rotation to the rows, padding the dimension to a multiple of the word size."""
    return (unit_vectors @ _rotation_matrix(unit_vectors.shape[1], seed)).astype(
        np.float32
    )


def quantize(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-packed codes and correction factors of rotated unit vectors."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_inner_products(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased inner product estimates between quantized vectors (rows) and rotated vectors (columns)."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return signs / (factors[:, None] * math.sqrt(signs.shape[1])) @ rotated.T


def error_bound(
    factors: np.ndarray, num_bits: int, cosine: float, risk: float
) -> np.ndarray:
    """Return each code's bound on underestimating ``cosine``, exceeded with probability at most ``risk``."""
    std_error = (
        np.sqrt(np.maximum(1 - factors**2, 0) * (1 - cosine**2) / (num_bits - 1))
        / factors
    )
    rounding_tolerance = 1e-4
    return math.sqrt(-2 * math.log(risk)) * std_error + rounding_tolerance


def compute_band_keys(
    unit_vectors: np.ndarray, num_bands: int, num_bits: int, seed: int
) -> np.ndarray:
    """Return an integer LSH key per row and band, from the signs of ``num_bits`` independent random projections."""
    hyperplanes = np.random.default_rng([seed, 1]).standard_normal(
        (unit_vectors.shape[1], num_bands * num_bits)
    )
    return (unit_vectors @ hyperplanes > 0).reshape(
        len(unit_vectors), num_bands, num_bits
    ) @ (1 << np.arange(num_bits))


def num_bands_required(num_bits: int, cosine: float, risk: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``risk`` at this cosine."""
    collision_prob = (1 - math.acos(cosine) / math.pi) ** num_bits
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(risk) / math.log1p(-collision_prob))
    )


@lru_cache(maxsize=4)
def _rotation_matrix(dim: int, seed: int) -> np.ndarray:
    padded_dim = -(-dim // _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng([seed, 0]).standard_normal((padded_dim, dim))
    )
    return (q * np.sign(np.diag(r))).T
