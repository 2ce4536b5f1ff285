"""Fuzzy hashing of 23-bit words with the perfect Golay code (Berkovich and El-Qawasmeh, 2000).

Every word is within Hamming distance 3 of exactly one of the 4096 codewords. A word's hash keys
are the codeword indices obtained by decoding it and its 23 one-bit neighbours, giving one or six
distinct keys. Two words within Hamming distance 2 share a neighbour, and therefore a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_KEYS = 6


class GolayCode:
    """Golay decoder backed by syndrome lookup tables."""

    def __init__(self) -> None:
        bit_masks = [1 << bit for bit in range(WORD_BITS)]
        errors = np.array(
            [
                sum(bits)
                for weight in range(4)
                for bits in combinations(bit_masks, weight)
            ]
        )
        self._errors = errors[np.argsort(_compute_syndromes(errors))]
        # The code is linear, so words with the same syndrome get their keys from the same XOR masks.
        decoded = self.decode(self._errors[:, None] ^ np.array([0, *bit_masks]))
        xor_masks = [
            np.unique(row) for row in decoded ^ (self._errors[:, None] >> _CHECK_BITS)
        ]
        self._changes = np.array([np.resize(row, _MAX_KEYS) for row in xor_masks])
        self._key_counts = np.array([len(row) for row in xor_masks])

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index (top 12 bits) of the codeword nearest to each word."""
        return (words ^ self._errors[_compute_syndromes(words)]) >> _CHECK_BITS

    def keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all hash keys for ``words`` as parallel arrays of word indices and keys."""
        syndromes = _compute_syndromes(words)
        word_idx, key_idx = np.nonzero(
            np.arange(_MAX_KEYS) < self._key_counts[syndromes, None]
        )
        return (
            word_idx,
            (words[word_idx] >> _CHECK_BITS)
            ^ self._changes[syndromes[word_idx], key_idx],
        )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
