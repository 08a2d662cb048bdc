"""Vectorized word splitting and 64-bit hashing over the raw bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.workers import (
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_binary_column,
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes each output bit depend on every input bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Word boundaries and hashes for a batch of texts.

    Word i is `data[starts[i]:ends[i]]`, and text t contains words `offsets[t]` to `offsets[t + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace and compute a polynomial hash of each word, finalized with SplitMix64."""
        data, text_offsets = unpack_binary_column(texts, np.uint8)
        is_word_byte = (data != 32) & ((data < 9) | (data > 13))
        is_boundary = np.diff(is_word_byte, prepend=False, append=False)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        terms = _powers(_BASE, len(data))
        terms *= (data + 1) * is_word_byte
        sums = np.add.reduceat(terms, starts)
        del terms
        hashes = splitmix64_finalize(sums * _powers(_INVERSE_BASE, len(data))[starts])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets), hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every shingle of `width` words.

        Shorter texts, including empty ones, are padded to produce a single shingle.
        """
        lengths = np.diff(self.offsets)
        padding = np.maximum(width - lengths, 0)
        word_hashes = np.insert(self.hashes, np.repeat(self.offsets[1:], padding), 0)
        text_indices = offsets_to_row_indices(lengths_to_offsets(lengths + padding))
        n_windows = max(len(word_hashes) - width + 1, 0)
        hashes = word_hashes[:n_windows].copy()
        for step in range(1, width):
            hashes *= _BASE
            hashes += word_hashes[step : step + n_windows]
        is_within_text = text_indices[:n_windows] == text_indices[width - 1 :]
        return (
            splitmix64_finalize(hashes[is_within_text]),
            text_indices[:n_windows][is_within_text],
        )


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
