"""Bit counts over arrays of 64-bit feature hashes, from which SimHash fingerprints are made."""

from __future__ import annotations

import numpy as np

_LANES = np.uint64(0x0101010101010101)
_BLOCK = 255  # the most ones that an eight-bit lane can count


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` (uint64) have each of the 64 bits set, lowest bit first."""
    padded = np.zeros(-(-len(hashes) // _BLOCK) * _BLOCK, np.uint64)
    padded[:len(hashes)] = hashes
    blocks = padded.reshape(-1, _BLOCK)
    lanes = np.stack([((blocks >> np.uint64(i)) & _LANES).sum(axis=1, dtype=np.uint64) for i in range(8)], axis=1)
    return lanes.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64).T.ravel()
