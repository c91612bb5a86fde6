"""Words of texts as 64-bit hashes, and hashes of runs of words.

A word is a run of bytes other than the space and the control characters tab to
carriage return; in UTF-8 that is the same as splitting the text at these
characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

#: Odd multipliers of the polynomial hashes over words.
FIRST_BASE = np.uint64(0x9E3779B97F4A7C15)
SECOND_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def texts_as_bytes(column) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int, base: np.uint64 = FIRST_BASE) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for j in range(1, length):
        out *= base
        out += hashes[j:j + count]
    return mix(out)
