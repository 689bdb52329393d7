"""Texts as sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

from panelcast.llm.recent import Recent

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class _WordHashes(Recent):
    def answer(self, key: bytes) -> int:
        return xxhash.xxh3_64_intdigest(key)


_hashes = _WordHashes(1 << 17)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * _MIX
    return h ^ h >> np.uint64(32)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words in ``text``.

    Words are parted by ASCII white space and A-Z count as lower case.  A text of
    fewer words is one shingle; one without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    n = len(h) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = mixed(total * _STEP + h[k:k + n])
    return np.unique(total)


def least_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """The least value of the set under each of ``count`` fixed permutations.

    Two sets agree in one of them with the probability of their Jaccard similarity.
    """
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    return np.asarray([(shingles * f).min() for f in factors], np.uint64)
