"""A read-only set of 64-bit keys that takes about nine bits for each.

Binary fuse filters answer "maybe" or "no": a key in the set always gets "maybe",
any other gets it once in 256 times.  They are built once from all keys, which
suits snapshots that never change.
"""

from __future__ import annotations

from math import floor, log

import numpy as np

HEADER = np.dtype("<u8")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
    return h ^ h >> np.uint64(33)


def _slots(h: np.ndarray, segment: int, starts: int) -> np.ndarray:
    """Three slots for each hash, in three neighbouring segments."""
    first = (h >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    return np.stack((first, first + np.uint64(segment) ^ (h >> np.uint64(18) & mask),
                     first + np.uint64(2 * segment) ^ (h & mask))).astype(np.int64)


def _prints(h: np.ndarray) -> np.ndarray:
    return (h ^ h >> np.uint64(32)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """Filter over ``keys`` (unsigned 64-bit, repeats allowed)."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << max(2, floor(log(max(n, 2)) / log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * log(1e6) / log(max(n, 3)))
    starts = max(1, -(-int(n * factor) // segment)) * segment
    for seed in range(1, 1000):
        h = _mixed(keys, seed)
        slots = _slots(h, segment, starts)
        peeled = _peel(slots, starts + 2 * segment)
        if peeled is not None:
            break
    else:
        raise ValueError("no seed places all keys")
    table, prints = np.zeros(starts + 2 * segment, np.uint8), _prints(h)
    for owners, own in reversed(peeled):
        # ``own`` is still 0, so the three slots together give what it must add.
        table[own] = prints[owners] ^ np.bitwise_xor.reduce(table[slots[:, owners]], axis=0)
    return np.asarray([seed, segment, starts], HEADER).tobytes() + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots that only these keys use), or None if some keys are stuck."""
    index = np.arange(slots.shape[1])
    counts = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)
    for row in slots:
        np.bitwise_xor.at(owner, row, index)
    rounds, left = [], slots.shape[1]
    free = np.flatnonzero(counts == 1)
    while len(free):
        owners, at = np.unique(owner[free], return_index=True)
        rounds.append((owners, free[at]))
        left -= len(owners)
        touched = slots[:, owners]
        np.subtract.at(counts, touched.ravel(), 1)
        for row in touched:
            np.bitwise_xor.at(owner, row, owners)
        free = np.unique(touched)
        free = free[counts[free] == 1]
    return None if left else rounds


def maybe_in(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it."""
    seed, segment, starts = (int(x) for x in np.frombuffer(data, HEADER, 3))
    table = np.frombuffer(data, np.uint8, offset=3 * HEADER.itemsize)
    h = _mixed(keys, seed)
    return np.bitwise_xor.reduce(table[_slots(h, segment, starts)], axis=0) == _prints(h)
