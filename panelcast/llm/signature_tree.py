"""Link the similar ones among a few thousand sets with a tree of bitmaps."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

BITS = 2048
FAN_OUT = 8
#: Node pairs looked at together; more are taken in turn, so memory stays bounded.
PAIRS_AT_ONCE = 1 << 14


class Components:
    """Disjoint groups of positions."""

    def __init__(self, labels: np.ndarray):
        first: dict = {}
        self.parent = [first.setdefault(x, i) for i, x in enumerate(labels.tolist())]

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


class Level:
    """Nodes of one height: OR-combined bitmaps, and bounds over the sets below each."""

    def __init__(self, bitmaps, least, most, slack):
        self.bitmaps, self.least, self.most, self.slack = bitmaps, least, most, slack

    @classmethod
    def of_sets(cls, sets: list[np.ndarray]) -> Level:
        bitmaps = np.zeros((len(sets), BITS), bool)
        for row, s in zip(bitmaps, sets):
            row[(s & np.uint64(BITS - 1)).astype(np.int64)] = True
        sizes = np.asarray([len(s) for s in sets])
        return cls(np.packbits(bitmaps, axis=1).view(np.uint64), sizes, sizes, sizes - bitmaps.sum(1))

    def above(self) -> Level:
        starts = np.arange(0, len(self.least), FAN_OUT)
        return Level(np.bitwise_or.reduceat(self.bitmaps, starts), np.minimum.reduceat(self.least, starts),
                     np.maximum.reduceat(self.most, starts), np.maximum.reduceat(self.slack, starts))

    def may_link(self, i: np.ndarray, j: np.ndarray, similarity: Fraction) -> np.ndarray:
        """False where no set below node i can be as similar to one below node j.

        Shared elements fall on shared bits.  A set has at most ``slack`` elements more
        than bits, so it shares at most that many more than the two nodes share bits.
        """
        p, q = similarity.numerator, similarity.denominator
        low_i, low_j, top_i, top_j = self.least[i], self.least[j], self.most[i], self.most[j]
        near = (q * top_i >= p * low_j) & (q * top_j >= p * low_i)
        bits = np.bitwise_count(self.bitmaps[i] & self.bitmaps[j]).sum(1, dtype=np.int64)
        overlap = np.minimum(bits + np.minimum(self.slack[i], self.slack[j]), np.minimum(top_i, top_j))
        return near & ((p + q) * overlap >= p * (low_i + low_j))


def similar(a: np.ndarray, b: np.ndarray, similarity: Fraction) -> bool:
    """Whether the sets' intersection is at least ``similarity`` of their union."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) * similarity.denominator < len(b) * similarity.numerator:
        return False
    at = np.searchsorted(b, a)
    shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return similarity.denominator * shared >= similarity.numerator * (len(a) + len(b) - shared)


def links(sets: list[np.ndarray], similarity: Fraction, labels: np.ndarray, orders: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets linked directly or through others.

    ``sets`` are sorted and not empty.  Sets with equal ``labels`` are known to be
    connected.  ``orders`` are values by which similar sets tend to stand together:
    neighbours are compared first, so large groups connect before the tree is
    searched, and the search passes over whatever is connected by then.
    """
    groups, found = Components(labels), []

    def compare(i: int, j: int) -> None:
        if groups.find(i) != groups.find(j) and similar(sets[i], sets[j], similarity):
            groups.join(i, j)
            found.append((i, j))

    ranked = [np.argsort(o, kind="stable") for o in orders]
    for order in ranked:
        for i, j in zip(order[:-1].tolist(), order[1:].tolist()):
            compare(i, j)

    def roots() -> np.ndarray:
        return np.asarray([groups.find(i) for i in range(len(sets))])

    now = roots()
    if (now == now[0]).all():
        return found
    order = np.lexsort((ranked[0].argsort(), now))  # connected sets share nodes
    levels = [Level.of_sets([sets[i] for i in order])]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].above())
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    # Group of all sets below each node, or -1 if they differ.
    known = [now[order]]
    for level in levels[1:]:
        starts = np.arange(0, len(known[-1]), FAN_OUT)
        low, high = np.minimum.reduceat(known[-1], starts), np.maximum.reduceat(known[-1], starts)
        known.append(np.where((low == high) & (low >= 0), low, -1))
    while stack:
        height, i, j = stack.pop()
        if len(i) > PAIRS_AT_ONCE:
            stack += [(height, i[PAIRS_AT_ONCE:], j[PAIRS_AT_ONCE:])]
            i, j = i[:PAIRS_AT_ONCE], j[:PAIRS_AT_ONCE]
        apart = (known[height][i] != known[height][j]) | (known[height][i] < 0)
        i, j = i[apart], j[apart]
        left = levels[height].may_link(i, j, similarity)
        i, j = i[left], j[left]
        if not height:
            for a, b in zip(order[i].tolist(), order[j].tolist()):
                compare(a, b)
        elif len(i):
            size = len(levels[height - 1].least)
            child = np.arange(FAN_OUT)
            a = np.repeat(i[:, None] * FAN_OUT + child, FAN_OUT, axis=1).ravel()
            b = np.tile(j[:, None] * FAN_OUT + child, FAN_OUT).ravel()
            inside = (a < size) & (b < size) & ((a < b) | ((a == b) & (height > 1)))
            stack.append((height - 1, a[inside], b[inside]))
    return found
