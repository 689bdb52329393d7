"""A compressed sequence of token ids that answers queries without being unpacked.

A wavelet matrix keeps one plane of bits for each bit of the ids, highest first.
After each plane the ids are parted by that bit, zeros before ones and otherwise
in order, so counting bits in the planes leads from a position to its id and back.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"WMT1"
BLOCK = 512  # bits between two stored counts


class _Plane:
    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        ones = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8)))).reshape(-1, BLOCK // 8).sum(1, dtype=np.int64)
        self.before = np.concatenate(([0], np.cumsum(ones)))
        self.zeros = length - int(self.before[-1])

    def bit(self, i: int) -> int:
        return int(self.packed[i >> 3]) >> (i & 7) & 1

    def ones(self, i: int) -> int:
        """Ones among the first ``i`` bits."""
        full = i // BLOCK
        part = self.packed[full * BLOCK // 8:i >> 3]
        count = int(self.before[full]) + int(np.bitwise_count(part).sum())
        return count + ((int(self.packed[i >> 3]) & ((1 << (i & 7)) - 1)).bit_count() if i & 7 else 0)

    def rank(self, bit: int, i: int) -> int:
        return self.ones(i) if bit else i - self.ones(i)

    def select(self, bit: int, k: int) -> int:
        """Position of the bit that has ``k`` equal ones before it."""
        starts = self.before if bit else np.minimum(np.arange(len(self.before)) * BLOCK, self.length) - self.before
        block = int(np.searchsorted(starts, k, "right")) - 1
        bits = np.unpackbits(self.packed[block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(starts[block])])


class WaveletMatrix:
    """Token ids with access by position, counting and lookup of occurrences."""

    def __init__(self, planes: list[_Plane], length: int):
        self.planes, self.length = planes, length

    @classmethod
    def of(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        planes = []
        for shift in reversed(range(width)):
            ones = (ids >> ids.dtype.type(shift) & 1).astype(bool)
            planes.append(_Plane(np.packbits(ones, bitorder="little"), len(ids)))
            ids = np.concatenate((ids[~ones], ids[ones]))
        return cls(planes, len(ids))

    def __getitem__(self, i: int) -> int:
        value = 0
        for plane in self.planes:
            bit = plane.bit(i)
            i = plane.rank(bit, i) + (plane.zeros if bit else 0)
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level, plane in enumerate(self.planes):
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = (plane.rank(bit, x) + (plane.zeros if bit else 0) for x in (start, end))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in positions ``start`` to ``end``, end exclusive."""
        first, last = self._range(token, start, self.length if end is None else end)
        return last - first

    def position(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` of ``token``, counted from 0."""
        first, last = self._range(token, 0, self.length)
        if not 0 <= k < last - first:
            raise IndexError(k)
        i = first + k
        for level, plane in reversed(list(enumerate(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = plane.select(bit, i - (plane.zeros if bit else 0))
        return i

    def all(self) -> np.ndarray:
        """The whole sequence, plane by plane from the lowest bit."""
        values = np.zeros(self.length, np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane.packed, count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(values)
            before[~ones] = values[:plane.zeros]
            before[ones] = values[plane.zeros:] | np.uint32(1 << shift)
            values = before
        return values

    def to_bytes(self) -> bytes:
        """Header (mark, number of planes, length), then each plane's size and compressed bits."""
        parts = [MAGIC, struct.pack("<IQ", len(self.planes), self.length)]
        for plane in self.planes:
            data = zlib.compress(plane.packed.tobytes(), 1)
            parts += [struct.pack("<Q", len(data)), data]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        width, length = struct.unpack_from("<IQ", data, 4)
        planes, at = [], 16
        for _ in range(width):
            size, = struct.unpack_from("<Q", data, at)
            at += 8
            planes.append(_Plane(np.frombuffer(zlib.decompress(data[at:at + size]), np.uint8), length))
            at += size
        return cls(planes, length)
