"""Robust seasonal-trend decomposition by loess (Cleveland et al. 1990) of one series.

Every smoothing step fits a weighted line to the nearest observed points, so
missing values and both ends need no special treatment.
"""

from __future__ import annotations

import math

import numpy as np


def _odd(n: float) -> int:
    n = math.ceil(n)
    return n + 1 - n % 2


def neighbours(at: np.ndarray, x: np.ndarray, q: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each x: indices of the q nearest of the sorted points ``at``, their offsets and tricube weights."""
    k = min(q, len(at))
    low, high = np.zeros(len(x), int), np.full(len(x), len(at) - k)
    while (low < high).any():
        mid = (low + high) // 2
        right = (low < high) & (x - at[mid] > at[np.minimum(mid + k, len(at) - 1)] - x)
        low, high = np.where(right, mid + 1, low), np.where(right, high, mid)
    index = low[:, None] + np.arange(k)
    offset = at[index] - x[:, None].astype(float)
    width = np.abs(offset).max(axis=1, keepdims=True) + (q - k) // 2
    weight = (1 - (np.abs(offset) / np.maximum(width, 1)) ** 3) ** 3
    return index, offset, np.where(weight.sum(axis=1, keepdims=True) > 0, weight, 1.0)


class Smoother:
    """Local lines through one or several series that lie end to end.

    ``parts`` holds, for each series, the neighbours of the evenly spaced points to fit.
    Away from gaps and ends all points of a wide fit see their neighbours at the same
    distances, so its weighted sums are moving sums there; only the other points look
    their neighbours up.
    """

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], lengths: list[int]):
        self.parts, self.starts = parts, np.cumsum([0, *lengths])
        k = max(index.shape[1] for index, _, _ in parts)
        wide = lambda rows: np.pad(rows, ((0, 0), (0, k - rows.shape[1])))
        index = np.vstack([wide(part[0] + start) for part, start in zip(parts, self.starts)])
        offset, weight = (np.vstack([wide(part[i]) for part in parts]) for i in (1, 2))
        even = np.arange(k) - k // 2
        plain = (offset == even).all(axis=1) & (k > 8)
        self.plain, self.first = np.flatnonzero(plain), index[plain, 0]
        self.other, self.index = np.flatnonzero(~plain), index[~plain]
        self.kernels = [weight[self.plain[0]] * even ** p for p in range(3)] if len(self.plain) else []
        self.weights = [weight[~plain] * offset[~plain] ** p for p in range(3)]

    def _sums(self, values: np.ndarray, power: int) -> np.ndarray:
        out = np.empty(len(self.plain) + len(self.other))
        if len(self.plain):
            out[self.plain] = np.correlate(values, self.kernels[power], "valid")[self.first]
        out[self.other] = np.einsum("ij,ij->i", self.weights[power], values[self.index])
        return out

    def __call__(self, y: np.ndarray, trust: np.ndarray) -> np.ndarray:
        """Fits to ``y``; ``trust`` weighs each observation."""
        total = self._sums(trust, 0)
        if total.min() <= 1e-6:
            return np.concatenate([loess(y[a:b], trust[a:b], near)
                                   for near, a, b in zip(self.parts, self.starts, self.starts[1:])])
        weighted = trust * y
        centre, mean = self._sums(trust, 1) / total, self._sums(weighted, 0) / total
        variance = self._sums(trust, 2) / total - centre ** 2
        slope = np.where(variance > 1e-9, (self._sums(weighted, 1) / total - centre * mean) / np.maximum(variance, 1e-9), 0.0)
        return mean - slope * centre


def loess(y: np.ndarray, trust: np.ndarray, near: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Local lines through ``y`` at the evenly spaced points ``near`` was made for.

    ``trust`` weighs each observation.  Points with only distrusted neighbours lie
    between the fits on either side, so that an outlier cannot speak for them.
    """
    index, offset, weight = near
    w = weight * trust[index]
    total = w.sum(axis=1, keepdims=True)
    good = total[:, 0] > 1e-9
    if not good.any():
        good[:], w = True, weight
    w = np.where(good[:, None], w, weight)
    w = w / w.sum(axis=1, keepdims=True)
    values = y[index]
    centre = (w * offset).sum(axis=1)
    spread = w * (offset - centre[:, None])
    variance = (spread * offset).sum(axis=1)
    slope = np.where(variance > 1e-9, (spread * values).sum(axis=1) / np.maximum(variance, 1e-9), 0.0)
    fit = (w * values).sum(axis=1) - slope * centre
    if not good.all():
        fit[~good] = np.interp(np.flatnonzero(~good), np.flatnonzero(good), fit[good])
    return fit


def _moving_mean(x: np.ndarray, n: int) -> np.ndarray:
    return np.convolve(x, np.full(n, 1 / n), "valid")


def stl(y: np.ndarray, period: int, seasonal: int = 7, inner: int = 2,
        outer: int = 15) -> tuple[np.ndarray, np.ndarray] | None:
    """Trend and seasonal part of a regular series whose missing values are NaN.

    ``seasonal`` is the number of seasons each seasonal value is smoothed over.
    After every pass but the last, observations far from the fit lose weight.
    None if the series is shorter than two seasons or a phase was never observed.
    """
    n, seen = len(y), np.flatnonzero(~np.isnan(y))
    if n < 2 * period or len(np.unique(seen % period)) < period:
        return None
    phases = [seen[seen % period == p] for p in range(period)]
    smooth_phases = Smoother([neighbours(own // period, np.arange(-1, len(range(p, n, period)) + 1), seasonal)
                              for p, own in enumerate(phases)], [len(own) for own in phases])
    by_phase = np.concatenate(phases)
    place = np.concatenate([np.arange(p, n + 2 * period, period) for p in range(period)])
    everywhere = np.arange(n)
    smooth_trend = Smoother([neighbours(seen, everywhere, _odd(1.5 * period / (1 - 1.5 / seasonal)))], [len(seen)])
    smooth_low = Smoother([neighbours(everywhere, everywhere, _odd(period))], [n])
    trend, trust, even = np.zeros(n), np.ones(n), np.ones(n)
    cycle = np.empty(n + 2 * period)
    for step in range(outer + 1):
        for _ in range(inner):
            cycle[place] = smooth_phases((y - trend)[by_phase], trust[by_phase])
            low = _moving_mean(_moving_mean(_moving_mean(cycle, period), period), 3)
            season = cycle[period:period + n] - smooth_low(low, even)
            trend = smooth_trend((y - season)[seen], trust[seen])
        if step < outer:
            miss = np.abs(y - trend - season)[seen]
            limit = 6 * np.median(miss)
            if limit > 0:
                trust[seen] = (1 - np.minimum(miss / limit, 1) ** 2) ** 2
    return trend, season
