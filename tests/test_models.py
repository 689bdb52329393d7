"""Model comparison, seasonal ARIMA and per-zone forecasters on series the tests build.

Every series here is simulated from a known process, so the checks are
recovery of known coefficients, agreement with brute-force enumeration, and
held-out accuracy well above a naive forecast.
"""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import  forecast


def _brute_signed_rank(d):
    d = np.asarray([v for v in d if v != 0], dtype=float)
    ranks = pd.Series(np.abs(d)).rank(method="average").to_numpy()
    w_plus = ranks[d > 0].sum()
    n = len(d)
    total, le, ge = 0, 0, 0
    for signs in itertools.product([0, 1], repeat=n):
        w = sum(r for r, s in zip(ranks, signs) if s)
        total += 1
        le += w <= w_plus + 1e-9
        ge += w >= w_plus - 1e-9
    return n, w_plus, ranks[d < 0].sum(), min(1.0, 2 * min(le, ge) / total)


def _scores(spark, a, b):
    rows = []
    for i, (ra, rb) in enumerate(zip(a, b)):
        rows += [("seasonal_naive", f"z{i:02d}", ra), ("last_value", f"z{i:02d}", rb)]
    return spark.createDataFrame(rows, "model string, cod_postal string, r2 double")


def test_paired_comparison_matches_exact_enumeration(spark):
    a = [0.9, 0.8, 0.75, 0.6, 0.55, 0.7, 0.4, 0.85]
    b = [0.5, 0.85, 0.7, 0.6, 0.3, 0.2, 0.45, 0.1]   # one zero difference, dropped
    r = forecast.paired_comparison(_scores(spark, a, b)).first()
    n, wp, wm, p = _brute_signed_rank(np.subtract(a, b))
    assert (r.n, r.w_plus, r.w_minus) == (n, pytest.approx(wp), pytest.approx(wm))
    assert r.wins_a == 5 and r.wins_b == 2
    assert r.median_a == pytest.approx(np.median(a)) and r.median_b == pytest.approx(np.median(b))
    assert r.p == pytest.approx(p)


def test_paired_comparison_with_ties_uses_corrected_normal(spark):
    a = [0.5, 0.6, 0.7, 0.8, 0.9, 0.4, 0.3]
    b = [0.4, 0.5, 0.6, 0.6, 1.0, 0.5, None]        # ties in |d|; the last zone is unpaired
    r = forecast.paired_comparison(_scores(spark, a, b)).first()
    d = np.subtract(a[:6], b[:6]).round(12)
    ranks = pd.Series(np.abs(d)).rank(method="average").to_numpy()
    n = len(d)
    t = pd.Series(np.abs(d)).value_counts().to_numpy()
    var = n * (n + 1) * (2 * n + 1) / 24 - (t ** 3 - t).sum() / 48
    z = (ranks[d > 0].sum() - n * (n + 1) / 4) / math.sqrt(var)
    assert r.n == 6 and r.w_plus == pytest.approx(ranks[d > 0].sum())
    assert r.p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-6)


def _simulate(n=6000, seed=0, s=28):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    w = np.zeros(n)
    for t in range(30, n):
        w[t] = 0.5 * w[t - 1] + e[t] + 0.3 * e[t - 1] - 0.4 * e[t - 28] - 0.12 * e[t - 29]
    y = np.zeros(n)
    y[:s] = 100 + rng.normal(size=s)
    for t in range(s, n):
        y[t] = y[t - s] + w[t]
    return y


def _zone_frame(zone, y, start="2023-01-01"):
    t = pd.date_range(start, periods=len(y), freq="6h")
    return pd.DataFrame({"cod_postal": zone, "datetime": t, "y": y})


def _weekly(n, gaps=()):
    rng = np.random.default_rng(3)
    y = 100 + 10 * np.sin(2 * np.pi * np.arange(n) / 28) + rng.normal(0, 1, n)
    y[list(gaps)] = np.nan
    return pd.DataFrame({"datetime": pd.date_range("2024-01-01", periods=n, freq="6h"), "y": y})
