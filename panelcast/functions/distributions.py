"""Tail probabilities for test statistics, applied to small result tables.

The statistics are computed by Spark aggregations; these vectorised helpers
only turn the final handful of statistics into p-values.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _tails():
    """Tail functions, defined in a closure so workers receive them by value."""
    import math

    def normal_sf(z):
        return 0.5 * math.erfc(z / math.sqrt(2.0))

    def gamma_q(a, x):
        # Regularised upper incomplete gamma Q(a, x): series below a + 1,
        # continued fraction above.
        if x < 0 or a <= 0:
            return float("nan")
        if x == 0:
            return 1.0
        gln = math.lgamma(a)
        if x < a + 1:
            term = total = 1.0 / a
            ap = a
            for _ in range(10_000):
                ap += 1
                term *= x / ap
                total += term
                if abs(term) < abs(total) * 1e-15:
                    break
            return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
        b = x + 1 - a
        c = 1.0 / 1e-300
        d = 1.0 / b
        h = d
        for i in range(1, 10_000):
            an = -i * (i - a)
            b += 2
            d = an * d + b
            d = 1e-300 if abs(d) < 1e-300 else d
            c = b + an / c
            c = 1e-300 if abs(c) < 1e-300 else c
            d = 1.0 / d
            delta = d * c
            h *= delta
            if abs(delta - 1) < 1e-15:
                break
        return math.exp(-x + a * math.log(x) - gln) * h

    def chi2_sf(x, dof):
        return gamma_q(dof / 2.0, x / 2.0)

    return normal_sf, chi2_sf


normal_sf, chi2_sf = _tails()


def two_sided_normal_p(z):
    """Column: two-sided normal tail probability of ``z``."""
    tails = _tails

    def f(s: pd.Series) -> pd.Series:
        nsf, _ = tails()
        return s.map(lambda v: float("nan") if v is None or pd.isna(v) else min(1.0, 2.0 * nsf(abs(v))))

    return pandas_udf(f, T.DoubleType())(z)


def chi2_upper(x, dof):
    """Column: chi-square upper tail of ``x`` with ``dof`` degrees of freedom."""
    tails = _tails

    def f(a: pd.Series, d: pd.Series) -> pd.Series:
        _, csf = tails()
        return pd.Series([float("nan") if pd.isna(u) or pd.isna(k) or k <= 0 else csf(u, k)
                          for u, k in zip(a, d)], dtype="float64")

    return pandas_udf(f, T.DoubleType())(x, dof)


def inverse_normal(p):
    """Standard normal quantile as a Column expression (Acklam's rational approximation).

    Relative error below 1.2e-9 over (0, 1); stays inside code generation.
    """
    from pyspark.sql import functions as F
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00]
    p_low = 0.02425

    def poly(coefs, x):
        out = F.lit(coefs[0])
        for k in coefs[1:]:
            out = out * x + F.lit(k)
        return out

    q = p - 0.5
    r = q * q
    central = poly(a, r) * q / (poly(b, r) * r + 1)
    ql = F.sqrt(-2 * F.log(p))
    lower = poly(c, ql) / (poly(d, ql) * ql + 1)
    qu = F.sqrt(-2 * F.log(1 - p))
    upper = -poly(c, qu) / (poly(d, qu) * qu + 1)
    return F.when(p < p_low, lower).when(p > 1 - p_low, upper).otherwise(central)


def signed_rank_p(n, w_plus, tie_term):
    """Column: two-sided p of the Wilcoxon signed-rank statistic.

    With at most 50 non-zero pairs and no tied absolute differences
    (``tie_term`` = Σ(t³ − t) over tie groups is 0) the exact null
    distribution of W+ is used; otherwise the normal approximation with the
    tie-corrected variance and no continuity correction.
    """
    tails = _tails

    def exact(m: int, w: float) -> float:
        top = m * (m + 1) // 2
        counts = [0] * (top + 1)
        counts[0] = 1
        for k in range(1, m + 1):
            for s in range(top, k - 1, -1):
                counts[s] += counts[s - k]
        total = float(2 ** m)
        lo = sum(counts[: int(math.floor(w)) + 1]) / total
        hi = sum(counts[int(math.ceil(w)):]) / total
        return min(1.0, 2.0 * min(lo, hi))

    def f(ns: pd.Series, ws: pd.Series, ts: pd.Series) -> pd.Series:
        nsf, _ = tails()
        out = []
        for m, w, t in zip(ns, ws, ts):
            if pd.isna(m) or pd.isna(w) or m <= 0:
                out.append(float("nan"))
                continue
            m, t = int(m), float(0.0 if pd.isna(t) else t)
            if m <= 50 and t == 0:
                out.append(exact(m, float(w)))
                continue
            mean = m * (m + 1) / 4.0
            var = m * (m + 1) * (2 * m + 1) / 24.0 - t / 48.0
            out.append(float("nan") if var <= 0 else min(1.0, 2.0 * nsf(abs(w - mean) / math.sqrt(var))))
        return pd.Series(out, dtype="float64")

    return pandas_udf(f, T.DoubleType())(n, w_plus, tie_term)
