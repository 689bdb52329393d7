"""Per-series decomposition, stationarity tests, clustering and donor fills.

Decomposition and the unit-root and stationarity tests need many small
regressions per series; each zone's series (about 1,500 values a year) goes to
one grouped Arrow batch.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.features import regularize_series
from panelcast.operators.stl import stl

SEASON = 28


def decompose(series: DataFrame, period: int = SEASON, key: str = "cod_postal") -> DataFrame:
    """Robust additive trend + seasonal + residual per series on its regular grid.

    ``series`` has (key, datetime, target), nulls for missing blocks.  Trend and
    seasonal part are given there too, the residual only where a target is.  A
    series shorter than two seasons has neither.
    """

    def split(pdf):
        pdf = pdf.sort_values("datetime")
        y = pdf["target"].to_numpy(dtype=float)
        parts = stl(y, period)
        trend, seasonal = parts if parts else (float("nan"), float("nan"))
        return pdf.assign(trend=trend, seasonal=seasonal, residual=y - trend - seasonal)

    return series.select(key, "datetime", F.col("target").cast("double").alias("target")).groupBy(key).applyInPandas(
        split, f"{key} string, datetime timestamp_ntz, target double, trend double, seasonal double, residual double")


def stl_decompose(z: DataFrame, total_key: str = "TOTAL") -> DataFrame:
    """Decomposition of every zone and of the city-wide total."""
    grid = regularize_series(z).select("cod_postal", "datetime", "target")
    total = (z.groupBy("datetime").agg(F.sum("mwh_total").alias("mwh_total"))
             .withColumn("cod_postal", F.lit(total_key)))
    total_grid = regularize_series(total).select("cod_postal", "datetime", "target")
    return decompose(grid.unionByName(total_grid))


def nested_errors(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Squared error of the least-squares fit of ``y`` on the first 0, 1, 2, … columns of ``x``.

    One orthogonal factorisation serves all of these fits.  Columns that depend on
    earlier ones would share their part of it at random, so then each fit is made by itself.
    """
    scale = np.linalg.norm(x, axis=0)
    r = np.linalg.qr(np.column_stack([x / np.where(scale > 0, scale, 1.0), y]), mode="r")
    k = x.shape[1]
    if len(r) <= k or np.abs(np.diag(r)[:k]).min() < 1e-10:
        fits = [y - x[:, :i] @ np.linalg.lstsq(x[:, :i], y, rcond=None)[0] for i in range(k + 1)]
        return np.array([e @ e for e in fits])
    return np.cumsum(r[::-1, -1] ** 2)[::-1]


def stationarity_tests(z: DataFrame) -> DataFrame:
    """ADF (constant, lag by AIC) and KPSS (level, automatic bandwidth) per zone."""

    def test_zone(pdf):
        import pandas as pd

        def norm_cdf(v):
            return 0.5 * math.erfc(-v / math.sqrt(2.0))

        def adf(x):
            n = len(x)
            maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
            maxlag = max(0, min(maxlag, n // 2 - 2))
            dx = np.diff(x)

            def design(p, start):
                m = len(dx)
                cols = [x[start:m], np.ones(m - start)] + [dx[start - j:m - j] for j in range(1, p + 1)]
                return dx[start:], np.column_stack(cols)

            best, best_aic = 0, None
            yv, xm = design(maxlag, maxlag)
            m = len(yv)
            for p, sse in enumerate(nested_errors(yv, xm)[2:]):
                if sse <= 0:
                    continue
                aic = m * math.log(sse / m) + 2 * (p + 2)
                if best_aic is None or aic < best_aic:
                    best, best_aic = p, aic
            yv, xm = design(best, best)
            beta = np.linalg.lstsq(xm, yv, rcond=None)[0]
            resid = yv - xm @ beta
            m, k = xm.shape
            s2 = float(resid @ resid) / (m - k)
            cov = s2 * np.linalg.pinv(xm.T @ xm)
            se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else float("nan")
            tau = beta[0] / se if se and se == se else float("nan")
            if tau != tau:
                p_value = float("nan")
            elif tau > 2.74:
                p_value = 1.0
            elif tau < -18.83:
                p_value = 0.0
            elif tau <= -1.61:
                p_value = norm_cdf(2.1659 + 1.4412 * tau + 0.038269 * tau ** 2)
            else:
                p_value = norm_cdf(1.7339 + 0.93202 * tau - 0.12745 * tau ** 2 - 0.010368 * tau ** 3)
            return float(tau), p_value, best, m

        def kpss(x):
            n = len(x)
            e = x - x.mean()
            covlags = int(n ** (2.0 / 9.0))
            s0 = float(e @ e) / n
            s1 = 0.0
            for i in range(1, covlags + 1):
                prod = float(e[i:] @ e[: n - i]) / (n / 2.0)
                s0 += prod
                s1 += i * prod
            lags = int(1.1447 * ((s1 / s0) ** 2) ** (1.0 / 3.0) * n ** (1.0 / 3.0)) if s0 else 0
            lags = min(lags, n - 1)
            lr = float(e @ e) / n
            for s in range(1, lags + 1):
                lr += 2.0 * (1 - s / (lags + 1.0)) * float(e[s:] @ e[: n - s]) / n
            eta = float((np.cumsum(e) ** 2).sum()) / (n * n * lr) if lr > 0 else float("nan")
            crit = [0.347, 0.463, 0.574, 0.739]
            pv = [0.10, 0.05, 0.025, 0.01]
            p_value = float(np.interp(eta, crit, pv)) if eta == eta else float("nan")
            return eta, p_value, lags

        x = pdf.sort_values("datetime")["target"].dropna().to_numpy(dtype=float)
        zone = pdf["cod_postal"].iloc[0]
        if len(x) < 20 or np.ptp(x) == 0:
            return pd.DataFrame([{"cod_postal": zone, "n": len(x), "adf_stat": None, "adf_p": None,
                                  "adf_lags": None, "adf_stationary": None, "kpss_stat": None,
                                  "kpss_p": None, "kpss_lags": None, "kpss_stationary": None}])
        tau, ap, al, _ = adf(x)
        eta, kp, kl = kpss(x)
        return pd.DataFrame([{"cod_postal": zone, "n": len(x), "adf_stat": tau, "adf_p": ap,
                              "adf_lags": al, "adf_stationary": bool(ap < 0.05),
                              "kpss_stat": eta, "kpss_p": kp, "kpss_lags": kl,
                              "kpss_stationary": bool(kp > 0.05)}])

    schema = ("cod_postal string, n long, adf_stat double, adf_p double, adf_lags long, "
              "adf_stationary boolean, kpss_stat double, kpss_p double, kpss_lags long, "
              "kpss_stationary boolean")
    known = z.select("cod_postal", "datetime", F.col("mwh_total").cast("double").alias("target"))
    return known.groupBy("cod_postal").applyInPandas(test_zone, schema)


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Zones grouped by the shape of their normalised monthly profiles (MLlib)."""
    from pyspark.ml.clustering import BisectingKMeans
    from pyspark.ml.feature import VectorAssembler
    months = [str(m) for m in range(1, 13)]
    wide = (profiles.groupBy("cod_postal").pivot("month", list(range(1, 13))).agg(F.first("scaled"))
            .toDF("cod_postal", *[f"m{m}" for m in months]))
    vec = VectorAssembler(inputCols=[f"m{m}" for m in months], outputCol="features").transform(wide)
    n = vec.count()
    if n == 0:
        return vec.select("cod_postal", F.lit(None).cast("int").alias("cluster"))
    model = BisectingKMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features").fit(vec)
    return model.transform(vec).select("cod_postal", F.col("prediction").cast("int").alias("cluster"))


def donor_ratio(blocks: DataFrame, target: str, donor: str, years=(2019, 2023),
                columns=("temp_mean", "humedad_mean")) -> DataFrame:
    """Monthly ratio of the target station's mean to the donor's over shared blocks."""
    sel = lambda s, tag: (blocks.where((F.col("codi_estacio") == s)
                                       & F.year("datetime").between(*years))
                          .select("datetime", *[F.col(c).alias(f"{tag}_{c}") for c in columns]))
    paired = sel(target, "a").join(sel(donor, "b"), "datetime")
    g = paired.groupBy(F.month("datetime").cast("int").alias("month")).agg(
        *[F.avg(f"a_{c}").alias(f"a_{c}") for c in columns], *[F.avg(f"b_{c}").alias(f"b_{c}") for c in columns])
    long = g.select("month", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(f"b_{c}") != 0, F.col(f"a_{c}") / F.col(f"b_{c}")).alias("ratio"))
        for c in columns])).alias("s"))
    return long.select("s.column_name", "month", "s.ratio")


def fill_from_donor(blocks: DataFrame, ratios: DataFrame, target: str, donor: str,
                    scaled=("temp_mean", "humedad_mean"),
                    copied=("viento_mean", "irradiancia_mean")) -> DataFrame:
    """Null readings of the target station from the donor at the same block."""
    t = blocks.where(F.col("codi_estacio") == target)
    d = blocks.where(F.col("codi_estacio") == donor).select(
        "datetime", *[F.col(c).alias(f"_d_{c}") for c in list(scaled) + list(copied)])
    r = ratios.groupBy("month").pivot("column_name", list(scaled)).agg(F.first("ratio")) \
        .select("month", *[F.col(c).alias(f"_r_{c}") for c in scaled])
    j = t.join(d, "datetime", "left").join(r, F.month(t["datetime"]) == r["month"], "left")
    out = [F.coalesce(F.col(c), F.col(f"_d_{c}") * F.col(f"_r_{c}")).alias(c) for c in scaled] + \
          [F.coalesce(F.col(c), F.col(f"_d_{c}")).alias(c) for c in copied]
    return j.select("codi_estacio", "datetime", *out)


def daylight_features(p: DataFrame, utc_offset_hours: float = 1.0) -> DataFrame:
    """Sunrise and sunset hour, day length and a daylight flag from the zone centroid.

    Sunrise equation with the solar declination and the equation of time,
    evaluated as Column arithmetic; clock hours in the zone's standard time.
    """
    n = F.dayofyear("datetime")
    decl = F.radians(F.lit(-23.44) * F.cos(F.lit(2 * math.pi / 365) * (n + 10)))
    lat = F.radians("centroide_lat")
    cos_w = -F.tan(lat) * F.tan(decl)
    w0 = F.degrees(F.acos(F.least(F.greatest(cos_w, F.lit(-1.0)), F.lit(1.0))))
    b = F.lit(2 * math.pi / 364) * (n - 81)
    eot_min = 9.87 * F.sin(2 * b) - 7.53 * F.cos(b) - 1.5 * F.sin(b)
    noon = F.lit(12.0) - F.col("centroide_lon") / 15.0 - eot_min / 60.0 + utc_offset_hours
    sunrise = noon - w0 / 15.0
    sunset = noon + w0 / 15.0
    mid = F.hour("datetime") + 3.0
    return p.select("cod_postal", "datetime", sunrise.alias("sunrise_hour"), sunset.alias("sunset_hour"),
                    (sunset - sunrise).alias("day_length"),
                    F.when(F.col("centroide_lat").isNull(), F.lit(None))
                    .when((mid >= sunrise) & (mid <= sunset), 1).otherwise(0).cast("tinyint")
                    .alias("is_daylight"))
