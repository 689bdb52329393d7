"""Seasonal-trend decomposition of a series with a known trend and season."""

import datetime as dt

import numpy as np

from panelcast.operators import series
from panelcast.operators.stl import Smoother, loess, neighbours, stl


def test_trend_and_season_survive_gaps_ends_and_outliers(spark):
    # Made-up series: one missing day, a gap of 13 days, and three days far too high.
    n = 28 * 30
    t = np.arange(n)
    season, trend = 20 * np.sin(2 * np.pi * t / 28) + 5 * np.cos(2 * np.pi * t / 4), 500 + 0.1 * t
    noise = np.random.default_rng(5).normal(0, 0.5, n)
    y = trend + season + noise
    y[300:312] *= 6
    missing = np.r_[100:104, 500:552]
    y[missing] = np.nan
    start = dt.datetime(2024, 1, 1)
    rows = [("a", start + dt.timedelta(hours=6 * int(i)), None if np.isnan(y[i]) else float(y[i])) for i in t]
    rows += [("short", start + dt.timedelta(hours=6 * i), 1.0) for i in range(20)]
    out = series.decompose(spark.createDataFrame(rows, "cod_postal string, datetime timestamp_ntz, target double"))
    out = out.orderBy("cod_postal", "datetime").collect()
    assert len(out) == n + 20 and all(r.trend is None and r.residual is None for r in out[n:])
    assert np.abs(np.array([r.trend for r in out[:n]]) - trend).max() < 2
    assert np.abs(np.array([r.seasonal for r in out[:n]]) - season).max() < 2
    assert [i for i, r in enumerate(out[:n]) if r.residual is None] == missing.tolist()


def test_a_line_with_a_fixed_season_is_split_exactly():
    t = np.arange(28 * 8.0)
    season = np.tile(np.arange(28) - 13.5, 8)
    trend, seasonal = stl(3 + 0.5 * t + season, 28)
    assert np.allclose(trend, 3 + 0.5 * t) and np.allclose(seasonal, season)


def test_moving_sums_give_the_same_local_lines_as_looking_neighbours_up():
    rng = np.random.default_rng(3)
    seen = np.delete(np.arange(300), [40, 41, 42, 180])
    y, trust = rng.normal(size=len(seen)).cumsum(), rng.random(len(seen))
    near = neighbours(seen, np.arange(300), 21)
    smooth = Smoother([near], [len(seen)])
    assert len(smooth.plain) > 200
    assert np.allclose(smooth(y, trust), loess(y, trust, near), atol=1e-9)
    trust[100:140] = 0.0
    assert np.allclose(smooth(y, trust), loess(y, trust, near), atol=1e-9)
