"""Leakage-free features over Z and the panel.

Every per-zone window shares ``Window.partitionBy("cod_postal")`` ordered by
time, so Spark plans one hash exchange for all of them.  A zone's rows are
bounded by the length of its six-hour grid (about 1,500 blocks a year), not
by the volume of raw data, so a zone always fits one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.integrate import MAIN_SECTORS

HEATING_BASE = 15.0
COOLING_BASE = 22.0
PANDEMIC_YEAR = 2020
TRAIN_END = "2024-12-31 18:00:00"
MICROS_PER_DAY = 86_400_000_000



def by_zone() -> Window:
    """Rows of one zone in time order; shared by all per-zone windows."""
    return Window.partitionBy("cod_postal").orderBy("datetime")


def _ts(s: str) -> Column:
    return F.lit(s).cast("timestamp_ntz")


def hdd(t: Column) -> Column:
    return F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.lit(HEATING_BASE) - t))


def cdd(t: Column) -> Column:
    return F.when(t.isNotNull(), F.greatest(F.lit(0.0), t - F.lit(COOLING_BASE)))


def degree_day_columns() -> dict[str, Column]:
    rain = F.col("precipitacion_sum")
    return {
        "hdd": hdd(F.col("temp_mean")), "cdd": cdd(F.col("temp_mean")),
        "lst_nublado": F.when(F.col("lst_celsius").isNull(), 1).otherwise(0).cast("tinyint"),
        "precipitacion_llueve": F.when(rain > 0, 1).when(rain <= 0, 0).cast("tinyint"),
        "hora_x_finde": (F.col("hora") * F.col("es_finde")).cast("tinyint"),
        "is_covid": F.when(F.col("anio") == PANDEMIC_YEAR, 1).otherwise(0).cast("tinyint")}


def _keyed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select("cod_postal", "datetime", *[c.alias(name) for name, c in columns.items()])


def degree_day_features(p: DataFrame) -> DataFrame:
    return _keyed(p, degree_day_columns())


def cyclical_encode(p: DataFrame) -> DataFrame:
    two_pi = 2 * math.pi
    enc = lambda c, period: (F.sin(F.lit(two_pi) * F.col(c) / period),
                             F.cos(F.lit(two_pi) * F.col(c) / period))
    (hs, hc), (ds, dc), (ms, mc) = enc("hora", 24), enc("dia_semana", 7), enc("mes", 12)
    return p.select("cod_postal", "datetime", hs.alias("hour_sin"), hc.alias("hour_cos"),
                    ds.alias("dow_sin"), dc.alias("dow_cos"), ms.alias("month_sin"),
                    mc.alias("month_cos"))


def adjacent_holidays(p: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flags for a holiday on the previous and on the next calendar day.

    Holidays are one row per day, a bounded dimension, so they are broadcast.
    """
    days = holidays.select(F.to_date("fecha").alias("_d")).distinct()
    prev = F.broadcast(days.select(F.date_add("_d", 1).alias("_day"), F.lit(1).alias("_p")))
    nxt = F.broadcast(days.select(F.date_sub("_d", 1).alias("_day"), F.lit(1).alias("_n")))
    base = p.select("cod_postal", "datetime", F.to_date("datetime").alias("_day"))
    return (base.join(prev, "_day", "left").join(nxt, "_day", "left")
            .select("cod_postal", "datetime",
                    F.coalesce("_p", F.lit(0)).cast("tinyint").alias("holiday_prev"),
                    F.coalesce("_n", F.lit(0)).cast("tinyint").alias("holiday_next")))


def covariate_windows(p: DataFrame, col: str = "temp_mean", spans=(("1d", 1), ("7d", 7))) -> DataFrame:
    """Trailing clock-time windows (t − span, t] per zone: mean, min and max."""
    t = F.unix_micros(F.col("datetime").cast("timestamp"))
    out = p.select("cod_postal", "datetime", col, t.alias("_us"))
    cols = []
    for name, days in spans:
        w = Window.partitionBy("cod_postal").orderBy("_us") \
            .rangeBetween(-(days * MICROS_PER_DAY - 1), 0)
        cols += [F.avg(col).over(w).alias(f"{col}_{name}"),
                 F.min(col).over(w).alias(f"temp_min_{name}" if col == "temp_mean" else f"{col}_min_{name}"),
                 F.max(col).over(w).alias(f"temp_max_{name}" if col == "temp_mean" else f"{col}_max_{name}")]
    return out.select("cod_postal", "datetime", *cols)


def pairwise_interactions(p: DataFrame,
                          cols=("temp_mean", "humedad_mean", "hora", "es_finde")) -> DataFrame:
    cols = list(cols)
    prods = [(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"{a}_x_{b}")
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    return p.select("cod_postal", "datetime", *prods)


def one_hot_calendar(p: DataFrame) -> DataFrame:
    dows = [F.when(F.col("dia_semana") == d, 1).otherwise(0).cast("tinyint").alias(f"dow_{d}")
            for d in range(1, 8)]
    hours = [F.when(F.col("hora") == h, 1).otherwise(0).cast("tinyint").alias(f"hour_{h}")
             for h in (0, 6, 12, 18)]
    return p.select("cod_postal", "datetime", *dows, *hours, "es_finde")


def full_frame_mean(c: Column, w: Window, size: int) -> Column:
    """Mean over a row frame, null unless all ``size`` rows exist and are non-null."""
    return F.when(F.count(c).over(w) == size, F.avg(c).over(w))


def thermal_inertia_columns(size: int = 12) -> dict[str, Column]:
    return {"cdd_roll_3d": full_frame_mean(cdd(F.col("temp_mean")), by_zone().rowsBetween(-(size - 1), 0), size)}


def thermal_inertia(p: DataFrame, size: int = 12) -> DataFrame:
    return _keyed(p, thermal_inertia_columns(size))


def fill_forward_backward(p: DataFrame, cols=("humedad_mean", "es_festivo", "temp_mean")) -> DataFrame:
    """Forward fill in time, then backward fill the leading nulls, per zone.

    The backward pass is a running frame in descending time order, so no
    frame reaches to the end of the partition.
    """
    fwd = by_zone().rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy("cod_postal").orderBy(F.desc("datetime")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    step1 = p.select("cod_postal", "datetime",
                     *[F.last(c, ignorenulls=True).over(fwd).alias(c) for c in cols])
    return step1.select("cod_postal", "datetime",
                        *[F.last(c, ignorenulls=True).over(bwd).alias(c) for c in cols])


def interpolate_covariates(p: DataFrame,
                           cols=("temp_mean", "humedad_mean", "viento_mean", "irradiancia_mean"),
                           keep: dict[str, Column] | None = None) -> DataFrame:
    """Linear interpolation in elapsed time per zone; edges take the nearest value.

    ``keep`` adds columns computed from the rows as they were.
    """
    keep = keep or {}
    fwd = by_zone().rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy("cod_postal").orderBy(F.desc("datetime")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    t = F.unix_micros(F.col("datetime").cast("timestamp")).cast("double")
    base = p.select("cod_postal", "datetime", t.alias("_t"), *cols, *[c.alias(name) for name, c in keep.items()])
    marks = []
    for c in cols:
        point = F.when(F.col(c).isNotNull(), F.struct(F.col("_t").alias("t"), F.col(c).alias("v")))
        marks += [F.last(point, ignorenulls=True).over(fwd).alias(f"_prev_{c}"),
                  F.last(point, ignorenulls=True).over(bwd).alias(f"_next_{c}")]
    with_marks = base.select("cod_postal", "datetime", "_t", *cols, *keep, *marks)
    out = []
    for c in cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        span = nxt["t"] - prev["t"]
        lin = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_t") - prev["t"]) / span
        value = (F.when(F.col(c).isNotNull(), F.col(c))
                 .when(prev.isNotNull() & nxt.isNotNull(), lin)
                 .when(prev.isNotNull(), prev["v"]).otherwise(nxt["v"]))
        out.append(value.alias(c))
    return with_marks.select("cod_postal", "datetime", *out, *keep)


def demand_lag_columns(lags=(1, 2, 3, 4, 28, 56), window: int = 28) -> dict[str, Column]:
    target = F.col("mwh_total").cast("double")
    w_prev = by_zone().rowsBetween(-window, -1)
    mean = F.when(F.count(target).over(w_prev) == window, F.avg(target).over(w_prev))
    std = F.when(F.count(target).over(w_prev) == window, F.stddev_samp(target).over(w_prev))
    return {**{f"lag_{k}": F.lag(target, k).over(by_zone()) for k in lags},
            "rolling_mean_7d": mean, "rolling_std_7d": std}


def demand_lags(z: DataFrame, lags=(1, 2, 3, 4, 28, 56), window: int = 28) -> DataFrame:
    return _keyed(z, demand_lag_columns(lags, window))


def trailing_sector_shares(z: DataFrame, months: int = 12) -> DataFrame:
    """Each main sector's share over the zone's previous 12 monthly rows."""
    with_shares = add_sector_shares(z.select("cod_postal", "datetime", *MAIN_SECTORS), months)
    return with_shares.drop(*MAIN_SECTORS)


def add_sector_shares(z: DataFrame, months: int = 12) -> DataFrame:
    """``z`` with the shares of ``trailing_sector_shares``, looked up by zone and month."""
    month = F.trunc(F.col("datetime").cast("date"), "month")
    monthly = z.groupBy("cod_postal", month.alias("_month")) \
        .agg(*[F.sum(c).alias(c) for c in MAIN_SECTORS])
    w = Window.partitionBy("cod_postal").orderBy("_month").rowsBetween(-months, -1)
    n_prev = F.count(F.lit(1)).over(w)
    sums = {c: F.sum(c).over(w) for c in MAIN_SECTORS}
    denom = sums["mwh_industria"] + sums["mwh_residencial"] + sums["mwh_servicios"]
    names = {"mwh_industria": "pct_industria_cp", "mwh_residencial": "pct_residencial_cp",
             "mwh_servicios": "pct_servicios_cp"}
    shares = monthly.select("cod_postal", "_month", *[
        F.when((n_prev == months) & (denom != 0), sums[c].cast("double") / denom).alias(n)
        for c, n in names.items()])
    return (z.withColumn("_month", month).join(shares, ["cod_postal", "_month"], "left")
            .select(*z.columns, *names.values()))


def scale_series(z: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """Min-max scaling per zone fitted on training rows; reversible with lo and hi."""
    fit = (z.where(F.col("datetime") <= _ts(train_end))
           .groupBy("cod_postal").agg(F.min("mwh_total").cast("double").alias("lo"),
                                      F.max("mwh_total").cast("double").alias("hi")))
    scaled = F.when(F.col("hi") != F.col("lo"),
                    (F.col("mwh_total") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return z.join(fit, "cod_postal", "left").select("cod_postal", "datetime",
                                                    scaled.alias("scaled"), "lo", "hi")


def regularize_series(z: DataFrame, step_hours: int = 6) -> DataFrame:
    """Each zone on its own first..last six-hour grid; absent blocks are null."""
    step = F.make_dt_interval(hours=F.lit(step_hours))
    grid = (z.groupBy("cod_postal").agg(F.min("datetime").alias("_a"), F.max("datetime").alias("_b"))
            .select("cod_postal", F.explode(F.sequence("_a", "_b", step)).alias("datetime")))
    seen = z.select("cod_postal", "datetime", F.col("mwh_total").cast("double").alias("target"),
                    F.lit(True).alias("_seen"))
    return (grid.join(seen, ["cod_postal", "datetime"], "left")
            .select("cod_postal", "datetime", "target",
                    F.coalesce("_seen", F.lit(False)).alias("present")))


def sequence_samples(z: DataFrame, lags: int = 28, steps: int = 12) -> DataFrame:
    """Windows of ``lags`` past and ``steps`` future targets, complete only."""
    target = F.col("mwh_total").cast("double")
    past_w = by_zone().rowsBetween(-lags, -1)
    fut_w = by_zone().rowsBetween(0, steps - 1)
    out = z.select("cod_postal", F.col("datetime").alias("origin"),
                   F.collect_list(target).over(past_w).alias("past"),
                   F.collect_list(target).over(fut_w).alias("future"))
    return out.where((F.size("past") == lags) & (F.size("future") == steps))
