"""Descriptive profiles of Z and of the panel: totals, seasonal means, shares.

All are single grouped aggregations (map-side combined), except where a
per-zone statistic must be joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import iso_weekday
from panelcast.functions.quantiles import nearest_rank, quantiles
from panelcast.operators.integrate import MAIN_SECTORS
from panelcast.session import stored

Z_MEASURES = ["mwh_total", "mwh_industria", "mwh_residencial", "mwh_servicios",
              "mwh_no_especificado"]


def total_series(z: DataFrame) -> DataFrame:
    return z.groupBy("datetime").agg(*[F.sum(c).cast("bigint").alias(c) for c in Z_MEASURES])


def seasonal_profile(z: DataFrame) -> DataFrame:
    t = F.col("mwh_total")
    zone_month = (z.groupBy(F.col("cod_postal").alias("group_a"),
                            F.month("datetime").cast("string").alias("group_b"))
                  .agg(F.avg(t).alias("mean_target"), F.count(t).alias("n"))
                  .withColumn("profile", F.lit("zone_month")))
    weekday_hour = (z.groupBy(iso_weekday(F.col("datetime")).cast("string").alias("group_a"),
                              F.hour("datetime").cast("string").alias("group_b"))
                    .agg(F.avg(t).alias("mean_target"), F.count(t).alias("n"))
                    .withColumn("profile", F.lit("weekday_hour")))
    return (zone_month.unionByName(weekday_hour).where(F.col("n") > 0)
            .select("profile", "group_a", "group_b", "mean_target", "n"))


def weekday_hour_matrix(z: DataFrame) -> DataFrame:
    h = F.hour("datetime")
    return (z.groupBy(iso_weekday(F.col("datetime")).cast("int").alias("weekday"))
            .agg(*[F.avg(F.when(h == hh, F.col("mwh_total"))).alias(f"h{hh:02d}")
                   for hh in (0, 6, 12, 18)]))


def sector_shares(z: DataFrame) -> DataFrame:
    sums = z.groupBy("cod_postal").agg(*[F.sum(c).alias(c) for c in MAIN_SECTORS + ["mwh_total"]])
    main = F.col("mwh_industria") + F.col("mwh_residencial") + F.col("mwh_servicios")
    names = {"mwh_industria": "industria", "mwh_residencial": "residencial",
             "mwh_servicios": "servicios"}
    pct = lambda num, den: F.round(F.lit(100.0) * F.try_divide(F.col(num).cast("double"), den), 1)
    return sums.select("cod_postal",
                       *[pct(c, main.cast("double")).alias(f"pct_{n}_main") for c, n in names.items()],
                       *[pct(c, F.col("mwh_total").cast("double")).alias(f"pct_{n}_total")
                         for c, n in names.items()])


def normalized_profiles(z: DataFrame) -> DataFrame:
    monthly = (z.groupBy("cod_postal", F.month("datetime").cast("int").alias("month"))
               .agg(F.avg("mwh_total").alias("mean_target"))
               .where(F.col("mean_target").isNotNull()))
    w = Window.partitionBy("cod_postal")
    scaled = (monthly
              .withColumn("_n", F.count(F.lit(1)).over(w))
              .withColumn("_lo", F.min("mean_target").over(w))
              .withColumn("_hi", F.max("mean_target").over(w))
              .where(F.col("_n") == 12))
    return scaled.select("cod_postal", "month", "mean_target",
                         F.when(F.col("_hi") == F.col("_lo"), F.col("mean_target"))
                         .otherwise((F.col("mean_target") - F.col("_lo"))
                                    / (F.col("_hi") - F.col("_lo"))).alias("scaled"))


def yearly_trend(z: DataFrame) -> DataFrame:
    yz = z.select(F.year("datetime").cast("int").alias("year"), "mwh_total")
    stats = (yz.groupBy("year").agg(F.count("mwh_total").alias("n"))
             .join(quantiles(yz, "mwh_total", {"median": 0.5}, ["year"]), "year", "left"))
    quart = nearest_rank(yz, "mwh_total", {"q1": 0.25, "q3": 0.75}, ["year"])
    line = (stats.where(F.col("median").isNotNull())
            .agg(F.regr_slope("median", "year").alias("slope"),
                 F.regr_intercept("median", "year").alias("intercept"))
            .withColumn("_one", F.lit(1)))
    return (stats.join(quart, "year", "left").withColumn("_one", F.lit(1))
            .join(F.broadcast(line), "_one")
            .select("year", "n", "median", "q1", "q3", "slope", "intercept"))


def compare_years(z: DataFrame, a: int = 2023, b: int = 2024) -> DataFrame:
    months = z.select(F.year("datetime").alias("year"), F.month("datetime").cast("int").alias("month"), "mwh_total")
    medians = quantiles(months.where(F.col("year").isin(a, b)), "mwh_total", {"median": 0.5}, ["year", "month"])
    m = (medians.groupBy("month")
         .agg(F.max(F.when(F.col("year") == a, F.col("median"))).alias("median_a"),
              F.max(F.when(F.col("year") == b, F.col("median"))).alias("median_b"))
         .where(F.col("median_a").isNotNull() & F.col("median_b").isNotNull()))
    return m.select("month", "median_a", "median_b",
                    F.least("median_a", "median_b").alias("low"),
                    F.greatest("median_a", "median_b").alias("high"),
                    F.when(F.col("median_b") > F.col("median_a"), "up")
                    .when(F.col("median_b") < F.col("median_a"), "down").otherwise("same")
                    .alias("direction"))


def zone_summary(panel: DataFrame) -> DataFrame:
    t = F.col("mwh_total")
    per = panel.groupBy("cod_postal").agg(
        F.min_by("nombre_postal", F.when(F.col("nombre_postal").isNotNull(), F.col("datetime")))
        .alias("nombre_postal"),
        F.count(F.lit(1)).alias("rows"), F.count_if(t.isNull()).alias("null_target"),
        F.avg(t).alias("mean_target"), F.median(t).alias("median_target"),
        F.max(t).alias("max_target"))
    w = Window.orderBy(F.desc_nulls_last("mean_target"))
    return per.withColumn("rank_by_mean", F.rank().over(w).cast("int"))


def category_summary(panel: DataFrame,
                     factors=("hora", "dia_semana", "mes", "anio", "es_finde", "es_festivo")) -> DataFrame:
    stacked = panel.select("mwh_total", F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors
    ])).alias("s")).select("s.factor", "s.level", "mwh_total")
    total = panel.agg(F.count(F.lit(1)).alias("_rows")).withColumn("_one", F.lit(1))
    g = stacked.groupBy("factor", "level").agg(F.count(F.lit(1)).alias("n"),
                                               F.avg("mwh_total").alias("mean_target"))
    return (g.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select("factor", "level", "n", (F.lit(100.0) * F.col("n") / F.col("_rows")).alias("pct"),
                    "mean_target"))


def holiday_effect(panel: DataFrame, flags=("es_festivo", "es_finde")) -> DataFrame:
    # Means and medians need no more than how often each value occurs, so the panel is computed once.
    counts = stored(panel.groupBy(*flags, "mwh_total").agg(F.count(F.lit(1)).alias("cnt")))
    stacked = counts.select("mwh_total", "cnt", F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).cast("int").alias("v")) for f in flags
    ])).alias("s")).select("s.flag", "s.v", "mwh_total", "cnt")

    def mean(v: int) -> Column:
        known = (F.col("v") == v) & F.col("mwh_total").isNotNull()
        return F.try_divide(F.sum(F.when(known, F.col("mwh_total").cast("double") * F.col("cnt"))),
                            F.sum(F.when(known, F.col("cnt"))))

    means = stacked.groupBy("flag").agg(mean(0).alias("mean_0"), mean(1).alias("mean_1"))
    medians = quantiles(stacked.where(F.col("v").isin(0, 1)), "mwh_total", {"median": 0.5}, ["flag", "v"],
                        weight=F.col("cnt"))
    medians = medians.groupBy("flag").agg(F.max(F.when(F.col("v") == 0, F.col("median"))).alias("median_0"),
                                          F.max(F.when(F.col("v") == 1, F.col("median"))).alias("median_1"))
    g = means.join(medians, "flag", "left").select("flag", "mean_0", "median_0", "mean_1", "median_1")
    return g.withColumn("reduction_pct", F.when(F.col("mean_0") != 0,
                                                F.lit(100.0) * (F.col("mean_0") - F.col("mean_1"))
                                                / F.col("mean_0")))


def weather_flag_rates(flags: DataFrame) -> DataFrame:
    """``flags`` has mes, lst_nublado and precipitacion_llueve per panel row."""
    by_month = (flags.groupBy(F.col("mes").cast("string").alias("group"))
                .agg((F.lit(100.0) * F.avg("lst_nublado")).alias("pct_cloudy"),
                     (F.lit(100.0) * F.avg("precipitacion_llueve")).alias("pct_rainy"))
                .withColumn("view", F.lit("month")))
    by_rain = (flags.groupBy(F.coalesce(F.col("precipitacion_llueve").cast("string"), F.lit("null"))
                             .alias("group"))
               .agg((F.lit(100.0) * F.avg("lst_nublado")).alias("pct_cloudy"))
               .withColumn("pct_rainy", F.lit(None).cast("double"))
               .withColumn("view", F.lit("rain")))
    return by_month.unionByName(by_rain).select("view", "group", "pct_cloudy", "pct_rainy")


def zone_year_means(panel: DataFrame) -> DataFrame:
    per = stored(panel.groupBy("cod_postal", "anio").agg(F.avg("mwh_total").alias("mean_target"),
                                                         F.avg("temp_mean").alias("mean_temp"),
                                                         F.avg("lst_celsius").alias("mean_lst")))
    bounds = per.groupBy("anio").agg(F.percentile("mean_target", 0.1).alias("p10_target"),
                                     F.percentile("mean_target", 0.95).alias("p95_target"))
    return per.join(bounds, "anio", "left").select(
        "cod_postal", "anio", "mean_target", "mean_temp", "mean_lst", "p10_target", "p95_target")


def shared_covariates(panel: DataFrame) -> DataFrame:
    cal = ["hora", "dia_semana", "mes", "es_festivo", "es_finde"]
    first = F.min(F.struct("cod_postal", *cal)).alias("_c")
    g = panel.groupBy("datetime").agg(first, *[F.avg(c).alias(c) for c in
                                               ["temp_mean", "humedad_mean", "viento_mean",
                                                "irradiancia_mean"]])
    return g.select("datetime", *[F.col(f"_c.{c}").alias(c) for c in cal],
                    "temp_mean", "humedad_mean", "viento_mean", "irradiancia_mean")


def wide_matrix(z: DataFrame, zones: list[str]) -> DataFrame:
    """One column of target per zone, with a row for every six-hour block from the first to the last."""
    step = F.make_dt_interval(hours=F.lit(6))
    grid = z.agg(F.min("datetime").alias("a"), F.max("datetime").alias("b")) \
        .select(F.explode(F.sequence("a", "b", step)).alias("datetime"))
    wide = z.groupBy("datetime").pivot("cod_postal", zones).agg(F.first("mwh_total"))
    return grid.join(wide, "datetime", "left").orderBy("datetime")
