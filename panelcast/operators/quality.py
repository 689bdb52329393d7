"""Data-quality audit of the raw feed and of Z (one row per zone and block).

Every report is an aggregation; per-zone statistics are joined back only as
small per-zone tables, which AQE broadcasts when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP_HOURS = 6


def panel_overview(z: DataFrame) -> DataFrame:
    return z.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("cod_postal").alias("n_zones"),
                 F.min("datetime").alias("first_ts"), F.max("datetime").alias("last_ts"),
                 F.count_distinct(F.year("datetime")).alias("n_years"))


def duplicate_report(raw: DataFrame,
                     keys=("codi_postal", "data", "tram_horari", "sector_economic")) -> DataFrame:
    """Repeated rows, surplus rows per natural key and keys with conflicting values."""
    keys = list(keys)
    full = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("cnt"))
    per_key = full.groupBy(*keys).agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(F.col("cnt") >= 2, F.col("cnt")).otherwise(0)).alias("rep"),
        (F.count_distinct("valor") + F.max(F.col("valor").isNull().cast("int"))).alias("nv"))
    return per_key.agg(
        F.coalesce(F.sum("rep"), F.lit(0)).cast("bigint").alias("rows_in_full_repeats"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("extra_key_rows"),
        F.count_if(F.col("nv") >= 2).cast("bigint").alias("keys_with_conflicts"))


def outage_report(z: DataFrame) -> DataFrame:
    return (z.where(F.col("mwh_total") <= 0).groupBy("datetime")
            .agg(F.count(F.lit(1)).alias("zero_rows"),
                 F.count_distinct("cod_postal").alias("zones_affected")))


def _bounds(z: DataFrame) -> DataFrame:
    return z.agg(F.min("datetime").alias("_gmin"), F.max("datetime").alias("_gmax")) \
        .withColumn("_one", F.lit(1))


def missing_blocks(z: DataFrame, step_hours: int = STEP_HOURS) -> DataFrame:
    """Every (zone, datetime) of the global grid that a zone lacks.

    Works from each zone's consecutive observed blocks, so only the missing
    blocks are generated; the global first and last block come from a
    one-row aggregate.
    """
    w = Window.partitionBy("cod_postal").orderBy("datetime")
    step = F.make_dt_interval(hours=F.lit(step_hours))
    rows = (z.select("cod_postal", "datetime").withColumn("_one", F.lit(1))
            .join(F.broadcast(_bounds(z)), "_one")
            .withColumn("_prev", F.lag("datetime").over(w))
            .withColumn("_next", F.lead("datetime").over(w)))
    before = F.when(F.col("_prev").isNull() & (F.col("datetime") > F.col("_gmin")),
                    F.sequence(F.col("_gmin"), F.col("datetime") - step, step))
    after_end = F.coalesce(F.col("_next"), F.col("_gmax") + step)
    after = F.when(after_end - F.col("datetime") > step,
                   F.sequence(F.col("datetime") + step, after_end - step, step))
    gaps = F.concat(F.coalesce(before, F.array().cast("array<timestamp_ntz>")),
                    F.coalesce(after, F.array().cast("array<timestamp_ntz>")))
    return rows.select("cod_postal", F.explode(gaps).alias("datetime"))


def gap_report(z: DataFrame, step_hours: int = STEP_HOURS) -> DataFrame:
    gaps = missing_blocks(z, step_hours)
    per_day = (gaps.groupBy("cod_postal", F.to_date("datetime").alias("day"))
               .agg(F.count(F.lit(1)).cast("int").alias("missing_blocks")))
    seen = (z.groupBy("cod_postal", F.to_date("datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("_n")))
    return (per_day.join(seen, ["cod_postal", "day"], "left")
            .select("cod_postal", "day", "missing_blocks",
                    F.coalesce(F.col("_n").between(1, 3), F.lit(False)).alias("partial")))


def median_outliers(z: DataFrame, factor: float = 5.0) -> DataFrame:
    med = z.groupBy("cod_postal").agg(F.median("mwh_total").alias("median_target"))
    return (z.join(med, "cod_postal")
            .where(F.col("mwh_total") > F.lit(factor) * F.col("median_target"))
            .groupBy("cod_postal", "median_target")
            .agg(F.count(F.lit(1)).alias("n_outliers"), F.max("mwh_total").alias("max_target"))
            .select("cod_postal", "n_outliers", "median_target", "max_target"))


def exceedances(z: DataFrame, limit: int = 400_000) -> DataFrame:
    above = F.col("mwh_total") > F.lit(limit)
    return (z.groupBy("cod_postal")
            .agg(F.count_if(above).alias("n_above"),
                 F.max(F.when(above, F.col("mwh_total"))).alias("max_above"),
                 F.median("mwh_total").alias("median_target"))
            .where(F.col("n_above") > 0))


def monthly_against_baseline(z: DataFrame, baseline_years=(2019, 2022),
                             after_year: int = 2022) -> DataFrame:
    """Per zone and calendar month after ``after_year``: mean target and baseline.

    The baseline is the zone's mean target over rows of the same month number
    in the baseline years.
    """
    return months_and_baseline(z, baseline_years).where(F.col("yr") > after_year)


def months_and_baseline(z: DataFrame, baseline_years) -> DataFrame:
    """All months of each zone, with mean target and baseline, in one pass over the blocks."""
    target = F.col("mwh_total").cast("double")
    months = (z.groupBy("cod_postal", F.year("datetime").alias("yr"), F.month("datetime").alias("mnum"))
              .agg(F.sum(target).alias("_sum"), F.count(target).alias("_n")))
    same_month = Window.partitionBy("cod_postal", "mnum")
    in_baseline = F.col("yr").between(*baseline_years)
    total, n = (F.sum(F.when(in_baseline, F.col(c))).over(same_month) for c in ("_sum", "_n"))
    return months.select("cod_postal", "yr", "mnum", F.try_divide("_sum", "_n").alias("mean_target"),
                         F.try_divide(total, n).alias("baseline"))


def level_shift_audit(z: DataFrame, baseline_years=(2019, 2022), lo: float = 0.5,
                      hi: float = 1.5, min_run: int = 2) -> DataFrame:
    ratio = F.try_divide(F.col("mean_target"), F.col("baseline"))
    out = (F.col("yr") > baseline_years[1]) & ((ratio < lo) | (ratio > hi))
    months = months_and_baseline(z, baseline_years).select(
        "cod_postal", (F.col("yr") * 12 + F.col("mnum")).alias("_idx"), F.coalesce(out, F.lit(False)).alias("_out"))
    # Months inside the limits stay as rows that count nothing, so every zone has a result.
    w = Window.partitionBy("cod_postal", "_out").orderBy("_idx")
    runs = (months.withColumn("_run", F.when(F.col("_out"), F.col("_idx") - F.row_number().over(w)))
            .groupBy("cod_postal", "_run").agg(F.count_if("_out").alias("_len"))
            .groupBy("cod_postal").agg(F.sum("_len").cast("int").alias("n_months_out"),
                                       F.max("_len").cast("int").alias("longest_run")))
    return runs.select("cod_postal", "n_months_out", "longest_run", (F.col("longest_run") >= min_run).alias("excluded"))


def shift_balance(z: DataFrame, baseline_years=(2019, 2022)) -> DataFrame:
    months = monthly_against_baseline(z, baseline_years, baseline_years[1])
    diff = F.col("mean_target") - F.col("baseline")
    d = months.withColumn("diff", diff).where(F.col("diff").isNotNull())
    gains = F.coalesce(F.sum(F.when(F.col("diff") > 0, F.col("diff"))), F.lit(0.0))
    losses = F.coalesce(F.sum(F.when(F.col("diff") < 0, F.col("diff"))), F.lit(0.0))
    return (d.groupBy(F.make_date("yr", "mnum", F.lit(1)).alias("month"))
            .agg(gains.alias("gains"), losses.alias("losses"))
            .select("month", "gains", "losses", (F.col("gains") + F.col("losses")).alias("net"),
                    F.when(F.col("gains") != 0, -F.col("losses") / F.col("gains"))
                    .alias("offset_share")))


def cv_expr(c: str = "mwh_total"):
    """100 × sample sd / mean; null with fewer than 2 values or a zero mean."""
    x = F.col(c)
    return F.when((F.count(x) >= 2) & (F.avg(x) != 0),
                  F.lit(100.0) * F.stddev_samp(x) / F.avg(x))


def volatility_drift(z: DataFrame, baseline_years=(2019, 2022), current_from: int = 2023) -> DataFrame:
    y = F.year("datetime")
    lo, hi = baseline_years
    tagged = z.select("cod_postal",
                      F.when(y.between(lo, hi), F.col("mwh_total")).alias("_b"),
                      F.when(y >= current_from, F.col("mwh_total")).alias("_c"))
    out = tagged.groupBy("cod_postal").agg(cv_expr("_b").alias("cv_base"),
                                           cv_expr("_c").alias("cv_current"))
    return out.withColumn("drift", F.when(F.col("cv_base") != 0,
                                          (F.col("cv_current") - F.col("cv_base")) / F.col("cv_base")))


def variability_bands(z: DataFrame, medium: float = 35.0, high: float = 50.0) -> DataFrame:
    out = z.groupBy("cod_postal").agg(cv_expr().alias("cv"))
    band = (F.when(F.col("cv").isNull(), F.lit(None))
            .when(F.col("cv") > high, "high").when(F.col("cv") > medium, "medium").otherwise("low"))
    return out.withColumn("band", band)


def null_profile(panel: DataFrame) -> DataFrame:
    """Null count and percent of each column that has nulls (one scan)."""
    cols = panel.columns
    stats = panel.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = stats.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols
    ])).alias("s"))
    return (stacked.select("s.column_name", F.col("s.null_count").cast("bigint").alias("null_count"),
                           (F.lit(100.0) * F.col("s.null_count") / F.col("_rows")).alias("null_pct"))
            .where(F.col("null_count") > 0))


def null_coverage(panel: DataFrame, columns: list[str], by=("codi_estacio", "anio")) -> DataFrame:
    by = list(by)
    agg = panel.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(*by, "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns
    ])).alias("s"))
    return stacked.select(*by, "s.column_name", "rows",
                          F.col("s.null_count").cast("bigint").alias("null_count"),
                          (F.lit(100.0) * F.col("s.null_count") / F.col("rows")).alias("null_pct"))
