"""Splits, baseline forecasters, walk-forward backtests and accuracy metrics.

Every forecaster returns rows of (zone, datetime, origin, step, y, y_hat), so
the evaluators below are model-independent aggregations.  Baselines look up
earlier targets by clock time with a self-join on (zone, shifted time), which
never needs a whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.distributions import signed_rank_p
from panelcast.functions.ranks import value_positions

TRAIN_END = "2024-12-31 18:00:00"
VALIDATION_START = "2025-01-01 00:00:00"
VALIDATION_END = "2025-09-30 18:00:00"
TEST_START = "2025-10-01 00:00:00"
STEP_HOURS = 6
SEASON_BLOCKS = 28
FOLD_BLOCKS = 12


def ts(s: str) -> Column:
    return F.lit(s).cast("timestamp_ntz")


def temporal_split(z: DataFrame, train_end: str = TRAIN_END, val_end: str = VALIDATION_END) -> DataFrame:
    t = F.col("datetime")
    label = (F.when(t <= ts(train_end), "train").when(t <= ts(val_end), "validation")
             .otherwise("test"))
    return z.select("cod_postal", "datetime", label.alias("split"))


def shifted_target(z: DataFrame, hours: int, name: str) -> DataFrame:
    """(zone, datetime, value of the target ``hours`` earlier) for join-back."""
    return z.select("cod_postal",
                    (F.col("datetime") + F.make_dt_interval(hours=F.lit(hours))).alias("datetime"),
                    F.col("mwh_total").cast("double").alias(name))


def seasonal_naive(z: DataFrame, season_blocks: int = SEASON_BLOCKS) -> DataFrame:
    """y and the target one season (28 blocks = 7 days) earlier, per row of Z."""
    prev = shifted_target(z, season_blocks * STEP_HOURS, "y_hat")
    return (z.select("cod_postal", "datetime", F.col("mwh_total").cast("double").alias("y"))
            .join(prev, ["cod_postal", "datetime"], "left"))


def fold_columns(start: str, fold_blocks: int) -> dict:
    n = (F.timestamp_diff("HOUR", ts(start), F.col("datetime")) / STEP_HOURS).cast("int")
    fold = (n / fold_blocks).cast("int")
    origin = F.timestamp_add("HOUR", fold * fold_blocks * STEP_HOURS, ts(start))
    return {"_n": n, "_fold": fold, "origin": origin, "step": (n % fold_blocks + 1).cast("int")}


def seasonal_naive_backtest(z: DataFrame, start: str = VALIDATION_START, end: str = VALIDATION_END,
                            fold_blocks: int = FOLD_BLOCKS) -> DataFrame:
    fc = seasonal_naive(z)
    cols = fold_columns(start, fold_blocks)
    return (fc.where(F.col("datetime").between(ts(start), ts(end)))
            .withColumns({"origin": cols["origin"], "step": cols["step"]})
            .select("cod_postal", "datetime", "origin", "step", "y", "y_hat"))


def last_value_backtest(z: DataFrame, start: str = VALIDATION_START, end: str = VALIDATION_END,
                        fold_blocks: int = FOLD_BLOCKS) -> DataFrame:
    """Each fold forecasts the target of the block just before its origin."""
    cols = fold_columns(start, fold_blocks)
    period = (z.where(F.col("datetime").between(ts(start), ts(end)))
              .withColumns({"origin": cols["origin"], "step": cols["step"]})
              .withColumn("_anchor", F.col("origin") - F.make_dt_interval(hours=F.lit(STEP_HOURS))))
    # Only the blocks just before an origin are looked up, one of ``fold_blocks``.
    before = F.timestamp_add("HOUR", F.lit(-STEP_HOURS), ts(start))
    is_anchor = F.timestamp_diff("HOUR", before, F.col("datetime")) % (fold_blocks * STEP_HOURS) == 0
    anchors = z.where(F.col("datetime").between(before, ts(end)) & is_anchor).select(
        "cod_postal", F.col("datetime").alias("_anchor"), F.col("mwh_total").cast("double").alias("y_hat"))
    return (period.join(anchors, ["cod_postal", "_anchor"], "left")
            .select("cod_postal", "datetime", "origin", "step",
                    F.col("mwh_total").cast("double").alias("y"), "y_hat"))


def forecast_metrics(bt: DataFrame, by=("cod_postal",)) -> DataFrame:
    """R², MAE, RMSE, MAPE and WMAPE over complete (y, y_hat) pairs per group.

    R² is 1 − SSE/SST about the mean of y; with SST = 0 it is 1 for a perfect
    forecast and 0 otherwise.  Groups without pairs keep a row with n = 0.
    """
    by = list(by)
    ok = F.col("y").isNotNull() & F.col("y_hat").isNotNull()
    y = F.when(ok, F.col("y"))
    e = F.when(ok, F.col("y") - F.col("y_hat"))
    g = bt.groupBy(*by).agg(
        F.count(e).alias("n"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(ok & (F.col("y") != 0), F.abs(e) / F.abs(F.col("y")))).alias("_ape"),
        F.sum(F.abs(e)).alias("_sae"), F.sum(F.abs(y)).alias("_say"))
    r2 = (F.when(F.col("n") == 0, F.lit(None))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return g.select(*by, "n", r2.alias("r2"), "mae",
                    F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
                    (F.lit(100.0) * F.col("_ape")).alias("mape"),
                    (F.lit(100.0) * F.try_divide(F.col("_sae"), F.col("_say"))).alias("wmape"))


def baseline_scores(z: DataFrame) -> DataFrame:
    """Per model and zone metrics of the two baselines over validation folds."""
    sn = seasonal_naive_backtest(z).withColumn("model", F.lit("seasonal_naive"))
    lv = last_value_backtest(z).withColumn("model", F.lit("last_value"))
    return forecast_metrics(sn.unionByName(lv), by=("model", "cod_postal"))


def baseline_leaderboard(z: DataFrame) -> DataFrame:
    scores = baseline_scores(z)
    g = scores.groupBy("model").agg(
        F.count("r2").alias("n_series"),
        F.avg("r2").alias("mean_r2"), F.median("r2").alias("median_r2"),
        F.avg("mae").alias("mean_mae"), F.median("mae").alias("median_mae"),
        F.avg("wmape").alias("mean_wmape"), F.median("wmape").alias("median_wmape"))
    return g.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("median_r2")))
                        .cast("int"))


def score_bands(z: DataFrame) -> DataFrame:
    s = baseline_scores(z).where(F.col("r2").isNotNull())
    return s.groupBy("model").agg(
        F.percentile("r2", 0.25).alias("p25"), F.percentile("r2", 0.5).alias("median"),
        F.percentile("r2", 0.75).alias("p75"),
        F.count_if(F.col("r2") < 0).alias("below_0"), F.count_if(F.col("r2") < 0.5).alias("below_05"),
        F.count_if(F.col("r2") > 0.8).alias("above_08"),
        F.min(F.struct((-F.col("r2")).alias("k"), "cod_postal"))["cod_postal"].alias("best_zone"),
        F.min(F.struct(F.col("r2").alias("k"), "cod_postal"))["cod_postal"].alias("worst_zone"))


def multi_horizon_naive(z: DataFrame, horizons=(4, 8, 12)) -> DataFrame:
    """Last-value accuracy as the fold length grows; scored over steps 1..h."""
    parts = [last_value_backtest(z, fold_blocks=h).withColumn("horizon", F.lit(h)) for h in horizons]
    bt = parts[0]
    for p in parts[1:]:
        bt = bt.unionByName(p)
    per_zone = forecast_metrics(bt, by=("horizon", "cod_postal")).where(F.col("r2").isNotNull())
    return per_zone.groupBy("horizon").agg(F.median("r2").alias("median_r2"),
                                           F.avg("r2").alias("mean_r2"),
                                           F.count(F.lit(1)).alias("n_series"))


def paired_comparison(scores: DataFrame, model_a: str = "seasonal_naive",
                      model_b: str = "last_value") -> DataFrame:
    """Wilcoxon signed-rank comparison of two models on per-zone R².

    Zones count when both models have an R²; zero differences are dropped
    and |d| is ranked with mid-ranks for ties (distributed, no single-task
    sort).  One row: n, the positive and negative rank sums, wins of each
    model, each model's median R² and the two-sided p.
    """
    pairs = (scores.where(F.col("model").isin(model_a, model_b))
             .groupBy("cod_postal")
             .agg(F.max(F.when(F.col("model") == model_a, F.col("r2"))).alias("r2_a"),
                  F.max(F.when(F.col("model") == model_b, F.col("r2"))).alias("r2_b"))
             .where(F.col("r2_a").isNotNull() & F.col("r2_b").isNotNull())
             .withColumn("d", F.col("r2_a") - F.col("r2_b"))
             .withColumn("abs_d", F.abs("d")))
    ranks = value_positions(pairs.where(F.col("d") != 0), "abs_d")
    ranked = pairs.join(ranks.withColumnRenamed("value", "abs_d"), "abs_d", "left")
    nz = F.col("d") != 0
    out = ranked.agg(
        F.count_if(nz).alias("n"),
        F.coalesce(F.sum(F.when(F.col("d") > 0, F.col("mid_rank"))), F.lit(0.0)).alias("w_plus"),
        F.coalesce(F.sum(F.when(F.col("d") < 0, F.col("mid_rank"))), F.lit(0.0)).alias("w_minus"),
        F.count_if(F.col("d") > 0).alias("wins_a"), F.count_if(F.col("d") < 0).alias("wins_b"),
        # each of a tie group's t rows adds t² − 1, so the group adds t³ − t
        F.coalesce(F.sum(F.when(nz, F.pow(F.col("cnt").cast("double"), 2) - 1)), F.lit(0.0)).alias("_ties"),
        F.median("r2_a").alias("median_a"), F.median("r2_b").alias("median_b"))
    return out.select("n", F.col("w_plus").cast("double").alias("w_plus"),
                      F.col("w_minus").cast("double").alias("w_minus"), "wins_a", "wins_b",
                      "median_a", "median_b",
                      signed_rank_p(F.col("n"), F.col("w_plus"), F.col("_ties")).alias("p"))
