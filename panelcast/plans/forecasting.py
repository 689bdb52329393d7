"""Forecasting, evaluation and early-warning jobs built on the baselines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import alerts, forecast
from panelcast.plans.common import ZONE_BLOCK_TOTALS_SQL, demand_blocks, stored_demand_blocks
from panelcast.session import stored, warehouse_for
from panelcast.sources.store import export_table

log = logging.getLogger("panelcast.forecasting")


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Each block of Z labelled train, validation or test."""
    return forecast.temporal_split(demand_blocks(spark, root))


def seasonal_naive_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive forecasts over the validation period in 72-hour folds."""
    return forecast.seasonal_naive_backtest(stored_demand_blocks(spark, root))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone accuracy of the seasonal-naive validation forecasts."""
    return forecast.forecast_metrics(seasonal_naive_backtest(spark, root))


def baseline_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive against last-value, ranked by median per-zone R²."""
    return forecast.baseline_leaderboard(stored_demand_blocks(spark, root))


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Spread of per-zone R² per baseline and counts in quality bands."""
    return forecast.score_bands(stored_demand_blocks(spark, root))


def multi_horizon_naive(spark: SparkSession, root: str) -> DataFrame:
    """Last-value accuracy for folds of one, two and three days."""
    return forecast.multi_horizon_naive(stored_demand_blocks(spark, root))


def paired_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Signed-rank test of seasonal-naive against last-value on per-zone R²."""
    return forecast.paired_comparison(stored(forecast.baseline_scores(stored_demand_blocks(spark, root))))


def peak_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone p90 peak threshold from history before scoring."""
    return alerts.peak_thresholds(demand_blocks(spark, root))


def residual_intervals(spark: SparkSession, root: str) -> DataFrame:
    """80 % bands on test blocks from validation residual quantiles."""
    return alerts.residual_intervals(stored_demand_blocks(spark, root))


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of test actuals inside the band, with band width, per zone."""
    return alerts.interval_coverage(residual_intervals(spark, root))


def alert_levels(spark: SparkSession, root: str) -> DataFrame:
    """Red, amber or green warning per zone and test block."""
    return alerts.alert_levels(stored_demand_blocks(spark, root))


def peak_detection(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of the warnings against actual peaks."""
    return alerts.peak_detection(alert_levels(spark, root))


def calibrate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the threshold quantile with best detection within a false-alarm budget."""
    return alerts.calibrate_alerts(stored_demand_blocks(spark, root))


def alert_board(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: recent actuals, next 72 h of forecasts with band and the worst level."""
    return alerts.alert_board(stored_demand_blocks(spark, root))


def conformal_intervals(spark: SparkSession, root: str) -> DataFrame:
    """90 % bands from held-out absolute residuals binned by predicted level."""
    return alerts.conformal_intervals(stored_demand_blocks(spark, root))


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Residual bias and spread of validation forecasts by predicted level."""
    return alerts.calibration_table(stored_demand_blocks(spark, root))


def peak_context(spark: SparkSession, root: str) -> DataFrame:
    """Rows within three days of each zone's maximum demand."""
    return alerts.peak_context(stored_demand_blocks(spark, root))


def top_peak_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-demand blocks of each zone."""
    return alerts.top_peak_blocks(demand_blocks(spark, root))


def export_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-zone scores written as CSV and Parquet; returns the CSV read back.

    The CSV is read with a declared schema so zone codes keep their leading
    zeros; the read-back is checked against the Parquet copy.
    """
    scores = stored(forecast_metrics(spark, root))
    base = out_dir or f"{warehouse_for(spark, root)}/exports/scores"
    export_table(scores, f"{base}/csv", fmt="csv")
    export_table(scores, f"{base}/parquet", fmt="parquet")
    schema = "cod_postal string, n bigint, r2 double, mae double, rmse double, mape double, wmape double"
    back = spark.read.schema(schema).option("header", True).csv(f"{base}/csv")
    parquet = spark.read.parquet(f"{base}/parquet")
    if back.exceptAll(parquet).limit(1).count() or parquet.exceptAll(back).limit(1).count():
        log.warning("CSV read-back differs from the Parquet copy at %s", base)
    return back


_SN = """,
sn AS (SELECT z.cod_postal, z.datetime, CAST(z.mwh_total AS DOUBLE) AS y, CAST(p.mwh_total AS DOUBLE) AS y_hat
       FROM z LEFT JOIN z p ON p.cod_postal = z.cod_postal AND p.datetime = z.datetime - INTERVAL 7 DAY),
val AS (SELECT *, y - y_hat AS r FROM sn
        WHERE datetime BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-09-30 18:00:00'
          AND y IS NOT NULL AND y_hat IS NOT NULL),
tau AS (SELECT cod_postal, quantile_cont(mwh_total, 0.9) AS tau, count(*) AS n_history FROM z
        WHERE datetime <= TIMESTAMP '2024-12-31 18:00:00' AND mwh_total IS NOT NULL GROUP BY cod_postal),
rq AS (SELECT cod_postal, quantile_cont(r, 0.1) AS lo, quantile_cont(r, 0.9) AS hi FROM val GROUP BY cod_postal),
bands AS (SELECT sn.cod_postal, sn.datetime, y, y_hat, y_hat + lo AS lower, y_hat + hi AS upper
          FROM sn LEFT JOIN rq USING (cod_postal) WHERE sn.datetime >= TIMESTAMP '2025-10-01 00:00:00'),
levels AS (SELECT b.cod_postal, b.datetime, b.y_hat, b.upper, t.tau,
                  CASE WHEN b.y_hat IS NULL OR b.upper IS NULL OR t.tau IS NULL THEN NULL
                       WHEN b.y_hat >= t.tau THEN 'red' WHEN b.upper >= t.tau THEN 'amber' ELSE 'green' END AS level,
                  CASE WHEN b.y IS NOT NULL AND t.tau IS NOT NULL THEN b.y >= t.tau END AS is_peak
           FROM bands b LEFT JOIN tau t USING (cod_postal))"""

_BT = _SN + """,
bt AS (SELECT cod_postal, datetime,
              TIMESTAMP '2025-01-01 00:00:00' + to_hours(CAST(floor(date_diff('hour', TIMESTAMP '2025-01-01 00:00:00', datetime) / 6 / 12) * 72 AS INTEGER)) AS origin,
              CAST(CAST(floor(date_diff('hour', TIMESTAMP '2025-01-01 00:00:00', datetime) / 6) AS INTEGER) % 12 + 1 AS INTEGER) AS step,
              y, y_hat
       FROM sn WHERE datetime BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-09-30 18:00:00')"""


def _metrics_sql(src: str, by: str) -> str:
    return f"""
SELECT {by}, count(*) FILTER (WHERE y IS NOT NULL AND y_hat IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND y_hat IS NOT NULL) = 0 THEN NULL
       WHEN coalesce(var_pop(y) FILTER (WHERE y IS NOT NULL AND y_hat IS NOT NULL), 0) = 0
       THEN CASE WHEN sum((y - y_hat) * (y - y_hat)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((y - y_hat) * (y - y_hat))
              / (var_pop(y) FILTER (WHERE y IS NOT NULL AND y_hat IS NOT NULL)
                 * count(*) FILTER (WHERE y IS NOT NULL AND y_hat IS NOT NULL)) END AS r2,
  avg(abs(y - y_hat)) AS mae,
  sqrt(sum((y - y_hat) * (y - y_hat)) / count(*) FILTER (WHERE y IS NOT NULL AND y_hat IS NOT NULL)) AS rmse,
  100.0 * avg(abs(y - y_hat) / abs(y)) FILTER (WHERE y <> 0 AND y_hat IS NOT NULL) AS mape,
  100.0 * sum(abs(y - y_hat)) / nullif(sum(abs(y)) FILTER (WHERE y IS NOT NULL AND y_hat IS NOT NULL), 0) AS wmape
FROM {src} GROUP BY {by}"""


_LV = """,
lv AS (SELECT a.cod_postal, a.datetime, CAST(a.mwh_total AS DOUBLE) AS y, CAST(p.mwh_total AS DOUBLE) AS y_hat
       FROM (SELECT *, TIMESTAMP '2025-01-01 00:00:00'
                   + to_hours(CAST(floor(date_diff('hour', TIMESTAMP '2025-01-01 00:00:00', datetime) / 6 / {h}) * {h} * 6 AS INTEGER))
                   - INTERVAL 6 HOUR AS anchor
             FROM z WHERE datetime BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-09-30 18:00:00') a
       LEFT JOIN z p ON p.cod_postal = a.cod_postal AND p.datetime = a.anchor)"""

TEMPORAL_SPLIT_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT cod_postal, datetime, CASE WHEN datetime <= TIMESTAMP '2024-12-31 18:00:00' THEN 'train'
  WHEN datetime <= TIMESTAMP '2025-09-30 18:00:00' THEN 'validation' ELSE 'test' END AS split FROM z"""

SEASONAL_NAIVE_BACKTEST_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _BT + """
SELECT cod_postal, datetime, origin, step, y, y_hat FROM bt"""

FORECAST_METRICS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _BT + _metrics_sql("bt", "cod_postal")

_SCORES = "WITH " + ZONE_BLOCK_TOTALS_SQL + _BT + _LV.format(h=12) + """,
bm AS (SELECT 'seasonal_naive' AS model, cod_postal, y, y_hat FROM bt
         UNION ALL SELECT 'last_value', cod_postal, y, y_hat FROM lv),
scores AS (""" + _metrics_sql("bm", "model, cod_postal") + ")"

BASELINE_LEADERBOARD_SQL = _SCORES + """,
g AS (SELECT model, count(r2) AS n_series, avg(r2) AS mean_r2, median(r2) AS median_r2,
             avg(mae) AS mean_mae, median(mae) AS median_mae, avg(wmape) AS mean_wmape,
             median(wmape) AS median_wmape FROM scores GROUP BY model)
SELECT *, CAST(rank() OVER (ORDER BY median_r2 DESC NULLS LAST) AS INTEGER) AS rank FROM g"""

SCORE_BANDS_SQL = _SCORES + """
SELECT model, quantile_cont(r2, 0.25) AS p25, quantile_cont(r2, 0.5) AS median,
       quantile_cont(r2, 0.75) AS p75, count(*) FILTER (WHERE r2 < 0) AS below_0,
       count(*) FILTER (WHERE r2 < 0.5) AS below_05, count(*) FILTER (WHERE r2 > 0.8) AS above_08,
       arg_min(cod_postal, (-r2, cod_postal)) AS best_zone, arg_min(cod_postal, (r2, cod_postal)) AS worst_zone
FROM scores WHERE r2 IS NOT NULL GROUP BY model"""

MULTI_HORIZON_NAIVE_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + "".join(
    _LV.replace("lv AS", f"lv{h} AS").format(h=h) for h in (4, 8, 12)) + """,
allh AS (SELECT 4 AS horizon, * FROM lv4 UNION ALL SELECT 8, * FROM lv8 UNION ALL SELECT 12, * FROM lv12),
s AS (""" + _metrics_sql("allh", "horizon, cod_postal") + """)
SELECT CAST(horizon AS INTEGER) AS horizon, median(r2) AS median_r2, avg(r2) AS mean_r2, count(*) AS n_series
FROM s WHERE r2 IS NOT NULL GROUP BY horizon"""

PEAK_THRESHOLDS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + " SELECT * FROM tau"

RESIDUAL_INTERVALS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + " SELECT * FROM bands"

INTERVAL_COVERAGE_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + """
SELECT cod_postal, count(*) AS n, avg(CASE WHEN y BETWEEN lower AND upper THEN 1.0 ELSE 0.0 END) AS coverage,
       sum(upper - lower) AS total_width, avg(upper - lower) AS mean_width
FROM bands WHERE y IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL GROUP BY cod_postal"""

ALERT_LEVELS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + " SELECT * FROM levels"

PEAK_DETECTION_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + """,
c AS (SELECT cod_postal,
        count(*) FILTER (WHERE level IN ('red', 'amber') AND is_peak) AS tp,
        count(*) FILTER (WHERE level IN ('red', 'amber') AND NOT is_peak) AS fp,
        count(*) FILTER (WHERE level = 'green' AND is_peak) AS fn,
        count(*) FILTER (WHERE level = 'green' AND NOT is_peak) AS tn
      FROM levels WHERE level IS NOT NULL AND is_peak IS NOT NULL GROUP BY cod_postal)
SELECT *, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS detection,
       CAST(fp AS DOUBLE) / nullif(fp + tn, 0) AS false_alarm_rate,
       CAST(fp AS DOUBLE) / nullif(fp + tp, 0) AS false_alert_share FROM c"""

CALIBRATE_ALERTS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + """,
qs AS (SELECT cod_postal, quantile_cont(mwh_total, [0.80, 0.85, 0.90, 0.95]) AS thr FROM z
       WHERE datetime <= TIMESTAMP '2024-12-31 18:00:00' AND mwh_total IS NOT NULL GROUP BY cod_postal),
cand AS (SELECT cod_postal, [0.80, 0.85, 0.90, 0.95][i] AS q, thr[i] AS thr
         FROM qs, range(1, 5) t(i)),
c AS (SELECT v.cod_postal, c.q,
        count(*) FILTER (WHERE v.y_hat >= c.thr AND v.y >= t.tau) AS tp,
        count(*) FILTER (WHERE v.y_hat >= c.thr AND NOT v.y >= t.tau) AS fp,
        count(*) FILTER (WHERE NOT v.y_hat >= c.thr AND v.y >= t.tau) AS fn,
        count(*) FILTER (WHERE NOT v.y_hat >= c.thr AND NOT v.y >= t.tau) AS tn
      FROM val v JOIN cand c USING (cod_postal) JOIN tau t USING (cod_postal) GROUP BY v.cod_postal, c.q),
r AS (SELECT cod_postal, q, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS detection,
             CAST(fp AS DOUBLE) / nullif(fp + tn, 0) AS far FROM c),
best AS (SELECT cod_postal, arg_max(q, (coalesce(detection, -1.0), q)) AS chosen_q,
                arg_max(detection, (coalesce(detection, -1.0), q)) AS detection,
                arg_max(far, (coalesce(detection, -1.0), q)) AS false_alarm_rate
         FROM r WHERE far <= 0.05 GROUP BY cod_postal)
SELECT zz.cod_postal, CAST(chosen_q AS DOUBLE) AS chosen_q, detection, false_alarm_rate
FROM (SELECT DISTINCT cod_postal FROM z) zz LEFT JOIN best USING (cod_postal)"""

CONFORMAL_INTERVALS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + """,
e AS (SELECT quantile_cont(y_hat, [0.2, 0.4, 0.6, 0.8]) AS e FROM val),
vb AS (SELECT val.*, 1 + len(list_filter(e.e, lambda b: b < val.y_hat)) AS bin FROM val, e),
w AS (SELECT bin, quantile_cont(abs(r), 0.9) AS w FROM vb GROUP BY bin),
t AS (SELECT sn.cod_postal, sn.datetime, sn.y_hat, CAST(1 + len(list_filter(e.e, lambda b: b < sn.y_hat)) AS INTEGER) AS bin
      FROM sn, e WHERE sn.datetime >= TIMESTAMP '2025-10-01 00:00:00' AND sn.y_hat IS NOT NULL)
SELECT t.cod_postal, t.datetime, t.y_hat, t.bin, t.y_hat - w.w AS lower, t.y_hat + w.w AS upper
FROM t LEFT JOIN w USING (bin)"""

CALIBRATION_TABLE_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + """,
b AS (SELECT min(y_hat) AS lo, max(y_hat) AS hi, (max(y_hat) - min(y_hat)) / 10 AS w FROM val),
vb AS (SELECT val.*, CASE WHEN b.w = 0 THEN 1 ELSE least(greatest(CAST(ceil((y_hat - b.lo) / b.w) AS INTEGER), 1), 10) END AS bin,
              b.lo, b.hi, b.w FROM val, b)
SELECT CAST(bin AS INTEGER) AS bin,
       ((CASE WHEN bin = 1 THEN any_value(lo) - (any_value(hi) - any_value(lo)) * 0.001 ELSE any_value(lo) + any_value(w) * (bin - 1) END)
        + any_value(lo) + any_value(w) * bin) / 2 AS mid,
       count(*) AS n, avg(y_hat) AS mean_y_hat, avg(y) AS mean_y, avg(r) AS bias, stddev_samp(r) AS spread
FROM vb GROUP BY bin"""

PEAK_CONTEXT_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
pk AS (SELECT cod_postal, arg_min(datetime, (-mwh_total, datetime)) AS peak_time FROM z
       WHERE mwh_total IS NOT NULL GROUP BY cod_postal)
SELECT z.cod_postal, z.datetime, CAST(z.mwh_total AS DOUBLE) AS target, pk.peak_time,
       CAST(date_diff('hour', pk.peak_time, z.datetime) AS INTEGER) AS offset_hours
FROM z JOIN pk USING (cod_postal)
WHERE z.datetime BETWEEN pk.peak_time - INTERVAL 3 DAY AND pk.peak_time + INTERVAL 3 DAY"""

TOP_PEAK_BLOCKS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT cod_postal, CAST(rank AS INTEGER) AS rank, datetime, target FROM (
  SELECT cod_postal, datetime, CAST(mwh_total AS DOUBLE) AS target,
         row_number() OVER (PARTITION BY cod_postal ORDER BY mwh_total DESC, datetime) AS rank
  FROM z WHERE mwh_total IS NOT NULL) WHERE rank <= 10"""

EXPORT_SCORES_SQL = FORECAST_METRICS_SQL

ALERT_BOARD_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _SN + """,
g AS (SELECT zz.cod_postal, k, TIMESTAMP '2025-09-30 18:00:00' + to_hours(6 * k) AS datetime
      FROM (SELECT DISTINCT cod_postal FROM z) zz, range(-3, 13) t(k)),
v AS (SELECT g.cod_postal, g.k, sn.y, sn.y_hat, sn.y_hat + rq.hi AS upper, t.tau
      FROM g LEFT JOIN sn ON sn.cod_postal = g.cod_postal AND sn.datetime = g.datetime
      LEFT JOIN rq ON rq.cod_postal = g.cod_postal LEFT JOIN tau t ON t.cod_postal = g.cod_postal),
l AS (SELECT *, CASE WHEN y_hat IS NULL OR upper IS NULL OR tau IS NULL THEN NULL
                     WHEN y_hat >= tau THEN 3 WHEN upper >= tau THEN 2 ELSE 1 END AS lv FROM v)
SELECT cod_postal,
       list(y ORDER BY k) FILTER (WHERE k <= 0) AS recent,
       list(y_hat ORDER BY k) FILTER (WHERE k > 0) AS forecast,
       list(upper ORDER BY k) FILTER (WHERE k > 0) AS upper,
       CASE max(lv) FILTER (WHERE k > 0) WHEN 3 THEN 'red' WHEN 2 THEN 'amber' WHEN 1 THEN 'green' END AS level
FROM l GROUP BY cod_postal"""
