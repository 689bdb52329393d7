"""Feature jobs over Z and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features, integrate, repair
from panelcast.plans.common import (PANEL_SQL, ZONE_BLOCK_TOTALS_SQL, demand_blocks, holidays,
                                    panel)
from panelcast.plans.repair import clean_panel
from panelcast.session import stored


def degree_day_features(spark: SparkSession, root: str) -> DataFrame:
    """Heating and cooling degrees, cloud and rain flags, hour × weekend, pandemic flag."""
    return features.degree_day_features(panel(spark, root))


def cyclical_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sine and cosine of block hour, weekday and month."""
    return features.cyclical_encode(panel(spark, root))


def adjacent_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Holiday flags for the day before and the day after each block."""
    return features.adjacent_holidays(panel(spark, root), holidays(spark, root))


def covariate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 1-day and 7-day mean, min and max of temperature per zone."""
    return features.covariate_windows(panel(spark, root))


def pairwise_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Products of distinct pairs of temperature, humidity, hour and weekend."""
    return features.pairwise_interactions(panel(spark, root))


def one_hot_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Indicator columns for weekday and block hour."""
    return features.one_hot_calendar(panel(spark, root))


def thermal_inertia(spark: SparkSession, root: str) -> DataFrame:
    """Mean cooling degrees over the last 12 blocks of each zone."""
    return features.thermal_inertia(panel(spark, root))


def fill_forward_backward(spark: SparkSession, root: str) -> DataFrame:
    """Humidity, holiday flag and temperature filled forward, then backward, per zone."""
    return features.fill_forward_backward(panel(spark, root))


def interpolate_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Weather covariates interpolated linearly in time per zone."""
    return features.interpolate_covariates(panel(spark, root))


def demand_lags(spark: SparkSession, root: str) -> DataFrame:
    """Row lags and trailing 28-row mean and sd of the target per zone."""
    return features.demand_lags(demand_blocks(spark, root))


def trailing_sector_shares(spark: SparkSession, root: str) -> DataFrame:
    """Main-sector shares over each zone's previous twelve months."""
    return features.trailing_sector_shares(demand_blocks(spark, root))


def scale_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone min-max scaling fitted on training rows."""
    return features.scale_series(demand_blocks(spark, root))


def regularize_series(spark: SparkSession, root: str) -> DataFrame:
    """Each zone reindexed on its own six-hour grid."""
    return features.regularize_series(demand_blocks(spark, root))


def sequence_samples(spark: SparkSession, root: str) -> DataFrame:
    """Past 28 and next 12 targets per zone and origin, complete windows only."""
    return features.sequence_samples(demand_blocks(spark, root))


def clip_irradiance(spark: SparkSession, root: str) -> DataFrame:
    """Station blocks with negative irradiance set to zero."""
    from panelcast.plans.common import station_blocks
    b = station_blocks(spark, root)
    x = F.col("irradiancia_mean")
    return b.select("codi_estacio", "datetime", F.when(x < 0, F.lit(0.0)).otherwise(x)
                    .alias("irradiancia_mean"))


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The model table: repaired panel plus degree days, flags, lags, windows and shares.

    Temperature and humidity taken from the donor station are scaled to the zone's own
    station by month.  Identifier and component columns are dropped at the end, leaving
    the zone key, the time, the target and the model inputs.
    """
    p = stored(clean_panel(spark, root, scaled=repair.SCALED))
    feats = features.add_sector_shares(p.withColumns({
        **features.degree_day_columns(), **features.thermal_inertia_columns(), **features.demand_lag_columns()}))
    drop = ["mwh_industria", "mwh_residencial", "mwh_servicios", "mwh_no_especificado",
            "nombre_postal", "codi_estacio", "nombre_estacio", "nombre_local",
            "centroide_lon", "centroide_lat", "estacio_lon", "estacio_lat",
            "temp_max", "temp_min", "precipitacion_sum", "imputed", "repaired"]
    return feats.drop(*drop)


DEGREE_DAY_FEATURES_SQL = "WITH " + PANEL_SQL + """
SELECT cod_postal, datetime,
       CASE WHEN temp_mean IS NOT NULL THEN greatest(0.0, 15.0 - temp_mean) END AS hdd,
       CASE WHEN temp_mean IS NOT NULL THEN greatest(0.0, temp_mean - 22.0) END AS cdd,
       CAST(CASE WHEN lst_celsius IS NULL THEN 1 ELSE 0 END AS TINYINT) AS lst_nublado,
       CAST(CASE WHEN precipitacion_sum > 0 THEN 1 WHEN precipitacion_sum <= 0 THEN 0 END AS TINYINT) AS precipitacion_llueve,
       CAST(hora * es_finde AS TINYINT) AS hora_x_finde,
       CAST(CASE WHEN anio = 2020 THEN 1 ELSE 0 END AS TINYINT) AS is_covid
FROM p"""

CYCLICAL_ENCODE_SQL = "WITH " + PANEL_SQL + """
SELECT cod_postal, datetime, sin(2 * pi() * hora / 24) AS hour_sin, cos(2 * pi() * hora / 24) AS hour_cos,
       sin(2 * pi() * dia_semana / 7) AS dow_sin, cos(2 * pi() * dia_semana / 7) AS dow_cos,
       sin(2 * pi() * mes / 12) AS month_sin, cos(2 * pi() * mes / 12) AS month_cos FROM p"""

ADJACENT_HOLIDAYS_SQL = "WITH " + PANEL_SQL + """,
d AS (SELECT DISTINCT CAST(fecha AS DATE) AS d FROM clean_holidays)
SELECT cod_postal, datetime,
       CAST(CASE WHEN CAST(datetime AS DATE) - 1 IN (SELECT d FROM d) THEN 1 ELSE 0 END AS TINYINT) AS holiday_prev,
       CAST(CASE WHEN CAST(datetime AS DATE) + 1 IN (SELECT d FROM d) THEN 1 ELSE 0 END AS TINYINT) AS holiday_next
FROM p"""

COVARIATE_WINDOWS_SQL = "WITH " + PANEL_SQL + """
SELECT cod_postal, datetime,
  avg(temp_mean) OVER w1 AS temp_mean_1d, min(temp_mean) OVER w1 AS temp_min_1d, max(temp_mean) OVER w1 AS temp_max_1d,
  avg(temp_mean) OVER w7 AS temp_mean_7d, min(temp_mean) OVER w7 AS temp_min_7d, max(temp_mean) OVER w7 AS temp_max_7d
FROM p
WINDOW w1 AS (PARTITION BY cod_postal ORDER BY datetime RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY cod_postal ORDER BY datetime RANGE BETWEEN INTERVAL '604799999999 microseconds' PRECEDING AND CURRENT ROW)"""

PAIRWISE_INTERACTIONS_SQL = "WITH " + PANEL_SQL + """
SELECT cod_postal, datetime,
  temp_mean * humedad_mean AS temp_mean_x_humedad_mean, temp_mean * hora AS temp_mean_x_hora,
  temp_mean * es_finde AS temp_mean_x_es_finde, humedad_mean * hora AS humedad_mean_x_hora,
  humedad_mean * es_finde AS humedad_mean_x_es_finde, CAST(hora AS DOUBLE) * es_finde AS hora_x_es_finde
FROM p"""

ONE_HOT_CALENDAR_SQL = "WITH " + PANEL_SQL + "\nSELECT cod_postal, datetime, " + ", ".join(
    [f"CAST(CASE WHEN dia_semana = {d} THEN 1 ELSE 0 END AS TINYINT) AS dow_{d}" for d in range(1, 8)]
    + [f"CAST(CASE WHEN hora = {h} THEN 1 ELSE 0 END AS TINYINT) AS hour_{h}" for h in (0, 6, 12, 18)]
    + ["es_finde"]) + " FROM p"

THERMAL_INERTIA_SQL = "WITH " + PANEL_SQL + """,
c AS (SELECT cod_postal, datetime, CASE WHEN temp_mean IS NOT NULL THEN greatest(0.0, temp_mean - 22.0) END AS cdd FROM p)
SELECT cod_postal, datetime,
  CASE WHEN count(cdd) OVER w = 12 THEN avg(cdd) OVER w END AS cdd_roll_3d
FROM c WINDOW w AS (PARTITION BY cod_postal ORDER BY datetime ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""

FILL_FORWARD_BACKWARD_SQL = "WITH " + PANEL_SQL + """,
f AS (SELECT cod_postal, datetime,
        last_value(humedad_mean IGNORE NULLS) OVER w AS humedad_mean,
        last_value(es_festivo IGNORE NULLS) OVER w AS es_festivo,
        last_value(temp_mean IGNORE NULLS) OVER w AS temp_mean
      FROM p WINDOW w AS (PARTITION BY cod_postal ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT cod_postal, datetime,
  first_value(humedad_mean IGNORE NULLS) OVER w AS humedad_mean,
  first_value(es_festivo IGNORE NULLS) OVER w AS es_festivo,
  first_value(temp_mean IGNORE NULLS) OVER w AS temp_mean
FROM f WINDOW w AS (PARTITION BY cod_postal ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

DEMAND_LAGS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT cod_postal, datetime,
  CAST(lag(mwh_total, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(mwh_total, 2) OVER w AS DOUBLE) AS lag_2,
  CAST(lag(mwh_total, 3) OVER w AS DOUBLE) AS lag_3, CAST(lag(mwh_total, 4) OVER w AS DOUBLE) AS lag_4,
  CAST(lag(mwh_total, 28) OVER w AS DOUBLE) AS lag_28, CAST(lag(mwh_total, 56) OVER w AS DOUBLE) AS lag_56,
  CASE WHEN count(mwh_total) OVER r = 28 THEN avg(mwh_total) OVER r END AS rolling_mean_7d,
  CASE WHEN count(mwh_total) OVER r = 28 THEN stddev_samp(mwh_total) OVER r END AS rolling_std_7d
FROM z WINDOW w AS (PARTITION BY cod_postal ORDER BY datetime),
             r AS (PARTITION BY cod_postal ORDER BY datetime ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"""

TRAILING_SECTOR_SHARES_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
m AS (SELECT cod_postal, date_trunc('month', datetime) AS mo, sum(mwh_industria) AS i,
             sum(mwh_residencial) AS r, sum(mwh_servicios) AS v FROM z GROUP BY ALL),
s AS (SELECT cod_postal, mo, count(*) OVER w AS n, sum(i) OVER w AS si, sum(r) OVER w AS sr, sum(v) OVER w AS sv
      FROM m WINDOW w AS (PARTITION BY cod_postal ORDER BY mo ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT z.cod_postal, z.datetime,
  CASE WHEN n = 12 AND si + sr + sv <> 0 THEN CAST(si AS DOUBLE) / (si + sr + sv) END AS pct_industria_cp,
  CASE WHEN n = 12 AND si + sr + sv <> 0 THEN CAST(sr AS DOUBLE) / (si + sr + sv) END AS pct_residencial_cp,
  CASE WHEN n = 12 AND si + sr + sv <> 0 THEN CAST(sv AS DOUBLE) / (si + sr + sv) END AS pct_servicios_cp
FROM z LEFT JOIN s ON s.cod_postal = z.cod_postal AND s.mo = date_trunc('month', z.datetime)"""

SCALE_SERIES_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
f AS (SELECT cod_postal, CAST(min(mwh_total) AS DOUBLE) AS lo, CAST(max(mwh_total) AS DOUBLE) AS hi
      FROM z WHERE datetime <= TIMESTAMP '2024-12-31 18:00:00' GROUP BY cod_postal)
SELECT z.cod_postal, z.datetime, CASE WHEN hi <> lo THEN (mwh_total - lo) / (hi - lo) END AS scaled, lo, hi
FROM z LEFT JOIN f USING (cod_postal)"""

REGULARIZE_SERIES_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
g AS (SELECT cod_postal, unnest(generate_series(min(datetime), max(datetime), INTERVAL 6 HOUR)) AS datetime
      FROM z GROUP BY cod_postal)
SELECT g.cod_postal, g.datetime, CAST(z.mwh_total AS DOUBLE) AS target, z.cod_postal IS NOT NULL AS present
FROM g LEFT JOIN z ON z.cod_postal = g.cod_postal AND z.datetime = g.datetime"""

CLIP_IRRADIANCE_SQL = "WITH " + __import__("panelcast.plans.common", fromlist=["x"]).WEATHER_BLOCKS_SQL + """
SELECT codi_estacio, datetime, CASE WHEN irradiancia_mean < 0 THEN 0.0 ELSE irradiancia_mean END AS irradiancia_mean
FROM wb"""
