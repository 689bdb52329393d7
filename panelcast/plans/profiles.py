"""Descriptive profile jobs over Z and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features, profiles, spatial
from panelcast.plans.common import (PANEL_SQL, ZONE_BLOCK_TOTALS_SQL, ZONE_STATION_MAP_SQL,
                                    demand_blocks, panel, stations, stored_demand_blocks, zone_map)


def total_series(spark: SparkSession, root: str) -> DataFrame:
    """City-wide demand per block, in total and by sector."""
    return profiles.total_series(demand_blocks(spark, root))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean target by zone × month and by weekday × hour."""
    return profiles.seasonal_profile(demand_blocks(spark, root))


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Seven-by-four table of mean target, weekday by block hour."""
    return profiles.weekday_hour_matrix(demand_blocks(spark, root))


def sector_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's sector shares against the main-sector sum and the total."""
    return profiles.sector_shares(demand_blocks(spark, root))


def normalized_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Twelve monthly means per zone scaled to 0–1."""
    return profiles.normalized_profiles(demand_blocks(spark, root))


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly median and quartiles of the target with a line through the medians."""
    return profiles.yearly_trend(demand_blocks(spark, root))


def compare_years(spark: SparkSession, root: str) -> DataFrame:
    """Monthly median demand of 2023 against 2024."""
    return profiles.compare_years(demand_blocks(spark, root))


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: name, rows, nulls, mean, median and maximum, ranked by mean."""
    return profiles.zone_summary(panel(spark, root))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, share and mean target per level of six calendar factors."""
    return profiles.category_summary(panel(spark, root))


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median target on ordinary days against holidays and weekends."""
    return profiles.holiday_effect(panel(spark, root))


def weather_flag_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percent of cloudy and rainy blocks by month, and cloudy by rain flag."""
    p = panel(spark, root)
    return profiles.weather_flag_rates(features.degree_day_features(p).join(
        p.select("cod_postal", "datetime", "mes"), ["cod_postal", "datetime"]))


def zone_year_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand and temperatures per zone and year, with yearly p10 and p95 bounds."""
    return profiles.zone_year_means(panel(spark, root))


def shared_covariates(spark: SparkSession, root: str) -> DataFrame:
    """City-wide covariates per block: calendar of the first zone, weather averaged."""
    return profiles.shared_covariates(panel(spark, root))


def wide_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One target column per zone on the time index (zones are a small dimension)."""
    z = stored_demand_blocks(spark, root)
    zones = [r[0] for r in z.select("cod_postal").distinct().orderBy("cod_postal").collect()]
    return profiles.wide_matrix(z, zones)


def zone_station_map(spark: SparkSession, root: str) -> DataFrame:
    """Zone name, centroid and nearest weather station."""
    return zone_map(spark, root)


def reassign_station(spark: SparkSession, root: str) -> DataFrame:
    """Zone-to-station map with stopped stations replaced by their substitutes."""
    return spatial.reassign_station(zone_map(spark, root), stations(spark, root))


def zone_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label per zone: code and shortened name."""
    return spatial.zone_labels(zone_map(spark, root))


ZONE_STATION_MAP_QUERY_SQL = "WITH " + ZONE_STATION_MAP_SQL + " SELECT * FROM zone_map"

REASSIGN_STATION_SQL = "WITH " + ZONE_STATION_MAP_SQL + """
SELECT m.cod_postal,
       CASE WHEN s.substituta IS NOT NULL THEN s.substituta ELSE m.codi_estacio END AS codi_estacio,
       CASE WHEN s.substituta IS NOT NULL THEN t.nom_estacio ELSE m.nombre_estacio END AS nombre_estacio,
       CASE WHEN s.substituta IS NOT NULL THEN t.lon ELSE m.estacio_lon END AS estacio_lon,
       CASE WHEN s.substituta IS NOT NULL THEN t.lat ELSE m.estacio_lat END AS estacio_lat
FROM zone_map m LEFT JOIN stations s ON s.codi_estacio = m.codi_estacio
LEFT JOIN stations t ON t.codi_estacio = s.substituta"""

ZONE_LABELS_SQL = "WITH " + ZONE_STATION_MAP_SQL + """
SELECT cod_postal, cod_postal || ' · ' || substr(nombre_postal, 1, 16) AS label FROM zone_map"""

TOTAL_SERIES_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT datetime, CAST(sum(mwh_total) AS BIGINT) AS mwh_total,
       CAST(sum(mwh_industria) AS BIGINT) AS mwh_industria,
       CAST(sum(mwh_residencial) AS BIGINT) AS mwh_residencial,
       CAST(sum(mwh_servicios) AS BIGINT) AS mwh_servicios,
       CAST(sum(mwh_no_especificado) AS BIGINT) AS mwh_no_especificado
FROM z GROUP BY datetime"""

SEASONAL_PROFILE_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT * FROM (
  SELECT 'zone_month' AS profile, cod_postal AS group_a, CAST(month(datetime) AS VARCHAR) AS group_b,
         avg(mwh_total) AS mean_target, count(mwh_total) AS n FROM z GROUP BY ALL
  UNION ALL
  SELECT 'weekday_hour', CAST(isodow(datetime) AS VARCHAR), CAST(hour(datetime) AS VARCHAR),
         avg(mwh_total), count(mwh_total) FROM z GROUP BY ALL)
WHERE n > 0"""

WEEKDAY_HOUR_MATRIX_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT CAST(isodow(datetime) AS INTEGER) AS weekday,
       avg(mwh_total) FILTER (WHERE hour(datetime) = 0) AS h00,
       avg(mwh_total) FILTER (WHERE hour(datetime) = 6) AS h06,
       avg(mwh_total) FILTER (WHERE hour(datetime) = 12) AS h12,
       avg(mwh_total) FILTER (WHERE hour(datetime) = 18) AS h18
FROM z GROUP BY 1"""

SECTOR_SHARES_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
s AS (SELECT cod_postal, sum(mwh_industria) AS i, sum(mwh_residencial) AS r,
             sum(mwh_servicios) AS v, sum(mwh_total) AS t FROM z GROUP BY cod_postal)
SELECT cod_postal,
       round(100.0 * i / nullif(i + r + v, 0), 1) AS pct_industria_main,
       round(100.0 * r / nullif(i + r + v, 0), 1) AS pct_residencial_main,
       round(100.0 * v / nullif(i + r + v, 0), 1) AS pct_servicios_main,
       round(100.0 * i / nullif(t, 0), 1) AS pct_industria_total,
       round(100.0 * r / nullif(t, 0), 1) AS pct_residencial_total,
       round(100.0 * v / nullif(t, 0), 1) AS pct_servicios_total
FROM s"""

NORMALIZED_PROFILES_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
m AS (SELECT cod_postal, CAST(month(datetime) AS INTEGER) AS month, avg(mwh_total) AS mean_target
      FROM z GROUP BY ALL HAVING avg(mwh_total) IS NOT NULL),
b AS (SELECT cod_postal, count(*) AS n, min(mean_target) AS lo, max(mean_target) AS hi FROM m GROUP BY ALL)
SELECT m.cod_postal, m.month, m.mean_target,
       CASE WHEN hi = lo THEN m.mean_target ELSE (m.mean_target - lo) / (hi - lo) END AS scaled
FROM m JOIN b USING (cod_postal) WHERE n = 12"""

YEARLY_TREND_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
o AS (SELECT CAST(year(datetime) AS INTEGER) AS year, mwh_total AS v,
             row_number() OVER (PARTITION BY year(datetime) ORDER BY mwh_total) - 1 AS i,
             count(*) OVER (PARTITION BY year(datetime)) AS n
      FROM z WHERE mwh_total IS NOT NULL),
q AS (SELECT year, any_value(n) AS n,
             CAST(median(v) AS DOUBLE) AS median,
             CAST(max(v) FILTER (WHERE i = CAST(round_even(0.25 * (n - 1), 0) AS BIGINT)) AS DOUBLE) AS q1,
             CAST(max(v) FILTER (WHERE i = CAST(round_even(0.75 * (n - 1), 0) AS BIGINT)) AS DOUBLE) AS q3
      FROM o GROUP BY year),
l AS (SELECT regr_slope(median, year) AS slope, regr_intercept(median, year) AS intercept FROM q)
SELECT year, n, median, q1, q3, slope, intercept FROM q, l"""

COMPARE_YEARS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
m AS (SELECT CAST(month(datetime) AS INTEGER) AS month,
             median(mwh_total) FILTER (WHERE year(datetime) = 2023) AS median_a,
             median(mwh_total) FILTER (WHERE year(datetime) = 2024) AS median_b
      FROM z WHERE year(datetime) IN (2023, 2024) GROUP BY 1)
SELECT month, median_a, median_b, least(median_a, median_b) AS low, greatest(median_a, median_b) AS high,
       CASE WHEN median_b > median_a THEN 'up' WHEN median_b < median_a THEN 'down' ELSE 'same' END AS direction
FROM m WHERE median_a IS NOT NULL AND median_b IS NOT NULL"""

ZONE_SUMMARY_SQL = "WITH " + PANEL_SQL + """,
g AS (SELECT cod_postal, arg_min(nombre_postal, datetime) FILTER (WHERE nombre_postal IS NOT NULL) AS nombre_postal,
             count(*) AS rows, count(*) FILTER (WHERE mwh_total IS NULL) AS null_target,
             avg(mwh_total) AS mean_target, median(mwh_total) AS median_target, max(mwh_total) AS max_target
      FROM p GROUP BY cod_postal)
SELECT *, CAST(rank() OVER (ORDER BY mean_target DESC NULLS LAST) AS INTEGER) AS rank_by_mean FROM g"""

CATEGORY_SUMMARY_SQL = "WITH " + PANEL_SQL + """,
s AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS level, mwh_total FROM p"
    for f in ["hora", "dia_semana", "mes", "anio", "es_finde", "es_festivo"]) + """)
SELECT factor, level, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM p) AS pct,
       avg(mwh_total) AS mean_target FROM s GROUP BY factor, level"""

HOLIDAY_EFFECT_SQL = "WITH " + PANEL_SQL + """,
s AS (SELECT 'es_festivo' AS flag, es_festivo AS v, mwh_total FROM p
      UNION ALL SELECT 'es_finde', es_finde, mwh_total FROM p),
g AS (SELECT flag, avg(mwh_total) FILTER (WHERE v = 0) AS mean_0,
             median(mwh_total) FILTER (WHERE v = 0) AS median_0,
             avg(mwh_total) FILTER (WHERE v = 1) AS mean_1,
             median(mwh_total) FILTER (WHERE v = 1) AS median_1 FROM s GROUP BY flag)
SELECT *, CASE WHEN mean_0 <> 0 THEN 100.0 * (mean_0 - mean_1) / mean_0 END AS reduction_pct FROM g"""

WEATHER_FLAG_RATES_SQL = "WITH " + PANEL_SQL + """,
f AS (SELECT mes, CASE WHEN lst_celsius IS NULL THEN 1 ELSE 0 END AS cloudy,
             CASE WHEN precipitacion_sum > 0 THEN 1 WHEN precipitacion_sum <= 0 THEN 0 END AS rainy FROM p)
SELECT 'month' AS view, CAST(mes AS VARCHAR) AS "group", 100.0 * avg(cloudy) AS pct_cloudy,
       100.0 * avg(rainy) AS pct_rainy FROM f GROUP BY mes
UNION ALL
SELECT 'rain', coalesce(CAST(rainy AS VARCHAR), 'null'), 100.0 * avg(cloudy), CAST(NULL AS DOUBLE)
FROM f GROUP BY rainy"""

ZONE_YEAR_MEANS_SQL = "WITH " + PANEL_SQL + """,
g AS (SELECT cod_postal, anio, avg(mwh_total) AS mean_target, avg(temp_mean) AS mean_temp,
             avg(lst_celsius) AS mean_lst FROM p GROUP BY ALL),
b AS (SELECT anio, quantile_cont(mean_target, 0.1) AS p10_target,
             quantile_cont(mean_target, 0.95) AS p95_target FROM g GROUP BY anio)
SELECT g.*, b.p10_target, b.p95_target FROM g LEFT JOIN b USING (anio)"""

SHARED_COVARIATES_SQL = "WITH " + PANEL_SQL + """
SELECT datetime, arg_min(hora, cod_postal) AS hora, arg_min(dia_semana, cod_postal) AS dia_semana,
       arg_min(mes, cod_postal) AS mes, arg_min(es_festivo, cod_postal) AS es_festivo,
       arg_min(es_finde, cod_postal) AS es_finde, avg(temp_mean) AS temp_mean,
       avg(humedad_mean) AS humedad_mean, avg(viento_mean) AS viento_mean,
       avg(irradiancia_mean) AS irradiancia_mean
FROM p GROUP BY datetime"""
