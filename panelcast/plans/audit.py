"""Audit jobs over the raw demand feed, Z and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import integrate, quality
from panelcast.plans.common import PANEL_SQL, ZONE_BLOCK_TOTALS_SQL, demand_blocks, panel, stored_demand_blocks
from panelcast.session import stored
from panelcast.sources.tables import read_feed


def panel_overview(spark: SparkSession, root: str) -> DataFrame:
    """Shape and coverage of Z: rows, zones, first and last block, years."""
    return quality.panel_overview(demand_blocks(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats, surplus rows per natural key and conflicting keys of the raw feed."""
    return quality.duplicate_report(read_feed(spark, root, "demand_feed"))


def outage_report(spark: SparkSession, root: str) -> DataFrame:
    """Blocks where zones report zero or negative demand."""
    return quality.outage_report(demand_blocks(spark, root))


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing blocks per zone and day against the global six-hour grid."""
    return quality.gap_report(stored_demand_blocks(spark, root))


def median_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Blocks above five times the zone median, counted per zone."""
    return quality.median_outliers(demand_blocks(spark, root))


def exceedances(spark: SparkSession, root: str) -> DataFrame:
    """Blocks above an absolute limit per zone, beside the zone median."""
    return quality.exceedances(demand_blocks(spark, root))


def level_shift_audit(spark: SparkSession, root: str) -> DataFrame:
    """Zones whose monthly demand leaves 0.5–1.5 × baseline for two months running."""
    return stored(quality.level_shift_audit(demand_blocks(spark, root)))


def modelling_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones kept for modelling: those the level-shift audit does not exclude."""
    return level_shift_audit(spark, root).where("NOT excluded").select("cod_postal")


def shift_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how far gains in some zones offset losses in others."""
    return quality.shift_balance(demand_blocks(spark, root))


def volatility_drift(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of each zone's coefficient of variation, baseline to current."""
    return quality.volatility_drift(demand_blocks(spark, root))


def variability_bands(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation per zone with a low, medium or high band."""
    return quality.variability_bands(demand_blocks(spark, root))


def validate_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per panel column: nulls and duplicate keys; fails on an empty or incomplete panel."""
    return integrate.validate_panel(panel(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of each panel column that has nulls."""
    return quality.null_profile(panel(spark, root))


def null_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Null shares of the weather columns by station and year."""
    return quality.null_coverage(panel(spark, root), integrate.WEATHER_PANEL_COLUMNS)


PANEL_OVERVIEW_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT count(*) AS n_rows, count(DISTINCT cod_postal) AS n_zones, min(datetime) AS first_ts,
       max(datetime) AS last_ts, count(DISTINCT year(datetime)) AS n_years FROM z"""

DUPLICATE_REPORT_SQL = """
WITH full_groups AS (SELECT *, count(*) AS cnt FROM demand_feed GROUP BY ALL),
keys AS (
  SELECT codi_postal, data, tram_horari, sector_economic, sum(cnt) AS rows,
         sum(CASE WHEN cnt >= 2 THEN cnt ELSE 0 END) AS rep,
         count(DISTINCT valor) + max(CASE WHEN valor IS NULL THEN 1 ELSE 0 END) AS nv
  FROM full_groups GROUP BY codi_postal, data, tram_horari, sector_economic)
SELECT CAST(sum(rep) AS BIGINT) AS rows_in_full_repeats,
       CAST(sum(rows) - count(*) AS BIGINT) AS extra_key_rows,
       CAST(count(*) FILTER (WHERE nv >= 2) AS BIGINT) AS keys_with_conflicts FROM keys"""

OUTAGE_REPORT_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT datetime, count(*) AS zero_rows, count(DISTINCT cod_postal) AS zones_affected
FROM z WHERE mwh_total <= 0 GROUP BY datetime"""

GAP_REPORT_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
grid AS (SELECT unnest(generate_series(min(datetime), max(datetime), INTERVAL 6 HOUR)) AS datetime FROM z),
zones AS (SELECT DISTINCT cod_postal FROM z),
gaps AS (SELECT zones.cod_postal, grid.datetime FROM zones, grid
         EXCEPT SELECT cod_postal, datetime FROM z),
seen AS (SELECT cod_postal, CAST(datetime AS DATE) AS day, count(*) AS n FROM z GROUP BY ALL)
SELECT g.cod_postal, CAST(g.datetime AS DATE) AS day, CAST(count(*) AS INTEGER) AS missing_blocks,
       coalesce(any_value(s.n) BETWEEN 1 AND 3, false) AS partial
FROM gaps g LEFT JOIN seen s ON s.cod_postal = g.cod_postal AND s.day = CAST(g.datetime AS DATE)
GROUP BY g.cod_postal, CAST(g.datetime AS DATE)"""

MEDIAN_OUTLIERS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
m AS (SELECT cod_postal, median(mwh_total) AS med FROM z GROUP BY cod_postal)
SELECT z.cod_postal, count(*) AS n_outliers, any_value(m.med) AS median_target,
       max(z.mwh_total) AS max_target
FROM z JOIN m USING (cod_postal) WHERE z.mwh_total > 5 * m.med GROUP BY z.cod_postal"""

EXCEEDANCES_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """
SELECT cod_postal, count(*) FILTER (WHERE mwh_total > 400000) AS n_above,
       max(mwh_total) FILTER (WHERE mwh_total > 400000) AS max_above,
       median(mwh_total) AS median_target
FROM z GROUP BY cod_postal HAVING count(*) FILTER (WHERE mwh_total > 400000) > 0"""

_MONTHS_SQL = """,
base AS (SELECT cod_postal, month(datetime) AS mnum, avg(mwh_total) AS baseline
         FROM z WHERE year(datetime) BETWEEN 2019 AND 2022 GROUP BY ALL),
cur AS (SELECT cod_postal, year(datetime) AS yr, month(datetime) AS mnum, avg(mwh_total) AS mean_target
        FROM z WHERE year(datetime) > 2022 GROUP BY ALL),
months AS (SELECT cur.*, base.baseline FROM cur LEFT JOIN base USING (cod_postal, mnum))"""

LEVEL_SHIFT_AUDIT_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _MONTHS_SQL + """,
outm AS (SELECT cod_postal, yr * 12 + mnum AS idx FROM months
         WHERE baseline <> 0 AND (mean_target / baseline < 0.5 OR mean_target / baseline > 1.5)),
runs AS (SELECT cod_postal, idx - row_number() OVER (PARTITION BY cod_postal ORDER BY idx) AS run FROM outm),
lens AS (SELECT cod_postal, run, count(*) AS len FROM runs GROUP BY ALL),
agg AS (SELECT cod_postal, sum(len) AS n_out, max(len) AS longest FROM lens GROUP BY cod_postal)
SELECT zz.cod_postal, CAST(coalesce(n_out, 0) AS INTEGER) AS n_months_out,
       CAST(coalesce(longest, 0) AS INTEGER) AS longest_run, coalesce(longest, 0) >= 2 AS excluded
FROM (SELECT DISTINCT cod_postal FROM z) zz LEFT JOIN agg USING (cod_postal)"""

MODELLING_ZONES_SQL = LEVEL_SHIFT_AUDIT_SQL.replace(
    "SELECT zz.cod_postal, CAST(coalesce(n_out, 0) AS INTEGER) AS n_months_out,\n"
    "       CAST(coalesce(longest, 0) AS INTEGER) AS longest_run, coalesce(longest, 0) >= 2 AS excluded\n"
    "FROM (SELECT DISTINCT cod_postal FROM z) zz LEFT JOIN agg USING (cod_postal)",
    "SELECT zz.cod_postal FROM (SELECT DISTINCT cod_postal FROM z) zz LEFT JOIN agg USING (cod_postal)\n"
    "WHERE NOT (coalesce(longest, 0) >= 2)")

SHIFT_BALANCE_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + _MONTHS_SQL + """,
d AS (SELECT yr, mnum, mean_target - baseline AS diff FROM months WHERE mean_target - baseline IS NOT NULL),
g AS (SELECT make_date(yr, mnum, 1) AS month,
             coalesce(sum(diff) FILTER (WHERE diff > 0), 0.0) AS gains,
             coalesce(sum(diff) FILTER (WHERE diff < 0), 0.0) AS losses
      FROM d GROUP BY ALL)
SELECT month, gains, losses, gains + losses AS net,
       CASE WHEN gains <> 0 THEN -losses / gains END AS offset_share FROM g"""

_CV = "CASE WHEN count({c}) >= 2 AND avg({c}) <> 0 THEN 100.0 * stddev_samp({c}) / avg({c}) END"

VOLATILITY_DRIFT_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
t AS (SELECT cod_postal,
             CASE WHEN year(datetime) BETWEEN 2019 AND 2022 THEN mwh_total END AS b,
             CASE WHEN year(datetime) >= 2023 THEN mwh_total END AS c FROM z),
g AS (SELECT cod_postal, """ + _CV.format(c="b") + """ AS cv_base, """ + _CV.format(c="c") + """ AS cv_current
      FROM t GROUP BY cod_postal)
SELECT cod_postal, cv_base, cv_current,
       CASE WHEN cv_base <> 0 THEN (cv_current - cv_base) / cv_base END AS drift FROM g"""

VARIABILITY_BANDS_SQL = "WITH " + ZONE_BLOCK_TOTALS_SQL + """,
g AS (SELECT cod_postal, """ + _CV.format(c="mwh_total") + """ AS cv FROM z GROUP BY cod_postal)
SELECT cod_postal, cv, CASE WHEN cv IS NULL THEN NULL WHEN cv > 50 THEN 'high'
                            WHEN cv > 35 THEN 'medium' ELSE 'low' END AS band FROM g"""

_PANEL_COLS = ["cod_postal", "datetime", "nombre_postal", "codi_estacio", "nombre_estacio",
               "centroide_lon", "centroide_lat", "estacio_lon", "estacio_lat", "mwh_total",
               "mwh_industria", "mwh_residencial", "mwh_servicios", "mwh_no_especificado",
               "lst_celsius", "temp_mean", "temp_max", "temp_min", "humedad_mean", "viento_mean",
               "precipitacion_sum", "irradiancia_mean", "es_festivo", "nombre_local", "hora",
               "dia_semana", "mes", "semana_anio", "es_finde", "anio"]

VALIDATE_PANEL_SQL = "WITH " + PANEL_SQL + ",\nk AS (SELECT count(*) - count(DISTINCT (cod_postal, datetime)) AS d FROM p)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(any_value(k.d) AS BIGINT) AS duplicate_keys FROM p, k" for c in _PANEL_COLS)

NULL_PROFILE_SQL = "WITH " + PANEL_SQL + ",\nn AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"count(*) AS r FROM p" for c in _PANEL_COLS) + """)
SELECT column_name, null_count, 100.0 * null_count / r AS null_pct FROM n WHERE null_count > 0"""

NULL_COVERAGE_SQL = "WITH " + PANEL_SQL + ",\nn AS (\n" + "\nUNION ALL\n".join(
    f"SELECT codi_estacio, anio, '{c}' AS column_name, count(*) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM p GROUP BY codi_estacio, anio"
    for c in ["lst_celsius", "temp_mean", "temp_max", "temp_min", "humedad_mean", "viento_mean",
              "precipitacion_sum", "irradiancia_mean"]) + """)
SELECT codi_estacio, anio, column_name, rows, null_count, 100.0 * null_count / rows AS null_pct FROM n"""
