"""Landing jobs: raw snapshot, cleaning and keyed upsert of each feed.

Each job writes the raw feed unchanged, cleans the stored snapshot, upserts
the result into the clean table, logs its counts and returns the clean table.
Re-running a job on the same landing area leaves the same table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import clean
from panelcast.plans.common import CLEAN_DEMAND_SQL
from panelcast.session import warehouse_for
from panelcast.sources.catalog import catalog_resources as _catalog_resources
from panelcast.sources.store import read_table, upsert, write_snapshot
from panelcast.sources.tables import read_feed

log = logging.getLogger("panelcast.ingest")

DEMAND_KEYS = ["datetime", "cod_postal", "sector_economic"]
WEATHER_KEYS = ["codi_estacio", "reading_time"]
SURFACE_KEYS = ["cod_postal", "fecha"]
HOLIDAY_KEYS = ["fecha"]


def _land(spark: SparkSession, root: str, feed: str, warehouse: str) -> DataFrame:
    path = f"{warehouse}/raw/{feed}"
    write_snapshot(read_feed(spark, root, feed), path)
    return read_table(spark, path)


def run_demand_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> dict:
    """Land, clean and upsert the demand feed; return counts and the table path."""
    wh = warehouse or warehouse_for(spark, root)
    raw = _land(spark, root, "demand_feed", wh)
    obs = Observation("demand_clean")
    cleaned = clean.clean_demand(raw, obs).withColumn("year", F.year("datetime"))
    report = upsert(cleaned, f"{wh}/clean/electricity", DEMAND_KEYS, "year")
    counts = {"dropped_no_consta": int(obs.get.get("dropped_no_consta") or 0),
              "inserted": report.inserted, "changed": report.changed, "rows": report.rows,
              "path": report.table}
    log.info("demand ingest: %s", counts)
    return counts


def ingest_demand_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Clean consumption: one value per (datetime, zone, sector)."""
    counts = run_demand_ingest(spark, root, warehouse)
    return read_table(spark, counts["path"]).select("datetime", "cod_postal",
                                                    "sector_economic", "mwh")


def keep_demand_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """All versions of each demand value, stored as a table; what was known at a moment is a filter on it."""
    path = f"{warehouse or warehouse_for(spark, root)}/history/electricity"
    history = clean.demand_history(read_feed(spark, root, "demand_feed")).withColumn("year", F.year("datetime"))
    write_snapshot(history, path, "year")
    return read_table(spark, path).drop("year")


def run_weather_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> dict:
    wh = warehouse or warehouse_for(spark, root)
    raw = _land(spark, root, "weather_feed", wh)
    obs = Observation("weather_clean")
    cleaned = clean.clean_weather(raw, obs).withColumn("year", F.year("reading_time"))
    report = upsert(cleaned, f"{wh}/clean/weather", WEATHER_KEYS, "year")
    counts = {"unparseable": int(obs.get.get("unparseable") or 0),
              "inserted": report.inserted, "changed": report.changed, "path": report.table}
    log.info("weather ingest: %s", counts)
    return counts


def ingest_weather_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Clean weather: one wide row per station and reading time."""
    counts = run_weather_ingest(spark, root, warehouse)
    return read_table(spark, counts["path"]).select(
        "codi_estacio", "reading_time", "viento", "temp", "humedad", "precipitacion", "irradiancia")


def ingest_surface_temp(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Satellite surface temperature in °C per zone and day."""
    wh = warehouse or warehouse_for(spark, root)
    raw = _land(spark, root, "surface_temp_feed", wh)
    if raw.isEmpty():
        raise ValueError("surface temperature feed is empty")
    cleaned = clean.clean_surface_temperature(raw).withColumn("year", F.year("fecha"))
    report = upsert(cleaned, f"{wh}/clean/surface_temp", SURFACE_KEYS, "year")
    log.info("surface ingest: inserted %d, changed %d", report.inserted, report.changed)
    return read_table(spark, report.table).select("cod_postal", "fecha", "lst_celsius")


def ingest_holidays(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Holidays of the region plus the local one, one row per date."""
    wh = warehouse or warehouse_for(spark, root)
    raw = _land(spark, root, "holiday_feed", wh)
    cleaned = clean.clean_holidays(raw).withColumn("year", F.substring("fecha", 1, 4))
    report = upsert(cleaned, f"{wh}/clean/holidays", HOLIDAY_KEYS, "year")
    log.info("holiday ingest: inserted %d, changed %d", report.inserted, report.changed)
    return read_table(spark, report.table).select("fecha", "nombre_local", "nombre_oficial")


def catalog_resources(spark: SparkSession, root: str) -> DataFrame:
    """Downloadable resources of the demand dataset's catalogue entry; logs how many entries have no link."""
    out, obs = _catalog_resources(read_feed(spark, root, "feed_catalog"))
    out.write.format("noop").mode("overwrite").save()
    log.info("catalogue: skipped %d entries without a link", obs.get["skipped"])
    return out


CATALOG_RESOURCES_SQL = """
SELECT name, resource_id, url FROM feed_catalog WHERE url IS NOT NULL AND length(trim(url)) > 0"""


KEEP_DEMAND_HISTORY_SQL = "WITH " + CLEAN_DEMAND_SQL + """,
arrived AS (SELECT datetime, cod_postal, sector_economic, received_at, CAST(max(valor) AS BIGINT) AS mwh FROM demand_rows
            WHERE datetime IS NOT NULL AND sector_economic IS NOT NULL AND cod_postal IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, lag(received_at) OVER w IS NULL OR mwh IS DISTINCT FROM lag(mwh) OVER w AS is_new
           FROM arrived WINDOW w AS (PARTITION BY datetime, cod_postal, sector_economic ORDER BY received_at))
SELECT datetime, cod_postal, sector_economic, mwh, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY datetime, cod_postal, sector_economic ORDER BY received_at) AS known_to
FROM marked WHERE is_new"""
