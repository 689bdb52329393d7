"""Aligning feeds on the six-hour grid and joining them into the panel.

The demand table Z (one row per zone and block) and the station blocks are
aggregated before any join, so the joins see one row per key.  Small
dimensions (holidays, zone attributes) are broadcast; their size is bounded
by days and zones, not by the fact rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import (SECTOR_LABELS, SLOT_START_HOURS, block_start, canonical_label, iso_weekday,
                                         pad_code, parse_date, slot_hour)
from panelcast.operators.clean import arrival_order

log = logging.getLogger("panelcast.integrate")

SECTOR_COLUMNS = {"Indústria": "mwh_industria", "Residencial": "mwh_residencial",
                  "Serveis": "mwh_servicios", "No especificat": "mwh_no_especificado"}
MAIN_SECTORS = ["mwh_industria", "mwh_residencial", "mwh_servicios"]

PANEL_COLUMNS = [
    "cod_postal", "datetime", "nombre_postal", "codi_estacio", "nombre_estacio",
    "centroide_lon", "centroide_lat", "estacio_lon", "estacio_lat",
    "mwh_total", "mwh_industria", "mwh_residencial", "mwh_servicios", "mwh_no_especificado",
    "lst_celsius", "temp_mean", "temp_max", "temp_min", "humedad_mean", "viento_mean",
    "precipitacion_sum", "irradiancia_mean",
    "es_festivo", "nombre_local", "hora", "dia_semana", "mes", "semana_anio", "es_finde", "anio",
]
WEATHER_PANEL_COLUMNS = ["lst_celsius", "temp_mean", "temp_max", "temp_min", "humedad_mean",
                         "viento_mean", "precipitacion_sum", "irradiancia_mean"]
NUMERIC_PANEL_COLUMNS = ["mwh_total"] + WEATHER_PANEL_COLUMNS


def zone_block_totals(clean_demand: DataFrame) -> DataFrame:
    """Pivot sectors to columns, one row per (zone, block), with their total.

    The pivot values are fixed, so Spark needs no extra pass to discover them.
    A sector without a row stays null; the total sums the non-null sectors.
    """
    aggs = [F.max(F.when(F.col("sector_economic") == label, F.col("mwh"))).alias(name)
            for label, name in SECTOR_COLUMNS.items()]
    return with_total(clean_demand.groupBy("cod_postal", "datetime").agg(*aggs))


def with_total(blocks: DataFrame) -> DataFrame:
    """Blocks with sector columns, and the sum of those that are not null."""
    sectors = list(SECTOR_COLUMNS.values())
    any_value = F.coalesce(*[F.col(c) for c in sectors]).isNotNull()
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in sectors[1:]),
                F.coalesce(F.col(sectors[0]), F.lit(0)))
    return blocks.select("cod_postal", "datetime", F.when(any_value, total).cast("bigint").alias("mwh_total"), *sectors)


def demand_totals(feed: DataFrame) -> DataFrame:
    """``zone_block_totals`` of a landed demand feed, cleaned by the rules of ``clean_demand``.

    Values that arrived together share one row, with a column for each sector, before any
    row is shuffled.  Keys stay numbers until each zone and block has one row.  So the
    memory and time of a task follow its blocks, not the feed's rows and their texts.
    """
    rows = feed.where(F.col("tram_horari").isin(list(SLOT_START_HOURS))).select(
        "codi_postal", parse_date("data").alias("_day"), slot_hour("tram_horari").alias("_hour"),
        canonical_label("sector_economic", SECTOR_LABELS).alias("_sector"), F.col("valor").cast("bigint").alias("valor"),
        arrival_order("received_at").alias("_arrival"))
    key = ["codi_postal", "_day", "_hour"]
    # One bit for each sector that has a row, with or without a value.
    bit = F.when(F.col("codi_postal").isNull() | F.col("_day").isNull(), F.lit(None).cast("int"))
    for i, label in enumerate(SECTOR_COLUMNS):
        bit = bit.when(F.col("_sector") == label, 1 << i)
    arrived = rows.groupBy(*key, "_arrival").agg(
        F.bit_or(bit).alias("_present"),
        *[F.max(F.when(F.col("_sector") == label, F.col("valor"))).alias(name) for label, name in SECTOR_COLUMNS.items()])
    latest = arrived.where("_present IS NOT NULL").groupBy(*key).agg(*[
        F.max_by(name, F.when(F.col("_present").bitwiseAND(1 << i) != 0, F.col("_arrival"))).alias(name)
        for i, name in enumerate(SECTOR_COLUMNS.values())])
    start = F.timestamp_add("HOUR", F.col("_hour"), F.col("_day").cast("timestamp_ntz"))
    return with_total(latest.select(pad_code("codi_postal").alias("cod_postal"), start.alias("datetime"),
                                    *SECTOR_COLUMNS.values()))


def weather_blocks(clean_weather: DataFrame, hours: int = 6) -> DataFrame:
    """Resample station readings to clock blocks labelled by their start."""
    return (clean_weather
            .withColumn("datetime", block_start("reading_time", hours))
            .groupBy("codi_estacio", "datetime")
            .agg(F.avg("temp").alias("temp_mean"), F.max("temp").alias("temp_max"),
                 F.min("temp").alias("temp_min"), F.avg("humedad").alias("humedad_mean"),
                 F.avg("viento").alias("viento_mean"),
                 F.coalesce(F.sum("precipitacion"), F.lit(0.0)).alias("precipitacion_sum"),
                 F.avg("irradiancia").alias("irradiancia_mean")))


def calendar_columns(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """Hour, ISO weekday (Monday 1), month, ISO week, weekend flag and year."""
    t = F.col(ts)
    wd = iso_weekday(t)
    return df.withColumns({
        "hora": F.hour(t).cast("tinyint"),
        "dia_semana": wd.cast("tinyint"),
        "mes": F.month(t).cast("tinyint"),
        "semana_anio": F.weekofyear(t).cast("tinyint"),
        "es_finde": F.when(wd >= 6, 1).otherwise(0).cast("tinyint"),
        "anio": F.year(t).cast("smallint"),
    })


def build_panel(z: DataFrame, surface: DataFrame, holidays: DataFrame,
                zone_map: DataFrame, blocks: DataFrame) -> DataFrame:
    """Left-join every feed onto Z and add calendar columns (30 columns, then any others of Z).

    Joins: surface temperature on zone and day, holidays on day (broadcast,
    one row per day), zone attributes on zone (broadcast), station blocks on
    the mapped station and block.
    """
    day = F.to_date("datetime")
    hol = F.broadcast(holidays.select(F.to_date("fecha").alias("_day"), "nombre_local"))
    sfc = surface.select("cod_postal", F.to_date("fecha").alias("_day"), "lst_celsius")
    zm = F.broadcast(zone_map)
    panel = (z.withColumn("_day", day)
             .join(sfc, ["cod_postal", "_day"], "left")
             .join(hol, "_day", "left")
             .join(zm, "cod_postal", "left")
             .join(blocks, ["codi_estacio", "datetime"], "left")
             .withColumn("es_festivo", F.when(F.col("nombre_local").isNotNull(), 1)
                         .otherwise(0).cast("tinyint")))
    return calendar_columns(panel).select(*PANEL_COLUMNS, *[c for c in z.columns if c not in PANEL_COLUMNS])


def validate_panel(panel: DataFrame, required: list[str] = PANEL_COLUMNS) -> DataFrame:
    """Fail on a missing column or an empty panel; report nulls and duplicate keys.

    Returns one row per column with its null count and the number of rows
    beyond the distinct (zone, block) keys.  One aggregation pass.
    """
    missing = [c for c in required if c not in panel.columns]
    if missing:
        raise ValueError(f"panel lacks required columns: {missing}")
    stats = panel.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("cod_postal", "datetime").alias("_keys"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in required]).collect()[0]
    if stats["_rows"] == 0:
        raise ValueError("panel is empty")
    dup = stats["_rows"] - stats["_keys"]
    spark = panel.sparkSession
    rows = [(c, int(stats[c]), int(dup)) for c in required]
    return spark.createDataFrame(rows, "column_name string, null_count bigint, duplicate_keys bigint")
