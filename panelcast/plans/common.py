"""Shared derived tables every job starts from.

All loaders but ``stored_demand_blocks`` are lazy: they return a DataFrame plan over the landed feeds in
``root``, so each job scans only the columns and rows it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import clean, integrate, spatial
from panelcast.session import stored
from panelcast.sources.tables import read_feed


def clean_demand(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_demand(read_feed(spark, root, "demand_feed"))


def demand_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Z: one row per zone and six-hour block with sector columns and total."""
    return integrate.demand_totals(read_feed(spark, root, "demand_feed"))


def stored_demand_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Z kept in the checkpoint folder, for jobs that read it several times."""
    return stored(demand_blocks(spark, root))


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_weather(read_feed(spark, root, "weather_feed"))


def station_blocks(spark: SparkSession, root: str) -> DataFrame:
    return integrate.weather_blocks(clean_weather(spark, root))


def surface_temperature(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_surface_temperature(read_feed(spark, root, "surface_temp_feed"))


def holidays(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_holidays(read_feed(spark, root, "holiday_feed"))


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "stations")


def zone_map(spark: SparkSession, root: str) -> DataFrame:
    return spatial.zone_station_map(read_feed(spark, root, "zone_shapes"), stations(spark, root))


def panel(spark: SparkSession, root: str) -> DataFrame:
    """P: the 30-column six-hour modelling panel."""
    return integrate.build_panel(demand_blocks(spark, root), surface_temperature(spark, root),
                                 holidays(spark, root), zone_map(spark, root),
                                 station_blocks(spark, root))


# Reference SQL (DuckDB dialect) of the shared tables, written independently
# of the DataFrame code above; the tests compare both.  Each constant is a
# list of CTEs that a query's own SQL puts after ``WITH``.

CLEAN_DEMAND_SQL = r"""
demand_rows AS (
  SELECT CAST(try_strptime(data, '%Y-%m-%d') AS TIMESTAMP)
           + to_hours(CASE tram_horari WHEN 'De 00:00:00 a 05:59:59 h' THEN 0
                                       WHEN 'De 06:00:00 a 11:59:59 h' THEN 6
                                       WHEN 'De 12:00:00 a 17:59:59 h' THEN 12
                                       WHEN 'De 18:00:00 a 23:59:59 h' THEN 18 END) AS datetime,
         CASE WHEN length(CAST(codi_postal AS VARCHAR)) < 5
              THEN lpad(CAST(codi_postal AS VARCHAR), 5, '0')
              ELSE CAST(codi_postal AS VARCHAR) END AS cod_postal,
         CASE lower(nfc_normalize(regexp_replace(sector_economic, '^\s+|\s+$', '', 'g')))
              WHEN 'indústria' THEN 'Indústria' WHEN 'residencial' THEN 'Residencial'
              WHEN 'serveis' THEN 'Serveis' WHEN 'no especificat' THEN 'No especificat'
         END AS sector_economic,
         valor, received_at
  FROM demand_feed
  WHERE tram_horari IN ('De 00:00:00 a 05:59:59 h', 'De 06:00:00 a 11:59:59 h',
                        'De 12:00:00 a 17:59:59 h', 'De 18:00:00 a 23:59:59 h')
),
clean_demand AS (
  SELECT datetime, cod_postal, sector_economic, CAST(valor AS BIGINT) AS mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime, cod_postal, sector_economic
                                 ORDER BY received_at DESC, valor DESC NULLS LAST) AS rn
    FROM demand_rows
    WHERE datetime IS NOT NULL AND sector_economic IS NOT NULL AND cod_postal IS NOT NULL)
  WHERE rn = 1
)"""

ZONE_BLOCK_TOTALS_SQL = CLEAN_DEMAND_SQL + r""",
z_parts AS (
  SELECT cod_postal, datetime,
         max(CASE WHEN sector_economic = 'Indústria' THEN mwh END) AS mwh_industria,
         max(CASE WHEN sector_economic = 'Residencial' THEN mwh END) AS mwh_residencial,
         max(CASE WHEN sector_economic = 'Serveis' THEN mwh END) AS mwh_servicios,
         max(CASE WHEN sector_economic = 'No especificat' THEN mwh END) AS mwh_no_especificado
  FROM clean_demand GROUP BY cod_postal, datetime
),
z AS (
  SELECT cod_postal, datetime,
         CAST(CASE WHEN coalesce(mwh_industria, mwh_residencial, mwh_servicios,
                                 mwh_no_especificado) IS NOT NULL
              THEN coalesce(mwh_industria, 0) + coalesce(mwh_residencial, 0)
                   + coalesce(mwh_servicios, 0) + coalesce(mwh_no_especificado, 0) END
              AS BIGINT) AS mwh_total,
         mwh_industria, mwh_residencial, mwh_servicios, mwh_no_especificado
  FROM z_parts
)"""

CLEAN_WEATHER_SQL = r"""
weather_kept AS (
  SELECT id, codi_estacio, codi_variable, received_at,
         TRY_CAST(data_lectura AS TIMESTAMP) AS reading_time,
         CASE WHEN regexp_full_match(regexp_replace(valor_lectura, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(regexp_replace(valor_lectura, '^\s+|\s+$', '', 'g') AS DOUBLE)
         END AS value
  FROM weather_feed
  WHERE (codi_estat IS NULL OR codi_estat = 'V')
    AND codi_variable IN ('30', '32', '33', '35', '36')
),
weather_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
             reading_time DESC NULLS LAST, codi_variable DESC, codi_estacio DESC NULLS LAST,
             value DESC NULLS LAST) AS rn
    FROM weather_kept)
  WHERE rn = 1 AND reading_time IS NOT NULL AND codi_estacio IS NOT NULL
),
clean_weather AS (
  SELECT codi_estacio, reading_time,
         avg(value) FILTER (WHERE codi_variable = '30') AS viento,
         avg(value) FILTER (WHERE codi_variable = '32') AS temp,
         avg(value) FILTER (WHERE codi_variable = '33') AS humedad,
         avg(value) FILTER (WHERE codi_variable = '35') AS precipitacion,
         avg(value) FILTER (WHERE codi_variable = '36') AS irradiancia
  FROM weather_one GROUP BY codi_estacio, reading_time
)"""

WEATHER_BLOCKS_SQL = CLEAN_WEATHER_SQL + r""",
wb AS (
  SELECT codi_estacio,
         date_trunc('day', reading_time) + to_hours(CAST(floor(hour(reading_time) / 6) * 6 AS INTEGER)) AS datetime,
         avg(temp) AS temp_mean, max(temp) AS temp_max, min(temp) AS temp_min,
         avg(humedad) AS humedad_mean, avg(viento) AS viento_mean,
         coalesce(sum(precipitacion), 0.0) AS precipitacion_sum,
         avg(irradiancia) AS irradiancia_mean
  FROM clean_weather GROUP BY ALL
)"""

CLEAN_SURFACE_SQL = r"""
surface_one AS (
  SELECT any_value(cod_postal) AS cod_postal, any_value(fecha) AS fecha,
         any_value(mean) AS mean
  FROM surface_temp_feed GROUP BY system_index
),
clean_surface AS (
  SELECT CASE WHEN length(CAST(cod_postal AS VARCHAR)) < 5
              THEN lpad(CAST(cod_postal AS VARCHAR), 5, '0')
              ELSE CAST(cod_postal AS VARCHAR) END AS cod_postal,
         CAST(try_strptime(fecha, '%Y-%m-%d') AS TIMESTAMP) AS fecha,
         max(CASE WHEN NOT isnan(mean) THEN round(mean * 0.02 - 273.15, 2) END) AS lst_celsius
  FROM surface_one GROUP BY 1, 2
)"""

CLEAN_HOLIDAYS_SQL = r"""
holiday_all AS (
  SELECT date AS fecha, localName AS nombre_local, name AS nombre_oficial, 1 AS src
  FROM holiday_feed WHERE global OR coalesce(list_contains(counties, 'ES-CT'), false)
  UNION ALL
  SELECT CAST(y AS VARCHAR) || '-09-24', 'La Mercè', 'La Mercè (Barcelona)', 0
  FROM range(2019, 2027) t(y)
),
clean_holidays AS (
  SELECT fecha, nombre_local, nombre_oficial FROM (
    SELECT *, row_number() OVER (PARTITION BY fecha ORDER BY src,
             nombre_local COLLATE "binary", nombre_oficial COLLATE "binary") AS rn
    FROM holiday_all)
  WHERE rn = 1
)"""

ZONE_STATION_MAP_SQL = r"""
zone_first AS (
  SELECT * FROM (
    SELECT CASE WHEN length(regexp_replace(cod_postal, '^\s+|\s+$', '', 'g')) < 5
                THEN lpad(regexp_replace(cod_postal, '^\s+|\s+$', '', 'g'), 5, '0')
                ELSE regexp_replace(cod_postal, '^\s+|\s+$', '', 'g') END AS cod_postal,
           feature_id, nom_postal, geometry,
           row_number() OVER (PARTITION BY CASE WHEN length(regexp_replace(cod_postal, '^\s+|\s+$', '', 'g')) < 5
                THEN lpad(regexp_replace(cod_postal, '^\s+|\s+$', '', 'g'), 5, '0')
                ELSE regexp_replace(cod_postal, '^\s+|\s+$', '', 'g') END ORDER BY feature_id) AS rn
    FROM zone_shapes)
  WHERE rn = 1
),
zone_ring AS (
  SELECT cod_postal,
         CASE WHEN nom_postal IS NULL OR regexp_replace(nom_postal, '^\s+|\s+$', '', 'g') = ''
              THEN 'Desconocido' ELSE regexp_replace(nom_postal, '^\s+|\s+$', '', 'g') END AS nombre_postal,
         CAST(CASE WHEN json_extract_string(geometry, '$.type') = 'MultiPolygon'
                   THEN json_extract(geometry, '$.coordinates[0][0]')
                   ELSE json_extract(geometry, '$.coordinates[0]') END AS DOUBLE[][]) AS ring
  FROM zone_first
),
zone_attr AS (
  SELECT cod_postal, nombre_postal,
         list_sum(list_transform(ring, lambda p: p[1])) / len(ring) AS centroide_lon,
         list_sum(list_transform(ring, lambda p: p[2])) / len(ring) AS centroide_lat
  FROM zone_ring
),
zone_map AS (
  SELECT z.cod_postal, z.nombre_postal, z.centroide_lon, z.centroide_lat,
         arg_min(s.codi_estacio, ((s.lon - z.centroide_lon) * (s.lon - z.centroide_lon)
               + (s.lat - z.centroide_lat) * (s.lat - z.centroide_lat), s.ordre)) AS codi_estacio,
         arg_min(s.nom_estacio, ((s.lon - z.centroide_lon) * (s.lon - z.centroide_lon)
               + (s.lat - z.centroide_lat) * (s.lat - z.centroide_lat), s.ordre)) AS nombre_estacio,
         arg_min(s.lon, ((s.lon - z.centroide_lon) * (s.lon - z.centroide_lon)
               + (s.lat - z.centroide_lat) * (s.lat - z.centroide_lat), s.ordre)) AS estacio_lon,
         arg_min(s.lat, ((s.lon - z.centroide_lon) * (s.lon - z.centroide_lon)
               + (s.lat - z.centroide_lat) * (s.lat - z.centroide_lat), s.ordre)) AS estacio_lat
  FROM zone_attr z, stations s GROUP BY ALL
)"""

PANEL_SQL = ZONE_BLOCK_TOTALS_SQL + "," + WEATHER_BLOCKS_SQL + "," + CLEAN_SURFACE_SQL + "," \
    + CLEAN_HOLIDAYS_SQL + "," + ZONE_STATION_MAP_SQL + r""",
p AS (
  SELECT z.cod_postal, z.datetime, m.nombre_postal, m.codi_estacio, m.nombre_estacio,
         m.centroide_lon, m.centroide_lat, m.estacio_lon, m.estacio_lat,
         z.mwh_total, z.mwh_industria, z.mwh_residencial, z.mwh_servicios, z.mwh_no_especificado,
         s.lst_celsius, w.temp_mean, w.temp_max, w.temp_min, w.humedad_mean, w.viento_mean,
         w.precipitacion_sum, w.irradiancia_mean,
         CAST(CASE WHEN h.nombre_local IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS es_festivo,
         h.nombre_local,
         CAST(hour(z.datetime) AS TINYINT) AS hora,
         CAST(isodow(z.datetime) AS TINYINT) AS dia_semana,
         CAST(month(z.datetime) AS TINYINT) AS mes,
         CAST(weekofyear(z.datetime) AS TINYINT) AS semana_anio,
         CAST(CASE WHEN isodow(z.datetime) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS es_finde,
         CAST(year(z.datetime) AS SMALLINT) AS anio
  FROM z
  LEFT JOIN clean_surface s ON s.cod_postal = z.cod_postal AND s.fecha = date_trunc('day', z.datetime)
  LEFT JOIN clean_holidays h ON CAST(h.fecha AS DATE) = CAST(z.datetime AS DATE)
  LEFT JOIN zone_map m ON m.cod_postal = z.cod_postal
  LEFT JOIN wb w ON w.codi_estacio = m.codi_estacio AND w.datetime = z.datetime
)"""
