"""Declared schemas of the landed feeds and a pruning-friendly reader.

Each feed is read with its declared ``StructType``: a field that a feed stops
sending (as the weather status did) reads as null instead of breaking the job,
and no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMAS: dict[str, T.StructType] = {
    "demand_feed": T.StructType([
        T.StructField("any", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("codi_postal", T.LongType()),
        T.StructField("codi_municipi", T.StringType()),
        T.StructField("sector_economic", T.StringType()),
        T.StructField("tram_horari", T.StringType()),
        T.StructField("valor", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "weather_feed": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("codi_estacio", T.StringType()),
        T.StructField("codi_variable", T.StringType()),
        T.StructField("data_lectura", T.StringType()),
        T.StructField("valor_lectura", T.StringType()),
        T.StructField("codi_estat", T.StringType()),
        T.StructField("codi_base", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "surface_temp_feed": T.StructType([
        T.StructField("system_index", T.StringType()),
        T.StructField("cod_postal", T.LongType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("mean", T.DoubleType()),
    ]),
    "zone_shapes": T.StructType([
        T.StructField("feature_id", T.LongType()),
        T.StructField("cod_postal", T.StringType()),
        T.StructField("nom_postal", T.StringType()),
        T.StructField("codi_municipi", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]),
    "stations": T.StructType([
        T.StructField("codi_estacio", T.StringType()),
        T.StructField("nom_estacio", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("altitud", T.DoubleType()),
        T.StructField("ordre", T.IntegerType()),
        T.StructField("data_alta", T.DateType()),
        T.StructField("data_baixa", T.DateType()),
        T.StructField("substituta", T.StringType()),
    ]),
    "incidents": T.StructType([
        T.StructField("incident_id", T.LongType()),
        T.StructField("cod_postal", T.LongType()),
        T.StructField("sector_economic", T.StringType()),
        T.StructField("starts_at", T.TimestampNTZType()),
        T.StructField("ends_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
    ]),
    "holiday_feed": T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("localName", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("fixed", T.BooleanType()),
        T.StructField("global", T.BooleanType()),
        T.StructField("counties", T.ArrayType(T.StringType())),
        T.StructField("launchYear", T.IntegerType()),
        T.StructField("types", T.ArrayType(T.StringType())),
    ]),
    "feed_catalog": T.StructType([
        T.StructField("resource_id", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str,
              columns: list[str] | None = None, where=None) -> DataFrame:
    """Scan one landed feed with its declared schema.

    ``columns`` and ``where`` are applied straight after the scan so Catalyst
    pushes them into the Parquet reader (column pruning, pushed filters).
    """
    reader = spark.read
    schema = FEED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df
