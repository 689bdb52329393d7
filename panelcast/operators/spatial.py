"""Zone geometry: centroids, names and the nearest weather station.

The nearest-station search packs the stations into arrays of bounded length,
takes each zone's minimum within every array with a higher-order function and
then the least of these, so no zone × station pair rows are ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import pad_code, strip_ws

UNKNOWN_ZONE_NAME = "Desconocido"
# Stations that are compared with a zone in one row, on average.
STATION_BLOCK = 10_000


def first_ring(geometry_col: str = "geometry"):
    """Vertices of the first ring of the first polygon as ``array<array<double>>``."""
    g = F.col(geometry_col)
    kind = F.get_json_object(g, "$.type")
    ring_json = F.when(kind == "MultiPolygon", F.get_json_object(g, "$.coordinates[0][0]")) \
        .otherwise(F.get_json_object(g, "$.coordinates[0]"))
    return F.from_json(ring_json, "array<array<double>>")


def ring_centroid(ring):
    """Plain vertex mean (closing vertex included), not area-weighted."""
    n = F.size(ring)
    lon = F.aggregate(ring, F.lit(0.0), lambda acc, p: acc + p[0]) / n
    lat = F.aggregate(ring, F.lit(0.0), lambda acc, p: acc + p[1]) / n
    return lon, lat


def zone_attributes(shapes: DataFrame) -> DataFrame:
    """One row per zone: padded code, display name and centroid.

    A zone with several features keeps the one with the smallest feature id.
    """
    first = (shapes
             .select(pad_code(strip_ws("cod_postal")).alias("cod_postal"), "feature_id",
                     "nom_postal", "geometry")
             .groupBy("cod_postal")
             .agg(F.min(F.struct("feature_id", "nom_postal", "geometry")).alias("f")))
    ring = first_ring("f.geometry")
    lon, lat = ring_centroid(F.col("ring"))
    name = strip_ws(F.col("f.nom_postal"))
    return (first
            .select("cod_postal",
                    F.when(name.isNull() | (name == ""), F.lit(UNKNOWN_ZONE_NAME))
                    .otherwise(name).alias("nombre_postal"),
                    ring.alias("ring"))
            .select("cod_postal", "nombre_postal",
                    lon.alias("centroide_lon"), lat.alias("centroide_lat")))


def nearest_station(zones: DataFrame, stations: DataFrame, block: int = STATION_BLOCK) -> DataFrame:
    """Attach to each zone the station with the smallest squared distance in degrees.

    Ties go to the smallest ``ordre``.  Every zone is compared with all stations,
    at most about ``block`` of them in one row.  Stations without coordinates are
    left out; with no station at all the zone's fields stay null.
    """
    placed = stations.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    fields = ["ordre", "codi_estacio", "nom_estacio", "lon", "lat"]
    n_blocks = max(1, -(-stations.count() // block))
    packed = (placed.groupBy(F.pmod(F.xxhash64(*fields), F.lit(n_blocks)).alias("_block"))
              .agg(F.collect_list(F.struct(*fields)).alias("_stations")).drop("_block"))
    lon, lat = F.col("centroide_lon"), F.col("centroide_lat")
    scored = F.transform("_stations", lambda s: F.struct(
        ((s["lon"] - lon) * (s["lon"] - lon) + (s["lat"] - lat) * (s["lat"] - lat)).alias("d2"),
        *[s[c].alias(c) for c in fields]))
    return (zones.join(F.broadcast(packed), F.lit(True), "left")
            .select(*zones.columns, F.array_min(scored).alias("_best"))
            .groupBy(*zones.columns).agg(F.min("_best").alias("_best"))
            .select(*zones.columns, F.col("_best.codi_estacio").alias("codi_estacio"),
                    F.col("_best.nom_estacio").alias("nombre_estacio"),
                    F.col("_best.lon").alias("estacio_lon"), F.col("_best.lat").alias("estacio_lat")))


def zone_station_map(shapes: DataFrame, stations: DataFrame) -> DataFrame:
    """Zone code, name, centroid and nearest station with its coordinates."""
    zones = zone_attributes(shapes)
    return nearest_station(zones, stations).select(
        "cod_postal", "nombre_postal", "centroide_lon", "centroide_lat",
        "codi_estacio", "nombre_estacio", "estacio_lon", "estacio_lat")


def reassign_station(zone_map: DataFrame, stations: DataFrame) -> DataFrame:
    """Swap a stopped station for its named substitute, all four fields together."""
    sub = F.broadcast(stations.where(F.col("substituta").isNotNull())
                      .select(F.col("codi_estacio").alias("_from"), F.col("substituta").alias("_to")))
    target = F.broadcast(stations.select(F.col("codi_estacio").alias("_to"),
                                         F.col("nom_estacio").alias("_name"),
                                         F.col("lon").alias("_lon"), F.col("lat").alias("_lat")))
    joined = (zone_map.join(sub, zone_map["codi_estacio"] == sub["_from"], "left")
              .join(target, "_to", "left"))
    swap = F.col("_from").isNotNull()
    return joined.select(
        "cod_postal",
        F.when(swap, F.col("_to")).otherwise(F.col("codi_estacio")).alias("codi_estacio"),
        F.when(swap, F.col("_name")).otherwise(F.col("nombre_estacio")).alias("nombre_estacio"),
        F.when(swap, F.col("_lon")).otherwise(F.col("estacio_lon")).alias("estacio_lon"),
        F.when(swap, F.col("_lat")).otherwise(F.col("estacio_lat")).alias("estacio_lat"))


def zone_labels(zone_map: DataFrame, width: int = 16) -> DataFrame:
    """"code · name" with the name cut to ``width`` characters."""
    return zone_map.select("cod_postal", F.concat(
        F.col("cod_postal"), F.lit(" · "), F.substring("nombre_postal", 1, width)).alias("label"))
