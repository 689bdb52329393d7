"""Feed cleaning: raw landed rows to typed, de-duplicated clean tables.

Each function is a pure ``DataFrame -> DataFrame`` transform; the ingest jobs
in ``panelcast.plans.ingest`` add the snapshot and upsert around them.  The
de-duplication steps are grouped aggregations with map-side partial
aggregation, so a hot zone or station costs no more than its share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import (SECTOR_LABELS, SLOT_START_HOURS, canonical_label,
                                         pad_code, parse_day, parse_decimal_text, slot_timestamp)

# Slot label the consumption feed uses for an unknown time of day.
SLOT_UNKNOWN = "No consta"

# Weather variable codes kept and the column each becomes.
WEATHER_VARIABLES = {"30": "viento", "32": "temp", "33": "humedad",
                     "35": "precipitacion", "36": "irradiancia"}
VALID_STATUS = "V"

# Sensor count to degrees Celsius for the satellite surface temperature.
LST_SCALE = 0.02
LST_OFFSET = -273.15

# Holidays: region kept besides national days, and the yearly local holiday.
HOLIDAY_REGION = "ES-CT"
LOCAL_HOLIDAY_MONTH_DAY = (9, 24)
LOCAL_HOLIDAY_YEARS = (2019, 2026)
LOCAL_HOLIDAY_NAME = "La Mercè"
LOCAL_HOLIDAY_OFFICIAL_NAME = "La Mercè (Barcelona)"


def demand_rows(raw: DataFrame) -> DataFrame:
    """Feed rows with a known slot, zone and sector, under their clean keys; repeated and corrected ones stay."""
    return (raw
            .where(F.col("tram_horari").isin(list(SLOT_START_HOURS)))
            .select(slot_timestamp("data", "tram_horari").alias("datetime"),
                    pad_code("codi_postal").alias("cod_postal"),
                    canonical_label("sector_economic", SECTOR_LABELS).alias("sector_economic"),
                    "valor", "received_at")
            .where(F.col("datetime").isNotNull() & F.col("cod_postal").isNotNull()
                   & F.col("sector_economic").isNotNull()))


def demand_history(raw: DataFrame) -> DataFrame:
    """Every version of each demand value, with the arrival times between which it was current.

    Of values that arrive together the largest counts.  A version ends when another
    value arrives, null included; rows that repeat or confirm the current value add
    none, so neither order nor repetition of the feed's rows matters.
    """
    key = ["datetime", "cod_postal", "sector_economic"]
    arrived = demand_rows(raw).groupBy(*key, "received_at").agg(F.max("valor").cast("bigint").alias("mwh"))
    by_arrival = Window.partitionBy(*key).orderBy("received_at")
    first = F.row_number().over(by_arrival) == 1
    changes = arrived.withColumn("_new", first | ~F.col("mwh").eqNullSafe(F.lag("mwh").over(by_arrival))).where("_new")
    return changes.select(*key, "mwh", F.col("received_at").alias("known_from"),
                          F.lead("received_at").over(by_arrival).alias("known_to"))


def arrival_order(c) -> Column:
    """Arrival time as a number; a missing one sorts below every real one."""
    return F.coalesce(F.unix_micros(F.col(c).cast("timestamp")), F.lit(-(2 ** 63)))


def clean_demand(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One consumption value per (datetime, zone, sector).

    Keeps rows with a known slot label and a known sector; the latest
    ``received_at`` wins per key, then the larger value (nulls last).  When
    ``observation`` is given it counts the rows dropped for the unknown slot.
    """
    if observation is not None:
        raw = raw.observe(observation,
                          F.count_if(F.col("tram_horari") == SLOT_UNKNOWN).alias("dropped_no_consta"),
                          F.count(F.lit(1)).alias("raw_rows"))
    rows = demand_rows(raw)
    # Hash partitioning on (zone, block) satisfies both de-duplication steps
    # and the sector pivot that follows them, so the raw rows shuffle once.
    # Step one keeps the largest value per key and arrival time (nulls lose);
    # step two takes the value of the latest arrival.  Both are hash
    # aggregates over fixed-width buffers, with no sort of the raw rows.
    keyed = rows.repartition("cod_postal", "datetime")
    key = ["datetime", "cod_postal", "sector_economic"]
    per_arrival = (keyed.groupBy(*key, arrival_order("received_at").alias("_arrival"))
                   .agg(F.max("valor").alias("valor")))
    return (per_arrival.groupBy(*key)
            .agg(F.max_by("valor", "_arrival").cast("bigint").alias("mwh")))


def clean_weather(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One wide row per (station, reading time) with five weather variables.

    Keeps valid or status-less readings of the five variables, counts each id
    once, parses values strictly (decimal point only) and averages repeated
    readings of one variable at one time.
    """
    value = parse_decimal_text("valor_lectura")
    kept = (raw
            .where((F.col("codi_estat").isNull() | (F.col("codi_estat") == VALID_STATUS))
                   & F.col("codi_variable").isin(list(WEATHER_VARIABLES)))
            .select("id", "codi_estacio", "codi_variable", "received_at",
                    F.col("data_lectura").try_cast("timestamp_ntz").alias("reading_time"),
                    F.col("valor_lectura"), value.alias("value")))
    if observation is not None:
        kept = kept.observe(observation, F.count_if(
            F.col("valor_lectura").isNotNull() & F.col("value").isNull()).alias("unparseable"))
    # One row per id: the latest arrival, then a fixed order on the content.
    one = (kept.groupBy("id")
           .agg(F.max(F.struct("received_at", "reading_time", "codi_variable",
                               "codi_estacio", "value")).alias("r"))
           .select("r.codi_estacio", "r.codi_variable", "r.reading_time", "r.value")
           .where(F.col("reading_time").isNotNull() & F.col("codi_estacio").isNotNull()))
    aggs = [F.avg(F.when(F.col("codi_variable") == code, F.col("value"))).alias(name)
            for code, name in WEATHER_VARIABLES.items()]
    return (one.groupBy("codi_estacio", "reading_time").agg(*aggs)
            .select("codi_estacio", "reading_time", "viento", "temp", "humedad",
                    "precipitacion", "irradiancia"))


def clean_surface_temperature(raw: DataFrame) -> DataFrame:
    """Degrees Celsius per zone and day from the satellite export.

    Copies of an export row count once; if a zone and day still repeat, a
    non-null value wins, then the larger.
    """
    celsius = F.round(F.col("mean") * F.lit(LST_SCALE) + F.lit(LST_OFFSET), 2)
    rows = (raw.dropDuplicates(["system_index"])
            .select(pad_code("cod_postal").alias("cod_postal"),
                    parse_day("fecha").alias("fecha"),
                    F.when(~F.isnan("mean"), celsius).alias("lst_celsius")))
    return (rows.groupBy("cod_postal", "fecha").agg(F.max("lst_celsius").alias("lst_celsius"))
            .select("cod_postal", "fecha", "lst_celsius"))


def local_holidays(spark, years=LOCAL_HOLIDAY_YEARS, month_day=LOCAL_HOLIDAY_MONTH_DAY,
                   local_name=LOCAL_HOLIDAY_NAME,
                   official_name=LOCAL_HOLIDAY_OFFICIAL_NAME) -> DataFrame:
    """The recurring local holiday as rows of the clean holiday table."""
    month, day = month_day
    return (spark.range(years[0], years[1] + 1)
            .select(F.date_format(F.make_date(F.col("id").cast("int"), F.lit(month), F.lit(day)),
                                  "yyyy-MM-dd").alias("fecha"),
                    F.lit(local_name).alias("nombre_local"),
                    F.lit(official_name).alias("nombre_oficial")))


def clean_holidays(raw: DataFrame, region: str = HOLIDAY_REGION,
                   local: DataFrame | None = None) -> DataFrame:
    """National and regional holidays plus the local one, one row per date.

    When a date has several, local rows come first, then the smallest
    (localName, name) in code-point order.
    """
    feed = (raw.where(F.col("global") | F.coalesce(F.array_contains("counties", region), F.lit(False)))
            .select(F.col("date").alias("fecha"), F.col("localName").alias("nombre_local"),
                    F.col("name").alias("nombre_oficial"), F.lit(1).alias("_src")))
    if local is None:
        local = local_holidays(raw.sparkSession)
    both = feed.unionByName(local.withColumn("_src", F.lit(0)))
    first = F.min(F.struct("_src", "nombre_local", "nombre_oficial")).alias("h")
    return (both.groupBy("fecha").agg(first)
            .select("fecha", F.col("h.nombre_local").alias("nombre_local"),
                    F.col("h.nombre_oficial").alias("nombre_oficial")))
