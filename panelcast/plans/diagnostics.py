"""Series diagnostics, clustering, donor fills, daylight and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import profiles, series
from panelcast.plans.common import demand_blocks, panel, station_blocks, stations, stored_demand_blocks
from panelcast.session import stored

SAMPLE_SIZE = 8000
SAMPLE_SEED = 42


def stl_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Trend, seasonal (period 28) and residual of every zone and the city total."""
    return series.stl_decompose(stored_demand_blocks(spark, root))


def stationarity(spark: SparkSession, root: str) -> DataFrame:
    return series.stationarity_tests(demand_blocks(spark, root))


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented unit-root test per zone (constant, lag order by AIC)."""
    return stationarity(spark, root).select("cod_postal", "n", "adf_stat", "adf_p", "adf_lags",
                                            "adf_stationary")


def kpss_test(spark: SparkSession, root: str) -> DataFrame:
    """Level-stationarity test per zone with automatic bandwidth, beside the unit-root test."""
    return stationarity(spark, root)


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Zones grouped into k clusters by normalised monthly profile."""
    # The clustering passes over the profiles, twelve rows for each zone, many times.
    return series.cluster_profiles(stored(profiles.normalized_profiles(stored_demand_blocks(spark, root))))


def donor_pair(spark: SparkSession, root: str) -> tuple[str, str]:
    """Target and donor stations: a stopped station and its substitute, else the first two listed.

    With one station the donor is "", which no reading carries, so nothing is paired.
    """
    st = stations(spark, root).orderBy("ordre").select("codi_estacio", "substituta").collect()
    for r in st:
        if r.substituta:
            return r.codi_estacio, r.substituta
    codes = [r.codi_estacio for r in st]
    return (codes[0], codes[1]) if len(codes) > 1 else (codes[0], "")


def weather_donor_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ratio of a target station's mean readings to a donor station's."""
    target, donor = donor_pair(spark, root)
    return series.donor_ratio(station_blocks(spark, root), target, donor)


def fill_weather_from_donor(spark: SparkSession, root: str) -> DataFrame:
    """Target-station blocks with nulls filled from the donor (scaled or copied)."""
    target, donor = donor_pair(spark, root)
    blocks = station_blocks(spark, root)
    return series.fill_from_donor(blocks, series.donor_ratio(blocks, target, donor), target, donor)


def daylight_features(spark: SparkSession, root: str) -> DataFrame:
    """Sunrise, sunset, day length and daylight flag per zone and block."""
    return series.daylight_features(panel(spark, root))


def sample_rows(spark: SparkSession, root: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of exactly n panel keys (fewer if the panel is smaller).

    Rows are ranked by a hash of their key and the seed; the global top-n is
    a per-partition top-n followed by one small merge.
    """
    p = panel(spark, root).select("cod_postal", "datetime", "mwh_total")
    h = F.md5(F.concat_ws("|", F.col("cod_postal"), F.col("datetime").cast("string"), F.lit(str(seed))))
    return p.orderBy(h, "cod_postal", "datetime").limit(n)
