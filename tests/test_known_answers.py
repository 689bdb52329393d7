"""Known answers on small hand-built rows, including odd and null rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import iso_weekday, pad_code
from panelcast.operators import clean, features, forecast, spatial


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_pad_code_never_shortens(spark):
    df = spark.createDataFrame([(8001,), (123456,), (None,)], "c bigint")
    assert [r[0] for r in df.select(pad_code("c")).collect()] == ["08001", "123456", None]


def test_calendar_of_a_sunday_in_iso_week_53(spark):
    df = spark.createDataFrame([(ts("2021-01-03 00:00:00"),)], "t timestamp_ntz")
    r = df.select(iso_weekday(F.col("t")).alias("wd"), F.weekofyear("t").alias("wk")).first()
    assert (r.wd, r.wk) == (7, 53)


def test_clean_demand_slots_padding_and_latest_value(spark):
    raw = spark.createDataFrame([
        (2025, "2025-01-01", 8001, "08019", "Indústria", "De 00:00:00 a 05:59:59 h", 287, ts("2025-02-01 00:00:00")),
        (2025, "2025-01-01", 8001, "08019", " INDÚSTRIA ", "De 00:00:00 a 05:59:59 h", 300, ts("2025-03-01 00:00:00")),
        (2025, "2025-01-01", 8002, "08019", "Residencial", "De 06:00:00 a 11:59:59 h", 150, ts("2025-02-01 00:00:00")),
        (2025, "2025-01-01", 8003, "08019", "Serveis", "No consta", 999, ts("2025-02-01 00:00:00")),
        (2025, "2025-01-01", 8003, "08019", "Serveis", None, 5, ts("2025-02-01 00:00:00")),
        (2025, "2025-01-01", 8004, "08019", "Serveis", "De 18:00:00 a 23:59:59 h", None, ts("2025-02-01 00:00:00")),
        (2025, "2025-01-01", 8004, "08019", "Serveis", "De 18:00:00 a 23:59:59 h", 7, ts("2025-02-01 00:00:00")),
    ], "any bigint, data string, codi_postal bigint, codi_municipi string, sector_economic string, "
       "tram_horari string, valor bigint, received_at timestamp_ntz")
    rows = {(r.cod_postal, r.sector_economic): (r.datetime, r.mwh)
            for r in clean.clean_demand(raw).collect()}
    assert rows == {("08001", "Indústria"): (ts("2025-01-01 00:00:00"), 300),
                    ("08002", "Residencial"): (ts("2025-01-01 06:00:00"), 150),
                    ("08004", "Serveis"): (ts("2025-01-01 18:00:00"), 7)}


def test_clean_demand_odd_labels_and_missing_arrival_times(spark):
    # Made-up feed rows: a tab-padded label with a decomposed accent, a key
    # whose arrivals are all missing and a key mixing missing and real ones.
    raw = spark.createDataFrame([
        (2025, "2025-01-02", 8010, "08019", "\tIndu\u0301stria\u000b", "De 00:00:00 a 05:59:59 h", 4, None),
        (2025, "2025-01-02", 8011, "08019", "Serveis", "De 00:00:00 a 05:59:59 h", 10, None),
        (2025, "2025-01-02", 8011, "08019", "Serveis", "De 00:00:00 a 05:59:59 h", 12, None),
        (2025, "2025-01-02", 8012, "08019", "Serveis", "De 00:00:00 a 05:59:59 h", 50, None),
        (2025, "2025-01-02", 8012, "08019", "Serveis", "De 00:00:00 a 05:59:59 h", 20, ts("2025-02-01 00:00:00")),
    ], "any bigint, data string, codi_postal bigint, codi_municipi string, sector_economic string, "
       "tram_horari string, valor bigint, received_at timestamp_ntz")
    rows = {(r.cod_postal, r.sector_economic): r.mwh for r in clean.clean_demand(raw).collect()}
    assert rows == {("08010", "Indústria"): 4, ("08011", "Serveis"): 12, ("08012", "Serveis"): 20}


def test_clean_weather_keeps_valid_and_unknown_status(spark):
    raw = spark.createDataFrame([
        ("a1", "D5", "32", "2019-01-01T00:00:00.000", "14.1", "V", "SH", ts("2019-01-01 01:00:00")),
        ("a2", "D5", "32", "2019-01-01T00:30:00.000", "13.8", None, "SH", ts("2019-01-01 01:00:00")),
        ("a3", "X2", "33", "2019-01-01T00:00:00.000", "72.5", "N", "SH", ts("2019-01-01 01:00:00")),
        ("a4", "D5", "33", "2019-01-01T00:00:00.000", " 12,5", "V", "SH", ts("2019-01-01 01:00:00")),
        ("a5", "D5", "34", "2019-01-01T00:00:00.000", "1009", "V", "SH", ts("2019-01-01 01:00:00")),
    ], "id string, codi_estacio string, codi_variable string, data_lectura string, valor_lectura string, "
       "codi_estat string, codi_base string, received_at timestamp_ntz")
    out = {r.reading_time: (r.temp, r.humedad) for r in clean.clean_weather(raw).collect()}
    assert out == {ts("2019-01-01 00:00:00"): (14.1, None), ts("2019-01-01 00:30:00"): (13.8, None)}


def test_surface_temperature_conversion(spark):
    raw = spark.createDataFrame([("i1", 8001, "2019-01-01", 14286.0), ("i1", 8001, "2019-01-01", 14286.0),
                                 ("i2", 8002, "2019-01-01", 14350.0), ("i3", 8003, "2019-07-15", 15000.0),
                                 ("i4", 8004, "2019-07-15", float("nan"))],
                                "system_index string, cod_postal bigint, fecha string, mean double")
    out = {r.cod_postal: r.lst_celsius for r in clean.clean_surface_temperature(raw).collect()}
    assert out == {"08001": 12.57, "08002": 13.85, "08003": 26.85, "08004": None}


def test_centroid_is_vertex_mean_with_closing_vertex(spark):
    g = '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4],[0,0]]]}'
    m = '{"type":"MultiPolygon","coordinates":[[[[0,0],[4,0],[4,4],[0,4],[0,0]]]]}'
    shapes = spark.createDataFrame([(1, "8001", None, "x", g), (2, " 08002", "  Nom ", "x", m)],
                                   "feature_id bigint, cod_postal string, nom_postal string, "
                                   "codi_municipi string, geometry string")
    out = {r.cod_postal: (r.nombre_postal, r.centroide_lon, r.centroide_lat)
           for r in spatial.zone_attributes(shapes).collect()}
    assert out == {"08001": ("Desconocido", 1.6, 1.6), "08002": ("Nom", 1.6, 1.6)}


def test_nearest_station_breaks_ties_by_listing_order(spark):
    zones = spark.createDataFrame([("z", 0.0, 0.0)], "cod_postal string, centroide_lon double, centroide_lat double")
    st = spark.createDataFrame([("B", "b", 1.0, 0.0, 2), ("A", "a", -1.0, 0.0, 1), ("C", "c", 5.0, 5.0, 0)],
                               "codi_estacio string, nom_estacio string, lon double, lat double, ordre int")
    assert spatial.nearest_station(zones, st).first().codi_estacio == "A"
    assert spatial.nearest_station(zones, st, block=1).first().codi_estacio == "A"


def test_nearest_station_is_exact_at_any_distance_and_size(spark):
    zones = spark.createDataFrame([("far", 100.0, 0.0), ("near", 0.1, 0.0)],
                                  "cod_postal string, centroide_lon double, centroide_lat double")
    # More than 50,000 stations, all of them over 90 degrees away from the first zone.
    i = F.col("id")
    st = spark.range(60_000).select(F.format_string("S%05d", i).alias("codi_estacio"), F.lit("s").alias("nom_estacio"),
                                    (i / -10_000).alias("lon"), F.lit(0.0).alias("lat"), i.cast("int").alias("ordre"))
    for block in (spatial.STATION_BLOCK, 100_000):
        got = {r.cod_postal: r.codi_estacio for r in spatial.nearest_station(zones, st, block).collect()}
        assert got == {"far": "S00000", "near": "S00000"}
    none = spatial.nearest_station(zones, st.where("false")).collect()
    assert [r.codi_estacio for r in none] == [None, None]


def test_degree_days_keep_nulls(spark):
    t = spark.createDataFrame([(10.0,), (18.0,), (30.0,), (None,)], "t double")
    got = [(r.h, r.c) for r in t.select(features.hdd(F.col("t")).alias("h"),
                                         features.cdd(F.col("t")).alias("c")).collect()]
    assert got == [(5.0, 0.0), (0.0, 0.0), (0.0, 8.0), (None, None)]


def _series(spark, values):
    start = ts("2024-01-01 00:00:00")
    rows = [("z", start + dt.timedelta(hours=6 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "cod_postal string, datetime timestamp_ntz, mwh_total bigint")


def test_rolling_mean_needs_a_full_frame(spark):
    z = _series(spark, [1, 3, None, 5, 7, 9])
    out = features.demand_lags(z, lags=(1,), window=2).orderBy("datetime").collect()
    assert [r.rolling_mean_7d for r in out] == [None, None, 2.0, None, None, 6.0]


def test_interpolation_in_time_with_nearest_edges(spark):
    start = ts("2024-01-01 00:00:00")
    vals = [None, 2.0, None, None, 8.0, None]
    p = spark.createDataFrame([("z", start + dt.timedelta(hours=6 * i), v, v, v, v) for i, v in enumerate(vals)],
                              "cod_postal string, datetime timestamp_ntz, temp_mean double, "
                              "humedad_mean double, viento_mean double, irradiancia_mean double")
    out = features.interpolate_covariates(p).orderBy("datetime").collect()
    assert [r.temp_mean for r in out] == pytest.approx([2, 2, 4, 6, 8, 8])


def test_forecast_metrics_known_answer(spark):
    bt = spark.createDataFrame([("z", 0.0, 1.0), ("z", 2.0, 2.0), ("z", 4.0, 2.0), ("z", None, 3.0)],
                               "cod_postal string, y double, y_hat double")
    r = forecast.forecast_metrics(bt).first()
    assert r.n == 3
    assert (r.r2, r.mae, r.mape, r.wmape) == pytest.approx((0.375, 1.0, 25.0, 50.0))
    assert r.rmse == pytest.approx(1.290994, rel=1e-6)


def test_constant_actuals_score_one_only_when_matched(spark):
    bt = spark.createDataFrame([("a", 5.0, 5.0), ("a", 5.0, 5.0), ("b", 5.0, 5.0), ("b", 5.0, 4.0)],
                               "cod_postal string, y double, y_hat double")
    got = {r.cod_postal: r.r2 for r in forecast.forecast_metrics(bt).collect()}
    assert got == {"a": 1.0, "b": 0.0}


def test_gaps_against_the_global_grid(spark):
    start = ts("2024-01-01 00:00:00")
    rows = [("a", start + dt.timedelta(hours=6 * i), 1) for i in range(8)] + \
           [("b", start + dt.timedelta(hours=6 * i), 1) for i in (2, 3, 6)]
    z = spark.createDataFrame(rows, "cod_postal string, datetime timestamp_ntz, mwh_total bigint")
    missing = sorted((r.cod_postal, r.datetime) for r in
                     __import__("panelcast.operators.quality", fromlist=["q"]).missing_blocks(z).collect())
    expect = [("b", start + dt.timedelta(hours=6 * i)) for i in (0, 1, 4, 5, 7)]
    assert missing == expect


def test_wide_matrix_has_a_row_for_blocks_that_every_zone_misses(spark):
    from panelcast.operators.profiles import wide_matrix
    t = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 18)]
    z = spark.createDataFrame([("a", t[0], 1.0), ("b", t[1], 2.0)], "cod_postal string, datetime timestamp_ntz, mwh_total double")
    rows = [tuple(r)[1:] for r in wide_matrix(z, ["a", "b"]).collect()]
    assert rows == [(1.0, None), (None, None), (None, None), (None, 2.0)]
