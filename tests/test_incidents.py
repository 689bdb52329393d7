"""Repair and proposal of metering incidents on hand-worked cases.  All demand values and incidents are made up."""

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import clean

Z = "cod_postal string, datetime timestamp_ntz, mwh_total long, mwh_industria long, mwh_residencial long, " \
    "mwh_servicios long, mwh_no_especificado long"
REGISTER = "incident_id long, cod_postal long, sector_economic string, starts_at timestamp_ntz, ends_at timestamp_ntz, action string"


def at(year, day, hour=0, month=3):
    return dt.datetime(year, month, day, hour)


@pytest.fixture(scope="module")
def z(spark):
    """One zone at midnight of the first days of March: industry reports year - 2000 + day, the others 10 and 20."""
    rows = [("01000", at(y, d), None, y - 2000 + d, 10, 20, 5 if y == 2023 else None)
            for y in range(2018, 2024) for d in range(1, 5)]
    return spark.createDataFrame([(r[0], r[1], sum(v or 0 for v in r[3:]), *r[3:]) for r in rows], Z)


def test_what_was_known_at_any_moment_is_the_clean_table_of_that_moment(spark, small_root):
    feed = spark.read.parquet(f"{small_root}/demand_feed.parquet")
    history = clean.demand_history(feed.unionByName(feed.where("codi_postal % 3 = 0"))).cache()
    for moment in ("2021-06-01", "2024-02-15", "2026-12-31"):
        known = history.where(f"known_from <= '{moment}' AND (known_to IS NULL OR known_to > '{moment}')")
        table = clean.clean_demand(feed.where(f"received_at <= '{moment}'"))
        known = known.select(*table.columns)
        assert known.exceptAll(table).isEmpty() and table.exceptAll(known).isEmpty()
    history.unpersist()
