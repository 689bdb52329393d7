"""Demand per zone and block straight from the feed."""

import datetime as dt

from panelcast.operators import clean, integrate

SLOT, LATER = "De 06:00:00 a 11:59:59 h", "De 18:00:00 a 23:59:59 h"
FEED = "data string, codi_postal long, sector_economic string, tram_horari string, valor long, received_at timestamp_ntz"
FIRST, SECOND = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)


def feed(spark):
    """Invented rows: corrections, ties, lost values and keys that cannot be read."""
    return spark.createDataFrame([
        ("2024-02-01", 1000, "Serveis", SLOT, 5, FIRST), ("2024-02-01", 1000, " SERVEIS", SLOT, 7, FIRST),
        ("2024-02-01", 1000, "Residencial", SLOT, 9, None), ("2024-02-01", 1000, "Residencial", SLOT, 2, FIRST),
        ("2024-02-01", 1000, "Indústria", SLOT, 4, FIRST), ("2024-02-01", 1000, "Indústria", SLOT, None, SECOND),
        ("2024-02-01", 1000, "No especificat", LATER, None, FIRST), ("2024-02-01", 1000, "No especificat", LATER, -3, None),
        ("2024-02-30", 1000, "Serveis", SLOT, 1, FIRST), ("2024-02-02", 1000, "Unknown", SLOT, 1, FIRST),
        ("2024-02-02", None, "Serveis", SLOT, 1, FIRST), ("2024-02-02", 1000, "Serveis", "No consta", 1, FIRST),
        ("2024-02-02", 1000, None, SLOT, 1, FIRST), ("2024-02-02", 23456, "Serveis", SLOT, 1, None)], FEED)


def test_totals_follow_the_latest_arrival_of_each_sector(spark):
    rows = {(r.cod_postal, str(r.datetime)): tuple(r)[2:] for r in integrate.demand_totals(feed(spark)).collect()}
    assert rows == {("01000", "2024-02-01 06:00:00"): (9, None, 2, 7, None),
                    ("01000", "2024-02-01 18:00:00"): (None, None, None, None, None),
                    ("23456", "2024-02-02 06:00:00"): (1, None, None, 1, None)}
    other = integrate.zone_block_totals(clean.clean_demand(feed(spark)))
    assert sorted(map(str, other.collect())) == sorted(map(str, integrate.demand_totals(feed(spark)).collect()))


def test_sectors_share_a_row_before_the_feed_is_shuffled(spark, small_root):
    from panelcast.plans.common import demand_blocks
    plan = demand_blocks(spark, small_root)._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert not any("Exchange" in line or "Repartition" in line for line in plan)
    first = [line for line in plan if "HashAggregate" in line][-1]
    assert "partial_max" in first and "sector_economic" not in first.split("functions=")[0]
