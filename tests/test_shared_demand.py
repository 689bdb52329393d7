"""Jobs that read demand per zone and block several times compute it once."""

import pytest

from panelcast.functions.columns import SECTOR_LABELS, canonical_label, parse_day
from panelcast.plans import audit, diagnostics, forecasting, profiles


def test_days_and_labels_are_read_strictly(spark):
    rows = [("2024-02-29", "Serveis"), ("2023-02-29", " SERVEIS\t"), ("2024-1-05", "Indústria"), ("2024-01-5 ", "x"),
            (None, None)]
    got = spark.createDataFrame(rows, "d string, s string").select(
        parse_day("d").cast("string"), canonical_label("s", SECTOR_LABELS)).collect()
    assert [tuple(r) for r in got] == [("2024-02-29 00:00:00", "Serveis"), (None, "Serveis"), (None, "Indústria"),
                                       (None, None), (None, None)]


@pytest.mark.parametrize("job", [
    forecasting.alert_levels, forecasting.calibrate_alerts, forecasting.peak_detection,
    forecasting.score_bands, forecasting.alert_board, forecasting.baseline_leaderboard, diagnostics.stl_decompose,
    diagnostics.cluster_profiles, audit.gap_report, audit.modelling_zones, profiles.wide_matrix])
def test_the_feed_is_not_read_again_by_each_use(spark, small_root, job):
    assert "demand_feed" not in job(spark, small_root)._jdf.queryExecution().toString()
