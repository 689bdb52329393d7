"""Reports compute their input once, and give the same rows as separate passes would."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators import forecast, profiles, quality
from panelcast.plans import forecasting


def blocks(spark, days=900, start="2022-06-01 00:00:00"):
    """Three invented zones with demand in every block; the last one collapses in 2024."""
    return spark.range(days * 4).select(
        F.explode(F.array(*map(F.lit, ["01000", "01001", "01002"]))).alias("cod_postal"), (F.col("id") % 97 + 50).alias("y"),
        F.timestamp_add("HOUR", (F.col("id") * 6).cast("int"), forecast.ts(start)).alias("datetime")).select(
        "cod_postal", "datetime", F.when((F.col("cod_postal") == "01002") & (F.year("datetime") == 2024), 1)
        .otherwise(F.col("y")).alias("mwh_total"))


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_audit_shuffles_blocks_once_and_keeps_zones_without_shifts(spark):
    audit = quality.level_shift_audit(blocks(spark))
    assert executed(audit).count("Range (") == 1
    assert {r.cod_postal: (r.n_months_out, r.longest_run, r.excluded) for r in audit.collect()} == {
        "01000": (0, 0, False), "01001": (0, 0, False), "01002": (6, 6, True)}


def test_holiday_effect_reads_the_panel_once(spark):
    rows = [(1, 0, 10), (0, 0, 20), (0, 1, 20), (0, 0, 50), (0, 1, None)]
    effect = profiles.holiday_effect(spark.createDataFrame(rows, "es_festivo int, es_finde int, mwh_total long"))
    assert "ExistingRDD" not in executed(effect)
    got = {r.flag: (r.mean_0, r.median_0, r.mean_1, r.median_1, r.reduction_pct) for r in effect.collect()}
    assert got == {"es_festivo": (30, 20, 10, 10, pytest.approx(200 / 3)), "es_finde": (pytest.approx(80 / 3), 20, 20, 20, 25)}


@pytest.fixture
def kept(monkeypatch):
    """Columns of the tables that a job stores."""
    found, real = [], forecasting.stored
    monkeypatch.setattr(forecasting, "stored", lambda df: found.append(df.columns) or real(df))
    return found


def test_zones_are_scored_once_for_both_exports(spark, small_root, tmp_path, kept):
    assert forecasting.export_scores(spark, small_root, str(tmp_path)).count() > 0
    assert [c[:2] for c in kept] == [["cod_postal", "n"]]


def test_zones_are_scored_once_for_ranks_and_wins(spark, small_root, kept):
    assert forecasting.paired_model_comparison(spark, small_root).count() == 1
    assert [c[:2] for c in kept] == [["model", "cod_postal"]]
