"""Baseline forecasts and warnings handle only the blocks they need."""

import re

from pyspark.sql import functions as F

from panelcast.operators import forecast


def blocks(spark):
    """One invented zone with demand in every block from 2024-12-20 on."""
    return spark.range(400).select(
        F.lit("01000").alias("cod_postal"), F.col("id").alias("mwh_total"),
        F.timestamp_add("HOUR", (F.col("id") * 6).cast("int"), forecast.ts("2024-12-20 00:00:00")).alias("datetime"))


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_last_values_look_up_only_blocks_before_an_origin(spark):
    got = forecast.last_value_backtest(blocks(spark), fold_blocks=5)
    first = 47  # the block before 2025
    assert all(r.y_hat == first + (r.y - first - 1) // 5 * 5 for r in got.collect())
    assert re.search(r"Filter .*% 30\) = 0", plan_of(got))
