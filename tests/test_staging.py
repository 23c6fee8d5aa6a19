"""Staging types the measures strictly: text that is not a number fails the job."""

import datetime as dt

import pytest

from gridmart.operators import staging
from gridmart.schemas import GEN_READINGS


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_quantity_fails_the_job(spark, ansi):
    # Made-up rows: one quantity is not a number.
    rows = [("2026-01-05", 1, "U1", None, "1.5", "Generation", None, dt.datetime(2026, 1, 6)),
            ("2026-01-05", 2, "U1", None, "n/a", "Generation", None, dt.datetime(2026, 1, 6))]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        staged = staging.stage_readings(spark.createDataFrame(rows, GEN_READINGS))
        with pytest.raises(Exception):
            staged.collect()
        good = staging.stage_readings(spark.createDataFrame(rows[:1] + [rows[1][:4] + (None,) + rows[1][5:]], GEN_READINGS))
        assert sorted((r["settlement_period"], r["quantity_mwh"]) for r in good.collect()) == [(1, 1.5), (2, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
