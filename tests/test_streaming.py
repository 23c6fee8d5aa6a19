"""Streams fed in shuffled batches, with a restart, equal the batch queries on all rows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from gridmart.operators import attribution, latest, staging
from gridmart.plans import analytics, marts
from gridmart.schemas import BRONZE_PRICES, BRONZE_READINGS, GEN_READINGS
from gridmart.sources import tables
from gridmart.sources.responses import classify_bodies, quarantine
from gridmart.streaming import readings as stream_readings

from .compare import rows_of


def _same(a, b):
    cols = a.columns
    ga, gb = rows_of(a.toPandas()), rows_of(b.select(*cols).toPandas())
    assert len(ga) == len(gb)
    for x, y in zip(ga, gb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in a random row order, one file per write."""
    shuffled = df.withColumn("__part", (F.rand(7) * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def raw(spark, tiny_root):
    return tables.read_table(spark, tiny_root, "gen_readings"), tables.read_table(spark, tiny_root, "unit_register")


def test_readings_stream_in_batches_with_restart(spark, raw, tmp_path_factory):
    readings, units = raw
    base = str(tmp_path_factory.mktemp("stream"))
    source = f"{base}/source"
    _split(spark, readings.where(F.col("settlementPeriod") <= 24), source, 2)
    warehouse = f"{base}/warehouse"
    stream_readings.run_readings_stream(spark, source, units, warehouse, files_per_batch=1)
    # More files land later (including restatements of already-seen keys); the stream restarts.
    _split(spark, readings.where(F.col("settlementPeriod") > 24), source, 2)
    layout = stream_readings.run_readings_stream(spark, source, units, warehouse, files_per_batch=1)

    staged = staging.stage_readings(readings)
    resolved = latest.latest_readings(staged)
    op = marts.operator_period(
        attribution.generating_readings(
            attribution.attribute_readings(resolved, latest.latest_units(staging.stage_units(units)))
        )
    )
    _same(layout.read(spark, "latest_readings"), resolved)
    _same(layout.read(spark, "operator_period"), op)
    _same(layout.read(spark, "national_period"), marts.national_period(op))
    _same(layout.read(spark, "restatements"), analytics.restatements(staged))


def test_restatement_to_zero_retracts_the_key(spark, tmp_path):
    # Made-up rows: one unit generates, then a later version restates it to zero.
    import datetime as dt

    t0, t1 = dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 9)
    first = [("2026-01-05", 1, "U1", None, "10", "Generation", None, t0), ("2026-01-05", 2, "U1", None, "4", "Generation", None, t0)]
    later = [("2026-01-05", 1, "U1", None, "0", "Generation", None, t1)]
    units = spark.createDataFrame(
        [("U1", None, "Op", "o", "WIND", "T", "20", "0", None, "P", t0)],
        "elexonBmUnit string, nationalGridBmUnit string, leadPartyName string, leadPartyId string, "
        "fuelType string, bmUnitType string, generationCapacity string, demandCapacity string, "
        "interconnectorId string, productionOrConsumptionFlag string, ingested_at timestamp",
    )
    source, warehouse = f"{tmp_path}/source", f"{tmp_path}/warehouse"
    spark.createDataFrame(first, GEN_READINGS).coalesce(1).write.parquet(source)
    layout = stream_readings.run_readings_stream(spark, source, units, warehouse)
    assert sorted(r["settlement_period"] for r in layout.read(spark, "operator_period").collect()) == [1, 2]
    spark.createDataFrame(later, GEN_READINGS).coalesce(1).write.mode("append").parquet(source)
    layout = stream_readings.run_readings_stream(spark, source, units, warehouse)
    assert sorted(r["settlement_period"] for r in layout.read(spark, "operator_period").collect()) == [2]
    changes = [(r["quantity_mwh"], r["previous_mwh"]) for r in layout.read(spark, "restatements").collect()]
    assert changes == [(0.0, 10.0)]


def test_a_replayed_batch_changes_nothing(spark, raw, tmp_path):
    readings, units = raw
    staged = staging.stage_readings(readings.where(F.col("settlementPeriod") <= 6))
    register = latest.latest_units(staging.stage_units(units))
    layout = stream_readings.ReadingsStream(f"{tmp_path}/warehouse")
    for _ in range(2):
        stream_readings.process_batch(spark, layout, register, staged)
    _same(layout.read(spark, "latest_readings"), latest.latest_readings(staged))
    _same(layout.read(spark, "restatements"), analytics.restatements(staged))


def test_a_mart_alone_keeps_no_copy_of_the_readings_but_their_versions(spark, raw, tmp_path):
    readings, units = raw
    staged = staging.stage_readings(readings.where(F.col("settlementPeriod") <= 6))
    register = latest.latest_units(staging.stage_units(units))
    layout = stream_readings.ReadingsStream(f"{tmp_path}/warehouse")
    stream_readings.process_batch(spark, layout, register, staged, ("fuel_mix",))
    assert sorted(os.listdir(layout.warehouse)) == ["fuel_mix", "versions"]
    delivered = attribution.generating_readings(attribution.attribute_readings(latest.latest_readings(staged), register))
    _same(layout.read(spark, "fuel_mix"), marts.fuel_mix(delivered))


@pytest.fixture()
def spread_readings(spark):
    """Made-up readings of two dates, both in each of 8 tasks."""
    return spark.range(0, 800, 1, 8).selectExpr(
        "date_add(DATE'2026-01-01', int(id % 2)) AS settlement_date",
        "int(id % 48) + 1 AS settlement_period",
        "concat('T_UNIT-', id % 5) AS bm_unit",
        "CAST(NULL AS string) AS national_grid_bm_unit",
        "double(id) AS quantity_mwh",
        "CAST(NULL AS string) AS psr_type",
        "CAST(NULL AS string) AS half_hour_end_time",
        "timestamp_seconds(id) AS ingested_at",
    )


@pytest.mark.parametrize("resolve", [latest.latest_quantities, latest.latest_readings, analytics.restatements])
def test_versions_are_shuffled_once_and_sorted_after_it(spread_readings, resolve):
    resolved = resolve(stream_readings.by_reading(spread_readings))
    plan = resolved._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not re.search("Sort|Aggregate", plan[plan.index("Exchange") :])
    _same(resolved, resolve(spread_readings))


def test_versions_that_differ_in_texts_alone_restate_nothing_and_no_text_is_shuffled(spark):
    # Made-up rows: (load day, MWh, text) of one reading's versions.
    versions = [(1, 5.0, "b"), (1, 5.0, "a"), (2, 5.0, "c"), (3, 7.0, "a"), (3, 7.0, None), (4, None, "a")]
    staged = spark.createDataFrame(versions, "day int, quantity_mwh double, psr_type string").selectExpr(
        "DATE'2026-01-05' AS settlement_date", "1 AS settlement_period", "'U1' AS bm_unit", "psr_type AS national_grid_bm_unit",
        "quantity_mwh", "psr_type", "psr_type AS half_hour_end_time", "timestamp_seconds(day) AS ingested_at",
    )
    changed = analytics.restatements(stream_readings.by_reading(staged))
    assert sorted((row["ingested_at"].second, row["quantity_mwh"], row["previous_mwh"]) for row in changed.collect()) == [(3, 7.0, 5.0), (4, None, 7.0)]
    assert "half_hour_end_time" not in changed._jdf.queryExecution().optimizedPlan().toString()
