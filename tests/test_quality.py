"""Declared checks catch planted faults, pass on clean data, and gate publishing."""

import datetime as dt

import pytest

from gridmart import config
from gridmart.plans import quality
from gridmart.schemas import GEN_READINGS


@pytest.fixture()
def clean(spark):
    day = dt.date(2026, 1, 5)
    op = spark.createDataFrame(
        [(day, 1, "A", "a", 10.0, 20.0, 1, 40.0, 0.5), (day, 1, "B", "b", 10.0, 20.0, 1, 40.0, 0.5)],
        "settlement_date date, settlement_period int, lead_party_name string, lead_party_id string, "
        "total_output_mwh double, total_output_mw double, active_units bigint, running_capacity_mw double, load_factor double",
    )
    mix = spark.createDataFrame(
        [(day, 1, "A", "WIND", 10.0, 1), (day, 1, "B", "CCGT", 10.0, 1)],
        "settlement_date date, settlement_period int, lead_party_name string, fuel_type string, fuel_output_mwh double, active_units bigint",
    )
    nat = spark.createDataFrame([(day, 1, 20.0, 2, 0.5)], "settlement_date date, settlement_period int, national_output_mwh double, active_operators bigint, hhi double")
    rev = spark.createDataFrame(
        [(day, 1, "A", 10.0, 50.0, 500.0), (day, 1, "B", 10.0, 50.0, 500.0)],
        "settlement_date date, settlement_period int, lead_party_name string, total_output_mwh double, price_gbp_per_mwh double, estimated_revenue_gbp double",
    )
    daily = spark.createDataFrame(
        [(day, "A", 10.0, 1), (day, "B", 10.0, 1)],
        "settlement_date date, lead_party_name string, daily_output_mwh double, active_periods bigint",
    )
    prices = spark.createDataFrame([(day, 1, 50.0)], "settlement_date date, settlement_period int, price_gbp_per_mwh double")
    return {
        "stg_mid": prices,
        "mart_operator_period": op,
        "mart_fuel_mix": mix,
        "mart_national_period": nat,
        "mart_operator_revenue": rev,
        "mart_operator_daily": daily,
    }


def test_clean_tables_pass_all_27(clean):
    report = quality.quality_report(clean)
    assert report.count() == 27
    assert report.where("NOT passed").count() == 0
    quality.gate(report)


def test_planted_faults_are_reported(spark, clean):
    day = dt.date(2026, 1, 5)
    faulty = dict(clean)
    faulty["stg_mid"] = clean["stg_mid"].union(spark.createDataFrame([(day, 2, 6000.0), (day, 3, None)], clean["stg_mid"].schema))
    faulty["mart_operator_period"] = clean["mart_operator_period"].union(
        spark.createDataFrame([(day, 1, "A", "a2", 1.0, 2.0, 1, 1.0, None)], clean["mart_operator_period"].schema)
    )
    faulty["mart_national_period"] = clean["mart_national_period"].union(
        spark.createDataFrame([(day, 2, None, 1, 1.5)], clean["mart_national_period"].schema)
    )
    faulty["mart_operator_daily"] = clean["mart_operator_daily"].union(
        spark.createDataFrame([(day, None, 1.0, 0)], clean["mart_operator_daily"].schema)
    )
    report = {(r["table_name"], r["check_name"], r["column_names"]): r["failures"] for r in quality.quality_report(faulty).collect()}
    assert report[("stg_mid", "accepted_range", "price_gbp_per_mwh")] == 1
    assert report[("stg_mid", "not_null", "price_gbp_per_mwh")] == 1
    assert report[("mart_operator_period", "unique_combination_of_columns", "settlement_date,settlement_period,lead_party_name")] == 1
    assert report[("mart_national_period", "not_null", "national_output_mwh")] == 1
    assert report[("mart_national_period", "accepted_range", "hhi")] == 1
    assert report[("mart_operator_daily", "not_null", "lead_party_name")] == 1
    assert report[("mart_operator_daily", "accepted_range", "active_periods")] == 1
    failing = {k for k, v in report.items() if v}
    assert len(failing) == 7
    with pytest.raises(quality.QualityGateError):
        quality.gate(quality.quality_report(faulty))


def test_declared_check_counts():
    assert sum(len(cols) for _, cols in config.DECLARED_NOT_NULL) == 18
    assert len(config.DECLARED_RANGES) == 4
    assert len(config.DECLARED_UNIQUE) == 5


def test_raw_reading_checks_read_the_readings_once_per_kind_of_count(spark, scratch):
    # Rows made up for the test: a repeat, a restatement and a unit that isn't registered.
    first, later = dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 9)
    rows = [("2026-01-05", 1, "U1", None, quantity, None, None, at) for quantity, at in (("1", first), ("1", first), ("2", later))]
    path = f"{scratch}/readings"
    spark.createDataFrame(rows, GEN_READINGS).write.parquet(path)
    units = spark.createDataFrame([("U2",)], "elexon_bm_unit string")
    report = quality.raw_reading_checks(spark.read.schema(GEN_READINGS).parquet(path), units)
    found = {row["check_name"]: row["failures"] for row in report.collect()}
    assert found == {
        "rows": 3, "null_quantity": 0, "bad_quantity": 0, "period_out_of_range": 0,
        "exact_repeats": 1, "restated_keys": 1, "newest_ties": 0, "unregistered_rows": 3,
    }
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3
