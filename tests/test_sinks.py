"""Partition replacement, snapshot replacement and the CSV export, checked by reading back."""

import datetime as dt

from pyspark.sql import functions as F

from gridmart import jobs, schemas
from gridmart.plans import refresh
from gridmart.sinks import partitions


def _bronze(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE_READINGS)


def _row(day, unit, qty):
    return (day.isoformat(), 1, unit, None, qty, "Generation", None, dt.datetime(2026, 1, 9), day)


D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def test_only_dates_with_rows_are_replaced(spark, scratch):
    path = f"{scratch}/readings"
    partitions.overwrite_partitions(_bronze(spark, [_row(D1, "A", "1"), _row(D2, "A", "2"), _row(D2, "B", "3")]), path)
    fresh = _bronze(spark, [_row(D2, "A", "20"), _row(D3, "A", "30")])
    partitions.overwrite_partitions(fresh, path)
    partitions.overwrite_partitions(fresh, path)
    got = sorted((r["settlement_date"], r["bmUnit"], r["quantity"]) for r in partitions.read_partitioned(spark, path, schemas.BRONZE_READINGS).collect())
    # Date 2 is replaced whole (unit B is gone), date 1 stays, a second write changes nothing.
    assert got == [(D1, "A", "1"), (D2, "A", "20"), (D3, "A", "30")]
    partitions.overwrite_partitions(_bronze(spark, []), path)
    assert partitions.read_partitioned(spark, path, schemas.BRONZE_READINGS).count() == 3


def test_replace_date_partitions_job(spark, tiny_root, scratch):
    out = jobs.replace_date_partitions(spark, tiny_root, out=scratch)
    fresh_dates = {r[0] for r in jobs.ingest_reading_responses(spark, tiny_root).select("settlement_date").distinct().collect()}
    stored = jobs.Pipeline(spark, tiny_root).raw_readings
    kept = stored.where(~F.col("settlementDate").cast("date").isin(list(fresh_dates))).count()
    fresh = jobs.ingest_reading_responses(spark, tiny_root).count()
    assert out.count() == kept + fresh
    again = jobs.replace_date_partitions(spark, tiny_root, out=scratch)
    assert again.count() == kept + fresh


def test_snapshot_is_replaced_even_when_empty(spark, scratch):
    path = f"{scratch}/register"
    partitions.overwrite_snapshot(spark.range(3), path)
    partitions.overwrite_snapshot(spark.range(0), path)
    assert spark.read.parquet(path).count() == 0


def test_csv_export_round_trip_keeps_spaces_quotes_and_nulls(spark, scratch):
    # Made-up operator names with edge spaces, a comma and a quote.
    rows = [(dt.date(2026, 1, 1), 1, "  Spaced Name ", None, 1.5), (dt.date(2026, 1, 1), 2, 'Quote "Co", Ltd', "x", None)]
    schema = "settlement_date date, settlement_period int, lead_party_name string, lead_party_id string, total_output_mwh double"
    df = spark.createDataFrame(rows, schema)
    tables_ = {name: df for name in ("mart_operator_period", "mart_fuel_mix", "mart_national_period", "mart_operator_revenue")}
    counts = {r["mart_name"]: r["rows"] for r in refresh.export_csv(spark, tables_, scratch).collect()}
    assert counts == {name: 2 for name in tables_}
    back = refresh.read_export(spark, f"{scratch}/mart_operator_period", schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    header = spark.read.text(f"{scratch}/mart_operator_period").where(F.col("value").startswith("settlement_date")).first()
    assert header["value"] == "settlement_date,settlement_period,lead_party_name,lead_party_id,total_output_mwh"
