"""Daily runs on one warehouse: each day publishes, faults block, and stops lose nothing.

All rows are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridmart import schemas
from gridmart.operators import latest, staging
from gridmart.plans import refresh
from gridmart.session import scratch_path

from .test_worked_example import price, reading, unit, write_tables

DAYS = [dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 7)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """One stored day and published histories of an earlier day."""
    folder = str(tmp_path_factory.mktemp("refresh"))
    write_tables(
        spark, folder, [reading(period, "N1", 40) for period in (1, 49, 50)], [unit("N1", "Atom", "a", "NUCLEAR", 100)], [price(1, 100)]
    )
    for name, schema in (("daily_history", schemas.DAILY_HISTORY), ("fuel_mix_history", schemas.FUEL_MIX_HISTORY)):
        old = {"settlement_date": "2025-12-01", "lead_party_name": "Old", "daily_output_mwh": "7.5", "fuel_type": "WIND"}
        rows = [tuple(old.get(column, "") for column in schema.fieldNames())]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def landed(spark, day, quantity, owner="Atom", periods=(1, 50), value=60.0):
    """A run's bodies: one date's readings in two periods, its price and the register."""
    at = dt.datetime.combine(day, dt.time(6))
    iso = str(day)
    rows = [("B1610", day, p, [{"settlementDate": iso, "settlementPeriod": p, "bmUnit": "N1", "quantity": quantity}]) for p in periods]
    rows += [("MID", day, None, [{"settlementDate": iso, "settlementPeriod": 1, "dataProvider": "APXMIDP", "price": value, "volume": 1}])]
    rows += [("BMUNITS", None, None, [{"elexonBmUnit": "N1", "leadPartyName": owner, "leadPartyId": "a", "fuelType": "NUCLEAR", "generationCapacity": 100}])]
    bodies = [(i, day, name, date, period, 1, at, json.dumps({"data": data})) for i, (name, date, period, data) in enumerate(rows)]
    return spark.createDataFrame([*bodies, (99, day, "MID", day, None, 1, at, "<html>")], schemas.REFRESH_RESPONSES)


def state(spark, warehouse):
    return {row["table"]: (row["rows"], row["fingerprint"]) for row in refresh.stored_state(spark, warehouse.out).collect()}


def test_two_days_publish_and_a_blocked_run_publishes_once_mended(spark, root):
    warehouse = refresh.Warehouse(spark, scratch_path(spark, "refresh-test"))
    refresh.daily_refresh(warehouse, root, landed(spark, DAYS[1], 10), DAYS[1])
    with pytest.raises(refresh.ChecksFailed):
        refresh.daily_refresh(warehouse, root, landed(spark, DAYS[2], 20, value=9999.0), DAYS[2])
    blocked = {row["run_date"]: row for row in warehouse.runs().collect()}
    assert [blocked[day]["published"] for day in DAYS[1:]] == [True, False]
    assert blocked[DAYS[2]]["stored_readings"] == 3 + 2 + 2 and blocked[DAYS[2]]["history_mwh"] == 7.5 + 120 + 20
    refresh.daily_refresh(warehouse, root, landed(spark, DAYS[2], 20), DAYS[2])
    mended = {row["run_date"]: row for row in warehouse.runs().collect()}
    assert mended[DAYS[2]]["published"] and mended[DAYS[2]]["history_mwh"] == 7.5 + 120 + 20 + 40
    # Periods 49 and 50 of the stored day are still there; repeating the run changes nothing.
    assert mended[DAYS[2]]["stored_readings"] == 7 and mended[DAYS[2]]["daily_rows"] == 4
    before = state(spark, warehouse)
    refresh.daily_refresh(warehouse, root, landed(spark, DAYS[2], 20), DAYS[2])
    assert state(spark, warehouse) == before
    with pytest.raises(ValueError, match="later"):
        refresh.daily_refresh(warehouse, root, landed(spark, DAYS[1], 10), DAYS[1])


def test_a_half_replaced_history_is_finished_first(spark, root):
    def stop(step):
        if armed and step == "merge operator_daily":
            armed.clear()
            # The stop leaves a published date deleted but not yet replaced.
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse.out}/published/operator_daily/settlement_date=2026-01-06")
            assert path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            raise KeyboardInterrupt

    armed = []
    warehouse = refresh.Warehouse(spark, scratch_path(spark, "refresh-test"), stop)
    refresh.daily_refresh(warehouse, root, landed(spark, DAYS[1], 10), DAYS[1])
    armed.append(True)
    # The new owner leaves the former one's published row to be kept.
    with pytest.raises(KeyboardInterrupt):
        refresh.daily_refresh(warehouse, root, landed(spark, DAYS[2], 20, owner="New"), DAYS[2])
    refresh.daily_refresh(warehouse, root, landed(spark, DAYS[2], 20, owner="New"), DAYS[2])
    names = {(str(row["settlement_date"]), row["lead_party_name"]) for row in warehouse.published(refresh.TABS[0]).collect()}
    days = ("2026-01-05", "2026-01-06")
    assert names == {("2025-12-01", "Old"), ("2026-01-07", "New"), *((day, name) for day in days for name in ("Atom", "New"))}


def test_a_run_resolves_only_the_dates_that_were_loaded_since(spark, root):
    warehouse = refresh.Warehouse(spark, scratch_path(spark, "refresh-test"))

    def resolved():
        readings = staging.stage_readings(spark.read.schema(schemas.BRONZE_READINGS).parquet(warehouse.readings))
        expected = latest.latest_quantities(readings)
        found = warehouse.resolved_readings().select(*expected.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        files = spark.read.schema(refresh.NEWEST).parquet(warehouse.newest).select("loaded_date", "_metadata.file_path")
        return {row[0]: row[1] for row in files.collect()}

    warehouse.adopt(root)
    before = resolved()
    warehouse.load(landed(spark, DAYS[1], 10), DAYS[1], 25)
    after = resolved()
    assert after.pop(DAYS[1]) and after == before

    # Asked for one day but stating another: the newer version wins, and no longer once its day is loaded anew.
    stray = landed(spark, DAYS[1], 70).withColumn("request_date", F.lit(DAYS[2])).withColumn("received_at", F.lit(dt.datetime(2026, 1, 9)))
    warehouse.load(stray, DAYS[2], 25)
    resolved()
    assert {row["quantity_mwh"] for row in warehouse.resolved_readings().where(F.col("settlement_date") == DAYS[1]).collect()} == {70}
    # Two loads without a build in between, as after a stop.
    warehouse.load(landed(spark, DAYS[2], 20), DAYS[2], 25)
    warehouse.load(landed(spark, DAYS[1], 30), DAYS[2], 25)
    resolved()
    assert {row["quantity_mwh"] for row in warehouse.resolved_readings().where(F.col("settlement_date") == DAYS[1]).collect()} == {30}


def test_a_run_stopped_while_publishing_goes_on_from_its_marts(spark, root):
    steps = []

    def stop(step):
        steps.append(step)
        if steps.count("merge fuel_mix") == 1:
            raise KeyboardInterrupt

    warehouse = refresh.Warehouse(spark, scratch_path(spark, "refresh-test"), stop)
    with pytest.raises(KeyboardInterrupt):
        refresh.daily_refresh(warehouse, root, landed(spark, DAYS[1], 10), DAYS[1])
    load = f"{DAYS[1]} 25 {refresh._fingerprint(landed(spark, DAYS[1], 10))}"
    assert warehouse.has_built(load) and not warehouse.has_built(load.replace(" 25 ", " 24 "))
    assert refresh._fingerprint(landed(spark, DAYS[1], 20)) not in load
    steps.append("merge fuel_mix")
    refresh.daily_refresh(warehouse, root, landed(spark, DAYS[1], 10), DAYS[1])
    assert steps.count("load") == steps.count("build") == 1 and steps[-1] == "publish fuel_mix"
    run = warehouse.runs().first()
    assert run["published"] and run["history_mwh"] == 7.5 + 120 + 20
    # Once it came to its end, a repeated run does everything anew.
    assert not warehouse.has_built(load)
