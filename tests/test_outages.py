"""Outage alerts follow restatements; the readings are made up for the test."""

import datetime as dt

from gridmart import jobs, schemas
from gridmart.sinks import partitions
from gridmart.streaming import outages
from gridmart.streaming.readings import run_readings_stream

DAYS = [dt.date(2026, 1, day) for day in (5, 6, 8)]
UNITS = "elexonBmUnit string, nationalGridBmUnit string, leadPartyName string, leadPartyId string, fuelType string, bmUnitType string, generationCapacity string, demandCapacity string, interconnectorId string, productionOrConsumptionFlag string, ingested_at timestamp"


def test_later_readings_withdraw_split_and_create_alerts(spark, tmp_path):
    source, warehouse = f"{tmp_path}/source", f"{tmp_path}/warehouse"
    units = spark.createDataFrame([], UNITS)

    def land(version, values):
        """Store readings and return the alerts of at least three half hours after them."""
        loaded = dt.datetime(2026, 2, version)
        rows = [(str(DAYS[day]), period, unit, None, str(mwh), "Generation", None, loaded) for (day, period, unit), mwh in values.items()]
        partitions.append_rows(spark.createDataFrame(rows, schemas.GEN_READINGS).coalesce(1), source)
        layout = run_readings_stream(spark, source, units, warehouse, wanted=("delivery_runs",))
        found = outages.outage_alerts(layout.read(spark, "delivery_runs"), layout.read(spark, "half_hours"), 3)
        return sorted((row[0], DAYS.index(row[1]), *row[2:]) for row in found.collect())

    # "on" always delivers and so makes six half hours; "off" only delivers in the first one.
    always = {(day, period, "on"): 5 for day in range(3) for period in (1, 2)}
    assert land(1, always | {(0, 1, "off"): 3, (2, 2, "never"): 0}) == [("off", 0, 2, 5, True)]
    # An hour that nobody had a reading for lengthens the silence.
    assert land(2, {(1, 3, "on"): 5}) == [("off", 0, 2, 6, True)]
    # A late delivery in the middle ends it, and leaves a shorter one before and one too short after.
    assert land(3, {(2, 1, "off"): 1}) == [("off", 0, 2, 4, False)]
    # The first delivery was none after all, so the silence before the other one follows nothing.
    assert land(4, {(0, 1, "off"): 0}) == []
    assert land(5, {(2, 1, "off"): -1, (0, 2, "off"): 2}) == [("off", 1, 1, 5, True)]


def test_a_shorter_silence_can_be_asked_for(spark, tiny_root, scratch):
    long = {tuple(row) for row in jobs.stream_outage_alerts(spark, tiny_root).collect()}
    every = {tuple(row) for row in jobs.stream_outage_alerts(spark, tiny_root, 1, scratch).collect()}
    assert long == {row for row in every if row[3] >= 24} and len(every) > len(long)
