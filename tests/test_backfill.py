"""Loading chosen dates over what is stored. All rows are made up for the test."""

import datetime as dt
import json

import pytest

from gridmart import jobs, schemas

from .test_worked_example import price, reading, unit, write_tables

DAYS = [dt.date(2026, 1, day) for day in range(5, 9)]


def _body(number, run, dataset, date, period, records):
    text = records if isinstance(records, str) else json.dumps({"data": records})
    return (number, run, dataset, date, period, 1, dt.datetime(2026, 2, number), text)


def _readings(date, period, *values):
    return [{"settlementDate": str(date), "settlementPeriod": period, "bmUnit": f"N{at}", "quantity": value} for at, value in enumerate(values)]


def _price(date, value, provider="APXMIDP"):
    return {"settlementDate": str(date), "settlementPeriod": 1, "dataProvider": provider, "price": value, "volume": 1}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """The 5th is stored; later runs landed bodies for the 5th to the 7th."""
    folder = str(tmp_path_factory.mktemp("backfill"))
    write_tables(spark, folder, [reading(1, "N1", 40), reading(1, "N1", 40), reading(2, "N1", 1)], [unit("N1", "Atom", "a", "NUCLEAR", 100)], [price(1, 100)])
    early, late = DAYS[1], DAYS[3]
    landed = [
        _body(1, early, "B1610", DAYS[0], 1, _readings(DAYS[0], 1, 7, 8)),
        # The later run got nothing for the 5th, so the earlier one's rows count.
        _body(2, late, "B1610", DAYS[0], 1, []),
        _body(3, early, "B1610", DAYS[1], 1, _readings(DAYS[1], 1, 1)),
        _body(4, late, "B1610", DAYS[1], 2, _readings(DAYS[1], 2, 2.5, 3)),
        # Period 49 is not asked for.
        _body(5, late, "B1610", DAYS[1], 49, _readings(DAYS[1], 49, 90)),
        _body(6, late, "B1610", DAYS[2], 1, "<html>"),
        _body(7, late, "MID", DAYS[1], None, [_price(DAYS[1], -4.0), _price(DAYS[1], 0, "N2EXMIDP"), _price(DAYS[2], 77)]),
    ]
    spark.createDataFrame(landed, schemas.REFRESH_RESPONSES).write.parquet(f"{folder}/refresh_responses.parquet")
    return folder


def _run(spark, root, *dates, **window):
    rows = jobs.backfill_range(spark, root, *dates, **window).collect()
    return {(row["dataset"], row["settlement_date"]): (row["stored_rows"], row["reloaded"], row["total"]) for row in rows}


STORED = {("B1610", DAYS[0]): (3, False, 81.0), ("MID", DAYS[0]): (1, False, 100.0)}
SIXTH = {("B1610", DAYS[1]): (2, True, 5.5), ("MID", DAYS[1]): (2, True, -4.0)}


def test_a_range_replaces_its_dates_only(spark, root, scratch):
    assert _run(spark, root, DAYS[1], DAYS[3], out=scratch) == STORED | SIXTH
    rejected = spark.read.parquet(f"{scratch}/quarantine_gen_readings").collect()
    assert [(row["response_id"], row["reason"]) for row in rejected] == [(6, "not JSON")]
    assert _run(spark, root, DAYS[1], DAYS[3], out=scratch) == STORED | SIXTH


def test_the_latest_run_with_rows_wins(spark, root):
    assert _run(spark, root, DAYS[0], DAYS[0]) == STORED | {("B1610", DAYS[0]): (2, True, 15.0)}


def test_a_lookback_wins_over_a_range(spark, root):
    assert _run(spark, root, DAYS[0], DAYS[0], today=DAYS[2], lookback_days=2) == STORED | SIXTH


def test_a_reversed_range_loads_nothing(spark, root):
    assert _run(spark, root, DAYS[3], DAYS[0]) == STORED


def test_bounds_are_needed(spark, root):
    with pytest.raises(ValueError, match="both start and end"):
        _run(spark, root, DAYS[0], None)
