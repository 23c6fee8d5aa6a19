"""A hand-worked day of readings, register rows and prices, and the rules of the marts.

All rows here are made up for the test; the expected values were worked out by hand.
"""

import datetime as dt

import pytest

from gridmart import jobs
from gridmart.schemas import GEN_READINGS, MARKET_PRICES, UNIT_REGISTER

DAY = "2026-01-05"
T0 = dt.datetime(2026, 1, 6, 6, 0)
T1 = dt.datetime(2026, 1, 13, 6, 0)


def reading(period, unit, qty, at=T0, ngid=None):
    return (DAY, period, unit, ngid, None if qty is None else str(qty), "Generation", None, at)


def unit(uid, party, pid, fuel, cap, at=T0):
    return (uid, None, party, pid, fuel, "T", None if cap is None else str(cap), "0.0", None, "P", at)


def price(period, value, provider="APXMIDP", day=DAY):
    return (day, period, provider, str(value), "100.0", None, T0)


def write_tables(spark, root, readings, units, prices):
    spark.createDataFrame(readings, GEN_READINGS).write.parquet(f"{root}/gen_readings.parquet")
    spark.createDataFrame(units, UNIT_REGISTER).write.parquet(f"{root}/unit_register.parquet")
    spark.createDataFrame(prices, MARKET_PRICES).write.parquet(f"{root}/market_prices.parquet")
    return root


EXAMPLE_UNITS = [
    unit("N1", "Atom", "a", "NUCLEAR", 100),
    unit("N2", "Atom", "a", "NUCLEAR", 100),
    unit("G1", "Atom", "a", "CCGT", 200),
    unit("T1", "Trade Co", "t", None, 10),
    unit("X1", "Sea Interconnector", "s", None, 0),
    unit("F1", "Link", "l", "INTFR", 40),
    unit(None, "Ghost", "g", "WIND", 5),
]
EXAMPLE_READINGS = [
    reading(1, "N1", 40),
    reading(1, "N1", 50, at=T1),
    reading(1, "N2", 30),
    reading(1, "G1", -5),
    reading(1, "T1", 10),
    reading(1, "X1", 10),
    reading(1, "ZZ", 99),
    reading(2, "N1", 45),
    reading(2, "N2", 20),
    reading(2, "N2", 0, at=T1),
    reading(2, "F1", 30),
    reading(3, "N1", 25),
]
EXAMPLE_PRICES = [price(1, 100), price(1, 0, "N2EXMIDP"), price(2, -20)]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("example"))
    return write_tables(spark, root, EXAMPLE_READINGS, EXAMPLE_UNITS, EXAMPLE_PRICES)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def _order(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def test_operator_period(spark, example):
    got = rows(
        jobs.operator_period(spark, example),
        "settlement_period", "lead_party_name", "total_output_mwh", "total_output_mw",
        "active_units", "running_capacity_mw", "load_factor",
    )
    assert got == [
        (1, "Atom", 80.0, 160.0, 2, 200.0, 0.8),
        (1, "Sea Interconnector", 10.0, 20.0, 1, 0.0, None),
        (1, "Trade Co", 10.0, 20.0, 1, 10.0, None),
        (2, "Atom", 45.0, 90.0, 1, 100.0, 0.9),
        (2, "Link", 30.0, 60.0, 1, 40.0, 1.5),
        (3, "Atom", 25.0, 50.0, 1, 100.0, 0.5),
    ]


def test_fuel_mix_classes(spark, example):
    got = rows(jobs.fuel_mix(spark, example), "settlement_period", "lead_party_name", "fuel_type", "fuel_output_mwh")
    assert got == [
        (1, "Atom", "NUCLEAR", 80.0),
        (1, "Sea Interconnector", "INTERCONNECTOR", 10.0),
        (1, "Trade Co", "TRADING/AGGREGATOR", 10.0),
        (2, "Atom", "NUCLEAR", 45.0),
        (2, "Link", "INTFR", 30.0),
        (3, "Atom", "NUCLEAR", 25.0),
    ]


def test_national_period(spark, example):
    got = rows(jobs.national_period(spark, example), "settlement_period", "national_output_mwh", "active_operators", "hhi")
    assert [g[:3] for g in got] == [(1, 100.0, 3), (2, 75.0, 2), (3, 25.0, 1)]
    assert [round(g[3], 12) for g in got] == [0.66, 0.52, 1.0]


def test_operator_revenue(spark, example):
    got = rows(jobs.operator_revenue(spark, example), "settlement_period", "lead_party_name", "estimated_revenue_gbp")
    assert got == [
        (1, "Atom", 8000.0),
        (1, "Sea Interconnector", 1000.0),
        (1, "Trade Co", 1000.0),
        (2, "Atom", -900.0),
        (2, "Link", -600.0),
    ]


def test_operator_daily(spark, example):
    got = {r["lead_party_name"]: r for r in jobs.operator_daily(spark, example).collect()}
    atom = got["Atom"]
    assert (atom["daily_output_mwh"], atom["peak_active_units"], atom["peak_capacity_mw"]) == (150.0, 2, 200.0)
    assert atom["avg_load_factor"] == pytest.approx(2.2 / 3)
    assert (atom["peak_load_factor"], atom["active_periods"], atom["daily_revenue_gbp"]) == (0.9, 3, 7100.0)
    assert atom["avg_price_achieved"] == pytest.approx(7100 / 150)
    assert atom["is_physical_generator"] == 1
    trade = got["Trade Co"]
    assert (trade["avg_load_factor"], trade["peak_load_factor"], trade["avg_price_achieved"]) == (None, None, 100.0)
    assert trade["is_physical_generator"] == 0
    assert got["Sea Interconnector"]["is_physical_generator"] == 0
    link = got["Link"]
    assert (link["avg_load_factor"], link["daily_revenue_gbp"], link["avg_price_achieved"]) == (1.5, -600.0, -20.0)
    assert link["is_physical_generator"] == 0


def test_unregistered_unit_is_reported(spark, example):
    got = rows(jobs.unregistered_units(spark, example), "bm_unit", "readings", "positive_mwh")
    assert got == [("ZZ", 1, 99.0)]


def test_restatements_of_the_example(spark, example):
    got = rows(jobs.restatements(spark, example), "settlement_period", "bm_unit", "quantity_mwh", "previous_mwh", "change_mwh")
    assert got == [(1, "N1", 50.0, 40.0, 10.0), (2, "N2", 0.0, 20.0, -20.0)]


def test_ties_go_to_the_greater_quantity(spark, tmp_path):
    root = write_tables(
        spark, str(tmp_path),
        [reading(1, "N1", 10), reading(1, "N1", 30), reading(1, "N1", 20)],
        [unit("N1", "Atom", "a", "NUCLEAR", 100)],
        [price(1, 50)],
    )
    assert rows(jobs.latest_readings(spark, root), "quantity_mwh") == [(30.0,)]


def test_null_operator_and_name_with_two_ids(spark, tmp_path):
    root = write_tables(
        spark, str(tmp_path),
        [reading(1, "A1", 30), reading(1, "A2", 10), reading(1, "Z1", 20), reading(2, "Z1", 5)],
        [
            unit("A1", "Same Name", "id1", "WIND", 100),
            unit("A2", "Same Name", "id2", "WIND", 100),
            unit("Z1", None, "z", "CCGT", 100),
        ],
        [price(1, 10), price(1, 10)],
    )
    op = rows(jobs.operator_period(spark, root), "settlement_period", "lead_party_name", "lead_party_id", "total_output_mwh")
    assert op == sorted(
        [(1, "Same Name", "id1", 30.0), (1, "Same Name", "id2", 10.0), (1, None, "z", 20.0), (2, None, "z", 5.0)],
        key=_order,
    )
    nat = {r["settlement_period"]: r for r in jobs.national_period(spark, root).collect()}
    # Three firms in the index (two ids and the NULL name); the only counted name is the shared one.
    assert nat[1]["active_operators"] == 1
    assert nat[1]["national_output_mwh"] == 60.0
    assert nat[1]["hhi"] == pytest.approx((30**2 + 10**2 + 20**2) / 60**2)
    daily = {(r["lead_party_name"], r["lead_party_id"]): r for r in jobs.operator_daily(spark, root).collect()}
    # The repeated price row repeats the value; the name's whole value lands on both ids.
    assert daily[("Same Name", "id1")]["daily_revenue_gbp"] == 800.0
    assert daily[("Same Name", "id2")]["daily_revenue_gbp"] == 800.0
    assert daily[(None, "z")]["daily_revenue_gbp"] is None
    assert daily[(None, "z")]["is_physical_generator"] == 0
    assert daily[("Same Name", "id1")]["is_physical_generator"] == 1


def test_physical_flag_spans_dates(spark, tmp_path):
    other = "2026-01-06"
    root = write_tables(
        spark, str(tmp_path),
        [reading(1, "P1", 10), (other, 1, "P2", None, "5", "Generation", None, T0)],
        [unit("P1", "Mixed", "m", None, 10), unit("P2", "Mixed", "m", "CCGT", 10)],
        [price(1, 10)],
    )
    daily = {r["settlement_date"].isoformat(): r["is_physical_generator"] for r in jobs.operator_daily(spark, root).collect()}
    assert daily == {DAY: 1, other: 1}
