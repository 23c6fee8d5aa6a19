"""Trends over time and levels against plain versions. All rows here are made up for the test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridmart.plans import date_summaries, trends

OPERATOR = "settlement_date date, settlement_period int, lead_party_name string, lead_party_id string, total_output_mwh double, load_factor double"
PRICE = "settlement_date date, settlement_period int, price_gbp_per_mwh double"
FIRST = dt.date(2026, 3, 1)


def day(number: int) -> dt.date:
    return FIRST + dt.timedelta(days=number)


@pytest.mark.parametrize("max_age", [0, 4, 30])
def test_last_known_price_equals_a_plain_loop(spark, max_age):
    rng = random.Random(max_age)
    slots = [(day(number), period) for number in (0, 1, 2, 5, 6) for period in range(1, 13) if rng.random() < 0.9]
    prices = [(*slot, rng.choice([None, -5.0, 20.0, 31.0])) for slot in slots for _ in range(rng.choice([0, 0, 0, 1, 2]))]
    prices.append((day(7), 3, 8.0))
    readings = spark.createDataFrame(slots, "settlement_date date, settlement_period int")
    found = trends.last_known_prices(readings, spark.createDataFrame(prices, PRICE), max_age).collect()

    expected = set()
    half_hours = sorted({*slots, (day(7), 3)})
    own = {}
    for slot in half_hours:
        values = [price for date, period, price in prices if (date, period) == slot and price is not None]
        own[slot] = sum(values) / len(values) if values else None
    for at, slot in enumerate(half_hours):
        row = (*slot, None, None)
        for age in range(min(max_age, at) + 1):
            earlier = half_hours[at - age]
            if own[earlier] is not None and slot[0] - earlier[0] <= dt.timedelta(days=1):
                row = (*slot, own[earlier], age)
                break
        expected.add(row)
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_output_without_a_price_keeps_its_row(spark):
    output = spark.createDataFrame([(day(0), 1, "A", "a", 2.0, None), (day(0), 2, "A", "a", 3.0, None), (day(4), 1, None, None, 4.0, None)], OPERATOR)
    prices = spark.createDataFrame([(day(0), 1, -10.0), (day(4), 2, 99.0)], PRICE)
    rows = trends.value_at_last_price(output, output, prices).select("total_output_mwh", "price_age", "estimated_revenue_gbp").collect()
    assert {tuple(row) for row in rows} == {(2.0, 0, -20.0), (3.0, 1, -30.0), (4.0, None, None)}


def test_rolling_windows_leave_gaps(spark):
    rows = [
        (day(0), 1, "A", "a", 10.0, 0.5), (day(0), 2, "A", "a", 6.0, None), (day(3), 1, "A", "a", 4.0, 0.1),
        (day(20), 1, None, "n", 1.0, None), (day(27), 1, "A", "a", 2.0, 0.3), (day(28), 1, None, "n", 3.0, 0.9),
    ]
    found = {(r[0], r[2]): tuple(r)[3:] for r in trends.rolling_scorecard(spark.createDataFrame(rows, OPERATOR)).collect()}
    assert found == {
        (day(0), "a"): (16.0, 16.0, 0.5, 0.5, 1, 1),
        (day(3), "a"): (20.0, 20.0, 0.3, 0.3, 2, 2),
        # Day 20 has data of another operator only; days without any data have no rows.
        (day(20), "a"): (0.0, 20.0, None, 0.3, 0, 2),
        (day(27), "a"): (2.0, 22.0, 0.3, pytest.approx(0.3), 1, 3),
        (day(28), "a"): (2.0, 6.0, 0.3, pytest.approx(0.2), 1, 2),
        (day(20), "n"): (1.0, 1.0, None, None, 1, 1),
        (day(27), "n"): (0.0, 1.0, None, None, 0, 1),
        (day(28), "n"): (3.0, 4.0, 0.9, 0.9, 1, 2),
    }


def test_each_level_equals_its_own_aggregate(spark):
    rng = random.Random(3)
    rows = [
        (day(rng.randrange(3)), period, f"u{unit}", [None, "A", "B"][unit % 3], ["WIND", "CCGT", None][unit % 5 % 3], unit / 4)
        for period in range(1, 5) for unit in range(1, 12)
    ]
    schema = "settlement_date date, settlement_period int, bm_unit string, lead_party_name string, fuel_type string, quantity_mwh double"
    generating = spark.createDataFrame(rows, schema)
    found = trends.output_by_level(generating)
    classified = generating.withColumn("fuel_type", F.coalesce("fuel_type", F.lit("TRADING/AGGREGATOR")))
    seen = 0
    for level, columns in {
        "total": [], "date": ["settlement_date"], "fuel+operator": ["fuel_type", "lead_party_name"], "operator": ["lead_party_name"],
        "date+fuel+operator": ["settlement_date", "fuel_type", "lead_party_name"],
    }.items():
        own = classified.groupBy(*columns).agg(F.sum("quantity_mwh"), F.count_distinct("bm_unit"), F.count_distinct("settlement_date", "settlement_period"))
        got = found.where(F.col("level") == level).select(*columns, "output_mwh", "active_units", "half_hours")
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, own.collect())))
        seen += own.count()
    assert seen < found.count() and trends.output_by_level(generating.limit(0)).count() == 0


def test_ranks_over_many_ranges_equal_one_sort(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, "WIND", "CCGT"]), rng.choice([0.0, 1.5, round(rng.random(), 2)])) for _ in range(600)]
    frame = spark.createDataFrame(rows, "fuel string, height double").repartition(3)
    found = trends.rows_at_least(frame, "fuel", "height", "at_least", partitions=7).collect()
    assert len({row["at_least"] for row in found}) > 50
    assert all(row["at_least"] == sum(fuel == row["fuel"] and height >= row["height"] for fuel, height in rows) for row in found)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "settlement_date date, bm_unit string, quantity_mwh double")


def test_date_ranges_are_estimated_from_stored_summaries(spark, scratch):
    rng = random.Random(4)
    rows = [(day(number), f"u{rng.randrange(900 * (number + 1))}", rng.choice([0.0, -1.0, None, rng.expovariate(0.1), 5.0])) for number in (0, 1, 4) for _ in range(3000)]
    path = f"{scratch}/summaries"
    date_summaries.store_summaries(_readings(spark, rows), path)
    # The first date is loaded again with other readings: its summary is replaced, the others stay.
    rows = [row for row in rows if row[0] != day(0)] + [(day(0), f"v{number}", float(number)) for number in range(1, 500)]
    date_summaries.store_summaries(_readings(spark, [row for row in rows if row[0] == day(0)]), path)
    found = date_summaries.range_estimates(spark, path).collect()
    assert {(row["first_date"], row["last_date"]) for row in found} == {(day(a), day(b)) for a in (0, 1, 4) for b in (0, 1, 4) if a <= b}
    for row in found:
        inside = [(unit, mwh) for date, unit, mwh in rows if row["first_date"] <= date <= row["last_date"] and mwh and mwh > 0]
        assert row["n"] == len(inside)
        units = len({unit for unit, _ in inside})
        assert abs(row["approx_units"] - units) <= 0.05 * units
        values = sorted(mwh for _, mwh in inside)
        for name, quantile in (("q50", 0.5), ("q90", 0.9)):
            rank = math.ceil(quantile * len(values))
            low, high = sum(value < row[name] for value in values) + 1, sum(value <= row[name] for value in values)
            assert low - 0.02 * len(values) <= rank <= high + 0.02 * len(values)


def test_nothing_stored_gives_no_ranges(spark, scratch):
    assert date_summaries.range_estimates(spark, f"{scratch}/none").count() == 0
