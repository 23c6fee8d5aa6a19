"""Requests to repeat, worked out again row by row."""

import datetime as dt

import pytest

from gridmart import jobs
from gridmart.sources import tables
from gridmart.sources.responses import parse_body


def plain_slots(spark, root, today, days):
    bodies, stored = {}, {}
    for row in tables.read_table(spark, root, "refresh_responses").collect():
        slot = (row["dataset"], row["request_date"], row["request_period"] if row["dataset"] == "B1610" else None)
        bodies.setdefault(slot, {}).setdefault(row["run_date"], []).append(parse_body(row["body"])[1])
    for dataset, table in (("B1610", "gen_readings"), ("MID", "market_prices")):
        for row in tables.read_table(spark, root, table).select("settlementDate", "settlementPeriod").collect():
            slot = (dataset, dt.date.fromisoformat(str(row[0])[:10]), int(row[1]) if dataset == "B1610" else None)
            stored[slot] = stored.get(slot, 0) + 1
    for back in range(days):
        date = today - dt.timedelta(days=back)
        for slot in [("MID", date, None), *[("B1610", date, period) for period in range(1, 49)]]:
            runs = bodies.get(slot)
            answer = runs[max(runs)] if runs else []
            if not runs or None in answer or not any(answer):
                yield (*slot, "unasked" if not runs else "invalid" if None in answer else "empty", stored.get(slot, 0))


@pytest.mark.parametrize("which", ["tiny_root", "odd_root"])
@pytest.mark.parametrize("window", [{}, {"today": dt.date(2026, 10, 28), "lookback_days": 3}])
def test_slots_equal_a_plain_search(spark, request, which, window):
    root = request.getfixturevalue(which)
    latest = tables.read_table(spark, root, "refresh_responses").agg({"run_date": "max"}).first()[0]
    expected = sorted(plain_slots(spark, root, window.get("today", latest), window.get("lookback_days", 25)), key=str)
    found = sorted((tuple(row) for row in jobs.slots_to_request(spark, root, **window).collect()), key=str)
    assert expected and found == expected
