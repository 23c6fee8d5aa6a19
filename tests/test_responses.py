"""Landed bodies against a brute-force reading with Python's json module."""

import datetime as dt
import json

import pyarrow as pa
import pytest

from gridmart import jobs, schemas
from gridmart.pipeline import Pipeline
from gridmart.session import exact_names
from gridmart.sources import responses as resp


def _loads_exact(text):
    """Parse JSON keeping every number as its written text."""
    return json.loads(text, parse_float=str, parse_int=str, parse_constant=lambda name: float("not JSON"))


def brute_shape(body):
    text = (body or "").strip()
    try:
        value = _loads_exact(text)
    except ValueError:
        return "malformed", []
    if isinstance(value, dict):
        data = value.get("data")
        if not isinstance(data, list):
            return "no_data", []
        records = [r for r in data if isinstance(r, dict)]
    elif isinstance(value, list):
        records = [r for r in value if isinstance(r, dict)]
    else:
        return "scalar", []
    return ("records" if records else "empty"), records


# Bodies made up for the test: every accepted and rejected shape, with odd spacing.
ODD_BODIES = [
    '{"data": [{"bmUnit": "A", "quantity": 1.5, "settlementPeriod": 3}, {"bmUnit": "B", "quantity": "2.50"}]}',
    '\n  [{"bmUnit": "C", "quantity": -0.0, "extra": {"x": 1}}]  \n',
    '{"data": []}',
    "[]",
    '{"x": 1}',
    '{"data": null}',
    '{"data": {"bmUnit": "D"}}',
    "7",
    '"text"',
    "null",
    "<html><body>busy</body></html>",
    '{"data": [{"bmUnit": "E"',
    "",
    "   ",
    '{"data": [5, {"bmUnit": "F", "quantity": 1000.0}, null]}',
    '[{"bmUnit": "G"}] and more',
    '{"data": []}{"data": []}',
    '[NaN]',
    '["{not a record", {"bmUnit": "H", "bmUnit": "I", "quantity": 0.0001}, {"bmUnit": "J", "quantity": 12345678.9}]',
    '[{"bmUnit": "K", "quantity": 1.50}, {"bmUnit": "L", "quantity": 1e3}]',
]


@pytest.fixture(scope="module")
def odd_responses(spark):
    rows = [
        (1000 + i, "B1610", dt.date(2026, 10, 27), (i % 48) + 1, 1, dt.datetime(2026, 11, 3, 6, i), body)
        for i, body in enumerate(ODD_BODIES)
    ]
    return spark.createDataFrame(
        rows,
        "response_id bigint, dataset string, request_date date, request_period int, page int, "
        "received_at timestamp, body string",
    )


def test_shapes_of_made_up_bodies(odd_responses):
    got = {r["response_id"]: (r["shape"], r["records"]) for r in resp.response_shape_report(odd_responses).collect()}
    for i, body in enumerate(ODD_BODIES):
        shape, records = brute_shape(body)
        assert got[1000 + i] == (shape, len(records) if shape == "records" else 0), body


def test_unwrapped_records_of_made_up_bodies(odd_responses):
    got = sorted(
        (r["response_id"], r["ordinal"], json.dumps(json.loads(r["record"]), sort_keys=True))
        for r in resp.unwrap_responses(odd_responses).collect()
    )
    want = []
    for i, body in enumerate(ODD_BODIES):
        _, records = brute_shape(body)
        for j, rec in enumerate(records, start=1):
            want.append((1000 + i, j, json.dumps(json.loads(json.dumps(rec)), sort_keys=True)))
    # Compare parsed values: numbers kept as text on one side are compared as numbers.
    assert [(a, b, _norm(c)) for a, b, c in got] == sorted((a, b, _norm(c)) for a, b, c in want)


def _norm(text):
    return json.dumps(_numbers(json.loads(text)), sort_keys=True)


def _numbers(value):
    if isinstance(value, dict):
        return {k: _numbers(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_numbers(v) for v in value]
    if isinstance(value, str):
        try:
            return float(value)
        except ValueError:
            return value
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    return value


def test_nested_fields_become_dotted_columns(spark):
    # Made-up records: an object in one, another value in others.
    body = '[{"id": 1, "site": {"grid": {"code": "x"}, "none": {}}}, {"id": "2", "site": null, "tags": [1.50]}, {"site": true}]'
    landed = spark.createDataFrame([(1, "D", body), (2, "D", "{}")], "response_id bigint, dataset string, body string")
    parsed = resp.classify_bodies(landed, typed=True)
    found = {row["column_name"]: (row["records"], row["filled"], row["json_types"]) for row in resp.field_report(parsed).collect()}
    assert found == {
        "id": (2, 2, ["number", "string"]), "site.grid.code": (1, 1, ["string"]),
        "site": (2, 1, ["boolean"]), "tags": (1, 1, ["list"]),
    }
    rows = {tuple(row) for row in resp.flat_table(parsed, ["id", "site.grid.code", "site", "tags"]).collect()}
    assert rows == {("1", "x", None, None), ("2", None, None, "[1.50]"), (None, None, "true", None)}


def test_every_field_name_is_stored_as_it_is(spark, scratch):
    # Made-up records whose field names clash with each other or with columns of the job.
    body = '[{"Price": 1, "price": 2.50, "ordinal": "o", "response_id": 7, "record": null, "a.b": 3}]'
    row = (1, None, "D", None, None, 1, None, body)
    spark.createDataFrame([row, (2, None, "D", None, None, 1, None, "oops")], schemas.REFRESH_RESPONSES).write.parquet(f"{scratch}/refresh_responses.parquet")
    report = jobs.flatten_landed_records(spark, scratch, f"{scratch}/out")
    names = {row["column_name"] for row in report.collect()}
    assert names == {"Price", "price", "ordinal", "response_id", "record", "a.b"}
    stored = exact_names(spark).read.parquet(f"{scratch}/out/D")
    assert set(stored.columns) == names
    assert [row.asDict() for row in stored.collect()] == [{"Price": "1", "price": "2.50", "ordinal": "o", "response_id": "7", "record": None, "a.b": "3"}]
    assert [row["response_id"] for row in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [2]


def test_bodies_are_parsed_in_pieces_of_bounded_text(monkeypatch):
    monkeypatch.setattr(resp, "PIECE_BYTES", 100)
    # Bodies made up for the test: short ones, an absent one, and one longer than a whole piece.
    bodies = ["[1]" * 10, None, "[2]" * 20, "[3]" * 200, "", "[4]"] * 5
    pieces = [piece.to_pylist() for piece in resp._pieces(pa.array(bodies, pa.string()))]
    assert [body for piece in pieces for body in piece] == bodies
    for piece in pieces:
        lengths = [len(body or "") for body in piece]
        assert sum(lengths) - max(lengths, default=0) <= 100
    assert len(pieces) > 5
    assert [len(piece) for piece in resp._pieces(pa.array([], pa.string()))] == [0]
