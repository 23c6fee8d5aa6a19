"""Restatements by operator, ownership over time, running spells and number text, worked by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridmart import jobs
from gridmart.functions import metrics

from .test_worked_example import T1, price, reading, unit, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # Made-up readings: U runs over midnight, is restated and changes hands.
    next_day = "2026-01-06"
    readings = [reading(1, "U", 5), reading(3, "U", 4), reading(3, "U", 6, at=T1), reading(2, "V", 1), reading(2, "V", 0, at=T1)]
    readings += [(next_day, *row[1:]) for row in (reading(1, "U", 8), reading(2, "U", 2), reading(4, "W", 3))]
    units = [unit("U", "First", "f", "WIND", 9, at=dt.datetime(2025, 1, 1)), unit("U", "Second", "s", "WIND", 9, at=dt.datetime(2026, 1, 6, 5))]
    units += [unit("V", "Later", "l", None, 9, at=T1)]
    return write_tables(spark, str(tmp_path_factory.mktemp("own")), readings, units, [price(1, 10)])


def rows(frame):
    return {tuple(str(v) if isinstance(v, dt.date) else v for v in row) for row in frame.collect()}


def test_restatement_by_operator(spark, root):
    assert rows(jobs.restatement_by_operator(spark, root)) == {
        ("2026-01-05", "Second", "s", 9.0, 11.0, 2.0, 2.0, 1),
        ("2026-01-05", "Later", "l", 1.0, 0.0, -1.0, 1.0, 1),
        ("2026-01-06", "Second", "s", 10.0, 10.0, 0.0, 0.0, 0),
    }


def test_output_as_owned(spark, root):
    assert rows(jobs.operator_output_as_owned(spark, root)) == {
        ("2026-01-05", "First", "f", 11.0, 0.0), ("2026-01-05", "Second", "s", 0.0, 11.0), ("2026-01-06", "Second", "s", 10.0, 10.0),
    }


def test_running_spells(spark, root):
    assert rows(jobs.unit_running_spells(spark, root)) == {
        ("U", "2026-01-05", 1, "2026-01-05", 1, 1, 5.0, "WIND"), ("U", "2026-01-05", 3, "2026-01-06", 2, 3, 16.0, "WIND"),
    }


def test_only_decimal_text_is_a_number(spark):
    good, bad = ["1", " -2.50 ", ".5", "1e3", "+7."], ["NaN", "Infinity", "1d", "2f", "0x1p3", "", "N/A", "1e999"]
    frame = spark.createDataFrame([(text,) for text in good + bad], "text string")
    found = {row[0]: row[1] for row in frame.select("text", metrics.lenient_double(F.col("text"))).collect()}
    assert found == {text: float(text) for text in good} | dict.fromkeys(bad)
    for text in bad:
        with pytest.raises(Exception, match="not a decimal number"):
            frame.where(F.col("text") == text).select(metrics.strict_double(F.col("text"), "x")).collect()
