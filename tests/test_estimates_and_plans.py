"""Estimated answers within their stated error, and the shape of the physical plans."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart import jobs
from gridmart.functions import metrics
from gridmart.pipeline import Pipeline


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_distinct_units_within_five_percent(spark, tiny_root, odd_root, which):
    root = tiny_root if which == "tiny" else odd_root
    p = Pipeline(spark, root)
    exact = {
        r[0]: r[1]
        for r in p.latest_readings.groupBy("settlement_date")
        .agg(F.count_distinct(F.expr("if(quantity_mwh > 0, bm_unit, null)"))).collect()
    }
    got = {r["settlement_date"]: r["approx_units"] for r in jobs.approx_distinct_units_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, odd_root):
    p = Pipeline(spark, odd_root)
    cls = metrics.fuel_class(F.col("fuel_type"), F.col("lead_party_name"))
    values = {}
    for r in p.generating.select(cls.alias("c"), "quantity_mwh").collect():
        values.setdefault(r["c"], []).append(r["quantity_mwh"])
    for r in jobs.approx_output_quantiles(spark, odd_root).collect():
        xs = np.sort(np.array(values[r["fuel_type"]]))
        n = len(xs)
        assert r["n"] == n
        for q, est in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            target = math.ceil(q * n)
            lo = np.searchsorted(xs, est, side="left") + 1
            hi = np.searchsorted(xs, est, side="right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_only_response_bodies_are_parsed_in_python_and_once(spark, tiny_root):
    plan = _plan(jobs.response_shape_report(spark, tiny_root)).split("\n\n")[0]
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    for name in ("operator_daily", "restatements", "unit_running_spells", "quality_report", "load_factor_bands"):
        plan = _plan(getattr(jobs, name)(spark, tiny_root))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_date_range_reaches_the_scan(spark, tiny_root):
    plan = _plan(jobs.scan_readings_dates(spark, tiny_root, "2026-10-26", "2026-10-27"))
    assert "GreaterThanOrEqual(settlementDate,2026-10-26)" in plan
    assert "LessThan(settlementDate,2026-10-28)" in plan


def test_resolution_combines_before_the_shuffle(spark, tiny_root):
    plan = _plan(Pipeline(spark, tiny_root).latest_readings)
    tree = plan.split("\n\n")[0]
    # A partial aggregate sits below the exchange, so a hot key is reduced map-side.
    assert "Exchange" in tree
    assert "partial_max" in plan
    assert tree.index("Exchange") < tree.rindex("Aggregate")


def test_register_join_is_broadcast_when_small(spark, tiny_root):
    df = Pipeline(spark, tiny_root).attributed
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_only_needed_columns_are_read(spark, tiny_root):
    plan = _plan(jobs.national_period(spark, tiny_root))
    schemas_read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    register = [line for line in schemas_read if "elexonBmUnit" in line]
    prices = [line for line in _plan(jobs.operator_revenue(spark, tiny_root)).splitlines() if "dataProvider" in line and line.startswith("ReadSchema:")]
    readings = [line for line in schemas_read if "quantity" in line]
    assert register and all("productionOrConsumptionFlag" not in line for line in register)
    assert readings and all("psrType" not in line and "halfHourEndTime" not in line for line in readings)
    assert prices and all("volume" not in line and "startTime" not in line for line in prices)
