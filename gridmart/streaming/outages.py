"""Outage alerts: units that were delivering and then fell silent for many half hours.

The readings stream keeps two small tables per date: the half hours that have readings, and each
unit's unbroken runs of half hours in which it delivered. A restatement of any age only changes the
runs of its own date, and a new half hour only renumbers its date. Alerts are the long gaps between
runs, worked out when they are read, so one that later readings disprove is simply no longer there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DATE, PERIOD, UNIT = "settlement_date", "settlement_period", "bm_unit"
LEAST_SILENCE = 24


def numbered_half_hours(resolved: DataFrame) -> DataFrame:
    """The half hours that any unit has a reading for, numbered from 1 within their date."""
    slots = resolved.where(F.col(DATE).isNotNull() & F.col(PERIOD).isNotNull()).select(DATE, PERIOD).distinct()
    return slots.withColumn("step", F.row_number().over(Window.partitionBy(DATE).orderBy(PERIOD)))


def delivery_runs(resolved: DataFrame, half_hours: DataFrame) -> DataFrame:
    """First and last step of each unbroken run of half hours in which a unit delivered, within a date."""
    delivered = resolved.where(F.col("quantity_mwh") > 0).select(DATE, PERIOD, UNIT).join(half_hours, [DATE, PERIOD])
    # Steps of one run rise as fast as their row numbers.
    run = F.col("step") - F.row_number().over(Window.partitionBy(DATE, UNIT).orderBy("step"))
    runs = delivered.withColumn("run", run).groupBy(DATE, UNIT, "run")
    return runs.agg(F.min("step").alias("first_step"), F.max("step").alias("last_step")).drop("run")


def outage_alerts(runs: DataFrame, half_hours: DataFrame, least: int = LEAST_SILENCE) -> DataFrame:
    """One row per gap of at least ``least`` half hours after a unit's delivery.

    ``ongoing`` tells that the unit has not delivered since. Half hours without any reading don't count,
    and a unit that never delivered has no alert.
    """
    # The calendar bounds the half hours, so one task can number the dates.
    sizes = half_hours.groupBy(DATE).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(DATE, F.coalesce(before, F.lit(0)).alias("before"))
    slots = half_hours.join(offsets, DATE).select(
        (F.col("before") + F.col("step")).alias("start"), F.col(DATE).alias("start_date"), F.col(PERIOD).alias("start_period")
    )
    placed = runs.join(offsets, DATE).select(
        UNIT, (F.col("before") + F.col("first_step")).alias("first"), (F.col("before") + F.col("last_step") + 1).alias("start")
    )
    following = F.lead("first").over(Window.partitionBy(UNIT).orderBy("first"))
    end = F.coalesce(F.col("following"), half_hours.select(F.count(F.lit(1))).scalar() + 1)
    gaps = placed.withColumn("following", following).withColumn("silent_half_hours", end - F.col("start"))
    return gaps.where(F.col("silent_half_hours") >= max(least, 1)).join(slots, "start").select(
        UNIT, "start_date", "start_period", "silent_half_hours", F.col("following").isNull().alias("ongoing")
    )
