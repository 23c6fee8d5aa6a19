"""Streams of raw readings: latest versions, the operator and national marts, and a
restatement feed, kept current as rows arrive in any order and any batches.

Restatements arrive weeks after their date, so no watermark can bound the state, and a
state store keyed by reading would grow without limit. The maintained tables on shared
storage are the state instead: each micro-batch (``foreachBatch``) adds its rows to
the date partitions it touches and recomputes the dependent tables for those dates only,
which both updates and retracts earlier results. The query checkpoint plus per-batch
writes that can be replayed make a restart neither lose nor repeat input rows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridmart import schemas
from gridmart.operators import attribution, latest, staging
from gridmart.plans import analytics, marts
from gridmart.streaming import outages, sources


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, D, I, L, F64, TS = (
    T.StringType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
)

STAGED_READINGS = _struct(
    ("settlement_date", D),
    ("settlement_period", I),
    ("bm_unit", S),
    ("national_grid_bm_unit", S),
    ("quantity_mwh", F64),
    ("psr_type", S),
    ("half_hour_end_time", S),
    ("ingested_at", TS),
)
OPERATOR_PERIOD = _struct(
    ("settlement_date", D),
    ("settlement_period", I),
    ("lead_party_name", S),
    ("lead_party_id", S),
    ("total_output_mwh", F64),
    ("total_output_mw", F64),
    ("active_units", L),
    ("running_capacity_mw", F64),
    ("load_factor", F64),
)
NATIONAL_PERIOD = _struct(
    ("settlement_date", D),
    ("settlement_period", I),
    ("national_output_mwh", F64),
    ("active_operators", L),
    ("hhi", F64),
)
FUEL_MIX = _struct(
    ("settlement_date", D),
    ("settlement_period", I),
    ("lead_party_name", S),
    ("fuel_type", S),
    ("fuel_output_mwh", F64),
    ("active_units", L),
)
RESTATEMENTS = _struct(
    ("settlement_date", D),
    ("settlement_period", I),
    ("bm_unit", S),
    ("ingested_at", TS),
    ("quantity_mwh", F64),
    ("previous_mwh", F64),
    ("previous_at", TS),
    ("change_mwh", F64),
)
HALF_HOURS = _struct(("settlement_date", D), ("settlement_period", I), ("step", I))
DELIVERY_RUNS = _struct(("settlement_date", D), ("bm_unit", S), ("first_step", I), ("last_step", I))

TABLES = {
    "versions": STAGED_READINGS,
    "latest_readings": STAGED_READINGS,
    "operator_period": OPERATOR_PERIOD,
    "national_period": NATIONAL_PERIOD,
    "fuel_mix": FUEL_MIX,
    "restatements": RESTATEMENTS,
    "half_hours": HALF_HOURS,
    "delivery_runs": DELIVERY_RUNS,
}


@dataclass
class ReadingsStream:
    """Where a readings stream keeps its maintained tables and checkpoint."""

    warehouse: str

    def table(self, name: str) -> str:
        return f"{self.warehouse}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse}/_checkpoints/readings"

    def read(self, spark: SparkSession, name: str, dates: list | None = None) -> DataFrame:
        return sources.read_table(spark, self.table(name), TABLES[name], dates)

    def replace(self, spark: SparkSession, name: str, df: DataFrame, dates: list) -> None:
        sources.replace_dates(spark, df, self.table(name), dates, TABLES[name])


def by_reading(versions: DataFrame) -> DataFrame:
    """The versions dealt out so that all of one reading lie in one task.

    Most readings have few versions, so combining them before this shuffle would hardly shrink it, but
    would sort all rows of a large scan task at once, which spills. The shuffled parts are small.
    """
    return versions.repartition(*analytics.READING_KEY)


def process_batch(
    spark: SparkSession,
    layout: ReadingsStream,
    units: DataFrame,
    batch: DataFrame,
    wanted: Collection[str] = tuple(TABLES),
) -> None:
    """Merge one micro-batch of staged readings into the ``wanted`` tables and those they need.

    1. versions: all rows seen so far, to which the batch's are added. A replayed batch adds them
       again; everything below counts equal rows once;
    2. latest_readings: resolved from the versions of the touched dates, so arrival order does not matter;
    3. operator_period, national_period and fuel_mix: recomputed for the touched dates, so a key
       whose only reading was restated to zero disappears;
    4. restatements: the changed versions of the touched dates, in version order;
    5. half_hours and delivery_runs: what outage alerts are worked out from.

    Where latest_readings isn't wanted itself, only the energy of the readings is resolved, not their texts.
    """
    dates = sources.touched_dates(batch)
    if not dates:
        return
    sources.add_rows(batch, layout.table("versions"), STAGED_READINGS)
    stored = layout.read(spark, "versions", dates)
    versions = by_reading(stored)

    if "restatements" in wanted:
        layout.replace(spark, "restatements", analytics.restatements(versions), dates)
    if "latest_readings" in wanted:
        layout.replace(spark, "latest_readings", latest.latest_readings(versions), dates)
        resolved = layout.read(spark, "latest_readings", dates)
    else:
        resolved = latest.latest_quantities(versions)
    if {"half_hours", "delivery_runs"} & set(wanted):
        layout.replace(spark, "half_hours", outages.numbered_half_hours(stored), dates)
    if "delivery_runs" in wanted:
        runs = outages.delivery_runs(resolved, layout.read(spark, "half_hours", dates))
        layout.replace(spark, "delivery_runs", runs, dates)
    generating = attribution.generating_readings(attribution.attribute_readings(resolved, units))
    if "fuel_mix" in wanted:
        layout.replace(spark, "fuel_mix", marts.fuel_mix(generating), dates)
    if {"operator_period", "national_period"} & set(wanted):
        layout.replace(spark, "operator_period", marts.operator_period(generating), dates)
    if "national_period" in wanted:
        op_period = layout.read(spark, "operator_period", dates)
        layout.replace(spark, "national_period", marts.national_period(op_period), dates)


def run_readings_stream(
    spark: SparkSession,
    source: str,
    raw_units: DataFrame,
    warehouse: str,
    *,
    files_per_batch: int | None = None,
    wanted: Collection[str] = tuple(TABLES),
) -> ReadingsStream:
    """Run the readings stream over every file available in ``source``, then stop.

    ``trigger(availableNow=True)`` processes the backlog in micro-batches and ends; the
    same query started again later continues from its checkpoint. The register is read
    whole as a fixed table.
    """
    layout = ReadingsStream(warehouse)
    raw = sources.read_stream(spark, source, schemas.GEN_READINGS, files_per_batch=files_per_batch)
    staged = staging.stage_readings(raw)
    units = latest.latest_units(staging.stage_units(raw_units))
    query = (
        staged.writeStream.foreachBatch(
            lambda batch, _: process_batch(spark, layout, units, batch, wanted)
        )
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return layout
