"""Attributing readings to operators, the fuel class of register units
and the readings the operator join drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.metrics import fuel_class, is_generating

ATTRIBUTED_COLUMNS = (
    "settlement_date",
    "settlement_period",
    "bm_unit",
    "national_grid_bm_unit",
    "quantity_mwh",
    "half_hour_end_time",
    "lead_party_name",
    "lead_party_id",
    "fuel_type",
    "bm_unit_type",
    "generation_capacity",
    "interconnector_id",
    "ingested_at",
)

_REGISTER_FIELDS = (
    "lead_party_name",
    "lead_party_id",
    "fuel_type",
    "bm_unit_type",
    "generation_capacity",
    "interconnector_id",
)


def _register_side(latest_units: DataFrame) -> DataFrame:
    return latest_units.select(F.col("elexon_bm_unit").alias("bm_unit"), *_REGISTER_FIELDS)


def attribute_readings(latest_readings: DataFrame, latest_units: DataFrame) -> DataFrame:
    """Inner join of resolved readings to the current register on the unit id.

    Unregistered units drop out on purpose. The register is one row per unit; Spark
    broadcasts it when its measured size is under the broadcast threshold and falls back
    to a shuffle join otherwise. After resolution each (date, period, unit) is one row,
    so no unit key is hot on the reading side of this join. Columns that the readings lack
    are left out.
    """
    joined = latest_readings.join(_register_side(latest_units), on="bm_unit", how="inner")
    return joined.select(*[c for c in ATTRIBUTED_COLUMNS if c in joined.columns])


def generating_readings(attributed: DataFrame) -> DataFrame:
    """Resolved, attributed readings that delivered energy; a reading restated to zero vanishes
    even if an older version was positive.

    Date and period are never NULL here (the raw table promises both and the date cast is
    strict). Stating it keeps every mart built on these rows on one identical subtree:
    otherwise a join on (date, period) further up infers these filters for one consumer
    only, and the resolution shuffle could no longer be shared between them.
    """
    return attributed.where(
        is_generating(F.col("quantity_mwh"))
        & F.col("settlement_date").isNotNull()
        & F.col("settlement_period").isNotNull()
    )


def classify_fuel(latest_units: DataFrame) -> DataFrame:
    """The fuel class of each current register unit; the register's own code is never altered."""
    return latest_units.select(
        "elexon_bm_unit",
        "lead_party_name",
        "fuel_type",
        fuel_class(F.col("fuel_type"), F.col("lead_party_name")).alias("fuel_class"),
    )


def unregistered_units(latest_readings: DataFrame, latest_units: DataFrame) -> DataFrame:
    """Resolved readings whose unit has no register row, summarised per unit."""
    orphans = latest_readings.join(
        latest_units.select(F.col("elexon_bm_unit").alias("bm_unit")), "bm_unit", "left_anti"
    )
    return orphans.groupBy("bm_unit").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(
            F.sum(F.when(is_generating(F.col("quantity_mwh")), F.col("quantity_mwh"))),
            F.lit(0.0),
        ).alias("positive_mwh"),
        F.min("settlement_date").alias("first_date"),
        F.max("settlement_date").alias("last_date"),
    )
