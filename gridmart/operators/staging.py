"""Staging: rename raw fields to snake case and type the measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import config
from gridmart.functions import metrics


READING_COLUMNS = (
    "settlement_date",
    "settlement_period",
    "bm_unit",
    "national_grid_bm_unit",
    "quantity_mwh",
    "psr_type",
    "half_hour_end_time",
    "ingested_at",
)

UNIT_COLUMNS = (
    "elexon_bm_unit",
    "national_grid_bm_unit",
    "lead_party_name",
    "lead_party_id",
    "fuel_type",
    "bm_unit_type",
    "generation_capacity",
    "demand_capacity",
    "interconnector_id",
    "ingested_at",
)

PRICE_COLUMNS = (
    "settlement_date",
    "settlement_period",
    "data_provider",
    "price_gbp_per_mwh",
    "traded_volume_mwh",
    "ingested_at",
)


def stage_readings(raw: DataFrame, *keep: str) -> DataFrame:
    """One typed row per raw reading, repeats kept. ``keep`` names further columns to pass on.

    ``quantity`` is the energy delivered in the half hour (MWh), so it is named
    ``quantity_mwh``. Text that is not a number fails the job rather than vanishing.
    """
    return raw.select(
        F.col("settlementDate").cast("date").alias("settlement_date"),
        F.col("settlementPeriod").cast("int").alias("settlement_period"),
        F.col("bmUnit").alias("bm_unit"),
        F.col("nationalGridBmUnitId").alias("national_grid_bm_unit"),
        metrics.strict_double(F.col("quantity"), "quantity").alias("quantity_mwh"),
        F.col("psrType").alias("psr_type"),
        F.col("halfHourEndTime").alias("half_hour_end_time"),
        F.col("ingested_at"),
        *keep,
    )


def stage_units(raw: DataFrame) -> DataFrame:
    """Typed register rows that have a unit id, repeats kept."""
    return raw.where(F.col("elexonBmUnit").isNotNull()).select(
        F.col("elexonBmUnit").alias("elexon_bm_unit"),
        F.col("nationalGridBmUnit").alias("national_grid_bm_unit"),
        F.col("leadPartyName").alias("lead_party_name"),
        F.col("leadPartyId").alias("lead_party_id"),
        F.col("fuelType").alias("fuel_type"),
        F.col("bmUnitType").alias("bm_unit_type"),
        metrics.strict_double(F.col("generationCapacity"), "generationCapacity").alias(
            "generation_capacity"
        ),
        metrics.strict_double(F.col("demandCapacity"), "demandCapacity").alias("demand_capacity"),
        F.col("interconnectorId").alias("interconnector_id"),
        F.col("ingested_at"),
    )


def stage_prices(raw: DataFrame, provider: str = config.LIVE_PROVIDER) -> DataFrame:
    """The live provider's price rows, typed. No deduplication: a repeated row repeats."""
    return raw.where(F.col("dataProvider") == F.lit(provider)).select(
        F.col("settlementDate").cast("date").alias("settlement_date"),
        F.col("settlementPeriod").cast("int").alias("settlement_period"),
        F.col("dataProvider").alias("data_provider"),
        metrics.strict_double(F.col("price"), "price").alias("price_gbp_per_mwh"),
        metrics.strict_double(F.col("volume"), "volume").alias("traded_volume_mwh"),
        F.col("ingested_at"),
    )
