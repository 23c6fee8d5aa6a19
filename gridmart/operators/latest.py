"""Latest-version resolution and keep-last deduplication.

The survivor of each key is the row that is greatest by an ordered list of columns, NULL
lowest. It is computed as ``max(struct(order...))`` per key: an aggregate, so Spark
combines map-side before the shuffle and a key holding a large share of the rows (an
aggregator unit sending many sub-meter rows) is reduced to one row per task before it
moves. No group is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tie-break order after ingested_at for readings and for register rows.
READING_ORDER = (
    "ingested_at",
    "quantity_mwh",
    "national_grid_bm_unit",
    "psr_type",
    "half_hour_end_time",
)
UNIT_ORDER = (
    "ingested_at",
    "lead_party_name",
    "lead_party_id",
    "fuel_type",
    "bm_unit_type",
    "generation_capacity",
    "demand_capacity",
    "national_grid_bm_unit",
    "interconnector_id",
)

_WINNER = "__winner"


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (then by any remaining columns).

    Rows equal in every column count once. NULL keys form their own group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = [c for c in order if c in rest] + [c for c in rest if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in ordered])).alias(_WINNER)
    resolved = df.groupBy(*keys).agg(winner)
    return resolved.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in ordered]).select(
        *df.columns
    )


def latest_readings(staged_readings: DataFrame) -> DataFrame:
    """The newest version of each (date, period, unit) reading.

    Ties on ``ingested_at`` go to the greater quantity, then the greater National Grid
    id, PSR type and period end time. A newest value of zero, negative or NULL is kept.
    """
    return latest_by(
        staged_readings, ("settlement_date", "settlement_period", "bm_unit"), READING_ORDER
    )


def latest_quantities(staged_readings: DataFrame) -> DataFrame:
    """The energy of ``latest_readings`` without its other columns.

    Quantity decides right after ``ingested_at``, so the text columns can't change it. The marts
    use this: the scan and the shuffle then carry only the key, the quantity and the load time.
    """
    return latest_readings(
        staged_readings.select("settlement_date", "settlement_period", "bm_unit", "quantity_mwh", "ingested_at")
    )


def latest_units(staged_units: DataFrame) -> DataFrame:
    """The newest register row per unit id, so stale owners drop out."""
    return latest_by(staged_units, ("elexon_bm_unit",), UNIT_ORDER)


def keep_last(df: DataFrame, keys: Sequence[str], priority: Sequence[str]) -> DataFrame:
    """One row per key (NULL equal to NULL), the greatest by ``priority`` columns.

    Used by the history upsert with a source rank (fresh above existing) and a stored
    row position, so the surviving row is chosen, not arbitrary.
    """
    return latest_by(df, keys, priority)
