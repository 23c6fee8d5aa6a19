"""Column expressions for the market metrics and the text-to-number rules.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart import config


# Plain or scientific decimal text. A cast alone would also take NaN, Infinity, 1d and 0x1p3.
DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def lenient_double(text: Column) -> Column:
    """Decimal text to double; empty, ``N/A`` or any other text becomes NULL, as does a number too large."""
    parsed = F.when(text.rlike(DECIMAL), F.trim(text).try_cast("double"))
    return F.when(F.abs(parsed) < float("inf"), parsed)


def strict_double(text: Column, name: str) -> Column:
    """Decimal text to double. NULL stays NULL; text that is not a number fails the job."""
    parsed = lenient_double(text)
    failure = F.raise_error(F.concat(F.lit(f"{name} is not a decimal number: "), text)).cast("double")
    return F.when(text.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def is_generating(quantity: Column) -> Column:
    """The reading delivered energy (zero, negative and NULL do not)."""
    return quantity > 0


def energy_to_power(mwh: Column) -> Column:
    """Average MW over a half hour from the MWh delivered in it."""
    return mwh * 2


def load_factor(mw: Column, capacity: Column, limit: float = config.LOAD_FACTOR_LIMIT) -> Column:
    """MW over running capacity when capacity > 0 and the ratio is at most ``limit``."""
    ratio = F.try_divide(mw, capacity)
    return F.when((capacity > 0) & (ratio <= F.lit(limit)), ratio)


def market_value(mwh: Column, price: Column) -> Column:
    """Estimated value of the energy at the index price; negative when the price is."""
    return mwh * price


def achieved_price(value: Column, mwh: Column) -> Column:
    """Value over energy when energy > 0, else NULL."""
    return F.when(mwh > 0, F.try_divide(value, mwh))


def fuel_class(
    fuel_type: Column,
    party: Column,
    patterns=config.INTERCONNECTOR_NAME_PATTERNS,
) -> Column:
    """The register fuel; else interconnector by name; else trading/aggregator."""
    looks_interconnector = None
    for pattern in patterns:
        test = party.ilike(f"%{pattern}%")
        looks_interconnector = test if looks_interconnector is None else (looks_interconnector | test)
    return F.coalesce(
        fuel_type,
        F.when(looks_interconnector, F.lit(config.INTERCONNECTOR_CLASS)).otherwise(
            F.lit(config.TRADING_CLASS)
        ),
    )


def is_physical_fuel(fuel: Column) -> Column:
    """A fuel class that is physical plant: not a non-physical class and not an ``INT`` code."""
    return (~fuel.isin(*config.NON_PHYSICAL_CLASSES)) & (
        ~fuel.startswith(config.NON_PHYSICAL_PREFIX)
    )
