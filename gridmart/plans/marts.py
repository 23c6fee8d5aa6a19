"""The five marts and the aggregates and joins they are built from.

Each function takes DataFrames and returns a lazy DataFrame; Catalyst plans the whole
chain. All aggregates are decomposable (sum, count, max, min), so Spark aggregates
partially before every shuffle and a hot operator or period cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridmart import config
from gridmart.functions import metrics

DATE, PERIOD = "settlement_date", "settlement_period"
NAME, PARTY_ID = "lead_party_name", "lead_party_id"


def unit_output(generating: DataFrame) -> DataFrame:
    """Energy and capacity per (date, period, operator, operator id, unit)."""
    return generating.groupBy(DATE, PERIOD, NAME, PARTY_ID, "bm_unit").agg(
        F.sum("quantity_mwh").alias("unit_output_mwh"),
        F.max("generation_capacity").alias("unit_capacity_mw"),
    )


def operator_period(
    generating: DataFrame,
    *,
    load_factor_limit: float = config.LOAD_FACTOR_LIMIT,
    one_row_per_unit: bool = True,
) -> DataFrame:
    """Output, active units, running capacity and load factor per operator half hour.

    Capacity counts only the units generating in that period. With resolved readings
    each unit has one row per period, so the unit level is the identity and the
    distinct unit count is a row count; pass ``one_row_per_unit=False`` for input that
    may hold several rows per unit and period.
    """
    if one_row_per_unit:
        units = generating.select(
            DATE,
            PERIOD,
            NAME,
            PARTY_ID,
            F.col("quantity_mwh").alias("unit_output_mwh"),
            F.col("generation_capacity").alias("unit_capacity_mw"),
        )
    else:
        units = unit_output(generating)
    grouped = units.groupBy(DATE, PERIOD, NAME, PARTY_ID).agg(
        F.sum("unit_output_mwh").alias("total_output_mwh"),
        F.count(F.lit(1)).alias("active_units"),
        F.sum("unit_capacity_mw").alias("running_capacity_mw"),
    )
    mw = metrics.energy_to_power(F.col("total_output_mwh"))
    return grouped.select(
        DATE,
        PERIOD,
        NAME,
        PARTY_ID,
        "total_output_mwh",
        mw.alias("total_output_mw"),
        "active_units",
        "running_capacity_mw",
        metrics.load_factor(mw, F.col("running_capacity_mw"), load_factor_limit).alias(
            "load_factor"
        ),
    )


def with_fuel_class(df: DataFrame, into: str = "fuel_class") -> DataFrame:
    return df.withColumn(into, metrics.fuel_class(F.col("fuel_type"), F.col(NAME)))


def fuel_mix(generating: DataFrame) -> DataFrame:
    """Output and active units per (date, period, operator name, fuel class).

    Grouped on the name only, so two ids of one name merge. Units are unique per period
    after resolution, so the distinct unit count is a row count.
    """
    classified = generating.select(
        DATE,
        PERIOD,
        NAME,
        metrics.fuel_class(F.col("fuel_type"), F.col(NAME)).alias("fuel_type"),
        "quantity_mwh",
    )
    return classified.groupBy(DATE, PERIOD, NAME, "fuel_type").agg(
        F.sum("quantity_mwh").alias("fuel_output_mwh"),
        F.count(F.lit(1)).alias("active_units"),
    )


def _per_name(op_period: DataFrame) -> DataFrame:
    """Operator rows folded to one row per name: output and the sum of squared row outputs.

    A name with two ids stays two firms in the index because the squares are taken per
    operator row before folding; the fold only makes the distinct-name count a plain count.
    """
    return op_period.groupBy(DATE, PERIOD, NAME).agg(
        F.sum("total_output_mwh").alias("name_mwh"),
        F.sum(F.col("total_output_mwh") * F.col("total_output_mwh")).alias("name_mwh_sq"),
        F.count(F.lit(1)).alias("name_rows"),
    )


def national_totals(op_period: DataFrame) -> DataFrame:
    """National output, distinct operator names and operator rows per half hour."""
    return _per_name(op_period).groupBy(DATE, PERIOD).agg(
        F.sum("name_mwh").alias("national_output_mwh"),
        F.count(NAME).alias("active_operators"),
        F.sum("name_rows").alias("operator_rows"),
    )


def market_share(op_period: DataFrame) -> DataFrame:
    """Each operator row's share of its period's output, and the square.

    The period total is a window sum over the (small) operator mart, not a self-join.
    """
    total = F.sum("total_output_mwh").over(Window.partitionBy(DATE, PERIOD))
    shares = op_period.select(DATE, PERIOD, NAME, PARTY_ID, "total_output_mwh", total.alias("t"))
    shares = shares.where(F.col("t") > 0).select(
        DATE, PERIOD, NAME, PARTY_ID, (F.col("total_output_mwh") / F.col("t")).alias("share")
    )
    return shares.withColumn("share_squared", F.col("share") * F.col("share"))


def concentration_hhi(shares: DataFrame) -> DataFrame:
    """Herfindahl index per half hour (sum of squared shares, 0..1) and firm count."""
    return shares.groupBy(DATE, PERIOD).agg(
        F.sum("share_squared").alias("hhi"), F.count(F.lit(1)).alias("firms")
    )


def national_period(op_period: DataFrame) -> DataFrame:
    """National output, distinct operators and HHI per half hour with output > 0.

    One aggregate instead of totals, shares and a join: sum((x/T)^2) = sum(x^2) / T^2.
    """
    totals = _per_name(op_period).groupBy(DATE, PERIOD).agg(
        F.sum("name_mwh").alias("national_output_mwh"),
        F.count(NAME).alias("active_operators"),
        F.sum("name_mwh_sq").alias("sq"),
    )
    totals = totals.where(
        (F.col("national_output_mwh") > 0) & F.col(DATE).isNotNull() & F.col(PERIOD).isNotNull()
    )
    return totals.select(
        DATE,
        PERIOD,
        "national_output_mwh",
        "active_operators",
        (F.col("sq") / (F.col("national_output_mwh") * F.col("national_output_mwh"))).alias("hhi"),
    )


def _price_side(prices: DataFrame) -> DataFrame:
    return prices.select(DATE, PERIOD, "price_gbp_per_mwh")


def operator_revenue(op_period: DataFrame, prices: DataFrame) -> DataFrame:
    """Operator output valued at the period's live price.

    Inner join: an unpriced period gives no row and a repeated price row repeats the
    output row. Prices are 48-50 rows per day, so the price side is small and Spark
    broadcasts it after measuring it.
    """
    joined = op_period.join(_price_side(prices), [DATE, PERIOD], "inner")
    return joined.select(
        DATE,
        PERIOD,
        NAME,
        "total_output_mwh",
        "price_gbp_per_mwh",
        metrics.market_value(F.col("total_output_mwh"), F.col("price_gbp_per_mwh")).alias(
            "estimated_revenue_gbp"
        ),
    )


def price_output(op_period: DataFrame, prices: DataFrame) -> DataFrame:
    """Operator output with its period's price: the mean when the price repeats (flagged
    by ``price_rows > 1``), NULL when the period has none."""
    per_slot = prices.groupBy(DATE, PERIOD).agg(
        F.count(F.lit(1)).alias("price_rows"), F.avg("price_gbp_per_mwh").alias("price_gbp_per_mwh")
    )
    joined = op_period.join(per_slot, [DATE, PERIOD], "left")
    return joined.select(
        DATE,
        PERIOD,
        NAME,
        PARTY_ID,
        "total_output_mwh",
        F.coalesce(F.col("price_rows"), F.lit(0)).cast("bigint").alias("price_rows"),
        "price_gbp_per_mwh",
    )


def daily_rollup(op_period: DataFrame) -> DataFrame:
    """Daily output, peaks, load-factor mean (unweighted, non-NULL) and peak, periods."""
    return op_period.groupBy(DATE, NAME, PARTY_ID).agg(
        F.sum("total_output_mwh").alias("daily_output_mwh"),
        F.max("active_units").alias("peak_active_units"),
        F.max("running_capacity_mw").alias("peak_capacity_mw"),
        F.avg("load_factor").alias("avg_load_factor"),
        F.max("load_factor").alias("peak_load_factor"),
        F.count(F.lit(1)).alias("active_periods"),
    )


def daily_value(revenue: DataFrame) -> DataFrame:
    """Daily estimated value per operator name (a NULL name is its own group)."""
    return revenue.groupBy(DATE, NAME).agg(F.sum("estimated_revenue_gbp").alias("daily_revenue_gbp"))


def physical_generator_flag(mix: DataFrame) -> DataFrame:
    """1 when any of a name's fuel classes, over every loaded date, is physical plant."""
    physical = F.when(metrics.is_physical_fuel(F.col("fuel_type")), 1).otherwise(0)
    return mix.groupBy(NAME).agg(F.max(physical).cast("int").alias("is_physical_generator"))


def achieved_price(daily: DataFrame) -> DataFrame:
    """Daily value over daily output: priced value over all output, so price gaps pull it
    toward zero."""
    return daily.select(
        DATE,
        NAME,
        PARTY_ID,
        "daily_output_mwh",
        "daily_revenue_gbp",
        metrics.achieved_price(F.col("daily_revenue_gbp"), F.col("daily_output_mwh")).alias(
            "avg_price_achieved"
        ),
    )


def operator_daily(op_period: DataFrame, mix: DataFrame, revenue: DataFrame) -> DataFrame:
    """The daily operator scorecard.

    Value joins on (date, name), so one name with two ids gets the name's whole value on
    both rows; the flag joins on the name over all dates. Both are plain equi-joins, so a
    NULL name gets NULL value and flag 0. Both right sides are aggregates far smaller than
    the rollup (one row per name-day and one per name).
    """
    daily = daily_rollup(op_period)
    value = daily_value(revenue.where(F.col(NAME).isNotNull()))
    flag = physical_generator_flag(mix.where(F.col(NAME).isNotNull()))
    scored = daily.join(value, [DATE, NAME], "left").join(flag, NAME, "left")
    return scored.select(
        DATE,
        NAME,
        PARTY_ID,
        "daily_output_mwh",
        "peak_active_units",
        "peak_capacity_mw",
        "avg_load_factor",
        "peak_load_factor",
        "active_periods",
        "daily_revenue_gbp",
        metrics.achieved_price(F.col("daily_revenue_gbp"), F.col("daily_output_mwh")).alias(
            "avg_price_achieved"
        ),
        F.coalesce(F.col("is_physical_generator"), F.lit(0)).cast("int").alias(
            "is_physical_generator"
        ),
    )
