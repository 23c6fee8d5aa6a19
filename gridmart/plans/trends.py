"""Views of output over time and over levels: last known prices, roll-ups, rolling windows, duration curves.

Half hours are told by date and period, and their number is bounded by the calendar (at most fifty a
day), whatever the number of units.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridmart.functions import metrics
from gridmart.session import checkpoint_root

DATE, PERIOD = "settlement_date", "settlement_period"
NAME, PARTY_ID = "lead_party_name", "lead_party_id"
MAX_PRICE_AGE = 4


def last_known_prices(readings: DataFrame, prices: DataFrame, max_age: int = MAX_PRICE_AGE) -> DataFrame:
    """The price in force in every half hour that has readings or prices, and its age in half hours.

    That is the half hour's own price (the mean of its rows, NULLs left out) or else the one of the
    nearest earlier half hour, at most ``max_age`` steps back and no older than the day before. Both are
    NULL if there is none. Later prices are never used.
    """
    # A price row adds a value to its half hour and a reading none, so both sides stack into one aggregate.
    none = F.lit(None).cast("double").alias("price_gbp_per_mwh")
    slots = prices.select(DATE, PERIOD, "price_gbp_per_mwh").unionByName(readings.select(DATE, PERIOD, none))
    slots = slots.where(F.col(DATE).isNotNull() & F.col(PERIOD).isNotNull()).groupBy(DATE, PERIOD).agg(F.avg("price_gbp_per_mwh").alias("own"))
    # Each date is worked out beside the day before it, so dates spread over tasks and no price comes from further back.
    days = F.explode(F.array(F.col(DATE), F.date_add(DATE, 1))).alias("day")
    in_order = Window.partitionBy("day").orderBy(DATE, PERIOD)
    numbered = slots.select("*", days).withColumn("step", F.row_number().over(in_order))
    priced = F.when(F.col("own").isNotNull(), F.struct(F.col("own").alias("price"), "step"))
    last = F.last(priced, ignorenulls=True).over(in_order.rowsBetween(-max_age, 0))
    return (
        numbered.withColumn("last", last)
        .where(F.col("day") == F.col(DATE))
        .select(DATE, PERIOD, F.col("last.price").alias("price_gbp_per_mwh"), (F.col("step") - F.col("last.step")).cast("int").alias("price_age"))
    )


def value_at_last_price(op_period: DataFrame, readings: DataFrame, prices: DataFrame, max_age: int = MAX_PRICE_AGE) -> DataFrame:
    """Every operator half hour valued at the last known price, with the price's age.

    Unlike the revenue mart, a half hour without a price of its own keeps its row and, within
    ``max_age`` steps, gets a value.
    """
    known = last_known_prices(readings, prices, max_age)
    return op_period.join(known, [DATE, PERIOD], "left").select(
        DATE, PERIOD, NAME, PARTY_ID, "total_output_mwh", "price_gbp_per_mwh", "price_age",
        metrics.market_value(F.col("total_output_mwh"), F.col("price_gbp_per_mwh")).alias("estimated_revenue_gbp"),
    )


LEVELS = {DATE: "date", "fuel_type": "fuel", NAME: "operator"}


def output_by_level(generating: DataFrame) -> DataFrame:
    """Output, distinct units and distinct half hours for every selection out of date, fuel class and operator.

    ``level`` names the selection (``total``, ``date``, ``date+fuel``, ...), so a NULL operator name, which
    is a group of its own, can't be mistaken for a column that was summed over.

    Units and half hours don't add up from level to level. Both are stacked as items, units carrying the
    output, and one grouping-sets aggregate finds the distinct items of each group; the groups then only
    count theirs. Both steps combine before their shuffle, so not even the total gathers rows in one task.
    """
    rows = generating.select(DATE, PERIOD, NAME, metrics.fuel_class(F.col("fuel_type"), F.col(NAME)).alias("fuel_type"), "bm_unit", "quantity_mwh")
    # The items are cut down to one row per unit and day, and one per operator's half hour, before eight levels are made of each.
    units = rows.groupBy(*LEVELS, F.struct(F.lit(None).cast("date").alias("day"), F.lit(None).cast("int").alias("period"), F.col("bm_unit").alias("unit")).alias("item"))
    slots = rows.groupBy(*LEVELS, F.struct(F.col(DATE).alias("day"), F.col(PERIOD).alias("period"), F.lit(None).cast("string").alias("unit")).alias("item"))
    items = units.agg(F.sum("quantity_mwh").alias("mwh"), F.lit(1).alias("unit")).unionByName(
        slots.agg(F.lit(0.0).alias("mwh"), F.lit(0).alias("unit"))
    )
    selections = [list(chosen) for size in range(len(LEVELS) + 1) for chosen in combinations(LEVELS, size)]
    named = F.concat_ws("+", *[F.when(F.grouping(column) == 0, name) for column, name in LEVELS.items()])
    distinct = items.groupingSets([[*chosen, "item", "unit"] for chosen in selections], *LEVELS, "item", "unit").agg(
        F.sum("mwh").alias("mwh"), named.alias("level")
    )
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level")
    return distinct.groupBy(level, *LEVELS).agg(
        F.sum("mwh").alias("output_mwh"), F.count_if(F.col("unit") == 1).alias("active_units"), F.count_if(F.col("unit") == 0).alias("half_hours")
    ).select("level", DATE, "fuel_type", NAME, "output_mwh", "active_units", "half_hours")


ROLLING_DAYS = (7, 28)


def rolling_scorecard(op_period: DataFrame, days: tuple[int, ...] = ROLLING_DAYS) -> DataFrame:
    """Each operator's output, mean load factor and active days over the last calendar days.

    One row per operator and date that any operator has data for, from the operator's first date on.
    Windows range over calendar days: a date without data is a gap that no older date fills. The load
    factor is the plain mean of the half-hourly ones that are not NULL.
    """
    daily = op_period.where(F.col(DATE).isNotNull()).groupBy(DATE, NAME, PARTY_ID).agg(
        F.sum("total_output_mwh").alias("mwh"), F.sum("load_factor").alias("factors"), F.count("load_factor").alias("rated"), F.lit(1).alias("active")
    )
    dates = daily.select(DATE).distinct()
    calendar = F.explode(F.sequence(F.col("first"), dates.select(F.max(DATE)).scalar())).alias(DATE)
    idle = daily.groupBy(NAME, PARTY_ID).agg(F.min(DATE).alias("first")).select(NAME, PARTY_ID, calendar).join(dates, DATE, "left_semi")
    # Stacked, not joined: a NULL name or id is an ordinary value.
    rows = daily.unionByName(idle, allowMissingColumns=True).groupBy(DATE, NAME, PARTY_ID).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("mwh", "factors", "rated", "active")]
    )
    in_time = Window.partitionBy(NAME, PARTY_ID).orderBy(F.datediff(F.col(DATE), F.lit("1970-01-01").cast("date")))

    def last(name: str, length: int):
        return F.sum(name).over(in_time.rangeBetween(1 - length, 0))

    return rows.select(
        DATE, NAME, PARTY_ID,
        *[last("mwh", length).alias(f"output_{length}d_mwh") for length in days],
        *[F.try_divide(last("factors", length), last("rated", length)).alias(f"load_factor_{length}d") for length in days],
        *[last("active", length).alias(f"active_days_{length}d") for length in days],
    )


def rows_at_least(rows: DataFrame, group: str, value: str, into: str, partitions: int | None = None) -> DataFrame:
    """Add how many rows of the same ``group`` (NULL is one) have at least the row's ``value``.

    Rows are dealt to tasks by ranges of values. Each task ranks its own rows; what lies in the ranges
    above is added from a table of one row per range and group. So no task sees a whole group.
    """
    ranges = (group, F.desc(value))
    dealt = rows.repartitionByRange(partitions, *ranges) if partitions else rows.repartitionByRange(*ranges)
    checkpoint_root(rows.sparkSession)
    # The checkpoint fixes which range each row is in.
    dealt = dealt.withColumn("range", F.spark_partition_id()).checkpoint()
    above = F.sum("rows").over(Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = dealt.groupBy(group, "range").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.select(F.col(group).alias("of"), F.col("range").alias("at"), F.coalesce(above, F.lit(0)).alias("above"))
    # Rows of equal value are peers in a range frame, so they share a count.
    here = F.count(F.lit(1)).over(Window.partitionBy(group, "range").orderBy(F.desc(value)))
    ranked = dealt.withColumn("here", here)
    same = (ranked["range"] == sizes["at"]) & ranked[group].eqNullSafe(sizes["of"])
    return ranked.join(sizes, same).select(*rows.columns, (F.col("above") + F.col("here")).alias(into))


def output_duration_curve(mix: DataFrame, partitions: int | None = None) -> DataFrame:
    """For the nation (a NULL fuel type) and each fuel class, in how many half hours output was at least this high.

    A class without output in a half hour has 0 there, so all curves have equally many rows. Outputs
    that are equal to six decimals share a count.
    """
    per_class = mix.groupBy("fuel_type", DATE, PERIOD).agg(F.sum("fuel_output_mwh").alias("mwh"))
    # There are a few dozen fuel classes at most.
    classes = mix.agg(F.collect_set("fuel_type")).scalar()
    slots = per_class.groupBy(DATE, PERIOD).agg(F.sum("mwh").alias("mwh"))
    idle = slots.select(F.explode(classes).alias("fuel_type"), DATE, PERIOD, F.lit(0.0).alias("mwh"))
    curves = per_class.unionByName(idle).groupBy("fuel_type", DATE, PERIOD).agg(F.sum("mwh").alias("output_mwh"))
    national = slots.select(F.lit(None).cast("string").alias("fuel_type"), DATE, PERIOD, F.col("mwh").alias("output_mwh"))
    rows = curves.unionByName(national).withColumn("height", F.round("output_mwh", 6))
    counted = rows_at_least(rows, "fuel_type", "height", "half_hours_at_least", partitions)
    half_hours = F.count(F.lit(1)).over(Window.partitionBy("fuel_type"))
    return counted.select(
        "fuel_type", DATE, PERIOD, "output_mwh", "half_hours_at_least", (F.col("half_hours_at_least") / half_hours).alias("share_of_time")
    )
