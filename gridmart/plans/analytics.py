"""Analyses over the marts and resolved readings: value by fuel, shares, profiles, bands,
rankings, price coverage, capacity and identity anomalies, restatements and estimates.

All are declarative DataFrame plans. Rankings use ``rank() <= k`` so Spark applies a
partial top-k per task before the shuffle; windows only run over already-aggregated
marts; approximate answers use mergeable sketches (HyperLogLog++, quantile summaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridmart import config
from gridmart.functions import metrics
from gridmart.operators.groups import linked_groups
from gridmart.operators.latest import READING_ORDER, UNIT_ORDER, latest_by

DATE, PERIOD = "settlement_date", "settlement_period"
NAME, PARTY_ID = "lead_party_name", "lead_party_id"
READING_KEY = (DATE, PERIOD, "bm_unit")


def fuel_value(mix: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimated value of output per fuel class and day at the live price (priced periods)."""
    priced = mix.join(prices.select(DATE, PERIOD, "price_gbp_per_mwh"), [DATE, PERIOD], "inner")
    daily = priced.groupBy(DATE, "fuel_type").agg(
        F.sum("fuel_output_mwh").alias("output_mwh"),
        F.sum(metrics.market_value(F.col("fuel_output_mwh"), F.col("price_gbp_per_mwh"))).alias(
            "value_gbp"
        ),
    )
    return daily.withColumn(
        "avg_price", metrics.achieved_price(F.col("value_gbp"), F.col("output_mwh"))
    )


def fuel_share_national(mix: DataFrame) -> DataFrame:
    """Each fuel class's share of national output per half hour."""
    per_class = mix.groupBy(DATE, PERIOD, "fuel_type").agg(
        F.sum("fuel_output_mwh").alias("fuel_output_mwh")
    )
    total = F.sum("fuel_output_mwh").over(Window.partitionBy(DATE, PERIOD))
    return per_class.withColumn("share", F.try_divide(F.col("fuel_output_mwh"), total))


def trader_volume_share(generating: DataFrame) -> DataFrame:
    """Share of each day's output from units with no registered fuel type."""
    qty = F.col("quantity_mwh")
    cls = metrics.fuel_class(F.col("fuel_type"), F.col(NAME))
    daily = generating.groupBy(DATE).agg(
        F.sum(qty).alias("total_mwh"),
        F.coalesce(F.sum(F.when(F.col("fuel_type").isNull(), qty)), F.lit(0.0)).alias("no_fuel_mwh"),
        F.coalesce(F.sum(F.when(cls == config.TRADING_CLASS, qty)), F.lit(0.0)).alias("trading_mwh"),
    )
    return daily.withColumn("no_fuel_share", F.try_divide(F.col("no_fuel_mwh"), F.col("total_mwh")))


def daily_national_summary(national: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per day: national output, covered periods, HHI range and the volume-weighted price."""
    days = national.groupBy(DATE).agg(
        F.sum("national_output_mwh").alias("national_output_mwh"),
        F.count(F.lit(1)).alias("periods"),
        F.min("hhi").alias("min_hhi"),
        F.avg("hhi").alias("avg_hhi"),
        F.max("hhi").alias("max_hhi"),
    )
    value = revenue.groupBy(DATE).agg(
        F.sum("total_output_mwh").alias("valued_mwh"),
        F.sum("estimated_revenue_gbp").alias("value_gbp"),
    )
    joined = days.join(value, DATE, "left")
    return joined.withColumn(
        "weighted_price", metrics.achieved_price(F.col("value_gbp"), F.col("valued_mwh"))
    )


def operator_intraday_profile(op_period: DataFrame) -> DataFrame:
    """An operator's typical output per half hour of the day over the dates it generated."""
    return op_period.groupBy(NAME, PARTY_ID, PERIOD).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("total_output_mwh").alias("avg_output_mwh"),
        F.avg("load_factor").alias("avg_load_factor"),
    )


def hhi_by_period_of_day(national: DataFrame) -> DataFrame:
    """Concentration per half hour of the day, averaged over dates."""
    return national.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("hhi").alias("avg_hhi"),
        F.min("hhi").alias("min_hhi"),
        F.max("hhi").alias("max_hhi"),
        F.avg("active_operators").alias("avg_active_operators"),
    )


# Load-factor bands, lower bounds inclusive; a NULL load factor gets the text "NULL".
LOAD_FACTOR_BANDS = ((0.25, "<0.25"), (0.5, "0.25-0.5"), (0.75, "0.5-0.75"), (1.0, "0.75-1.0"))
TOP_BAND = ">=1.0"
NO_BAND = "NULL"


def load_factor_band(lf):
    expr = F.when(lf.isNull(), F.lit(NO_BAND))
    for upper, label in LOAD_FACTOR_BANDS:
        expr = expr.when(lf < upper, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def main_fuel(mix: DataFrame) -> DataFrame:
    """Per (date, name): the fuel class with the most output that day; ties to the smallest."""
    per_fuel = mix.where(F.col(NAME).isNotNull()).groupBy(DATE, NAME, "fuel_type").agg(
        F.sum("fuel_output_mwh").alias("mwh")
    )
    best = F.min(F.struct((-F.col("mwh")).alias("neg"), F.col("fuel_type").alias("fuel")))
    return per_fuel.groupBy(DATE, NAME).agg(best.alias("b")).select(
        DATE, NAME, F.col("b.fuel").alias("fuel_type")
    )


def load_factor_bands(daily: DataFrame, mix: DataFrame) -> DataFrame:
    """Operator-days per (main fuel class, load-factor band) and their output."""
    named = daily.where(F.col(NAME).isNotNull())
    joined = named.join(main_fuel(mix), [DATE, NAME], "inner")
    banded = joined.withColumn("band", load_factor_band(F.col("avg_load_factor")))
    return banded.groupBy("fuel_type", "band").agg(
        F.count(F.lit(1)).alias("operator_days"),
        F.sum("daily_output_mwh").alias("output_mwh"),
    )


def achieved_price_rank(daily: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` operators per day by achieved price; ties at the cut are all kept."""
    priced = daily.where(F.col("avg_price_achieved").isNotNull())
    rank = F.rank().over(Window.partitionBy(DATE).orderBy(F.col("avg_price_achieved").desc()))
    ranked = priced.select(
        DATE, NAME, PARTY_ID, "avg_price_achieved", "daily_output_mwh", rank.cast("int").alias("rank")
    )
    return ranked.where(F.col("rank") <= k)


def negative_price_output(prices: DataFrame, national: DataFrame) -> DataFrame:
    """Each negative live price row and the national output delivered into it."""
    negative = prices.where(F.col("price_gbp_per_mwh") < 0).select(DATE, PERIOD, "price_gbp_per_mwh")
    joined = negative.join(
        national.select(DATE, PERIOD, "national_output_mwh", "active_operators"), [DATE, PERIOD], "left"
    )
    out = F.coalesce(F.col("national_output_mwh"), F.lit(0.0))
    return joined.select(
        DATE,
        PERIOD,
        "price_gbp_per_mwh",
        out.alias("national_output_mwh"),
        (out * F.col("price_gbp_per_mwh")).alias("value_gbp"),
        F.coalesce(F.col("active_operators"), F.lit(0)).cast("bigint").alias("operators"),
    )


def price_gaps(national: DataFrame, prices: DataFrame) -> DataFrame:
    """Half hours with generation but no live price row."""
    unpriced = national.join(prices.select(DATE, PERIOD), [DATE, PERIOD], "left_anti")
    return unpriced.select(
        DATE, PERIOD, "national_output_mwh", F.col("active_operators").alias("operators")
    )


def overcapacity_periods(op_period: DataFrame, limit: float = config.LOAD_FACTOR_LIMIT) -> DataFrame:
    """Operator half hours whose output exceeds ``limit`` times running capacity."""
    ratio = F.try_divide(F.col("total_output_mw"), F.col("running_capacity_mw"))
    over = op_period.where((F.col("running_capacity_mw") > 0) & (ratio > F.lit(limit)))
    return over.select(DATE, PERIOD, NAME, PARTY_ID, "total_output_mw", "running_capacity_mw", ratio.alias("ratio"))


def capacity_gaps(generating: DataFrame) -> DataFrame:
    """Units that generate while the register gives them no positive capacity.

    Name and capacity come from the unit's single register row, so grouping on them as
    well as the unit changes nothing but keeps the aggregate a plain hash aggregate.
    """
    cap = F.col("generation_capacity")
    gaps = generating.where(cap.isNull() | (cap <= 0))
    return gaps.groupBy("bm_unit", NAME, "generation_capacity").agg(
        F.count(F.lit(1)).alias("periods"), F.sum("quantity_mwh").alias("output_mwh")
    )


def fold_name(name):
    """Unicode lower case, with leading and trailing white space removed."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def party_identity_conflicts(latest_units: DataFrame) -> DataFrame:
    """Folded operator names with several exact spellings or several ids."""
    named = latest_units.where(F.col(NAME).isNotNull()).withColumn("folded_name", fold_name(F.col(NAME)))
    grouped = named.groupBy("folded_name").agg(
        F.sort_array(F.collect_set(NAME)).alias("names"),
        F.sort_array(F.collect_set(PARTY_ID)).alias("ids"),
        F.count(F.lit(1)).alias("units"),
    )
    return grouped.where((F.size("names") > 1) | (F.size("ids") > 1))


def operator_identity_groups(staged_units: DataFrame, daily_history: DataFrame) -> DataFrame:
    """Every name and id that operators were registered or published under, with the company they belong to.

    Equal ids link two pairs, and so do names that are equal but for letter case and white space at the
    ends, through any number of other pairs. Accents and inner spaces matter. A published ``None`` and
    white space alone stand for NULL; pairs without a name are left out. A group goes by its first name.
    """

    def filled(column: str, *missing: str):
        blank = F.col(column).rlike(r"(?U)^\s*$") | F.col(column).isin(*missing)
        return F.when(~blank, F.col(column)).alias(column)

    pairs = (
        staged_units.select(filled(NAME), filled(PARTY_ID))
        .unionByName(daily_history.select(filled(NAME, "None"), filled(PARTY_ID, "None")))
        .where(F.col(NAME).isNotNull())
        .distinct()
    )
    keyed = pairs.withColumn("node", F.concat(F.lit("name "), fold_name(F.col(NAME))))
    # A pair without an id links its name to itself, so it has a group too.
    links = keyed.select("node", F.coalesce(F.concat(F.lit("id "), F.col(PARTY_ID)), "node").alias("other"))
    grouped = keyed.join(linked_groups(links), "node")
    companies = grouped.groupBy("label").agg(
        F.min(NAME).alias("group_name"), F.count_distinct(NAME).alias("group_names"), F.count_distinct(PARTY_ID).alias("group_ids")
    )
    return grouped.join(companies, "label").select(NAME, PARTY_ID, "group_name", "group_names", "group_ids")


def ownership_changes(staged_units: DataFrame, latest_units: DataFrame) -> DataFrame:
    """Units whose older register rows name an operator other than the current one."""
    current = latest_units.select(
        "elexon_bm_unit",
        F.col(NAME).alias("current_party"),
        F.col("ingested_at").alias("current_at"),
    )
    older = staged_units.join(current, "elexon_bm_unit", "inner").where(
        (F.col("ingested_at") < F.col("current_at")) & ~F.col(NAME).eqNullSafe(F.col("current_party"))
    )
    return older.groupBy("elexon_bm_unit", "current_party", F.col(NAME).alias("former_party")).agg(
        F.max("ingested_at").alias("former_seen")
    )


def restatements(staged_readings: DataFrame) -> DataFrame:
    """Every later version of a reading whose value changed, with the value it replaced.

    Versions of a key are its distinct load times and quantities ordered as in latest-version resolution,
    the winner last. Quantity comes right after the load time there, so versions that differ in their
    texts alone lie side by side and change nothing; the texts are neither shuffled nor sorted. A key is
    one unit's half hour, so even a unit with very many rows spreads over tasks.
    """
    version = READING_ORDER[:2]
    versions = staged_readings.select(*READING_KEY, *version).distinct()
    order = Window.partitionBy(*READING_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in version])
    with_prev = versions.select(
        "*",
        F.lag("quantity_mwh").over(order).alias("previous_quantity_mwh"),
        F.lag("ingested_at").over(order).alias("previous_ingested_at"),
    )
    changed = with_prev.where(
        F.col("previous_ingested_at").isNotNull()
        & ~F.col("quantity_mwh").eqNullSafe(F.col("previous_quantity_mwh"))
    )
    return changed.select(
        *READING_KEY,
        "ingested_at",
        "quantity_mwh",
        F.col("previous_quantity_mwh").alias("previous_mwh"),
        F.col("previous_ingested_at").alias("previous_at"),
        (F.col("quantity_mwh") - F.col("previous_quantity_mwh")).alias("change_mwh"),
    )


def restatement_summary(staged_readings: DataFrame) -> DataFrame:
    """Per date: keys, restated keys, and the totals of first and latest values.

    One aggregate per key (earliest and latest version by the resolution order, and the
    ingest-time range), then one per date; both combine map-side.
    """
    tie = [F.col(c) for c in READING_ORDER[1:]]
    earliest = F.max(F.struct((-F.unix_micros("ingested_at")).alias("t"), *tie))
    latest = F.max(F.struct(F.col("ingested_at"), *tie))
    per_key = staged_readings.groupBy(*READING_KEY).agg(
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        earliest.getField("quantity_mwh").alias("first_mwh"),
        latest.getField("quantity_mwh").alias("latest_mwh"),
    )
    return per_key.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("first_at") < F.col("last_at"), 1)).alias("restated_keys"),
        F.sum("first_mwh").alias("first_mwh"),
        F.sum("latest_mwh").alias("latest_mwh"),
    )


def approx_distinct_units_daily(latest_readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct generating units per date (HyperLogLog++, registered or not); 0 on a date without output."""
    generating = F.when(metrics.is_generating(F.col("quantity_mwh")), F.col("bm_unit"))
    return latest_readings.groupBy(DATE).agg(F.approx_count_distinct(generating, rsd).cast("double").alias("approx_units"))


def approx_output_quantiles(generating: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile half-hour output per fuel class."""
    cls = metrics.fuel_class(F.col("fuel_type"), F.col(NAME)).alias("fuel_type")
    qs = F.percentile_approx("quantity_mwh", [0.5, 0.9, 0.99], accuracy)
    per_class = generating.select(cls, "quantity_mwh").groupBy("fuel_type").agg(
        F.count(F.lit(1)).alias("n"), qs.alias("q")
    )
    return per_class.select(
        "fuel_type", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def top_units_by_output(generating: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` units with the most energy each day; ties at the cut are kept."""
    per_unit = generating.groupBy(DATE, "bm_unit", NAME, "fuel_type").agg(
        F.sum("quantity_mwh").alias("output_mwh")
    )
    rank = F.rank().over(Window.partitionBy(DATE).orderBy(F.col("output_mwh").desc()))
    ranked = per_unit.select(DATE, "bm_unit", NAME, "fuel_type", "output_mwh", rank.cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k)


def operator_fleet(latest_units: DataFrame, generating: DataFrame) -> DataFrame:
    """Each operator's registered fleet and how many of its units generated."""
    active = generating.select(F.col("bm_unit").alias("elexon_bm_unit")).distinct().withColumn(
        "generated", F.lit(1)
    )
    fleet = latest_units.join(active, "elexon_bm_unit", "left")
    return fleet.groupBy(NAME, PARTY_ID).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("generation_capacity").alias("fleet_capacity_mw"),
        F.sort_array(F.collect_set("fuel_type")).alias("fuels"),
        F.count("generated").alias("generating_units"),
    )


def net_flows_by_class(attributed: DataFrame) -> DataFrame:
    """Energy delivered and drawn per fuel class and half hour, all signs."""
    qty = F.col("quantity_mwh")
    known = attributed.where(qty.isNotNull()).withColumn(
        "fuel_class", metrics.fuel_class(F.col("fuel_type"), F.col(NAME))
    )
    return known.groupBy(DATE, PERIOD, "fuel_class").agg(
        F.coalesce(F.sum(F.when(qty > 0, qty)), F.lit(0.0)).alias("delivered_mwh"),
        F.coalesce(F.sum(F.when(qty < 0, qty)), F.lit(0.0)).alias("drawn_mwh"),
        F.count(F.lit(1)).alias("units"),
    )


def interconnector_flows(attributed: DataFrame) -> DataFrame:
    """Imports (positive readings) and exports (negative) per interconnector and half hour.

    Interconnector units carry an interconnector id in the register; all signs are kept and
    readings with no quantity are ignored.
    """
    qty = F.col("quantity_mwh")
    links = attributed.where(F.col("interconnector_id").isNotNull() & qty.isNotNull())
    return links.groupBy(DATE, PERIOD, "interconnector_id").agg(
        F.coalesce(F.sum(F.when(qty > 0, qty)), F.lit(0.0)).alias("import_mwh"),
        F.coalesce(F.sum(F.when(qty < 0, -qty)), F.lit(0.0)).alias("export_mwh"),
        F.sum(qty).alias("net_mwh"),
        F.count(F.lit(1)).alias("units"),
    )


def fuel_load_factor(generating: DataFrame) -> DataFrame:
    """Daily capacity-weighted load factor per fuel class.

    Over the unit half hours with positive registered capacity: twice the energy (average
    MW) over the summed capacity. Output over all generating rows is reported beside it.
    """
    qty, cap = F.col("quantity_mwh"), F.col("generation_capacity")
    rated = cap > 0
    daily = generating.withColumn("fuel_class", metrics.fuel_class(F.col("fuel_type"), F.col(NAME))).groupBy(
        DATE, "fuel_class"
    ).agg(
        F.count(F.lit(1)).alias("unit_periods"),
        F.sum(qty).alias("output_mwh"),
        F.coalesce(F.sum(F.when(rated, qty)), F.lit(0.0)).alias("rated_output_mwh"),
        F.coalesce(F.sum(F.when(rated, cap)), F.lit(0.0)).alias("capacity_mw_periods"),
    )
    return daily.withColumn(
        "load_factor",
        F.when(
            F.col("capacity_mw_periods") > 0,
            metrics.energy_to_power(F.col("rated_output_mwh")) / F.col("capacity_mw_periods"),
        ),
    )


def restatement_by_operator(staged_readings: DataFrame, latest_units: DataFrame) -> DataFrame:
    """How much restatements moved each operator's daily output, from first to latest values.

    Both outputs of a reading come from one aggregate per key; only positive values count.
    """
    tie = [F.col(c) for c in READING_ORDER[1:]]
    first = F.max(F.struct((-F.unix_micros("ingested_at")).alias("age"), *tie)).getField("quantity_mwh")
    last = F.max(F.struct(F.col("ingested_at"), *tie)).getField("quantity_mwh")
    first, last = (F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)) for value in (first, last))
    per_key = staged_readings.groupBy(*READING_KEY).agg(first.alias("first"), last.alias("last"))
    owned = per_key.where("first > 0 or last > 0").join(
        latest_units.select(F.col("elexon_bm_unit").alias("bm_unit"), NAME, PARTY_ID), "bm_unit"
    )
    return owned.groupBy(DATE, NAME, PARTY_ID).agg(
        F.sum("first").alias("first_mwh"),
        F.sum("last").alias("latest_mwh"),
        (F.round(F.sum("last") - F.sum("first"), 6) + F.lit(0.0)).alias("change_mwh"),
        F.sum(F.abs(F.col("last") - F.col("first"))).alias("moved_mwh"),
        F.count_if(F.col("last") != F.col("first")).alias("restated_readings"),
    )


def operator_output_as_owned(generating: DataFrame, staged_units: DataFrame) -> DataFrame:
    """Daily output by the unit's operator on the date, beside its current operator.

    Register rows become ownership spans: each holds from the day it was pulled until the next
    one's, the first also for all days before. Several rows of one day leave the newest.
    """
    pulled = staged_units.withColumn("held_from", F.to_date("ingested_at"))
    by_day = latest_by(pulled, ("elexon_bm_unit", "held_from"), UNIT_ORDER)
    unit = Window.partitionBy("elexon_bm_unit").orderBy("held_from")
    # The oldest row itself, not the newest of its day, names the owner before that day.
    oldest = latest_by(
        staged_units.withColumn("age", -F.unix_micros("ingested_at")), ("elexon_bm_unit",), ("age", *UNIT_ORDER)
    )
    spans = by_day.select(
        F.col("elexon_bm_unit").alias("bm_unit"), F.col(NAME).alias("owner"), F.col(PARTY_ID).alias("owner_id"),
        "held_from", F.lead("held_from").over(unit).alias("held_to"),
    ).unionByName(
        oldest.select(
            F.col("elexon_bm_unit").alias("bm_unit"), F.col(NAME).alias("owner"), F.col(PARTY_ID).alias("owner_id"),
            F.lit(None).cast("date").alias("held_from"), F.to_date("ingested_at").alias("held_to"),
        )
    )
    per_unit = generating.groupBy(DATE, "bm_unit", NAME, PARTY_ID).agg(F.sum("quantity_mwh").alias("mwh"))
    day = F.col(DATE)
    held = (F.col("held_from").isNull() | (day >= F.col("held_from"))) & (F.col("held_to").isNull() | (day < F.col("held_to")))
    owned = per_unit.select(DATE, "bm_unit", "mwh").join(spans, "bm_unit").where(held)
    both = owned.select(
        DATE, F.col("owner").alias(NAME), F.col("owner_id").alias(PARTY_ID), F.col("mwh").alias("owned"), F.lit(0.0).alias("current")
    ).unionByName(per_unit.select(DATE, NAME, PARTY_ID, F.lit(0.0).alias("owned"), F.col("mwh").alias("current")))
    return both.groupBy(DATE, NAME, PARTY_ID).agg(F.sum("owned").alias("owned_mwh"), F.sum("current").alias("current_mwh"))


def unit_running_spells(generating: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Every unbroken run of half hours in which a unit generated, across midnight too.

    Half hours are numbered through by the calendar: a date's last period is the greatest that any
    unit has, and a date without readings leaves a gap. Within a run that number rises as fast as
    the row's rank, so their difference names the run.
    """
    # One row per date, so the running total in one task is small.
    lengths = latest_readings.groupBy(DATE).agg(F.max(PERIOD).alias("periods"))
    calendar = Window.orderBy(DATE)
    missing = F.coalesce(F.datediff(DATE, F.lag(DATE).over(calendar)) - 1, F.lit(0))
    numbered = lengths.withColumn("missing", missing)
    before = F.sum(F.col("periods") + F.col("missing")).over(calendar) - F.col("periods")
    starts = numbered.select(DATE, before.alias("before"))
    half_hours = generating.where(F.col(PERIOD) >= 1).join(starts, DATE).withColumn("number", F.col("before") + F.col(PERIOD))
    rank = F.row_number().over(Window.partitionBy("bm_unit").orderBy("number"))
    slot = F.struct(DATE, PERIOD)
    runs = half_hours.withColumn("run", F.col("number") - rank).groupBy("bm_unit", "run").agg(
        F.min(slot).alias("first"), F.max(slot).alias("last"), F.count(F.lit(1)).alias("half_hours"),
        F.sum("quantity_mwh").alias("output_mwh"),
        F.first(metrics.fuel_class(F.col("fuel_type"), F.col(NAME))).alias("fuel_class"),
    )
    return runs.select(
        "bm_unit", F.col(f"first.{DATE}").alias("start_date"), F.col(f"first.{PERIOD}").alias("start_period"),
        F.col(f"last.{DATE}").alias("end_date"), F.col(f"last.{PERIOD}").alias("end_period"),
        "half_hours", "output_mwh", "fuel_class",
    )


def merger_concentration(op_period: DataFrame) -> DataFrame:
    """How much market concentration would rise if two operators were one company, for every two that compete.

    A merger adds twice the product of both shares to a half hour's sum of squared shares. The mean is
    over all half hours, also those in which one of them stood still.
    """
    slot = ["settlement_date", "settlement_period"]
    outputs = op_period.dropna(subset=slot).groupBy(*slot, "lead_party_name").agg(F.sum("total_output_mwh").alias("mwh"))
    national = F.sum("mwh").over(Window.partitionBy(*slot))
    shares = outputs.select(*slot, F.col("lead_party_name").alias("name"), (F.col("mwh") / national).alias("share"))
    half_hours = shares.select(F.count_distinct(*slot)).scalar()
    # A half hour has as many rows as there are operators, and pairs are summed in the task that makes them.
    a = shares.withColumnsRenamed({"name": "operator_a", "share": "share_a"})
    b = shares.withColumnsRenamed({"name": "operator_b", "share": "share_b"})
    pairs = a.join(b, slot).where(F.col("operator_a") < F.col("operator_b"))
    increase = 2 * F.col("share_a") * F.col("share_b")
    return pairs.groupBy("operator_a", "operator_b").agg(
        F.count(F.lit(1)).alias("common_half_hours"), F.sum(increase).alias("summed"), F.max(increase).alias("max_increase")
    ).select("operator_a", "operator_b", "common_half_hours", (F.col("summed") / half_hours).alias("avg_increase"), "max_increase")
