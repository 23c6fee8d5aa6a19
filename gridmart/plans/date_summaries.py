"""Small summaries kept per date, from which any range of dates is estimated without reading readings again.

A summary holds the exact number of rows and two mergeable sketches: one of distinct units, one of
half-hour outputs. Each has a fixed largest size, so a date's summary doesn't grow with its units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridmart.sinks import partitions

DATE = "settlement_date"
SUMMARY = f"n bigint, units binary, outputs binary, {DATE} date"
# 2^14 registers: a standard error of 0.8 % for distinct units.
UNIT_REGISTERS = 14
# Quantiles are off by less than 0.4 % of the rows, in rank.
QUANTILE_SIZE = 1000


def summarise_dates(latest_readings: DataFrame) -> DataFrame:
    """One summary per date of the readings that delivered energy."""
    delivered = latest_readings.where((F.col("quantity_mwh") > 0) & F.col(DATE).isNotNull())
    return delivered.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("bm_unit", UNIT_REGISTERS).alias("units"),
        F.kll_sketch_agg_double("quantity_mwh", QUANTILE_SIZE).alias("outputs"),
    )


def store_summaries(latest_readings: DataFrame, path: str) -> None:
    """Store the summaries at ``path``; a date that is loaded again replaces its own."""
    partitions.overwrite_partitions(summarise_dates(latest_readings), path)


def range_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Rows, distinct units, median and 90th percentile for every range between two stored dates.

    Ranges with the same first date share their work: each adds one date's sketches to the one before.
    """
    stored = partitions.read_partitioned(spark, path, SUMMARY)
    dates = stored.agg(F.collect_set(DATE)).scalar()
    firsts = F.explode(F.filter("dates", lambda first: first <= F.col(DATE))).alias("first_date")
    ending = Window.partitionBy("first_date").orderBy(DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = stored.withColumn("dates", dates).select("*", firsts).select(
        "first_date", F.col(DATE).alias("last_date"), F.sum("n").over(ending).alias("n"),
        F.hll_union_agg("units").over(ending).alias("units"), F.kll_merge_agg_double("outputs").over(ending).alias("outputs"),
    )
    return merged.select(
        "first_date", "last_date", "n", F.hll_sketch_estimate("units").cast("double").alias("approx_units"),
        *[F.kll_sketch_get_quantile_double("outputs", F.lit(rank)).alias(name) for name, rank in (("q50", 0.5), ("q90", 0.9))],
    )
