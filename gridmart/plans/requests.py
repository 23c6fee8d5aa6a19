"""Which requests the next pull has to make again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import config
from gridmart.sources.ingest import settlement_spine
from gridmart.sources.responses import classify_bodies

SLOT = ("dataset", "request_date", "request_period")


def _slots(spine: DataFrame) -> DataFrame:
    """A request per half hour for readings and one per date for prices."""
    date = F.col("settlement_date").alias("request_date")
    readings = spine.select(F.lit(config.READINGS_DATASET).alias("dataset"), date, F.col("settlement_period").alias("request_period"))
    prices = spine.select(F.lit(config.PRICES_DATASET).alias("dataset"), date, F.lit(None).cast("int").alias("request_period"))
    return readings.unionByName(prices.distinct())


def slots_to_request(
    landed: DataFrame, readings: DataFrame, prices: DataFrame, *, today=None, lookback_days: int = config.LOOKBACK_DAYS
) -> DataFrame:
    """The slots of the trailing window whose answer is missing, broken or empty, and why.

    A slot's answer is what the latest run that asked for it got: all its bodies, as a page lost is
    data lost. ``stored_rows`` counts the rows in use meanwhile. ``today`` is by default the date of the
    latest run.
    """
    today = today or landed.agg(F.max("run_date")).first()[0]
    spine = settlement_spine(landed.sparkSession, today=today, lookback_days=lookback_days)
    first, last = spine.agg(F.min("settlement_date"), F.max("settlement_date")).first()

    def period(column: str):
        return F.when(F.col("dataset") == config.READINGS_DATASET, F.col(column)).cast("int").alias("request_period")

    asked = landed.where(F.col("dataset").isin(config.READINGS_DATASET, config.PRICES_DATASET) & F.col("request_date").between(first, last))
    asked = asked.select("dataset", "request_date", period("request_period"), "run_date", "body")
    # Only the latest run's bodies are parsed; finding them reads no body.
    newest = asked.groupBy(*[F.col(name).alias(f"of_{name}") for name in SLOT]).agg(F.max("run_date").alias("newest"))
    same = F.col("run_date").eqNullSafe(F.col("newest"))
    for name in SLOT:
        same &= F.col(name).eqNullSafe(F.col(f"of_{name}"))
    answers = classify_bodies(asked.join(newest, same, "left_semi")).select(
        *SLOT, F.lit(1).alias("bodies"), (~F.col("is_valid")).cast("int").alias("invalid"), F.col("record_count").alias("records")
    )
    stored = [
        table.select(
            F.lit(dataset).alias("dataset"), F.col("settlementDate").cast("date").alias("request_date"), F.col("settlementPeriod").alias("asked_period")
        ).where(F.col("request_date").between(first, last)).select("dataset", "request_date", period("asked_period"), F.lit(1).alias("stored"))
        for dataset, table in ((config.READINGS_DATASET, readings), (config.PRICES_DATASET, prices))
    ]
    # Stacked, not joined: the price slots' NULL period is an ordinary value.
    rows = _slots(spine).withColumn("wanted", F.lit(1))
    for more in (answers, *stored):
        rows = rows.unionByName(more, allowMissingColumns=True)
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("wanted", "bodies", "invalid", "records", "stored")]
    reason = F.when(F.col("bodies") == 0, "unasked").when(F.col("invalid") > 0, "invalid").when(F.col("records") == 0, "empty")
    slots = rows.groupBy(*SLOT).agg(*totals).where("wanted > 0").withColumn("reason", reason)
    return slots.where(F.col("reason").isNotNull()).select(*SLOT, "reason", F.col("stored").alias("stored_rows"))
