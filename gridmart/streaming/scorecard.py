"""The daily operator scorecard, kept current as response bodies land instead of by a daily run.

Each micro-batch keeps its bodies, gives every date they cover the rows of the latest pull that has
any, and recomputes the half-hourly marts of those dates. A new register changes the owners of all
units, so it recomputes all dates, as do readings that were asked for without a date. The scorecard is then rebuilt from these marts, which are far
smaller than the readings: an operator's plant flag depends on all its dates.

All tables follow from the stored bodies alone, whatever the order they came in. A batch that was
stopped is simply run again: it writes its own bodies and the tables anew and reads neither.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart import config, schemas
from gridmart.operators import attribution, latest, staging
from gridmart.plans import marts
from gridmart.sinks import partitions
from gridmart.sources import ingest, tables
from gridmart.sources import responses as resp
from gridmart.streaming import sources
from gridmart.streaming.readings import FUEL_MIX, OPERATOR_PERIOD

BODIES = T.StructType(
    [
        *schemas.REFRESH_RESPONSES.fields,
        T.StructField("shape", T.StringType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("records", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)


def _among(column: str, dates: list[dt.date | None]) -> Column:
    """Whether a date column holds one of ``dates``, of which None stands for NULL."""
    found = F.col(column).isin([date for date in dates if date])
    return found | F.col(column).isNull() if None in dates else found


class ScorecardStream:
    """The folder that holds the stream's checkpoint, the landed bodies and the maintained tables."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, warehouse
        self.readings, self.prices, self.register, self.bodies, self.quarantine, self.scorecard, self.checkpoint = (
            f"{warehouse}/{name}"
            for name in ("gen_readings", "market_prices", "unit_register", "bodies", "quarantine", "operator_daily", "_checkpoint")
        )

    def adopt(self, root: str) -> None:
        """Start from the tables stored before the stream, once; a stopped start begins anew."""
        marker = f"{self.warehouse}/adopted"
        if partitions.path_exists(self.spark, f"{marker}/_SUCCESS"):
            return
        for name, path in (("gen_readings", self.readings), ("market_prices", self.prices)):
            stored = tables.read_table(self.spark, root, name)
            partitions.overwrite_partitions(partitions.bronze_from_raw(stored), path)
        units = tables.read_table(self.spark, root, "unit_register")
        partitions.overwrite_snapshot(units.select(*ingest.UNIT_COLUMNS), self.register)
        self.build_marts(self.stored_dates())
        self.build_scorecard()
        self.spark.range(1).write.mode("overwrite").parquet(marker)

    def stored_dates(self) -> list[dt.date]:
        """All dates that readings or marts are stored for."""
        stored = self.spark.read.schema(schemas.BRONZE_READINGS).parquet(self.readings)
        stated = F.coalesce("settlement_date", F.col("settlementDate").cast("date")).alias("settlement_date")
        built = sources.read_table(self.spark, f"{self.warehouse}/operator_period", OPERATOR_PERIOD)
        return sources.touched_dates(stored.select(stated).union(built.select("settlement_date")))

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Keep a batch's bodies by dataset and date, list the invalid ones, return the valid ones."""
        path = f"{self.bodies}/batch={batch_id}"
        judged = resp.classify_bodies(batch, flat=True).select(*BODIES.fieldNames())
        judged.write.mode("overwrite").partitionBy("dataset", "request_date").parquet(path)
        landed = self.spark.read.schema(BODIES).parquet(path)
        resp.quarantine(landed).write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
        return landed.where("is_valid")

    def valid_bodies(self, dataset: str) -> DataFrame:
        landed = self.spark.read.schema(BODIES).parquet(self.bodies)
        return landed.where(F.col("is_valid") & (F.col("dataset") == dataset))

    def load(self, dataset: str, dates: list[dt.date | None], ingested: Callable, path: str) -> None:
        """Give each of ``dates`` the rows of its latest pull that has any; without one it stays."""
        if not dates:
            return
        work = f"{self.warehouse}/_work/{dataset}"
        pulled, _ = ingested(self.valid_bodies(dataset).where(_among("request_date", dates)), "run_date")
        pulled.write.mode("overwrite").parquet(work)
        pulled = self.spark.read.schema(pulled.schema).parquet(work)
        partitions.overwrite_partitions(ingest.latest_pull(pulled), path)
        partitions.remove_own_folder(self.spark, work)

    def load_register(self) -> None:
        bodies = self.valid_bodies(config.REGISTER_DATASET)
        newest = bodies.agg(F.max("run_date")).first()[0]
        partitions.overwrite_snapshot(ingest.ingest_units(bodies.where(F.col("run_date") == F.lit(newest)))[0], self.register)

    def build_marts(self, dates: list[dt.date]) -> None:
        """Recompute the operators' output and fuel mix of ``dates``."""
        if not dates:
            return
        stored = self.spark.read.schema(schemas.BRONZE_READINGS).parquet(self.readings)
        # Records asked for without a date count for the date they state; one that states another
        # date than it was asked for belongs to none.
        stated = F.col("settlementDate").cast("date")
        stored = stored.where(_among("settlement_date", [*dates, None]))
        stored = stored.where(stated.isin(dates) & (stated == F.coalesce("settlement_date", stated)))
        units = self.spark.read.schema(schemas.BRONZE_UNITS).parquet(self.register)
        delivered = attribution.generating_readings(
            attribution.attribute_readings(
                latest.latest_quantities(staging.stage_readings(stored)), latest.latest_units(staging.stage_units(units))
            )
        )
        for name, rows, schema in (
            ("operator_period", marts.operator_period(delivered), OPERATOR_PERIOD),
            ("fuel_mix", marts.fuel_mix(delivered), FUEL_MIX),
        ):
            sources.replace_dates(self.spark, rows, f"{self.warehouse}/{name}", dates, schema)

    def build_scorecard(self) -> None:
        periods = sources.read_table(self.spark, f"{self.warehouse}/operator_period", OPERATOR_PERIOD)
        mix = sources.read_table(self.spark, f"{self.warehouse}/fuel_mix", FUEL_MIX)
        prices = partitions.read_partitioned(self.spark, self.prices, schemas.BRONZE_PRICES)
        revenue = marts.operator_revenue(periods, staging.stage_prices(prices))
        partitions.overwrite_snapshot(marts.operator_daily(periods, mix, revenue), self.scorecard)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid = self.land(batch, batch_id)
        # One row per dataset and date that the batch covers.
        covered = [(row[0], row[1]) for row in valid.select("dataset", "request_date").distinct().collect()]
        readings, prices = (
            [date for name, date in covered if name == dataset]
            for dataset in (config.READINGS_DATASET, config.PRICES_DATASET)
        )
        self.load(config.READINGS_DATASET, readings, ingest.ingest_readings, self.readings)
        self.load(config.PRICES_DATASET, prices, ingest.ingest_prices, self.prices)
        new_register = any(name == config.REGISTER_DATASET for name, _ in covered)
        if new_register:
            self.load_register()
        if new_register or None in readings:
            readings = self.stored_dates()
        self.build_marts(readings)
        self.build_scorecard()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.scorecard)


def run_scorecard_stream(
    spark: SparkSession, source: str, root: str, warehouse: str, *, files_per_batch: int | None = None
) -> ScorecardStream:
    """Process every landed body in ``source`` that earlier calls have not, then stop.

    ``root`` holds the readings, prices and register stored before the first body landed. Bodies
    of readings without a request date form a date of their own, whose records count for the dates
    they state.
    """
    layout = ScorecardStream(spark, warehouse)
    layout.adopt(root)
    stream = sources.read_stream(spark, source, schemas.REFRESH_RESPONSES, files_per_batch=files_per_batch)
    query = (
        stream.writeStream.foreachBatch(layout.process_batch)
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return layout
