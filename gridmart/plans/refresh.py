"""The batch jobs that move data through the warehouse: build the marts, export them,
reload a trailing window, and the scheduled end-to-end refresh with restart support.

A warehouse here is a folder (on shared storage) holding the bronze tables, the marts,
the exports, the published histories and a record per run. Every step can be repeated: a run
that was stopped anywhere is simply run again and reaches the state of an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridmart import config, schemas
from gridmart.operators import attribution, latest, staging
from gridmart.plans import marts, publish, quality
from gridmart.sinks import history, partitions
from gridmart.sources import ingest, tables
from gridmart.sources import responses as resp

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_marts(
    spark: SparkSession,
    raw_readings: DataFrame,
    raw_units: DataFrame,
    raw_prices: DataFrame,
    out: str,
    *,
    provider: str = config.LIVE_PROVIDER,
) -> tuple[DataFrame, bool]:
    """Store the five marts of raw readings under ``out``, as ``store_marts`` does."""
    readings = latest.latest_quantities(staging.stage_readings(raw_readings))
    return store_marts(spark, readings, raw_units, raw_prices, out, provider=provider)


def store_marts(
    spark: SparkSession,
    readings: DataFrame,
    raw_units: DataFrame,
    raw_prices: DataFrame,
    out: str,
    *,
    provider: str = config.LIVE_PROVIDER,
) -> tuple[DataFrame, bool]:
    """Store the five marts of resolved readings under ``out`` and run the declared checks on them.

    The attributed generating readings are written once as a work table, which cuts the
    lineage: the resolution shuffle runs once for all marts, and a lost executor re-reads
    the table instead of recomputing it. Marts built on other marts read them back from
    storage, as the stored tables they are. Returns the per-mart summary and whether all
    declared checks passed.
    """
    units = latest.latest_units(staging.stage_units(raw_units))
    generating = attribution.generating_readings(attribution.attribute_readings(readings, units))
    work = f"{out}/_work/generating"
    generating.write.mode("overwrite").parquet(work)
    generating = spark.read.parquet(work)

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/marts/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    op_period = store("mart_operator_period", marts.operator_period(generating))
    mix = store("mart_fuel_mix", marts.fuel_mix(generating))
    national = store("mart_national_period", marts.national_period(op_period))
    prices = staging.stage_prices(raw_prices, provider)
    revenue = store("mart_operator_revenue", marts.operator_revenue(op_period, prices))
    daily = store("mart_operator_daily", marts.operator_daily(op_period, mix, revenue))
    stored = {
        "mart_operator_period": op_period,
        "mart_fuel_mix": mix,
        "mart_national_period": national,
        "mart_operator_revenue": revenue,
        "mart_operator_daily": daily,
    }
    partitions.remove_own_folder(spark, f"{out}/_work")
    report = quality.quality_report({"stg_mid": prices, **stored})
    report.write.mode("overwrite").parquet(f"{out}/quality_report")
    report = spark.read.parquet(f"{out}/quality_report")
    # The price checks belong to the revenue mart, which is built from the prices.
    owner = F.when(F.col("table_name") == "stg_mid", F.lit("mart_operator_revenue")).otherwise(
        F.col("table_name")
    )
    failed = report.groupBy(owner.alias("mart_name")).agg(
        F.count_if(~F.col("passed")).alias("failed_checks")
    )
    counts = None
    for name, df in stored.items():
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart_name"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    summary = counts.join(failed, "mart_name", "left").select(
        "mart_name",
        "rows",
        F.coalesce(F.col("failed_checks"), F.lit(0)).cast("bigint").alias("failed_checks"),
    )
    summary.write.mode("overwrite").parquet(f"{out}/build_summary")
    summary = spark.read.parquet(f"{out}/build_summary")
    passed = report.where(~F.col("passed")).limit(1).count() == 0
    status = "passed" if passed else "failed"
    spark.createDataFrame([(status,)], "status string").write.mode("overwrite").parquet(
        f"{out}/build_status"
    )
    return summary, passed


def export_csv(spark: SparkSession, mart_tables: dict[str, DataFrame], out: str) -> DataFrame:
    """The four half-hourly marts as CSV with a header, counting rows as they are written.

    Each mart is a folder of CSV part files written in parallel (no single-task file); the
    row count is observed during the write, not by a second pass.
    """
    counts = []
    for name in ("mart_operator_period", "mart_fuel_mix", "mart_national_period", "mart_operator_revenue"):
        obs = Observation(f"rows_{name}")
        observed = mart_tables[name].observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "mart_name string, rows bigint")


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def latest_request_date(responses: DataFrame, dataset: str = config.READINGS_DATASET):
    """The most recent date a landed response was requested for (the default 'today')."""
    row = responses.where(F.col("dataset") == dataset).agg(F.max("request_date")).first()
    return row[0]


def window_responses(
    spark: SparkSession,
    responses: DataFrame,
    *,
    dataset: str,
    periods: int = config.PERIODS_PER_DAY,
    **window,
) -> DataFrame:
    """The landed responses of ``dataset`` requested for the slots of a window.

    ``window`` is a trailing one or a range of dates, as in ``ingest.settlement_spine``.
    """
    spine = ingest.settlement_spine(spark, periods=periods, **window)
    wanted = responses.where(F.col("dataset") == dataset)
    if dataset == config.READINGS_DATASET:
        slots = spine.select(
            F.col("settlement_date").alias("request_date"),
            F.col("settlement_period").alias("request_period"),
        )
        return wanted.join(slots, ["request_date", "request_period"], "left_semi")
    dates = spine.select(F.col("settlement_date").alias("request_date")).distinct()
    return wanted.join(dates, "request_date", "left_semi")


def lookback_reload(
    spark: SparkSession,
    responses: DataFrame,
    bronze: str,
    quarantine_path: str,
    *,
    today,
    lookback_days: int = config.LOOKBACK_DAYS,
) -> None:
    """Re-ingest the window's reading responses over the stored bronze readings.

    Window dates that yield rows are replaced whole; dates that yield none keep their
    stored rows, and dates outside the window are not touched. Rerunning is a no-op.
    """
    landed = window_responses(
        spark, responses, today=today, lookback_days=lookback_days, dataset=config.READINGS_DATASET
    )
    fresh, rejected = ingest.ingest_readings(landed)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    partitions.overwrite_partitions(fresh, bronze)


FEEDS = {
    config.READINGS_DATASET: (ingest.ingest_readings, "gen_readings", "quantity"),
    config.PRICES_DATASET: (ingest.ingest_prices, "market_prices", "price"),
}


def backfill(spark: SparkSession, responses: DataFrame, out: str, **window) -> DataFrame:
    """Load readings and prices of chosen dates over the date-partitioned tables below ``out``.

    ``window`` is ``start`` and ``end``, inclusive, or ``lookback_days`` up to ``today``, which wins;
    with neither the load fails, and a reversed range loads nothing. Of the runs that landed bodies
    for a date, the latest that yields rows replaces the whole date. Dates without rows keep theirs,
    and repeating a load changes nothing. Invalid bodies of the window go to ``quarantine_<table>``.

    Returns ``dataset`` and ``settlement_date`` of the dates that were replaced.
    """
    loaded = []
    for dataset, (ingested, table, _) in FEEDS.items():
        landed = window_responses(spark, responses, dataset=dataset, **window)
        rows, rejected = ingested(landed, "run_date")
        partitions.overwrite_snapshot(rejected, f"{out}/quarantine_{table}")
        # Written once: the same rows replace the dates and tell which these are.
        fresh = f"{out}/loaded_{table}"
        partitions.overwrite_snapshot(ingest.latest_pull(rows), fresh)
        fresh = spark.read.parquet(fresh)
        partitions.overwrite_partitions(fresh, f"{out}/{table}")
        loaded.append(fresh.select(F.lit(dataset).alias("dataset"), "settlement_date").distinct())
    return loaded[0].unionByName(loaded[1])


def stored_dates(spark: SparkSession, out: str, loaded: DataFrame) -> DataFrame:
    """Rows, summed value and whether a load has replaced it, for every stored date of both feeds."""
    stored = None
    for dataset, (_, table, value) in FEEDS.items():
        rows = spark.read.parquet(f"{out}/{table}").select(F.lit(dataset).alias("dataset"), "settlement_date", F.col(value).cast("double").alias("value"))
        stored = rows if stored is None else stored.unionByName(rows)
    per_date = stored.groupBy("dataset", "settlement_date").agg(F.count(F.lit(1)).alias("stored_rows"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"))
    marked = per_date.join(loaded.withColumn("reloaded", F.lit(True)), ["dataset", "settlement_date"], "left")
    return marked.select("dataset", "settlement_date", "stored_rows", F.coalesce("reloaded", F.lit(False)).alias("reloaded"), "total")


class ChecksFailed(RuntimeError):
    """Declared checks failed: the run kept what it loaded, but exported and published nothing."""


@dataclass(frozen=True)
class PublishedTab:
    """A published history: the mart it follows, where it was published before, and its keys."""

    name: str
    mart: str
    history_table: str
    keys: tuple[str, ...]
    fresh_tie: str | None = None


TABS = (
    PublishedTab("operator_daily", "mart_operator_daily", "daily_history", tuple(config.OPERATOR_DAILY_KEYS), "lead_party_id"),
    PublishedTab("fuel_mix", "mart_fuel_mix", "fuel_mix_history", tuple(config.FUEL_MIX_KEYS)),
)
RUN = "run_date date, failed_checks bigint, published boolean, stored_readings bigint, daily_rows bigint, fuel_mix_rows bigint, history_mwh double"


# The newest version of each reading among those loaded for one date, which is nearly always the date it states.
NEWEST = "settlement_date date, settlement_period int, bm_unit string, quantity_mwh double, ingested_at timestamp, loaded_date date"
NEWEST_KEY = ("loaded_date", "settlement_date", "settlement_period", "bm_unit")


class Warehouse:
    """The folder that daily runs share. ``after`` is called with each step's name once it is done."""

    def __init__(self, spark: SparkSession, out: str, after: Callable[[str], None] = lambda step: None):
        self.spark, self.out, self.after = spark, out, after
        self.readings, self.prices, self.register = (
            f"{out}/bronze/{name}" for name in ("gen_readings", "market_prices", "unit_register")
        )
        self.newest, self.unresolved, self.all_resolved = (f"{out}/resolved/{name}" for name in ("readings", "dates_to_do", "done"))
        self.built = f"{out}/built_from"

    def runs(self) -> DataFrame:
        """One row per run date, as its latest run left it."""
        if not partitions.path_exists(self.spark, f"{self.out}/runs"):
            return self.spark.createDataFrame([], RUN)
        return self.spark.read.schema(RUN).parquet(f"{self.out}/runs/*")

    def adopt(self, root: str) -> None:
        """Take over the raw tables and histories stored before the first run, once.

        The marker is written last, so a stopped adoption starts over and a finished one never does.
        """
        marker = f"{self.out}/adopted/done"
        if partitions.path_exists(self.spark, f"{marker}/_SUCCESS"):
            return
        raw = tables.read_table(self.spark, root, "gen_readings")
        partitions.overwrite_partitions(partitions.bronze_from_raw(raw), self.readings)
        prices = tables.read_table(self.spark, root, "market_prices")
        partitions.overwrite_partitions(prices.withColumn("settlement_date", F.col("settlementDate").cast("date")), self.prices)
        units = tables.read_table(self.spark, root, "unit_register")
        partitions.overwrite_snapshot(units.select(*ingest.UNIT_COLUMNS), self.register)
        for tab in TABS:
            # The stored position decides between repeated keys, so it is kept with the rows.
            stored = publish.with_stored_position(tables.read_table(self.spark, root, tab.history_table))
            partitions.overwrite_snapshot(stored, f"{self.out}/adopted/{tab.name}")
        self.spark.range(1).write.mode("overwrite").parquet(marker)
        self.after("adopt")

    def load(self, responses: DataFrame, run_date: dt.date, lookback_days: int) -> list[dt.date]:
        """Replace the dates that a run's bodies yield rows for, and the register if one came; returns these dates."""
        self.note_built()
        responses = resp.parse_once(responses)
        window = F.col("request_date").between(F.lit(run_date - dt.timedelta(days=lookback_days - 1)), F.lit(run_date))
        readings = responses.where((F.col("dataset") != config.READINGS_DATASET) | window)
        rejected = resp.quarantine(responses)
        rejected.write.mode("overwrite").parquet(f"{self.out}/quarantine/{run_date}")
        loaded: set[dt.date] = set()
        for (rows, _), path in ((ingest.ingest_readings(readings), self.readings), (ingest.ingest_prices(responses), self.prices)):
            dates = [row for row in rows.select("settlement_date").distinct().collect() if row[0]]
            if path == self.readings and dates:
                # Noted before the rows change, so a stop in between can't leave old versions in use.
                partitions.append_rows(self.spark.createDataFrame(dates, "loaded_date date"), self.unresolved)
            partitions.overwrite_partitions(rows, path)
            loaded.update(row[0] for row in dates)
        self.after("load")
        bodies = responses.where(F.col("dataset") == config.REGISTER_DATASET)
        if bodies.where("is_valid").limit(1).count():
            partitions.overwrite_snapshot(ingest.ingest_units(bodies)[0], self.register)
        self.after("register")
        return sorted(loaded)

    def _resolve(self) -> None:
        """Bring the newest versions up to the stored readings, working only on dates loaded since the last time."""
        stored = self.spark.read.schema(schemas.BRONZE_READINGS).parquet(self.readings)
        noted = partitions.path_exists(self.spark, self.unresolved)
        once = partitions.path_exists(self.spark, f"{self.all_resolved}/_SUCCESS")
        if once:
            dates = self.spark.read.schema("loaded_date date").parquet(self.unresolved).distinct().collect() if noted else []
            if not dates:
                return
            stored = stored.where(F.col("settlement_date").isin([row[0] for row in dates]))
        rows = staging.stage_readings(stored.withColumnRenamed("settlement_date", "loaded_date"), "loaded_date")
        rows = rows.select(*NEWEST_KEY, "quantity_mwh", "ingested_at")
        partitions.overwrite_partitions(latest.latest_by(rows, NEWEST_KEY, latest.READING_ORDER), self.newest, "loaded_date")
        if noted:
            partitions.overwrite_snapshot(self.spark.createDataFrame([], "loaded_date date"), self.unresolved)
        if not once:
            self.spark.range(1).write.mode("overwrite").parquet(self.all_resolved)

    def resolved_readings(self) -> DataFrame:
        """``latest.latest_quantities`` of all stored readings that state a date.

        It is kept from run to run, as a run loads few of the stored dates.
        """
        self._resolve()
        newest = self.spark.read.schema(NEWEST).parquet(self.newest).where(F.col("settlement_date").isNotNull())
        # A reading loaded for another date than it states competes with those loaded for that date.
        strays = newest.where(~F.col("settlement_date").eqNullSafe(F.col("loaded_date"))).select("settlement_date").distinct().collect()
        newest = newest.drop("loaded_date")
        if not strays:
            return newest
        shared = F.col("settlement_date").isin([row[0] for row in strays])
        return newest.where(~shared).unionByName(latest.latest_quantities(newest.where(shared)))

    def note_built(self, *load: str) -> None:
        """Note which load the marts hold, for a run that stops later on; without ``load`` that they hold none for sure."""
        partitions.overwrite_snapshot(self.spark.createDataFrame([(what,) for what in load], "load string"), self.built)

    def has_built(self, load: str) -> bool:
        noted = partitions.read_partitioned(self.spark, self.built, "load string")
        return noted.where(F.col("load") == load).limit(1).count() > 0

    def failed_checks(self) -> int:
        return self.spark.read.parquet(f"{self.out}/quality_report").where(~F.col("passed")).count()

    def build(self) -> int:
        """Rebuild the five marts from all stored rows; returns the number of failing checks."""
        store_marts(
            self.spark,
            self.resolved_readings(),
            self.spark.read.schema(schemas.BRONZE_UNITS).parquet(self.register),
            self.spark.read.schema(schemas.BRONZE_PRICES).parquet(self.prices),
            self.out,
        )
        self.after("build")
        return self.failed_checks()

    def mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/marts/{name}")

    def has_published(self) -> bool:
        return self.runs().where("published").limit(1).count() > 0

    def publish(self, tab: PublishedTab) -> None:
        """Merge the fresh mart into the published history.

        The merged rows are first written beside it. If a run stops while they replace the history,
        the next one finishes that before it reads the history again, so no stored row is lost.
        Until a run has published both histories, the adopted ones are merged anew.
        """
        target, pending = f"{self.out}/published/{tab.name}", f"{self.out}/published/_pending/{tab.name}"
        fresh = self.mart(tab.mart)
        if self.has_published():
            if partitions.path_exists(self.spark, f"{pending}/_SUCCESS"):
                self._replace(tab, pending, target, fresh.columns)
            dates = publish.coerce_published(fresh).select("settlement_date").distinct()
            stored = publish.read_history(self.spark, target, history.text_schema(fresh.columns))
            existing = stored.join(dates, "settlement_date", "left_semi")
        else:
            existing = self.spark.read.parquet(f"{self.out}/adopted/{tab.name}")
        merged = publish.merge_history(existing, fresh, tab.keys, fresh_tie=tab.fresh_tie)
        merged.write.mode("overwrite").parquet(pending)
        self.after(f"merge {tab.name}")
        self._replace(tab, pending, target, fresh.columns)
        partitions.remove_own_folder(self.spark, pending)
        self.after(f"publish {tab.name}")

    def _replace(self, tab: PublishedTab, pending: str, target: str, columns: list[str]) -> None:
        history.store_history(self.spark, self.spark.read.parquet(pending), target, tab.keys, columns)

    def published(self, tab: PublishedTab) -> DataFrame:
        """The history as it stands: published by a run, or else as adopted."""
        columns = self.mart(tab.mart).columns
        if self.has_published():
            return history.read_published(self.spark, f"{self.out}/published/{tab.name}", columns)
        return publish.coerce_published(self.spark.read.parquet(f"{self.out}/adopted/{tab.name}").drop(publish.POSITION))

    def record(self, run_date: dt.date, failed_checks: int, published: bool) -> None:
        path = f"{self.out}/runs/{run_date}"
        # A run that came to its end is made anew when it is repeated.
        self.note_built()
        # Written first: the histories are read by what runs have published.
        outcome = (run_date, failed_checks, published)
        self.spark.createDataFrame([(*outcome, None, None, None, None)], RUN).write.mode("overwrite").parquet(path)
        daily, mix = (self.published(tab) for tab in TABS)
        rows, mwh = daily.agg(F.count("*"), F.sum("daily_output_mwh")).first()
        readings = self.spark.read.schema(schemas.BRONZE_READINGS).parquet(self.readings).count()
        row = (*outcome, readings, rows, mix.count(), mwh)
        self.spark.createDataFrame([row], RUN).write.mode("overwrite").parquet(path)


def _fingerprint(responses: DataFrame) -> str:
    """The number of bodies and an order-independent sum of their hashes."""
    row_hash = F.xxhash64(F.struct("*").cast("string")).cast("decimal(38,0)")
    return "{} {}".format(*responses.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def daily_refresh(
    warehouse: Warehouse,
    root: str,
    responses: DataFrame,
    run_date: dt.date,
    *,
    lookback_days: int = config.LOOKBACK_DAYS,
    gate: bool = True,
) -> None:
    """One day's scheduled run on what earlier runs left in ``warehouse``.

    Loads the run's landed ``responses`` (readings for the ``lookback_days`` dates up to
    ``run_date``, in any period), rebuilds and checks the marts, and then exports and publishes
    them. Failing checks end the run with ``ChecksFailed``: what it loaded stays, nothing is
    exported or published, and the next run may start. ``gate=False`` publishes all the same, for
    backfills that accept known faults. ``root`` holds the tables stored before the first run.

    The latest run may be repeated, after a stop or once faults are mended; an earlier one may not,
    as it would bring back old values. If it was stopped after its marts were built, and is given the
    same bodies again, it goes on from these marts.
    """
    later = warehouse.runs().where(F.col("run_date") > F.lit(run_date)).limit(1).count()
    if later:
        raise ValueError(f"a run later than {run_date} has been made")
    warehouse.adopt(root)
    load = f"{run_date} {lookback_days} {_fingerprint(responses)}"
    if warehouse.has_built(load):
        failed = warehouse.failed_checks()
    else:
        warehouse.load(responses, run_date, lookback_days)
        failed = warehouse.build()
        warehouse.note_built(load)
    if failed and gate:
        warehouse.record(run_date, failed, False)
        raise ChecksFailed(f"{failed} declared checks failed on {run_date}")
    export_csv(warehouse.spark, {name: warehouse.mart(name) for name in config.MART_NAMES}, f"{warehouse.out}/exports")
    warehouse.after("export")
    for tab in TABS:
        warehouse.publish(tab)
    warehouse.record(run_date, failed, True)


def run_dates(responses: DataFrame) -> list[dt.date]:
    """The days that runs were made on, ascending; one per day, so few."""
    return sorted(row["run_date"] for row in responses.select("run_date").distinct().collect() if row["run_date"])


STORED_TABLES = (
    ("bronze/gen_readings", "parquet"),
    ("bronze/market_prices", "parquet"),
    ("bronze/unit_register", "parquet"),
    ("marts/mart_operator_period", "parquet"),
    ("marts/mart_fuel_mix", "parquet"),
    ("marts/mart_national_period", "parquet"),
    ("marts/mart_operator_revenue", "parquet"),
    ("marts/mart_operator_daily", "parquet"),
    ("quality_report", "parquet"),
    ("published/operator_daily", "parquet"),
    ("published/fuel_mix", "parquet"),
)


def stored_state(spark: SparkSession, out: str) -> DataFrame:
    """Row count and an order-independent content fingerprint of every stored table.

    The fingerprint sums a 64-bit hash of each row, so equal multisets of rows give equal
    fingerprints however they are partitioned or ordered.
    """
    parts = []
    for rel, fmt in STORED_TABLES:
        path = f"{out}/{rel}"
        if not partitions.path_exists(spark, path):
            parts.append(spark.createDataFrame([(rel, None, None)], "table string, rows bigint, fingerprint string"))
            continue
        df = spark.read.format(fmt).load(path)
        # Doubles are rounded so sums that differ only in summation order compare equal.
        cols = [
            F.round(F.col(f.name), 6) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in sorted(df.schema.fields, key=lambda f: f.name)
        ]
        h = F.xxhash64(*cols).cast("decimal(38,0)")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h).cast("string").alias("fingerprint")).select(
                F.lit(rel).alias("table"), "rows", "fingerprint"
            )
        )
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
