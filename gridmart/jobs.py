"""Jobs over a warehouse folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the raw tables as ``<name>.parquet``. Jobs that only read return a lazy
DataFrame; jobs that write (ingestion, partition replacement, marts, exports, history
upserts, streams) do their writes below the session's shared checkpoint folder and
return what they stored, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import config, schemas
from gridmart.operators import attribution, latest
from gridmart.pipeline import Pipeline
from gridmart.plans import analytics, changed_dates, date_summaries, marts, publish, quality, refresh, requests, trends
from gridmart.session import exact_names, scratch_path
from gridmart.sinks import history, partitions
from gridmart.sources import ingest, responses, tables
from gridmart.streaming import outages
from gridmart.streaming import readings as stream_readings
from gridmart.streaming import responses as stream_responses
from gridmart.streaming import scorecard as stream_scorecard


# Staging and resolution.
def stage_readings(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).staged_readings


def stage_units(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).staged_units


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).prices


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).latest_readings


def latest_units(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).latest_units


def attribute_readings(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).attributed


def generating_readings(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).generating


def classify_fuel(spark: SparkSession, root: str) -> DataFrame:
    return attribution.classify_fuel(Pipeline(spark, root).latest_units)


def unit_output(spark: SparkSession, root: str) -> DataFrame:
    return marts.unit_output(Pipeline(spark, root).delivered)


def unregistered_units(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return attribution.unregistered_units(p.latest_readings, p.latest_units)


# Marts and their parts.
def operator_period(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).operator_period


def fuel_mix(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).fuel_mix


def national_period(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).national_period


def operator_revenue(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).operator_revenue


def operator_daily(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).operator_daily


def national_totals(spark: SparkSession, root: str) -> DataFrame:
    return marts.national_totals(Pipeline(spark, root).operator_period)


def market_share(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).market_share


def concentration_hhi(spark: SparkSession, root: str) -> DataFrame:
    return marts.concentration_hhi(Pipeline(spark, root).market_share)


def price_output(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return marts.price_output(p.operator_period, p.prices)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_rollup(Pipeline(spark, root).operator_period)


def daily_value(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_value(Pipeline(spark, root).operator_revenue)


def physical_generator_flag(spark: SparkSession, root: str) -> DataFrame:
    return marts.physical_generator_flag(Pipeline(spark, root).fuel_mix)


def achieved_price(spark: SparkSession, root: str) -> DataFrame:
    return marts.achieved_price(Pipeline(spark, root).operator_daily)


# Landed responses and ingestion.
def response_shape_report(spark: SparkSession, root: str) -> DataFrame:
    return responses.response_shape_report(Pipeline(spark, root).responses)


def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.unwrap_responses(Pipeline(spark, root).responses)


def _ingest_to(spark, rows, rejected, out, table, schema, partitioned=True):
    partitions.overwrite_snapshot(rejected, f"{out}/quarantine_{table}")
    if partitioned:
        partitions.overwrite_partitions(rows, f"{out}/{table}")
    else:
        partitions.overwrite_snapshot(rows, f"{out}/{table}")
    return partitions.read_partitioned(spark, f"{out}/{table}", schema)


def ingest_reading_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load reading bodies into a date-partitioned bronze table and return what it holds."""
    out = out or scratch_path(spark, "ingest")
    rows, rejected = ingest.ingest_readings(Pipeline(spark, root).responses)
    return _ingest_to(spark, rows, rejected, out, "gen_readings", schemas.BRONZE_READINGS)


def ingest_price_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "ingest")
    rows, rejected = ingest.ingest_prices(Pipeline(spark, root).responses)
    return _ingest_to(spark, rows, rejected, out, "market_prices", schemas.BRONZE_PRICES)


def ingest_unit_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "ingest")
    rows, rejected = ingest.ingest_units(Pipeline(spark, root).responses)
    return _ingest_to(
        spark, rows, rejected, out, "unit_register", schemas.BRONZE_UNITS, partitioned=False
    )


def replace_date_partitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the raw readings by date, then write the ingested readings over them."""
    out = out or scratch_path(spark, "replace")
    bronze = f"{out}/gen_readings"
    p = Pipeline(spark, root)
    partitions.overwrite_partitions(partitions.bronze_from_raw(p.raw_readings), bronze)
    fresh, rejected = ingest.ingest_readings(p.responses)
    partitions.overwrite_snapshot(rejected, f"{out}/quarantine_gen_readings")
    partitions.overwrite_partitions(fresh, bronze)
    return partitions.read_partitioned(spark, bronze, schemas.BRONZE_READINGS)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    fresh, _ = ingest.ingest_readings(p.responses)
    batch = fresh.drop("settlement_date", "ingested_at")
    return p.raw_readings.unionByName(batch, allowMissingColumns=True)


def scan_readings_dates(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Readings of ``first``..``last``; without bounds, the table's own first and last date."""
    p = Pipeline(spark, root)
    if first is None or last is None:
        bounds = p.raw_readings.agg(
            F.min("settlementDate").alias("lo"), F.max("settlementDate").alias("hi")
        ).first()
        first = first or bounds["lo"]
        last = last or bounds["hi"]
    return tables.scan_readings_dates(p.raw_readings, first, last)


def scan_register_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_register_snapshot(Pipeline(spark, root).raw_units)


# Analyses.
def fuel_value(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.fuel_value(p.fuel_mix, p.prices)


def fuel_share_national(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fuel_share_national(Pipeline(spark, root).fuel_mix)


def trader_volume_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trader_volume_share(Pipeline(spark, root).delivered)


def daily_national_summary(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, share_work=True)
    return analytics.daily_national_summary(p.national_period, p.operator_revenue)


def operator_intraday_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.operator_intraday_profile(Pipeline(spark, root).operator_period)


def hhi_by_period_of_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hhi_by_period_of_day(Pipeline(spark, root).national_period)


def load_factor_bands(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, share_work=True)
    return analytics.load_factor_bands(p.operator_daily, p.fuel_mix)


def achieved_price_rank(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analytics.achieved_price_rank(Pipeline(spark, root).operator_daily, k)


def negative_price_output(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.negative_price_output(p.prices, p.national_period)


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.price_gaps(p.national_period, p.prices)


def overcapacity_periods(spark: SparkSession, root: str, limit: float = 1.5) -> DataFrame:
    return analytics.overcapacity_periods(Pipeline(spark, root).operator_period, limit)


def capacity_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.capacity_gaps(Pipeline(spark, root).delivered)


def party_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.party_identity_conflicts(Pipeline(spark, root).latest_units)


def operator_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.operator_identity_groups(p.staged_units, p.daily_history)


def ownership_changes(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.ownership_changes(p.staged_units, p.latest_units)


def restatements(spark: SparkSession, root: str) -> DataFrame:
    return analytics.restatements(Pipeline(spark, root).staged_readings)


def restatement_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.restatement_summary(Pipeline(spark, root).staged_readings)


def approx_distinct_units_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_units_daily(Pipeline(spark, root).latest_readings)


def approx_output_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_output_quantiles(Pipeline(spark, root).delivered)


def top_units_by_output(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analytics.top_units_by_output(Pipeline(spark, root).delivered, k)


def operator_fleet(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.operator_fleet(p.latest_units, p.delivered)


def net_flows_by_class(spark: SparkSession, root: str) -> DataFrame:
    return analytics.net_flows_by_class(Pipeline(spark, root).attributed)


# Trends.
def value_at_last_price(spark: SparkSession, root: str, max_age: int = trends.MAX_PRICE_AGE) -> DataFrame:
    p = Pipeline(spark, root)
    return trends.value_at_last_price(p.operator_period, p.staged_readings, p.prices, max_age)


def output_by_level(spark: SparkSession, root: str) -> DataFrame:
    return trends.output_by_level(Pipeline(spark, root, share_work=True).delivered)


def rolling_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_scorecard(Pipeline(spark, root, share_work=True).operator_period)


def output_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    return trends.output_duration_curve(Pipeline(spark, root, share_work=True).fuel_mix)


def date_range_estimates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store one summary per date, then estimate every range of dates from these alone."""
    summaries = f"{out or scratch_path(spark, 'summaries')}/date_summaries"
    date_summaries.store_summaries(latest.latest_quantities(Pipeline(spark, root).staged_readings), summaries)
    return date_summaries.range_estimates(spark, summaries)


# Quality checks and reconciliations.
def _checked(spark, root):
    return quality.quality_tables(Pipeline(spark, root, share_work=True))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_checked(spark, root))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_range(_checked(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_checked(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_checked(spark, root))


def duplicate_mart_keys(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, share_work=True)
    return quality.duplicate_mart_keys(p.operator_period, p.operator_revenue)


def raw_reading_checks(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return quality.raw_reading_checks(p.raw_readings, p.latest_units)


def register_checks(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return quality.register_checks(p.raw_units, p.latest_units)


def price_checks(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return quality.price_checks(p.raw_prices, p.prices)


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, share_work=True)
    return quality.mart_reconciliation(p.operator_period, p.fuel_mix, p.national_period)


def hhi_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, share_work=True)
    return quality.hhi_bounds_check(p.national_period, p.operator_period)


# Published history.
def _history_tables(spark, root):
    p = Pipeline(spark, root, share_work=True)
    daily = publish.with_stored_position(p.daily_history)
    mix = publish.with_stored_position(p.fuel_mix_history)
    return p, daily, mix


def coerce_published(spark: SparkSession, root: str) -> DataFrame:
    return publish.coerce_published(Pipeline(spark, root).daily_history)


def typed_fuel_mix_history(spark: SparkSession, root: str) -> DataFrame:
    return publish.coerce_published(Pipeline(spark, root).fuel_mix_history)


def _publish(spark, fresh, initial, keys, tab, out, fresh_tie=None):
    target = f"{out}/{tab}"
    summary = history.upsert_history(spark, fresh, target, keys, fresh_tie=fresh_tie, initial=initial)
    summary.select(F.lit(tab).alias("tab"), "*").write.mode("append").parquet(f"{out}/publish_log")
    return history.read_published(spark, target, fresh.columns)


def publish_operator_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the fresh scorecard into a copy of the published history and return it."""
    p, daily, _ = _history_tables(spark, root)
    out = out or scratch_path(spark, "published")
    return _publish(
        spark, p.operator_daily, daily, config.OPERATOR_DAILY_KEYS, "operator_daily", out,
        fresh_tie="lead_party_id",
    )


def publish_fuel_mix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    p, _, mix = _history_tables(spark, root)
    out = out or scratch_path(spark, "published")
    return _publish(spark, p.fuel_mix, mix, config.FUEL_MIX_KEYS, "fuel_mix", out)


def publish_withdrawals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the scorecard and mark published keys that the loaded data no longer supports."""
    p, daily, _ = _history_tables(spark, root)
    loaded = p.staged_readings.select(F.date_format("settlement_date", "yyyy-MM-dd").alias("settlement_date"))
    target = f"{out or scratch_path(spark, 'published')}/operator_daily"
    return history.publish_with_marks(
        spark, p.operator_daily, loaded, target, config.OPERATOR_DAILY_KEYS, daily, fresh_tie="lead_party_id"
    )


def publish_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and date range of both upserts, from the merges themselves."""
    p, daily, mix = _history_tables(spark, root)
    merged_daily = publish.merge_history(
        daily, p.operator_daily, config.OPERATOR_DAILY_KEYS, fresh_tie="lead_party_id"
    )
    merged_mix = publish.merge_history(mix, p.fuel_mix, config.FUEL_MIX_KEYS)
    return publish.publish_summary_row(
        "operator_daily", p.daily_history, p.operator_daily, merged_daily
    ).unionByName(publish.publish_summary_row("fuel_mix", p.fuel_mix_history, p.fuel_mix, merged_mix))


def history_key_status(spark: SparkSession, root: str) -> DataFrame:
    p, daily, _ = _history_tables(spark, root)
    return publish.key_status(daily, p.operator_daily, config.OPERATOR_DAILY_KEYS)


# Batch jobs over a warehouse folder.
def build_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the five marts and run the declared checks; returns rows and failed checks."""
    p = Pipeline(spark, root)
    out = out or scratch_path(spark, "warehouse")
    summary, _ = refresh.build_marts(spark, p.raw_readings, p.raw_units, p.raw_prices, out)
    return summary


def export_marts_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "exports")
    return refresh.export_csv(spark, Pipeline(spark, root, share_work=True).marts(), out)


def lookback_reload(
    spark: SparkSession, root: str, today=None, lookback_days: int = config.LOOKBACK_DAYS,
    out: str | None = None,
) -> DataFrame:
    """Adopt the stored readings as bronze, re-pull the window, return the bronze table."""
    p = Pipeline(spark, root)
    out = out or scratch_path(spark, "reload")
    bronze = f"{out}/gen_readings"
    partitions.overwrite_partitions(partitions.bronze_from_raw(p.raw_readings), bronze)
    today = today or refresh.latest_request_date(p.responses)
    refresh.lookback_reload(
        spark, p.responses, bronze, f"{out}/quarantine", today=today, lookback_days=lookback_days
    )
    return partitions.read_partitioned(spark, bronze, schemas.BRONZE_READINGS)


def backfill_range(
    spark: SparkSession, root: str, from_date="2026-10-26", to_date="2026-10-28", *, today=None, lookback_days: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Adopt the stored readings and prices, load a range of dates over them, and list what each date holds."""
    out = out or scratch_path(spark, "backfill")
    p = Pipeline(spark, root)
    for raw, table in ((p.raw_readings, "gen_readings"), (p.raw_prices, "market_prices")):
        partitions.overwrite_partitions(partitions.bronze_from_raw(raw), f"{out}/{table}")
    landed = tables.read_table(spark, root, "refresh_responses")
    loaded = refresh.backfill(spark, landed, out, start=from_date, end=to_date, today=today, lookback_days=lookback_days)
    return refresh.stored_dates(spark, out, loaded)


def daily_refresh_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily refresh of every landed run, in order; a run with failing checks doesn't stop the next."""
    warehouse = refresh.Warehouse(spark, out or scratch_path(spark, "warehouse"))
    landed = tables.read_table(spark, root, "refresh_responses")
    for day in refresh.run_dates(landed):
        try:
            refresh.daily_refresh(warehouse, root, landed.where(F.col("run_date") == F.lit(day)), day)
        except refresh.ChecksFailed:
            continue
    return warehouse.runs()


def refresh_changed_dates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every scorecard row that each landed run changed, with the scorecard updated run by run."""
    out = out or scratch_path(spark, "scorecard")
    scorecard = changed_dates.MaintainedScorecard(refresh.Warehouse(spark, out))
    scorecard.adopt(root)
    landed = tables.read_table(spark, root, "refresh_responses")
    for day in refresh.run_dates(landed):
        changes = scorecard.run(landed.where(F.col("run_date") == F.lit(day)), day)
        partitions.overwrite_snapshot(changes.drop("run_date"), f"{out}/changes/run_date={day}")
    return partitions.read_partitioned(spark, f"{out}/changes", changed_dates.CHANGES).select(*changed_dates.CHANGES.fieldNames())


class Stopped(RuntimeError):
    """Stands for a lost driver."""


def _stopped_runs(spark: SparkSession, root: str, out: str) -> None:
    """``daily_refresh_run``, stopped at four steps and each time run again."""
    pending = ["adopt", "register", "publish operator_daily", "merge fuel_mix"]

    def stop(step: str) -> None:
        if step in pending:
            pending.remove(step)
            raise Stopped(step)

    warehouse = refresh.Warehouse(spark, out, stop)
    landed = tables.read_table(spark, root, "refresh_responses")
    for day in refresh.run_dates(landed):
        done = False
        while not done:
            try:
                refresh.daily_refresh(warehouse, root, landed.where(F.col("run_date") == F.lit(day)), day)
                done = True
            except refresh.ChecksFailed:
                done = True
            except Stopped:
                pass


def restart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stop daily runs at several steps, run them again, and compare with uninterrupted runs.

    One row per stored table: its rows on both sides and whether the contents are the same.
    """
    plain, stopped = scratch_path(spark, "warehouse"), scratch_path(spark, "warehouse")
    # The warehouses share nothing, and a run has many small jobs, so both fill the cluster better than one.
    with ThreadPoolExecutor(2) as pool:
        both = [pool.submit(inheritable_thread_target(runs), spark, root, out) for runs, out in ((daily_refresh_run, plain), (_stopped_runs, stopped))]
    for runs in both:
        runs.result()
    before = refresh.stored_state(spark, plain).withColumnsRenamed({"rows": "uninterrupted_rows", "fingerprint": "f0"})
    after = refresh.stored_state(spark, stopped).withColumnsRenamed({"rows": "restarted_rows", "fingerprint": "f1"})
    return before.join(after, "table").select(
        "table", "uninterrupted_rows", "restarted_rows", F.col("f0").eqNullSafe(F.col("f1")).alias("same")
    )


# Streams: each runs over everything available in the table, then returns what it keeps.
def _readings_stream(spark, root, out, wanted):
    p = Pipeline(spark, root)
    out = out or scratch_path(spark, "stream")
    return stream_readings.run_readings_stream(
        spark, tables.table_path(root, "gen_readings"), p.raw_units, out, wanted=(wanted,)
    ).read(spark, wanted)


def stream_latest_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _readings_stream(spark, root, out, "latest_readings")


def stream_operator_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _readings_stream(spark, root, out, "operator_period")


def stream_national_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _readings_stream(spark, root, out, "national_period")


def stream_fuel_mix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _readings_stream(spark, root, out, "fuel_mix")


def stream_restatements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _readings_stream(spark, root, out, "restatements")


def stream_outage_alerts(spark: SparkSession, root: str, n: int = outages.LEAST_SILENCE, out: str | None = None) -> DataFrame:
    """Units silent for at least ``n`` half hours after they delivered, from readings that arrive as a stream."""
    layout = stream_readings.run_readings_stream(
        spark, tables.table_path(root, "gen_readings"), Pipeline(spark, root).raw_units, out or scratch_path(spark, "stream"), wanted=("delivery_runs",)
    )
    return outages.outage_alerts(layout.read(spark, "delivery_runs"), layout.read(spark, "half_hours"), n)


def stream_ingest_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream")
    layout = stream_responses.run_responses_stream(spark, tables.table_path(root, "api_responses"), out)
    return stream_responses.read_readings(spark, layout)


def stream_daily_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily scorecard after all later pulls have landed as a stream on the stored tables."""
    out = out or scratch_path(spark, "stream")
    return stream_scorecard.run_scorecard_stream(spark, tables.table_path(root, "refresh_responses"), root, out).read()


def slots_to_request(spark: SparkSession, root: str, today=None, lookback_days: int = config.LOOKBACK_DAYS) -> DataFrame:
    p = Pipeline(spark, root)
    landed = tables.read_table(spark, root, "refresh_responses")
    return requests.slots_to_request(landed, p.raw_readings, p.raw_prices, today=today, lookback_days=lookback_days)


def merger_concentration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.merger_concentration(Pipeline(spark, root).operator_period)


def interconnector_flows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.interconnector_flows(Pipeline(spark, root).attributed)


def fuel_load_factor(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fuel_load_factor(Pipeline(spark, root).delivered)


def restatement_by_operator(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.restatement_by_operator(p.staged_readings, p.latest_units)


def operator_output_as_owned(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.operator_output_as_owned(p.generating, p.staged_units)


def unit_running_spells(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.unit_running_spells(p.generating, p.latest_readings)


def flatten_landed_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each feed's records as a flat table, quarantine invalid bodies, report the columns.

    Names that differ in case are different columns. Read such a table with ``session.exact_names``.
    """
    out = out or scratch_path(spark, "landed")
    landed = tables.read_table(spark, root, "refresh_responses")
    responses.classify_bodies(landed, typed=True).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = exact_names(spark).read.parquet(f"{out}/parsed")
    responses.quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    responses.field_report(parsed).write.mode("overwrite").parquet(f"{out}/columns")
    report = spark.read.parquet(f"{out}/columns")
    # A feed has few columns, so their names fit the driver.
    names: dict[str, list[str]] = {}
    for row in report.select("dataset", "column_name").orderBy("dataset", "column_name").collect():
        names.setdefault(row["dataset"], []).append(row["column_name"])
    for dataset, columns in names.items():
        flat = responses.flat_table(parsed.where(F.col("dataset") == dataset), columns)
        flat.write.mode("overwrite").parquet(f"{out}/{dataset}")
    return report
