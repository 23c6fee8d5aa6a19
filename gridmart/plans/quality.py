"""Data-quality checks and reconciliations.

Each check family runs as one aggregate per checked table (``count_if`` for every
declared column at once, a grouped count for uniqueness), so a check costs one pass over
its table and never collects rows. The declared checks gate publishing: any failure
stops the refresh before anything is published.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart import config
from gridmart.functions.metrics import lenient_double

DATE, PERIOD, NAME = "settlement_date", "settlement_period", "lead_party_name"


class QualityGateError(RuntimeError):
    """Raised when a declared check fails, so nothing is published from a bad build."""


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def check_not_null(
    tables: Mapping[str, DataFrame], declared=config.DECLARED_NOT_NULL
) -> DataFrame:
    """NULL count of every declared not-null column."""
    parts = []
    for table, columns in declared:
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        parts.append(
            counts.unpivot([], list(columns), "column_name", "failing_rows").select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col("failing_rows").cast("bigint"),
            )
        )
    return _union(parts)


def check_range(tables: Mapping[str, DataFrame], declared=config.DECLARED_RANGES) -> DataFrame:
    """Values outside an inclusive range; NULL passes."""
    parts = []
    for table, column, lo, hi in declared:
        value = F.col(column)
        counted = tables[table].agg(
            F.count_if((value < F.lit(lo)) | (value > F.lit(hi))).alias("failing_rows")
        )
        parts.append(
            counted.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(float(lo)).alias("min_value"),
                F.lit(float(hi)).alias("max_value"),
                F.col("failing_rows").cast("bigint"),
            )
        )
    return _union(parts)


def check_unique(tables: Mapping[str, DataFrame], declared=config.DECLARED_UNIQUE) -> DataFrame:
    """Key combinations occurring more than once (NULL equal to NULL)."""
    parts = []
    for table, keys in declared:
        dup = tables[table].groupBy(*keys).count().where(F.col("count") > 1)
        parts.append(
            dup.agg(
                F.count(F.lit(1)).alias("duplicate_keys"),
                F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("column_names"),
                "duplicate_keys",
                "duplicate_rows",
            )
        )
    return _union(parts)


def quality_report(
    tables: Mapping[str, DataFrame],
    not_null=config.DECLARED_NOT_NULL,
    ranges=config.DECLARED_RANGES,
    unique=config.DECLARED_UNIQUE,
) -> DataFrame:
    """All declared checks, one row each, with their failures and a pass flag.

    The not-null and range checks of a table share one aggregate (one pass over the
    table); each uniqueness check is one grouped count.
    """
    per_table: dict[str, list[tuple[str, str, Column]]] = {}
    for table, columns in not_null:
        for c in columns:
            per_table.setdefault(table, []).append(("not_null", c, F.col(c).isNull()))
    for table, c, lo, hi in ranges:
        value = F.col(c)
        per_table.setdefault(table, []).append(
            ("accepted_range", c, (value < F.lit(lo)) | (value > F.lit(hi)))
        )
    parts = []
    for table, checks in per_table.items():
        counts = tables[table].agg(
            *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
        )
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(check).alias("check_name"),
                        F.lit(column).alias("column_names"),
                        F.col(f"c{i}").cast("bigint").alias("failures"),
                    )
                    for i, (check, column, _) in enumerate(checks)
                ]
            )
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), stack.alias("r")).select(
            "table_name", "r.check_name", "r.column_names", "r.failures"
        ))
    uniques = check_unique(tables, unique).select(
        "table_name",
        F.lit("unique_combination_of_columns").alias("check_name"),
        "column_names",
        F.col("duplicate_keys").alias("failures"),
    )
    report = _union(parts + [uniques])
    return report.withColumn("passed", F.col("failures") == 0)


def failed_checks(report: DataFrame) -> list:
    """The failing rows of a (small, fixed-size) report, for the publishing gate."""
    return report.where(~F.col("passed")).collect()


def gate(report: DataFrame) -> None:
    """Raise ``QualityGateError`` if any declared check failed."""
    failures = failed_checks(report)
    if failures:
        detail = ", ".join(
            f"{r['table_name']}.{r['check_name']}({r['column_names']})={r['failures']}"
            for r in failures
        )
        raise QualityGateError(f"{len(failures)} declared checks failed: {detail}")


def duplicate_mart_keys(op_period: DataFrame, revenue: DataFrame) -> DataFrame:
    """Operator-period keys (date, period, name) with more than one row in either mart."""
    key = [DATE, PERIOD, NAME]
    ids_per_key = op_period.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("lead_party_id").alias("ids")
    )
    op_dups = ids_per_key.where(F.col("rows") > 1).select(
        F.lit("mart_operator_period").alias("table_name"), *key, "rows", "ids"
    )
    rev_dups = revenue.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    ids = ids_per_key.select(
        *[F.col(c).alias(f"o_{c}") for c in key], F.col("ids")
    )
    cond = (
        (rev_dups[DATE] == ids[f"o_{DATE}"])
        & (rev_dups[PERIOD] == ids[f"o_{PERIOD}"])
        & rev_dups[NAME].eqNullSafe(ids[f"o_{NAME}"])
    )
    rev = rev_dups.join(ids, cond, "left").select(
        F.lit("mart_operator_revenue").alias("table_name"),
        *key,
        "rows",
        F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids"),
    )
    return op_dups.unionByName(rev)


def _named_counts(counts: DataFrame, names: list[str]) -> DataFrame:
    return counts.unpivot([], names, "check_name", "failures").select(
        "check_name", F.col("failures").cast("bigint")
    )


def raw_reading_checks(raw_readings: DataFrame, latest_units: DataFrame) -> DataFrame:
    """Checks on raw readings: bad quantities, odd periods, repeats, restatements, ties and
    rows of unregistered units."""
    key = ["settlementDate", "settlementPeriod", "bmUnit"]
    qty = F.col("quantity")
    per_row = raw_readings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(qty.isNull()).alias("null_quantity"),
        F.count_if(qty.isNotNull() & lenient_double(qty).isNull()).alias("bad_quantity"),
        F.count_if(~F.col("settlementPeriod").between(1, 50)).alias("period_out_of_range"),
    )
    # Moved by key once, so that both counts below find their rows together. A key is one unit's half
    # hour, so even a unit with very many rows spreads over tasks.
    by_key = raw_readings.distinct().select(*key, "ingested_at").repartition(*key)
    per_stamp = by_key.groupBy(*key, "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_stamp.groupBy(*key).agg(
        F.sum("n").alias("versions"),
        F.max(F.struct("ingested_at", "n")).getField("n").alias("newest_rows"),
    )
    key_counts = per_key.agg(
        F.count_if(F.col("versions") > 1).alias("restated_keys"),
        F.count_if(F.col("newest_rows") > 1).alias("newest_ties"),
        F.sum("versions").alias("distinct_rows"),
    )
    registered = latest_units.select(F.col("elexon_bm_unit").alias("bmUnit")).distinct()
    # Counted per unit first: one unit may have a large share of all rows.
    per_unit = raw_readings.groupBy("bmUnit").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_unit.join(registered, "bmUnit", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("unregistered_rows")
    )
    # Each side is one row. Joined before they are listed, each is computed once for all its checks.
    counts = per_row.crossJoin(key_counts).crossJoin(orphans)
    counts = counts.withColumn("exact_repeats", F.col("rows") - F.coalesce("distinct_rows", F.lit(0)))
    names = ["rows", "null_quantity", "bad_quantity", "period_out_of_range", "exact_repeats", "restated_keys", "newest_ties", "unregistered_rows"]
    return _named_counts(counts, names)


def register_checks(raw_units: DataFrame, latest_units: DataFrame) -> DataFrame:
    """Checks on the register: ids, repeats, stale copies, ties, owners and capacities."""
    unit = F.col("elexonBmUnit")
    per_row = raw_units.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(unit.isNull()).alias("null_unit_id")
    )
    distinct_rows = raw_units.distinct()
    total = per_row.select(F.lit("exact_repeats").alias("check_name"), F.col("rows").alias("v"))
    distinct = distinct_rows.agg(F.count(F.lit(1)).alias("d")).select(
        F.lit("exact_repeats").alias("check_name"), (-F.col("d")).alias("v")
    )
    repeats = total.unionByName(distinct).groupBy("check_name").agg(
        F.sum("v").cast("bigint").alias("failures")
    )
    with_id = raw_units.where(unit.isNotNull())
    newest = with_id.groupBy("elexonBmUnit").agg(F.max("ingested_at").alias("newest_at"))
    stale = with_id.join(newest, "elexonBmUnit", "inner").agg(
        F.count_if(F.col("ingested_at") < F.col("newest_at")).alias("stale_rows")
    )
    per_stamp = distinct_rows.where(unit.isNotNull()).groupBy("elexonBmUnit", "ingested_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    ties = per_stamp.groupBy("elexonBmUnit").agg(
        F.max(F.struct("ingested_at", "n")).getField("n").alias("newest_rows")
    ).agg(F.count_if(F.col("newest_rows") > 1).alias("newest_ties"))
    current = latest_units.agg(
        F.count_if(F.col(NAME).isNull()).alias("null_party"),
        F.count_if(F.col("generation_capacity").isNull()).alias("null_capacity"),
        F.count_if(F.col("generation_capacity") == 0).alias("zero_capacity"),
    )
    several = (
        latest_units.where(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(F.count_distinct("lead_party_id").alias("ids"))
        .agg(F.count_if(F.col("ids") > 1).alias("names_with_several_ids"))
    )
    return _union(
        [
            _named_counts(per_row, ["rows", "null_unit_id"]),
            repeats,
            _named_counts(stale, ["stale_rows"]),
            _named_counts(ties, ["newest_ties"]),
            _named_counts(current, ["null_party", "null_capacity", "zero_capacity"]),
            _named_counts(several, ["names_with_several_ids"]),
        ]
    )


def price_checks(raw_prices: DataFrame, prices: DataFrame) -> DataFrame:
    """Checks on raw prices: repeated or missing live slots, range, NULLs, retired provider."""
    price = F.col("price_gbp_per_mwh")
    live = prices.agg(
        F.count(F.lit(1)).alias("live_rows"),
        F.count_if((price < -200) | (price > 5000)).alias("out_of_range"),
        F.count_if(price.isNull()).alias("null_price"),
    )
    slots = prices.groupBy(DATE, PERIOD).agg(F.count(F.lit(1)).alias("n"))
    repeated = slots.agg(F.count_if(F.col("n") > 1).alias("repeated_slots"))
    per_date = slots.groupBy(DATE).agg(
        F.max(PERIOD).alias("last_period"),
        F.count_if(F.col(PERIOD) >= 1).alias("present"),
    )
    missing = per_date.agg(
        F.coalesce(
            F.sum(F.greatest(F.col("last_period") - F.col("present"), F.lit(0))), F.lit(0)
        ).alias("missing_slots")
    )
    retired = raw_prices.where(F.col("dataProvider") == config.RETIRED_PROVIDER).agg(
        F.count_if(F.col("price").try_cast("double") != 0).alias("retired_nonzero")
    )
    return _union(
        [
            _named_counts(live, ["live_rows"]),
            _named_counts(repeated, ["repeated_slots"]),
            _named_counts(live, ["out_of_range", "null_price"]),
            _named_counts(retired, ["retired_nonzero"]),
            _named_counts(missing, ["missing_slots"]),
        ]
    )


def mart_reconciliation(op_period: DataFrame, mix: DataFrame, national: DataFrame) -> DataFrame:
    """Energy per half hour in the operator, fuel and national marts, and whether they agree.

    The three marts are stacked and summed per period in one aggregate, with no join.
    """
    none = F.lit(None).cast("double")
    stacked = _union(
        [
            op_period.select(DATE, PERIOD, F.col("total_output_mwh").alias("m1"), none.alias("m2"), none.alias("m3")),
            mix.select(DATE, PERIOD, none.alias("m1"), F.col("fuel_output_mwh").alias("m2"), none.alias("m3")),
            national.select(DATE, PERIOD, none.alias("m1"), none.alias("m2"), F.col("national_output_mwh").alias("m3")),
        ]
    )
    sums = stacked.groupBy(DATE, PERIOD).agg(
        F.sum("m1").alias("m1_mwh"), F.sum("m2").alias("m2_mwh"), F.sum("m3").alias("m3_mwh")
    )
    a, b, c = F.col("m1_mwh"), F.col("m2_mwh"), F.col("m3_mwh")
    tol = F.abs(c) * F.lit(1e-9)
    consistent = (
        a.isNotNull()
        & b.isNotNull()
        & c.isNotNull()
        & (F.abs(a - b) <= tol)
        & (F.abs(a - c) <= tol)
        & (F.abs(b - c) <= tol)
    )
    return sums.withColumn("consistent", F.coalesce(consistent, F.lit(False)))


def hhi_bounds_check(national: DataFrame, op_period: DataFrame) -> DataFrame:
    """HHI against its bounds 1/firms and 1, per half hour."""
    firms = op_period.groupBy(DATE, PERIOD).agg(F.count(F.lit(1)).alias("firms"))
    joined = national.select(DATE, PERIOD, "hhi").join(firms, [DATE, PERIOD], "inner")
    lower = F.lit(1.0) / F.col("firms")
    ok = (F.col("lower") - F.lit(1e-12) <= F.col("hhi")) & (F.col("hhi") <= F.lit(1 + 1e-12))
    return joined.withColumn("lower", lower).withColumn("ok", F.coalesce(ok, F.lit(False)))


def quality_tables(pipeline) -> dict[str, DataFrame]:
    """The checked tables of a pipeline under their declared names."""
    return {"stg_mid": pipeline.prices, **pipeline.marts()}
