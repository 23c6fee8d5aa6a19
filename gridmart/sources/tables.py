"""Scans of the stored tables: Parquet with fixed schemas, pruned and pushed down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a warehouse folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (no inference, no footer merging)."""
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def _iso(day) -> str:
    return day.isoformat() if isinstance(day, (dt.date, dt.datetime)) else str(day)


def scan_readings_dates(raw: DataFrame, first, last) -> DataFrame:
    """Raw readings whose ``settlementDate`` lies in ``[first, last]`` (inclusive).

    The ISO text bounds are plain string comparisons, so they reach the Parquet scan as
    pushed filters (and partition filters on a date-partitioned layout); the exact date
    test runs on what is left. A reversed range gives no rows.
    """
    first_d = dt.date.fromisoformat(_iso(first)[:10])
    last_d = dt.date.fromisoformat(_iso(last)[:10])
    upper = (last_d + dt.timedelta(days=1)).isoformat()
    date_col = F.col("settlementDate")
    pruned = raw.where((date_col >= first_d.isoformat()) & (date_col < upper))
    if "settlement_date" in raw.columns:
        pruned = pruned.where(F.col("settlement_date").between(F.lit(first_d), F.lit(last_d)))
    parsed = date_col.try_cast("date")
    return pruned.where(parsed.between(F.lit(first_d), F.lit(last_d))).select(
        *[c for c in schemas.GEN_READINGS.fieldNames()]
    )


def scan_register_snapshot(raw_register: DataFrame) -> DataFrame:
    """The whole stored register, with the columns staging reads (the P/C flag is not carried)."""
    return raw_register.select(*[f for f, _ in schemas.UNIT_FIELDS], "ingested_at")
