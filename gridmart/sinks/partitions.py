"""Writers of the stored tables.

Date-partitioned tables are written with dynamic partition overwrite: exactly the dates
present in the written rows are replaced, whole, and every other date stays. Empty input
therefore changes nothing. Rows are rebalanced on the partition column before the write
so each date lands in few files while AQE still splits a large date across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = "settlement_date") -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for."""
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole table, even with an empty result."""
    df.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a date-partitioned table; a table never written reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def bronze_from_raw(raw_readings: DataFrame) -> DataFrame:
    """Raw readings in the bronze layout: the partition date is ``settlementDate`` parsed."""
    return raw_readings.withColumn("settlement_date", F.col("settlementDate").cast("date"))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a work folder that this run has written (never a caller's path)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
