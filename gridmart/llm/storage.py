"""Folders for files that tasks write, in the store that all executors share."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from gridmart.session import checkpoint_root, scratch_path


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared checkpoint folder, unique to this call."""
    return re.sub("^file:/+", "file:///", scratch_path(spark, name))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``new_folder`` has named in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def kept(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and read from the shared checkpoint folder from then on."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()
