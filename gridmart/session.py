"""Session settings the jobs rely on, and the shared folder they write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. AQE re-plans joins and shuffle sizes from runtime statistics:
# it turns a join into a broadcast only when the measured side is below the threshold, keeps a
# sort-merge join otherwise, and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpointed tables go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "gridmart", **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def exact_names(spark: SparkSession) -> SparkSession:
    """A session on the same cluster that tells column names apart by case, to write and read such tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names (``spark.checkpoint.dir``).

    Jobs write intermediate tables and streaming checkpoints below it, never to a
    machine-local folder, so lost executors or a restarted driver find them again. Only a
    session that runs in one process gets a temporary folder when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridmart-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) before running jobs that write intermediate tables"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
