"""Spark session construction and shared-storage settings."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: dates are calendar days in UTC, ANSI arithmetic
# stays on (so divisions use try_divide explicitly), and adaptive execution
# re-plans joins and coalesces or splits skewed shuffle partitions at runtime.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "civicpanel", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings the jobs depend on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir`` or with
    ``setCheckpointDir``. A session on this machine alone (a ``local``
    master) may leave both unset and gets a fresh temporary folder, recorded
    in the session so later calls agree. On a cluster a folder of one machine
    would lose rows, so an unset folder is an error there.
    """
    sc = spark.sparkContext
    configured = (sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
                  or sc.getCheckpointDir())
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {sc.master} share")
        configured = tempfile.mkdtemp(prefix="civicpanel-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def materialize(df: DataFrame, label: str = "intermediate") -> DataFrame:
    """Write an intermediate result as Parquet in the shared checkpoint folder and read it back.

    Used where several branches of one job read the same expensive input
    (such as parsed feed documents): it is computed once, its lineage is cut,
    and a lost executor re-reads the files instead of recomputing the input.
    Each call writes a new folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    path = work_path(spark, "materialized", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    Large inputs arrive in many splits and are left alone (no shuffle); a
    small file of large rows (such as landed JSON pages) would otherwise be
    parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), *parts)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``max_rows``.

    Otherwise the plain DataFrame is returned and the planner uses a shuffle
    join. Call on small, already materialized inputs: the count is an action.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df
