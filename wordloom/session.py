"""Session helpers: building a session for local runs and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "wordloom",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Text stages are CPU-heavy per byte: keep small shuffle outputs spread over the cores.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by whoever runs the job (it has to be a
    shared file system). Only in local mode, where every task runs on this
    machine, a fresh local folder is taken when the setting is absent.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running wordloom jobs")
        root = tempfile.mkdtemp(prefix="wordloom-ckpt-")
    sc.setCheckpointDir(root)
    got = sc.getCheckpointDir()
    return (got or root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/wordloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the written table.

    Cuts the lineage like a checkpoint, survives lost executors, and computes
    the input a single time (an eager checkpoint computes it twice).
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
