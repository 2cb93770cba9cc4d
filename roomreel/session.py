"""Session helpers: a tuned SparkSession for local runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "roomreel"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "roomreel",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured the way the jobs expect.

    Adaptive query execution re-plans joins and coalesces shuffle partitions at runtime,
    which lets small dimension tables be broadcast only after their real size is known.
    The session time zone is pinned to UTC so that zone-aware conversions are repeatable.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (it has to be visible to every
    executor). Only a local-mode session without the setting gets a private folder,
    which is then registered as the session's checkpoint directory.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="roomreel-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and return it read back.

    This cuts the lineage (a lost executor recomputes from the written files, not from the
    sources) and lets several later branches share one computation. Unlike ``checkpoint()``,
    which runs the plan once to count and again to write unless the data is cached, it
    computes the plan exactly once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"materialized/{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy per-row work when the input is too coarse.

    A small input file is read as one split, which would leave a single task parsing every
    record. A large input already has at least one split per slot and is left unchanged, so
    this adds no shuffle at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
