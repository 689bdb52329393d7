"""Session construction and shared storage locations.

Jobs never invent machine-local folders on a cluster: the checkpoint folder is
read from ``spark.checkpoint.dir`` (or the SparkContext), and the warehouse for
snapshots and clean tables lives beside it unless ``panelcast.warehouse`` names
another shared location.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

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


def build_session(master: str | None = None, app_name: str = "panelcast",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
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
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster configured; only when none is configured (a
    local test session) a private folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            current = tempfile.mkdtemp(prefix="panelcast-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, for tables that are read several times.

    The files are columnar, so they stay small and each reader takes only the columns it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for raw snapshots, clean tables and exports."""
    configured = spark.conf.get("panelcast.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/panelcast-warehouse"


def warehouse_for(spark: SparkSession, source_root: str) -> str:
    """A warehouse namespace tied to one set of source feeds.

    Keeping one namespace per source root lets two landing areas (for example
    two environments) share a warehouse without their clean tables mixing.
    """
    tag = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/{tag}"
