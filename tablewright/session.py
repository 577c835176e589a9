"""Session settings and shared working folders.

Jobs never depend on these settings for their results; they only make
local runs and tests predictable.  On a cluster the session is supplied by
the caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings recommended for every session that uses this package.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "tablewright", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """Build (or get) a local session with the recommended settings."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for working files: ``spark.checkpoint.dir``.

    When the session names none, the folder ``_tablewright`` under the
    catalog's warehouse (where managed tables live, so every executor can
    reach it) is registered as the checkpoint folder and used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_tablewright"
    context.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A table or view name that no earlier call has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
