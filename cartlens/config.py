"""Session-level settings the jobs read: checkpoint folder and warehouse root."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "cartlens.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names, registering it with the context.

    Lineage is cut with ``DataFrame.checkpoint()``, which writes to this folder, so it must be
    storage every executor can reach. It is never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``cartlens.warehouse.dir``, else the SQL warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cartlens"


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder under the warehouse root for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
