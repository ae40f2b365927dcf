"""Session settings and shared storage locations.

The jobs never change settings of a session they are handed.  ``builder``
offers the settings we recommend for a cluster run: adaptive execution with
skew-join splitting, RocksDB state for the streaming jobs, and the UI off.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (a hot client or a technical user may own a third of all rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Streaming state (dedup of change sequence numbers) lives in RocksDB so it
    # spills to local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "ferry", conf: dict | None = None):
    """A ``SparkSession.Builder`` carrying the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir``, else from the RDD checkpoint folder of
    the context, else a ``_checkpoints`` folder inside the warehouse, which a
    cluster keeps on shared storage like every managed table.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")
