"""Where jobs keep their outputs and checkpoints.

Jobs write curated tables, exports and streaming checkpoints under the shared folder that
the cluster names in ``spark.checkpoint.dir``, so every executor can read what a job wrote
and a lost executor never takes a result with it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from dockcast import __version__


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A stable folder for one job over one set of input tables.

    Reruns over the same inputs land in the same place, so they replace earlier output
    instead of adding to it, and streams resume from their checkpoints. The library version
    is part of the path, so a version that stores its tables differently starts afresh.
    """
    place = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/dockcast/v{__version__}/{tag}/{job}"


# Settings for large clusters. Adaptive execution sizes shuffle partitions from measured map
# output (start high, coalesce to the advisory size), splits skewed join partitions, and may
# switch a join to broadcast once a side's real size is known. Scan splits of 256 MB keep
# tasks few but bounded. The RocksDB state store keeps streaming de-duplication state on local
# disk with incremental checkpoints instead of in executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def with_cluster_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """``builder`` with ``CLUSTER_SETTINGS``; settings given later on the builder win."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
