"""Session settings for running the jobs on a large cluster.

The jobs force no join strategy and no partition counts; these settings let
adaptive execution size shuffles from measured data, broadcast only small
measured sides, and split a join partition that a hot key (a best-selling
product, a business customer) has made far larger than the rest.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Start wide and let adaptive execution merge small shuffle partitions.
        "spark.sql.shuffle.partitions": str(max(200, 4 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 << 20),
        # Broadcast only sides measured under 64 MB (statuses, payment labels).
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        # Wall-clock times stay wall-clock; failures on bad casts raise.
        "spark.sql.ansi.enabled": "true",
        # Streaming state (one row per order for the de-duplicating streams).
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply(spark: SparkSession, total_cores: int) -> None:
    """Apply ``cluster_settings`` to a running session (settings that only
    take effect at start-up, like the state store, belong in the cluster's
    configuration instead)."""
    for k, v in cluster_settings(total_cores).items():
        if k.startswith("spark.sql.streaming.stateStore"):
            continue
        spark.conf.set(k, v)


def require_ansi(spark: SparkSession) -> None:
    """The loader relies on ANSI casts raising on overflow and bad input."""
    if spark.conf.get("spark.sql.ansi.enabled", "true").lower() != "true":
        raise RuntimeError("spark.sql.ansi.enabled must be true for loading")
