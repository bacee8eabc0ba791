"""Session settings for running the warehouse jobs on a cluster.

Adaptive execution re-plans every shuffle from measured sizes: it coalesces small
partitions, splits skewed join partitions (one group or sender may carry a large share of
all rows) and turns a sort-merge join into a broadcast only when a side is measured below
the threshold. Partition sizes target what one task can hold without spilling much.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    # Lets a join whose keys include a table's bucket key (a satellite's parent key plus its
    # attributes) read that table bucket by bucket instead of shuffling it.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the cluster settings to a session builder; ``shuffle_partitions`` sets the initial
    number of shuffle partitions (adaptive execution coalesces them)."""
    for key, value in CLUSTER_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
