"""Session settings that the jobs are designed for at large scale.

The jobs never change a session's settings themselves (one exception: the
scalar decoder lets Spark's JSON variant parser accept repeated keys). These
are the settings a cluster running them over large landed tables should
use; apply them when building the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Adaptive execution re-plans joins and partition counts from measured
#: sizes: it broadcasts only tables whose measured size is small, splits
#: skewed join partitions, and coalesces small shuffle partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Static plans broadcast on estimates; leave broadcasting to measured sizes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Start with many shuffle partitions; adaptive execution merges small ones.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Object aggregates (quantile sketches, collected lists of a fold chunk)
    # keep more groups per task in a hash map before falling back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def scaled_builder(builder: SparkSession.Builder, conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """``builder`` with :data:`SCALE_CONF` (and ``conf`` on top) applied."""
    for k, v in {**SCALE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder
