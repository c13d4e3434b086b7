"""Session settings the jobs depend on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Instants are stored and printed in UTC; local time is always derived
# explicitly from the New York zone, never from the session.
SESSION_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    The session time zone must be UTC because wall-clock columns are converted
    to instants (and back to text) in UTC. Adaptive execution stays on so that
    joins against small derived tables turn into broadcasts only after their
    real size is known, and skewed shuffle partitions (a hub station) are split.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Lineage is cut with reliable checkpoints in the cluster's shared folder.
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared)
    return spark

