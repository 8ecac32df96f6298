"""Session settings the jobs are designed for.

The library never changes the settings of a session it is given; a job runner
that creates its own session applies these.  Adaptive execution re-plans joins
from measured sizes (broadcasting small sides, splitting skewed partitions of a
popular book or reader) and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "chapterlens", **overrides: str) -> SparkSession:
    """A session with the recommended settings plus ``overrides``."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
