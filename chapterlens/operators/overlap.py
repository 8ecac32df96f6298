"""Readers that two providers share, from theta sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Logarithm of the readers that a sketch keeps: exact up to 65,536 readers, beyond that with a standard error of 0.4 %.
SKETCH_SIZE = 16


def audience_overlap(reads: DataFrame) -> DataFrame:
    """Readers of each pair of providers of an app, and how many read both.

    ``reads`` have ``app_id, provider, reader_id``.  A provider's readers become one
    sketch, whatever their number, and pairs are made of sketches alone.
    """
    sketches = reads.groupBy("app_id", "provider").agg(F.theta_sketch_agg("reader_id", SKETCH_SIZE).alias("sketch"))
    others = sketches.select("app_id", F.col("provider").alias("other_provider"), F.col("sketch").alias("other_sketch"))

    def readers(sketch: str | Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("bigint")

    return sketches.join(others, "app_id").where("provider < other_provider").select(
        "app_id", "provider", "other_provider", readers("sketch").alias("readers"), readers("other_sketch").alias("other_readers"),
        readers(F.theta_intersection("sketch", "other_sketch")).alias("shared_readers"),
    )
