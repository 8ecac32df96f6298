"""App-visit log: the app key and device of each visit.

Field 0 of a ``\\x01``-separated visit line is the app key and field 3 the
device id.  The app key is mapped to an app id with the caller's lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.functions.text import split_keep_empty


def ingest_visits(visit_log: DataFrame) -> DataFrame:
    """``(ds, app_key, device_id)`` per non-blank line; short lines give ''."""
    fields = split_keep_empty(F.col("line"), "\x01")
    wide_enough = F.size(F.col("f")) >= 4
    return (
        visit_log.where(F.col("line") != "")
        .select("ds", fields.alias("f"))
        .select(
            "ds",
            F.when(wide_enough, F.col("f")[0]).otherwise(F.lit("")).alias("app_key"),
            F.when(wide_enough, F.col("f")[3]).otherwise(F.lit("")).alias("device_id"),
        )
    )


def map_app_keys(visits: DataFrame, app_keys: DataFrame) -> DataFrame:
    """Add ``app_id``: the lookup's id of the key, else the key itself.

    A key mapped to '' stays ''.  The lookup is a dimension table: Spark's
    planner broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    keys = app_keys.select("app_key", F.col("app_id").alias("mapped_app"))
    return visits.join(keys, "app_key", "left").select(
        "ds", "app_key", F.coalesce(F.col("mapped_app"), F.col("app_key")).alias("app_id"), "device_id"
    )


def valid_visits(mapped_visits: DataFrame) -> DataFrame:
    """Visits with a non-empty app id or device id."""
    return mapped_visits.where((F.col("app_id") != "") | (F.col("device_id") != "")).select(
        "ds", "app_id", "device_id"
    )
