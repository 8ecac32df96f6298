"""Display names for apps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_apps(rows: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Add ``app_name``: the label of ``app_id`` when known and non-empty, else the id.

    ``app_labels`` is a dimension table with one row per app id, joined by an
    exact match on the id.
    """
    labels = app_labels.select("app_id", F.col("app_name").alias("label"))
    return rows.join(labels, "app_id", "left").withColumn(
        "app_name", F.coalesce(F.nullif(F.col("label"), F.lit("")), F.col("app_id"))
    ).drop("label")
