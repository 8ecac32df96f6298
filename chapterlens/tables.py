"""Loading the input tables of a data folder.

A data folder holds one Parquet dataset per table: ``read_log``,
``visit_log``, ``book_catalog``, ``provider_names``, ``app_keys``,
``app_labels`` and ``earn_history``.  The folder is always an argument.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "read_log", "visit_log", "book_catalog", "provider_names", "app_keys", "app_labels", "earn_history",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a table's Parquet dataset inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def in_days(log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Lines of the days from ``start`` to ``end``, both included; a missing bound is open.

    The bounds are literals on the day column, so the scan skips other days.
    """
    if start:
        log = log.where(F.col("ds") >= F.lit(start).cast("date"))
    if end:
        log = log.where(F.col("ds") <= F.lit(end).cast("date"))
    return log


def on_days(log: DataFrame, days: Iterable[str]) -> DataFrame:
    """Lines of the listed days; the scan skips all others."""
    return log.where(F.col("ds").isin([F.lit(day).cast("date") for day in days]))


def last_day(table: DataFrame, column: str = "ds") -> str:
    """The latest date of a table as ``yyyy-MM-dd``; used when no day is given.

    This is one aggregate over a single date column, which Parquet answers from
    column chunks without decoding the text columns.
    """
    value = table.agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError(f"table has no {column} value to default to")
    return value.isoformat()
