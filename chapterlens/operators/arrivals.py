"""Days whose log is missing or has only partly arrived, judged by the same weekday of other weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _median_without_one(values: Column, one: Column) -> Column:
    """The median of a sorted array without one of its values; null if nothing is left."""
    left = F.size(values) - 1

    def at(place: Column) -> Column:
        # Places from 0 among the values that are left; the array counts from 1.
        return F.get(values, (place + (place + 1 >= F.array_position(values, one)).cast("int")).cast("int"))

    return F.when(left > 0, (at(F.floor((left - 1) / 2)) + at(F.floor(left / 2))) / F.lit(2.0))


def log_day_alerts(logs: dict[str, DataFrame], limit: float = 5) -> DataFrame:
    """One row for each log and day from the first to the last of all logs, with its ``state``.

    A day is ``partial`` if it has fewer different lines than the median of the other
    days with its weekday by more than ``limit`` times the usual deviation of the log.
    """
    # A digest tells lines apart and is shorter than most of them.
    counts = [
        log.where("line != ''").groupBy("ds").agg(F.count_distinct(F.md5("line")).alias("lines")).withColumn("log", F.lit(name))
        for name, log in logs.items()
    ]
    found, seen = counts[0], next(iter(logs.values())).select("ds")
    for other, log in zip(counts[1:], list(logs.values())[1:]):
        found, seen = found.unionByName(other), seen.union(log.select("ds"))
    span = seen.agg(F.min("ds").alias("first"), F.max("ds").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("ds"))
    days = days.select("ds", F.explode(F.array(*map(F.lit, logs))).alias("log"))
    counted = days.join(found, ["log", "ds"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
    same_weekday = Window.partitionBy("log", F.weekday("ds"))
    expected = _median_without_one(F.sort_array(F.collect_list("lines").over(same_weekday)), F.col("lines"))
    judged = counted.withColumn("expected", expected)
    usual = judged.groupBy("log").agg(F.median(F.abs(F.col("lines") - F.col("expected"))).alias("typical_deviation"))
    state = F.when(F.col("lines") == 0, "missing").when(
        F.col("lines") < F.col("expected") - F.lit(float(limit)) * F.col("typical_deviation"), "partial"
    ).otherwise("complete")
    return judged.join(usual, "log").select("log", "ds", "lines", "expected", "typical_deviation", state.alias("state"))
