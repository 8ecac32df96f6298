"""How likely readers are to come back, learned from what readers did a week earlier.

A reader's days of the last three weeks are summed up in three numbers: days with
a read, such days in the latest week, and days since the last read.  The same
numbers taken a week before the cutoff, and who then read in the week up to it,
teach a logistic model for each app; nothing after the cutoff is needed.  Readers
with equal numbers are counted together first, so the model is fitted to a table
whose size depends on the length of the period and not on the number of readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chapterlens.workspace import materialize

HABIT = ("days_read", "days_latest_week", "days_idle")
#: Keeps weights small where only few readers teach the model.
REGULARISATION = 0.001


def _habit(end: dt.date, period_days: int, week_days: int) -> Column:
    """The numbers of :data:`HABIT` and the last day with a read, for the period ending on ``end``."""
    age = F.datediff(F.lit(end), "ds")
    last_day = F.max(F.when((age >= 0) & (age < period_days), F.col("ds")))
    return F.struct(
        F.count_if((age >= 0) & (age < period_days)).alias("days_read"),
        F.count_if((age >= 0) & (age < week_days)).alias("days_latest_week"),
        F.datediff(F.lit(end), last_day).alias("days_idle"),
        last_day.alias("last_day"),
    )


def _features(habit: str) -> list[Column]:
    """What the model weighs: the numbers themselves, and logarithms, as the first days tell most."""
    numbers = [F.col(f"{habit}.{name}").cast("double") for name in HABIT]
    return [*numbers, *(F.log1p(number) for number in numbers)]


def _chance(groups: DataFrame) -> Column:
    """The fitted probability that a reader with the habit ``now`` returns.

    ``groups`` has ``before``, ``returned`` and the number of ``readers``.  One
    reader who returned and one who didn't are added, so that it is never empty.
    """
    nobody = F.struct(*(F.lit(0).cast(groups.schema["before"].dataType[name].dataType).alias(name) for name in HABIT))
    added = groups.sparkSession.range(2).select(nobody.alias("before"), F.col("id").cast("double").alias("returned"), F.lit(1).alias("readers"))
    rows = groups.unionByName(added).select(array_to_vector(F.array(*_features("before"))).alias("features"), "returned", "readers")
    model = LogisticRegression(labelCol="returned", weightCol="readers", regParam=REGULARISATION).fit(rows)
    score = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients.toArray(), _features("now")):
        score += F.lit(float(weight)) * feature
    return 1 / (1 + F.exp(-score))


def return_forecast(reads: DataFrame, cutoff: dt.date, apps: tuple[str, ...], period_days: int = 21, week_days: int = 7) -> DataFrame:
    """Readers of the ``period_days`` days up to ``cutoff``, with their chance to read again in the ``week_days`` after it.

    ``reads`` has ``app_id``, ``reader_id`` and ``ds``; repeats, other apps and
    later days change nothing.  Where the log is too young to have taught an app's
    model anything, all its readers have a chance of one half.
    """
    start = cutoff - dt.timedelta(period_days + week_days - 1)
    before = cutoff - dt.timedelta(week_days)
    days = reads.where(F.col("app_id").isin(*apps) & F.col("ds").between(F.lit(start), F.lit(cutoff)))
    readers = materialize(
        days.select("app_id", "reader_id", "ds").distinct().groupBy("app_id", "reader_id").agg(
            _habit(cutoff, period_days, week_days).alias("now"),
            _habit(before, period_days, week_days).alias("before"),
        ),
        "reader-habits",
    )
    returned = (F.col("now.days_latest_week") > 0).cast("double")
    taught = readers.where("before.days_read > 0").withColumn("before", F.struct(*(f"before.{name}" for name in HABIT)))
    groups = materialize(taught.groupBy("app_id", "before", returned.alias("returned")).agg(F.count("*").alias("readers")), "habits")
    chance = F.lit(None).cast("double")
    for app in apps:
        chance = F.when(F.col("app_id") == app, _chance(groups.where(F.col("app_id") == app).drop("app_id"))).otherwise(chance)
    return readers.where("now.days_read > 0").select(
        "app_id", "reader_id", "now.days_read", "now.last_day", chance.alias("return_probability")
    )
