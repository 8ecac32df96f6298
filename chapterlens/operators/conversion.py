"""From visits to reads: how many visitors of an app read, and how many read paid chapters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES, Rules
from chapterlens.functions import classify
from chapterlens.functions.identity import normalize_book_id
from chapterlens.operators.audience import day_app_grid

DEVICE = ("ds", "app_id", "device_id")
PAYING_CATEGORIES = ("paid", "subscription")


def _percent(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.lit(100.0) * F.col(part) / F.col(whole))


def visit_conversion(visits: DataFrame, fields: DataFrame, days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visitors, reading visitors and paying visitors per day and reading app.

    ``visits`` are valid visits, ``fields`` the event fields of the read log and
    ``days`` the days to report.  A read belongs to the app it was made in, comics
    too.  Both logs are reduced to one row per device and day before they meet.
    """
    visitors = visits.where(F.col("app_id").isin(*rules.reading_apps) & (F.col("device_id") != "")).select(*DEVICE).distinct()
    category = classify.category(F.col("booktype"), F.col("usertype"), F.col("ischapterincharged"), rules)
    readers = (
        fields.where((normalize_book_id(F.col("gid")) != "") & (F.col("appudid") != ""))
        .select(
            "ds",
            F.when(F.col("appid") == "", F.lit(rules.default_app)).otherwise(F.col("appid")).alias("app_id"),
            F.col("appudid").alias("device_id"),
            category.isin(*PAYING_CATEGORIES).alias("pays"),
        )
        .groupBy(*DEVICE)
        .agg(F.max("pays").alias("pays"))
    )
    counts = visitors.join(readers, list(DEVICE), "left").groupBy("ds", "app_id").agg(
        F.count("*").alias("visitors"), F.count("pays").alias("reading"), F.count_if("pays").alias("paying")
    )
    measures = ("visitors", "reading", "paying")
    return (
        day_app_grid(days, rules.reading_apps)
        .join(counts, ["ds", "app_id"], "left")
        .select("ds", "app_id", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures])
        .select("*", _percent("reading", "visitors").alias("reading_share"), _percent("paying", "reading").alias("paying_share"))
    )
