"""Audience counts per day and app: active users, readers, books, chapter reads.

All counts are exact distinct counts.  Spark computes several distinct counts
of one grouping in a single aggregate (it expands each row once per distinct
expression and merges partial results before and after the shuffle), so a
popular book or reader never concentrates raw rows in one task: map-side
partial aggregation removes repeats before anything is shuffled.

Rows that must exist even without data (every reading app on every day, the
seven report categories) are built from a small grid over the requested days
and left-joined, never by cross-joining data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES, Rules

K = ("ds", "app_id")


def day_app_grid(days: DataFrame, apps: Sequence[str]) -> DataFrame:
    """``(ds, app_id)`` for every distinct day of ``days`` and every listed app."""
    return days.select("ds").distinct().select(
        "ds", F.explode(F.array(*[F.lit(a) for a in apps])).alias("app_id")
    )


def daily_active_users(visits: DataFrame, days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct devices per day for each reading app; zero rows are kept.

    ``visits`` are valid visits (``ds, app_id, device_id``); ``days`` gives the
    days to report.  An empty device id counts as one device.
    """
    counts = (
        visits.where(F.col("app_id").isin(*rules.reading_apps))
        .groupBy(*K)
        .agg(F.count_distinct("device_id").alias("dau"))
    )
    return (
        day_app_grid(days, rules.reading_apps)
        .join(counts, list(K), "left")
        .select("ds", "app_id", F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"))
    )


def audience_measures() -> list:
    """Distinct books, readers and (book, reader, chapter) triples."""
    return [
        F.count_distinct("book_id").alias("books"),
        F.count_distinct("reader_id").alias("readers"),
        F.count_distinct("book_id", "reader_id", "chapter").alias("chapter_reads"),
    ]


def app_totals(reads: DataFrame) -> DataFrame:
    """Per day and app: distinct books, readers and chapter reads of valid reads."""
    return reads.groupBy(*K).agg(*audience_measures())


def category_totals(reads: DataFrame) -> DataFrame:
    """Per day, app and payment category: the same measures as :func:`app_totals`."""
    return reads.groupBy(*K, "category").agg(*audience_measures())


def category_grid(totals: DataFrame, days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exactly the report categories for each reading app and day, 0 where absent."""
    codes = rules.category_codes()
    grid = day_app_grid(days, rules.reading_apps).select(
        "ds", "app_id", F.explode(F.array(*[F.lit(c) for c in codes])).alias("category")
    )
    measures = ("books", "readers", "chapter_reads")
    return grid.join(totals, ["ds", "app_id", "category"], "left").select(
        "ds", "app_id", "category", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    )


def totals_with_revenue(reads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """App totals and the revenue score per day and app in one aggregation.

    Revenue sums, over weighted categories, the weight times the category's
    distinct (book, reader, chapter) triples.  A triple counted under a
    category is the tuple (category, book, reader, chapter), so one distinct
    count per weight gives the weighted sum without a second pass over the reads.
    """
    from chapterlens.functions.classify import category_weight, codes_with_component

    weight = category_weight(F.col("category"), rules)
    tuple_in_category = F.struct("category", "book_id", "reader_id", "chapter")
    parts = {}
    for component in ("ad", "paid"):
        codes = codes_with_component(component, rules)
        weights = sorted({rules.weight(c) for c in codes})
        terms = [
            F.count_distinct(F.when(F.col("category").isin(*codes) & (weight == w), tuple_in_category)) * F.lit(w)
            for w in weights
        ]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        parts[component] = total.cast("bigint")
    return reads.groupBy(*K).agg(
        *audience_measures(),
        parts["ad"].alias("ad_value"),
        parts["paid"].alias("paid_value"),
    ).withColumn("revenue", F.col("ad_value") + F.col("paid_value"))


def weekly_active_users(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct devices per reading app and ISO week (weeks start on Monday).

    Counted from the visits themselves: a device active on several days of a
    week counts once, which summing daily counts cannot give.
    """
    week = F.date_trunc("week", F.col("ds")).cast("date")
    return (
        visits.where(F.col("app_id").isin(*rules.reading_apps))
        .groupBy(week.alias("week_start"), "app_id")
        .agg(F.count_distinct("device_id").alias("wau"))
    )
