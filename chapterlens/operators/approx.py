"""Approximate distinct counts for fast dashboards.

Counts use HyperLogLog sketches (``hll_sketch_agg``): each task keeps one
fixed-size sketch per group and the shuffle carries sketches, not distinct
values, so the cost no longer grows with the number of distinct readers.  At
small cardinalities the sketch keeps the hashed values themselves, so small
counts (a single reader, a handful of books) come out exact; large counts have
a relative standard error of about ``1.04 / sqrt(2 ** lg_k)``.

Tuples (book, reader, chapter) are sketched through their 64-bit hash, and so are
devices, because sketches ignore empty strings while an empty device counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 buckets: about 0.8% standard error, so a 5% bound is over six standard errors.
DASHBOARD_LG_K = 14
# 2**16 buckets: about 0.4% standard error, for the 2% bound of whole-period counts.
PERIOD_LG_K = 16


def _approx(col: Column, lg_k: int) -> Column:
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("bigint")


def _tuple(*cols: str) -> Column:
    return F.xxhash64(*cols)


def approx_daily_active_users(visits: DataFrame, days: DataFrame, reading_apps) -> DataFrame:
    """Approximate distinct devices per day and reading app, zero rows kept."""
    from chapterlens.operators.audience import day_app_grid

    counts = visits.where(F.col("app_id").isin(*reading_apps)).groupBy("ds", "app_id").agg(
        _approx(F.xxhash64("device_id"), DASHBOARD_LG_K).alias("dau")
    )
    return day_app_grid(days, reading_apps).join(counts, ["ds", "app_id"], "left").select(
        "ds", "app_id", F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau")
    )


def approx_category_totals(reads: DataFrame) -> DataFrame:
    """Approximate distinct books, readers and chapter reads per day, app and category."""
    return reads.groupBy("ds", "app_id", "category").agg(
        _approx(F.col("book_id"), DASHBOARD_LG_K).alias("books"),
        _approx(F.col("reader_id"), DASHBOARD_LG_K).alias("readers"),
        _approx(_tuple("book_id", "reader_id", "chapter"), DASHBOARD_LG_K).alias("chapter_reads"),
    )


def book_sketches(reads: DataFrame) -> DataFrame:
    """Sketches of the readers and reader-chapter pairs per day, app and book."""
    return reads.groupBy("ds", "app_id", "book_id").agg(
        F.hll_sketch_agg("reader_id", DASHBOARD_LG_K).alias("reader_sketch"),
        F.hll_sketch_agg(_tuple("reader_id", "chapter"), DASHBOARD_LG_K).alias("chapter_sketch"),
    )


def approx_provider_stats(catalogued_sketches: DataFrame) -> DataFrame:
    """Books and approximate distinct readers and reader-chapter pairs per day, app and provider.

    Takes :func:`book_sketches` with the provider of each book, so that the
    catalog meets one row per book and day, never single reads.
    """
    def merged(sketch: str) -> Column:
        return F.round(F.hll_sketch_estimate(F.hll_union_agg(sketch))).cast("bigint")

    return catalogued_sketches.groupBy("ds", "app_id", "provider").agg(
        F.count("*").alias("books"), merged("reader_sketch").alias("readers"), merged("chapter_sketch").alias("chapter_reads")
    )


def approx_period_readers(reads: DataFrame) -> DataFrame:
    """Approximate distinct readers and books per app over all given reads."""
    return reads.groupBy("app_id").agg(
        _approx(F.col("reader_id"), PERIOD_LG_K).alias("readers"),
        _approx(F.col("book_id"), PERIOD_LG_K).alias("books"),
    )
