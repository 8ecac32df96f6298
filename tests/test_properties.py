"""Properties that hold between queries whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from chapterlens.plans import daily, report


def test_band_book_counts_add_up_to_book_stats(spark, sf001):
    banded = report.audience_bands(spark, sf001).groupBy("ds", "app_id", "category").agg(F.sum("books").alias("n"))
    stats = report.book_stats(spark, sf001).groupBy("ds", "app_id", "category").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, banded.collect())) == sorted(map(tuple, stats.collect()))


def test_category_contributions_add_up_to_revenue(spark, sf001):
    shares = daily.category_revenue_share(spark, sf001).groupBy("ds", "app_id").agg(F.sum("contribution").alias("r"))
    revenue = daily.daily_revenue(spark, sf001).where(F.col("app_id").isin("10001", "20001"))
    got = {(r.ds, r.app_id): r.r for r in shares.collect()}
    for r in revenue.collect():
        assert got[(r.ds, r.app_id)] == r.revenue


def test_summary_audience_equals_app_totals(spark, sf001):
    summary = daily.daily_summary(spark, sf001).where("books > 0").select("ds", "app_id", "books", "readers", "chapter_reads")
    totals = daily.app_totals(spark, sf001).where(F.col("app_id").isin("10001", "20001", "20001_1"))
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, totals.collect()))
