"""Queries without reference SQL, checked against the queries they are built from."""

from __future__ import annotations

from pyspark.sql import functions as F

from chapterlens.plans import daily, report


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_reading_report_sections_match_their_queries(spark, sf001):
    rep = report.reading_report(spark, sf001)
    bands = rep.where("section = 'band'")
    expected_bands = report.band_shares(spark, sf001).join(
        report.order_bands(spark, sf001).select("ds", "app_id", "category", "band", F.col("position").alias("rank")),
        ["ds", "app_id", "category", "band"],
    ).withColumn("item", F.col("band").cast("string"))
    cols = ["ds", "app_id", "category", "rank", "item", "books", "readers", "chapter_reads"]
    assert _rows(bands, cols) == _rows(expected_bands, cols)

    books = rep.where("section = 'book'").withColumnRenamed("item", "book_id")
    cols = ["ds", "app_id", "category", "rank", "book_id", "name", "readers", "chapter_reads"]
    assert _rows(books, cols) == _rows(report.top_books(spark, sf001), cols)

    providers = rep.where("section = 'provider'")
    expected = report.top_providers(spark, sf001).withColumn("item", F.coalesce("provider", F.lit("other")))
    cols = ["ds", "app_id", "rank", "item", "books", "readers", "chapter_reads"]
    assert _rows(providers, cols) == _rows(expected, cols)
    shares = ["book_share", "reader_share", "chapter_share"]
    named = providers.where("item <> 'other'").select("ds", "app_id", F.col("item").alias("provider"), *shares)
    expected_shares = report.provider_shares(spark, sf001).select("ds", "app_id", "provider", *shares)
    got = {tuple(r[:3]): tuple(r[3:]) for r in named.collect()}
    want = {tuple(r[:3]): tuple(r[3:]) for r in expected_shares.collect()}
    assert got.keys() <= want.keys()
    for key, values in got.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(values, want[key])), key


def test_reading_report_shares_add_up(spark, sf001):
    rep = report.reading_report(spark, sf001)
    band_totals = rep.where("section = 'band'").groupBy("ds", "app_id", "category").agg(F.sum("reader_share").alias("s"))
    assert band_totals.where(F.abs(F.col("s") - 100.0) > 1e-6).count() == 0
    provider_totals = rep.where("section = 'provider'").groupBy("ds", "app_id").agg(F.sum("book_share").alias("s"))
    assert provider_totals.where(F.abs(F.col("s") - 100.0) > 1e-6).count() == 0


def test_union_logs_repeats_a_day_listed_twice(spark, sf001):
    one = daily.union_logs(spark, sf001, days=["2025-03-01"]).count()
    two = daily.union_logs(spark, sf001, days=["2025-03-01", "2025-03-01", "2025-03-02"]).count()
    other = daily.union_logs(spark, sf001, days=["2025-03-02"]).count()
    assert one > 0 and two == 2 * one + other
