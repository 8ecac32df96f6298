"""Approximate counts stay within their error bounds; catalog parsing matches its SQL."""

from __future__ import annotations

import pytest

from chapterlens.plans import checks, daily, report, report_sql
from tests.compare import assert_matches_sql

KEYED = [
    ("approx_daily_active_users", checks.approx_daily_active_users, daily.daily_active_users,
     ["ds", "app_id"], ["dau"], 0.05),
    ("approx_category_totals", checks.approx_category_totals, daily.category_totals,
     ["ds", "app_id", "category"], ["books", "readers", "chapter_reads"], 0.05),
    ("approx_provider_stats", checks.approx_provider_stats, report.provider_stats,
     ["ds", "app_id", "provider"], ["books", "readers", "chapter_reads"], 0.05),
]


@pytest.mark.parametrize("name,approx,exact,keys,measures,bound", KEYED, ids=[k[0] for k in KEYED])
def test_approximate_counts_within_bound(spark, sf001, name, approx, exact, keys, measures, bound):
    a = {tuple(r[k] for k in keys): r for r in approx(spark, sf001).collect()}
    e = {tuple(r[k] for k in keys): r for r in exact(spark, sf001).collect()}
    assert a.keys() == e.keys()
    for key, row in e.items():
        for m in measures:
            exact_value, approx_value = row[m], a[key][m]
            assert abs(approx_value - exact_value) <= bound * exact_value, (name, key, m)
            if exact_value in (0, 1):
                assert approx_value == exact_value


def test_approx_period_readers_within_two_percent(spark, sf001):
    from pyspark.sql import functions as F

    exact = (
        daily.valid_reads(spark, sf001)
        .groupBy("app_id")
        .agg(F.count_distinct("reader_id").alias("readers"), F.count_distinct("book_id").alias("books"))
        .collect()
    )
    approx = {r["app_id"]: r for r in checks.approx_period_readers(spark, sf001).collect()}
    assert {r["app_id"] for r in exact} == set(approx)
    for r in exact:
        for m in ("readers", "books"):
            assert abs(approx[r["app_id"]][m] - r[m]) <= 0.02 * r[m]


def test_ingest_catalog_matches_sql(spark, sf001, duck_sf001):
    assert_matches_sql(report.ingest_catalog(spark, sf001), duck_sf001, report_sql.INGEST_CATALOG_SQL)


def test_ingest_catalog_matches_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_matches_sql(report.ingest_catalog(spark, odd_dir), duck_odd, report_sql.INGEST_CATALOG_SQL)
