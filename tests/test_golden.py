"""The hand-worked golden day: summary, categories, areas, providers and book values."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from chapterlens.plans import daily, report
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="golden-"))


def test_daily_summary(spark, golden):
    rows = {r["app_id"]: r for r in daily.daily_summary(spark, golden).collect()}
    a = rows["10001"]
    assert (a.books, a.readers, a.chapter_reads, a.dau, a.revenue, a.per_user) == (4, 3, 7, 3, 17, Decimal("5.667"))
    b = rows["20001"]
    assert (b.books, b.readers, b.chapter_reads, b.dau, b.revenue, b.per_user) == (1, 1, 1, 1, 1, Decimal("1.000"))
    c = rows["20001_1"]
    assert (c.books, c.readers, c.chapter_reads, c.dau, c.revenue, c.per_user) == (1, 1, 1, None, None, None)


def test_category_counts_and_revenue_parts(spark, golden):
    cats = {r["category"]: (r.books, r.readers, r.chapter_reads)
            for r in daily.category_totals(spark, golden).where("app_id = '10001'").collect()}
    assert cats.pop("paid") == (1, 2, 2)
    assert "limited_free" not in cats
    assert set(cats) == {"subscription", "free_provider", "free_subscription_book", "free_preview", "web"}
    assert all(v == (1, 1, 1) for v in cats.values())
    rev = daily.daily_revenue(spark, golden).where("app_id = '10001'").first()
    assert (rev.ad_value, rev.paid_value, rev.revenue) == (2, 15, 17)


def test_book_areas(spark, golden):
    areas = {r.book_id: list(r.areas) for r in report.book_areas(spark, golden).collect()}
    assert areas == {"i_1": [2, 10], "i_2": [], "i_3": [3], "i_4": [3]}


def test_provider_ranking_counts_pairs_once_across_books(spark, golden):
    rows = report.top_providers(spark, golden).where("app_id = '10001'").orderBy("rank").collect()
    assert [(r["rank"], r.provider, r.is_other, r.books, r.readers, r.chapter_reads) for r in rows] == [
        (1, "P1", False, 2, 3, 4),
        (2, "777", False, 1, 1, 1),
        (3, None, True, 0, 0, 0),
    ]
