"""Catalog and reading-report queries against their reference SQL."""

from __future__ import annotations

import pytest

from chapterlens.plans import report, report_sql
from tests.compare import assert_matches_sql

CASES = [
    ("select_book_attrs", report_sql.BOOK_ATTRS_SQL),
    ("name_providers", report_sql.NAMED_BOOKS_SQL),
    ("latest_snapshot", report_sql.LATEST_SNAPSHOT_SQL),
    ("catalog_by_app", report_sql.CATALOG_BY_APP_SQL),
    ("enrich_reads", report_sql.ENRICHED_READS_SQL),
    ("book_areas", report_sql.BOOK_AREAS_SQL),
    ("book_stats", report_sql.BOOK_STATS_SQL),
    ("audience_bands", report_sql.AUDIENCE_BANDS_SQL),
    ("band_shares", report_sql.BAND_SHARES_SQL),
    ("order_bands", report_sql.ORDER_BANDS_SQL),
    ("provider_stats", report_sql.PROVIDER_STATS_SQL),
    ("provider_shares", report_sql.PROVIDER_SHARES_SQL),
    ("top_books", report_sql.TOP_BOOKS_SQL),
    ("top_providers", report_sql.TOP_PROVIDERS_SQL),
    ("book_read_sets", report_sql.BOOK_READ_SETS_SQL),
    ("book_detail", report_sql.BOOK_DETAIL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_query_matches_sql(spark, sf001, duck_sf001, name, sql):
    assert_matches_sql(getattr(report, name)(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_query_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_matches_sql(getattr(report, name)(spark, odd_dir), duck_odd, sql)
