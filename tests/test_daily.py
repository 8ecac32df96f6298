"""Daily audience and revenue queries against their reference SQL."""

from __future__ import annotations

import pytest

from chapterlens.plans import daily, daily_sql
from tests.compare import assert_matches_sql

CASES = [
    ("daily_active_users", daily_sql.DAILY_ACTIVE_USERS_SQL),
    ("app_totals", daily_sql.APP_TOTALS_SQL),
    ("category_totals", daily_sql.CATEGORY_TOTALS_SQL),
    ("daily_revenue", daily_sql.DAILY_REVENUE_SQL),
    ("revenue_per_dau", daily_sql.REVENUE_PER_DAU_SQL),
    ("daily_summary", daily_sql.DAILY_SUMMARY_SQL),
    ("valid_reads", daily_sql.VALID_READS_SQL),
    ("valid_visits", daily_sql.VALID_VISITS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_daily_query_matches_sql(spark, sf001, duck_sf001, name, sql):
    assert_matches_sql(getattr(daily, name)(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_daily_query_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_matches_sql(getattr(daily, name)(spark, odd_dir), duck_odd, sql)
