"""Physical plans: no Python in the hot path, filters reach the scan, bounded windows."""

from __future__ import annotations

import pytest

from chapterlens.plans import checks, daily, jobs, report

BATCH_QUERIES = [
    daily.normalize_reads, daily.valid_reads, daily.daily_active_users, daily.app_totals, daily.category_totals,
    daily.daily_summary, daily.category_revenue_share, report.enrich_reads, report.book_stats, report.provider_stats,
    report.top_books, report.top_providers, report.band_shares, report.book_detail,
    
    checks.read_log_validation, checks.uncatalogued_reads, checks.late_reads, checks.approx_category_totals,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_no_python_evaluation(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_every_window_is_partitioned(spark, sf0001, fn):
    df = fn(spark, sf0001)
    windows = [line for line in _plan(df).splitlines() if "Window [" in line and "WindowGroupLimit" not in line]
    for line in windows:
        # A window line is "Window [functions], [partition keys], [ordering]".
        assert "], [], [" not in line, line


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = daily.daily_active_users(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<ds:date,line:string>" in plan
    assert "ReadSchema: struct<app_key:string,app_id:string>" in plan


def test_published_job_writes_nothing_twice(spark, sf0001, tmp_path):
    out = str(tmp_path / "pub")
    jobs.publish_days(spark, sf0001, days=["2025-04-04"], out=out)
    files = sorted(p.name for p in (tmp_path / "pub" / "daily_summary").rglob("*.parquet"))
    jobs.publish_days(spark, sf0001, days=["2025-04-04"], out=out)
    assert sorted(p.name for p in (tmp_path / "pub" / "daily_summary").rglob("*.parquet")) == files
