"""Row-level, exchange, job and streaming queries against their reference SQL."""

from __future__ import annotations

import pytest

from chapterlens.plans import daily, exchange
from chapterlens.streaming import queries as streaming
from tests.compare import assert_matches_sql


def test_reader_retention_matches_sql(spark, sf001, duck_sf001):
    from chapterlens.plans.daily_sql import READER_RETENTION_SQL

    assert_matches_sql(daily.reader_retention(spark, sf001), duck_sf001, READER_RETENTION_SQL)


def test_ingest_read_log_is_stored_by_day(spark, sf0001, tmp_path):
    out = str(tmp_path / "parsed")
    rows = daily.ingest_read_log(spark, sf0001, out=out)
    days = {p.name for p in (tmp_path / "parsed").iterdir() if p.name.startswith("ds=")}
    assert len(days) == rows.select("ds").distinct().count() > 0


def test_lines_of_a_day_are_brought_together_before_they_are_stored(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/read_log.parquet")
    lines.repartition(5, "line").write.parquet(str(tmp_path / "read_log.parquet"))
    rows = daily.ingest_read_log(spark, str(tmp_path), out=str(tmp_path / "parsed"))
    files = [len(list(day.glob("*.parquet"))) for day in (tmp_path / "parsed").glob("ds=*")]
    assert files == [1] * rows.select("ds").distinct().count()


def test_book_completion_matches_sql(spark, sf001, duck_sf001):
    from chapterlens.plans.daily_sql import BOOK_COMPLETION_SQL

    assert_matches_sql(daily.book_completion(spark, sf001), duck_sf001, BOOK_COMPLETION_SQL)


def test_book_completion_on_odd_rows(spark, odd_dir, duck_odd):
    from chapterlens.plans.daily_sql import BOOK_COMPLETION_SQL

    assert_matches_sql(daily.book_completion(spark, odd_dir), duck_odd, BOOK_COMPLETION_SQL)


def test_weekly_active_users_matches_sql(spark, sf001, duck_sf001, odd_dir, duck_odd):
    from chapterlens.plans.daily_sql import WEEKLY_ACTIVE_USERS_SQL

    assert_matches_sql(daily.weekly_active_users(spark, sf001), duck_sf001, WEEKLY_ACTIVE_USERS_SQL)
    assert_matches_sql(daily.weekly_active_users(spark, odd_dir), duck_odd, WEEKLY_ACTIVE_USERS_SQL)
