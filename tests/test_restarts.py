"""Jobs that are stopped, run too early or meet extreme values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from chapterlens.plans import checks, daily, jobs
from chapterlens.sources.history_store import HistoryStore
from tests.golden import write_golden

TABLES = ("read_log", "visit_log", "book_catalog", "provider_names", "app_keys", "app_labels")


@pytest.fixture(scope="module")
def one_day(spark, tmp_path_factory):
    """A data folder whose log holds 2024-01-30 only."""
    return write_golden(spark, str(tmp_path_factory.mktemp("one-day")))


@pytest.fixture(scope="module")
def next_day(spark, one_day, tmp_path_factory):
    """The same lines, arrived a day later."""
    folder = str(tmp_path_factory.mktemp("next-day"))
    for name in TABLES:
        table = spark.read.parquet(f"{one_day}/{name}.parquet")
        table = table.withColumn("ds", F.date_add("ds", 1)) if "ds" in table.columns else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_day_is_published_once_its_log_has_arrived(spark, one_day, next_day, tmp_path):
    out = str(tmp_path / "published")
    assert jobs.publish_days(spark, one_day, ["2024-01-31"], out).count() == 0
    published = jobs.publish_days(spark, next_day, ["2024-01-31"], out)
    expected = daily.daily_summary(spark, next_day).select(published.columns)
    assert sorted(published.collect()) == sorted(expected.collect()) != []


@pytest.fixture()
def late_visits(spark, one_day, tmp_path):
    """The folder of one day before its visits arrive."""
    for name in TABLES:
        table = spark.read.parquet(f"{one_day}/{name}.parquet")
        (table.limit(0) if name == "visit_log" else table).write.parquet(str(tmp_path / "early" / f"{name}.parquet"))
    return str(tmp_path / "early")


@pytest.mark.parametrize("job", [lambda *args: jobs.publish_days(args[0], args[1], ["2024-01-30"], args[2]), lambda *args: jobs.daily_read_job(*args[:2], out=args[2])])
def test_a_day_stays_open_until_its_visits_arrive(spark, one_day, late_visits, tmp_path, job):
    out = str(tmp_path / "out")
    early = job(spark, late_visits, out).collect()
    rows = job(spark, one_day, out)
    expected = daily.daily_summary(spark, one_day).select(rows.columns)
    assert {row.dau for row in early if row.app_id == "10001"} == {0}
    assert sorted(rows.collect()) == sorted(expected.collect()) != sorted(early)
    assert sorted(job(spark, late_visits, out).collect()) == sorted(expected.collect())


def test_a_window_with_a_gap_is_computed_again(spark, one_day, next_day, tmp_path):
    both = str(tmp_path / "both")
    for name in TABLES:
        tables = [spark.read.parquet(f"{folder}/{name}.parquet") for folder in (one_day, next_day)]
        (tables[0].union(tables[1]) if name == "read_log" else tables[0]).write.parquet(f"{both}/{name}.parquet")
    out, window = str(tmp_path / "value"), {"end": "2024-01-31", "days": 2}
    with_gap = jobs.book_value_job(spark, next_day, **window, allow_missing=True, out=out).collect()
    whole = sorted(jobs.book_value_job(spark, both, **window, out=out).collect())
    assert whole == sorted(jobs.book_value_job(spark, both, **window).collect()) != sorted(with_gap)


def test_a_day_without_reads_or_visits_has_headline_rows(spark, one_day, tmp_path):
    rows = jobs.daily_read_job(spark, one_day, "2024-02-05", str(tmp_path / "daily")).collect()
    assert sorted((r.app_id, r.books, r.readers, r.chapter_reads, r.dau) for r in rows) == [
        ("10001", 0, 0, 0, 0), ("20001", 0, 0, 0, 0), ("20001_1", 0, 0, 0, None)
    ]


def test_a_seed_stopped_half_way_is_completed(spark, tmp_path):
    history = spark.createDataFrame(
        [("1-1-20240101", 1, 1, "5", 20240101), ("1-1-20240102", 1, 1, "6", 20240102)],
        "id string, app int, value_type int, value string, time_stamp int",
    )
    nothing, part = str(tmp_path / "nothing"), str(tmp_path / "part")
    os.makedirs(f"{nothing}/_temporary/0")
    history.limit(1).write.parquet(part)
    for path in (nothing, part, str(tmp_path / "new")):
        store = HistoryStore(spark, path)
        store.seed(history)
        store.seed(history)
        assert sorted(store.read().collect()) == sorted(history.collect())


def test_approximate_users_count_an_empty_device(spark, sf0001):
    exact = {(r.ds, r.app_id): r.dau for r in daily.daily_active_users(spark, sf0001).collect()}
    rough = {(r.ds, r.app_id): r.dau for r in checks.approx_daily_active_users(spark, sf0001).collect()}
    assert exact.keys() == rough.keys()
    assert all(abs(rough[key] - n) <= 0.05 * n for key, n in exact.items())
