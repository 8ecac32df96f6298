"""The nightly report and reports over a range of days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chapterlens.plans import daily, nightly, report
from tests.compare import assert_same_rows, spark_rows

DAY = "2025-04-03"
MEASURES = ["books", "readers", "chapter_reads"]


def same(actual, expected, columns):
    assert_same_rows(spark_rows(actual.select(*columns)), spark_rows(expected.select(*columns)))


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("nightly"))
    return out, nightly.nightly_report_job(spark, sf001, DAY, out)


def test_every_band_and_the_other_row_exist(stored):
    counts = {(r[0], r[1]): r[2] for r in stored[1].groupBy("section", "app_id").count().collect()}
    assert counts["band", "10001"] == counts["band", "20001"] == 35
    assert stored[1].where("section = 'provider' AND provider IS NULL").count() == 2


def test_a_rerun_replaces_only_its_day(spark, sf001, stored):
    out, first = stored
    before = spark_rows(first)
    nightly.nightly_report_job(spark, sf001, "2025-04-04", out)
    again = nightly.nightly_report_job(spark, sf001, DAY, out)
    assert_same_rows(spark_rows(again), before)
    assert spark.read.parquet(f"{out}/report").select("report_day").distinct().count() == 2


def test_a_report_of_one_day_equals_that_day_of_the_whole(spark, sf001):
    day = F.col("ds") == F.lit(DAY).cast("date")
    for query in (report.reading_report, daily.daily_summary, report.top_books):
        one = query(spark, sf001, start=DAY, end=DAY)
        assert_same_rows(spark_rows(one), spark_rows(query(spark, sf001).where(day)))
    plan = daily.daily_summary(spark, sf001, start=DAY, end=DAY)._jdf.queryExecution().sparkPlan().toString()
    assert f"GreaterThanOrEqual(ds,{DAY})" in plan and f"LessThanOrEqual(ds,{DAY})" in plan
