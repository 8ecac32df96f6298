"""Edge cases of the parsing and classification rules, bands, rankings and reruns."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from chapterlens.functions import classify
from chapterlens.functions.text import attribute_map, lenient_int, param_map, param_value
from chapterlens.operators import rankings
from chapterlens.operators.reads import select_event_fields
from chapterlens.sources.catalog import ingest_catalog


def test_parameter_bag_rules(spark):
    # Bags made up for the test: repeated key, bare key, second separator, padded key.
    bags = ["a\x031\x02a\x032", "b", "c\x031\x032", " d \x03v ", "e\x03", ""]
    df = spark.createDataFrame([(b,) for b in bags], "bag string")
    got = [r.m for r in df.select(param_map(F.col("bag")).alias("m")).collect()]
    assert got[0] == {"a": "2"}
    assert got[1] == {"b": ""}
    assert got[2] == {"c": "1"}
    assert got[3] == {"d": "v "}
    assert got[4] == {"e": ""}
    assert got[5] == {"": ""}


def test_array_and_regex_parameter_lookups_agree(spark, sf001):
    from chapterlens.tables import read_table
    from chapterlens.config import EVENT_KEYS

    log = read_table(spark, sf001, "read_log")
    fields = select_event_fields(log)
    bags = log.select("ds", F.split("line", "\x01", -1).alias("f")).where(F.size("f") >= 23)
    by_regex = bags.select("ds", *[param_value(F.col("f")[21], k).alias(k) for k in EVENT_KEYS])
    assert fields.exceptAll(by_regex).count() == 0
    assert by_regex.exceptAll(fields).count() == 0


def test_header_shadowed_by_parameter(spark):
    headers = ["h%d" % i for i in range(21)]
    # A line made up for the test whose bag repeats the header name 'os'.
    line = "\x01".join(headers + ["os\x03param-os\x02uid\x037", "2024-01-01 00:00:00"])
    df = spark.createDataFrame([(dt.date(2024, 1, 1), line)], "ds date, line string")
    row = select_event_fields(df, ["os", "type", "uid"]).first()
    assert (row.os, row.type, row.uid) == ("param-os", "h9", "7")


def test_line_width(spark):
    base = ["x"] * 21 + ["uid\x037", "t"]
    lines = ["", "\x01".join(base[:22]), "\x01".join(base), "\x01".join(base + ["extra"])]
    df = spark.createDataFrame([(dt.date(2024, 1, 1), line) for line in lines], "ds date, line string")
    assert [r.uid for r in select_event_fields(df, ["uid"]).collect()] == ["7", "7"]


def test_lenient_integers(spark):
    values = ["+7", "007", "-3", " 7", "1.5", "2147483648", "x", "", "７"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.i for r in df.select(lenient_int(F.col("v")).alias("i")).collect()] == [7, 7, -3, 0, 0, 0, 0, 0, 0]


def test_catalog_lines(spark):
    # Catalog lines made up for the test.
    lines = ["i_1", "i_2\tname\tA\tdangling", "i_3\tname\tA\t name \tB", "i_4\tname\tA", "i_4\tname\tB\tauthor\tC",
             "  \tname\tZ"]
    df = spark.createDataFrame([(dt.date(2024, 1, 1), line) for line in lines], "snapshot date, line string")
    rows = {r.book_id: r.attrs for r in ingest_catalog(df).collect()}
    assert rows == {"i_1": {}, "i_2": {"name": "A"}, "i_3": {"name": "B"}, "i_4": {"name": "B", "author": "C"}}
    assert df.select(attribute_map(F.split("line", "\t", -1)).alias("m")).count() == 6


FLAGS = ["", "no", "NO", "yes", "YES", " yes", "免费", "付费", "包月", "限免", "maybe", "免费(免费cp)"]
BOOK_TYPES = ["按章计费", "包月", "免费CP书", "赠书", "断更", "免费互联网书", "other"]
USER_TYPES = ["", "包月"]


def _expected_category(book, user, flag):
    base = {"": "free_provider", "免费": "free_provider", "付费": "paid", "包月": "subscription",
            "限免": "limited_free", "免费(免费cp)": "free_provider"}.get(flag)
    if base is None:
        base = "free_provider" if flag.lower() == "no" else "paid" if flag.lower() == "yes" else flag
    if book == "免费互联网书":
        return "web"
    if book == "包月" and user == "包月":
        return "subscription"
    if book in ("免费CP书", "赠书", "断更"):
        return "free_provider"
    if book == "包月" and base == "free_provider":
        return "free_subscription_book"
    if book == "按章计费" and base == "free_provider":
        return "free_preview"
    return base


def _expected_paid(book, user, flag):
    if user == "包月" and book == "包月":
        return True
    return (flag.lower() == "yes" or flag in ("付费", "包月")) and book not in ("免费CP书", "赠书", "断更")


def test_classifiers_over_every_combination(spark):
    combos = list(itertools.product(BOOK_TYPES, USER_TYPES, FLAGS))
    df = spark.createDataFrame(combos, "booktype string, usertype string, flag string")
    rows = df.select(
        "booktype", "usertype", "flag",
        classify.category(F.col("booktype"), F.col("usertype"), F.col("flag")).alias("category"),
        classify.is_paid(F.col("booktype"), F.col("usertype"), F.col("flag")).alias("is_paid"),
    ).collect()
    for r in rows:
        assert r.category == _expected_category(r.booktype, r.usertype, r.flag), tuple(r)
        assert r.is_paid == _expected_paid(r.booktype, r.usertype, r.flag), tuple(r)
    web_paid = [r for r in rows if r.booktype == "免费互联网书" and r.flag == "yes"]
    assert all(r.category == "web" and r.is_paid for r in web_paid)


def test_band_edges(spark):
    readers = [1, 10, 11, 100, 101, 1000, 1001, 10000, 10001]
    stats = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "10001", "paid", f"i_{n}", n, n) for n in readers],
        "ds date, app_id string, category string, book_id string, readers bigint, chapter_reads bigint",
    )
    bands = {r.band: r.books for r in rankings.audience_bands(stats).collect()}
    assert bands == {1: 2, 2: 2, 3: 2, 4: 2, 5: 1}
    empty = rankings.band_shares(rankings.audience_bands(stats.where("readers > 100000"))).count()
    assert empty == 0


@pytest.mark.parametrize("providers,other_books", [(9, 0), (10, 1), (11, 2)])
def test_other_provider_row(spark, providers, other_books):
    stats = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "10001", f"p{i:02d}", 1, 100 - i, 1) for i in range(providers)],
        "ds date, app_id string, provider string, books bigint, readers bigint, chapter_reads bigint",
    )
    rows = rankings.top_providers(stats).orderBy("rank").collect()
    other = rows[-1]
    assert other.is_other and other.provider is None and other["rank"] == min(providers, 9) + 1
    assert other.books == other_books


def test_daily_read_job_skips_a_completed_day(spark, sf001):
    from chapterlens.plans import jobs

    out = tempfile.mkdtemp(prefix="daily-") + "/d"
    first = sorted(map(tuple, jobs.daily_read_job(spark, sf001, day="2025-04-04", out=out).collect()))
    second = sorted(map(tuple, jobs.daily_read_job(spark, sf001, day="2025-04-04", out=out).collect()))
    assert first == second
    for table in ("app_totals", "category_totals", "daily_active_users", "book_detail"):
        days = {r.ds for r in spark.read.parquet(f"{out}/{table}").select("ds").distinct().collect()}
        assert days == {dt.date(2025, 4, 4)}


def test_snapshot_choice_uses_the_newest_on_or_before_the_day(spark):
    from chapterlens.sources.catalog import snapshot_in_force, snapshot_on, snapshots_in_force

    d = dt.date
    dates = [d(2023, 12, 20), d(2024, 1, 10), d(2024, 1, 20), d(2024, 2, 5)]
    assert snapshot_on(dates, d(2024, 1, 5)) == d(2023, 12, 20)
    assert snapshot_on(dates, d(2023, 12, 1)) is None
    assert snapshots_in_force(dates, d(2024, 1, 5), d(2024, 1, 25)) == [d(2023, 12, 20), d(2024, 1, 10), d(2024, 1, 20)]
    days = [d(2023, 12, 1), d(2024, 1, 5), d(2024, 1, 10), d(2024, 1, 31)]
    df = spark.createDataFrame([(x,) for x in days], "ds date")
    used = snapshots_in_force(dates, min(days), max(days))
    got_all = [r.s for r in df.select(snapshot_in_force(F.col("ds"), dates).alias("s")).orderBy("ds").collect()]
    got_used = [r.s for r in df.select(snapshot_in_force(F.col("ds"), used).alias("s")).orderBy("ds").collect()]
    assert got_all == got_used == [None, d(2023, 12, 20), d(2024, 1, 10), d(2024, 1, 20)]
