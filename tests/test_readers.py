"""Sessions, persons, conversion, progress and catalog history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chapterlens.operators.persons import link_readers
from chapterlens.operators.sessions import reading_sessions
from chapterlens.plans import readers
from chapterlens.sources.catalog import catalog_history
from chapterlens.streaming.progress import ProgressTable
from tests.compare import spark_rows


def test_sessions_cross_midnight_and_keep_exact_gaps(spark):
    minute, midnight = 60_000, 86_400_000
    times = [midnight - 40 * minute, midnight - 10 * minute, midnight + 20 * minute, midnight + 50 * minute + 1, 3 * midnight]
    rows = [("10001", "reader", f"i_{n % 2}", n, time) for n, time in enumerate(times)]
    reads = spark.createDataFrame(rows + rows[:2], "app_id string, reader_id string, book_id string, chapter int, read_ms bigint")
    assert sorted(spark_rows(reading_sessions(reads))) == [
        ("10001", "reader", times[0], times[2], 2, 3),
        ("10001", "reader", times[3], times[3], 1, 1),
        ("10001", "reader", times[4], times[4], 1, 1),
    ]


def persons_by_search(pairs):
    """Identifiers with the least one that can be reached, by walking all links."""
    near = {}
    for uid, device in pairs:
        ids = [f"account:{uid}"] * (uid not in ("", "-1", "0")) + [f"device:{device}"] * (device != "")
        for one in ids:
            near.setdefault(one, set()).update(ids)
    result = set()
    for one in near:
        reached, to_visit = {one}, [one]
        while to_visit:
            new = near[to_visit.pop()] - reached
            reached |= new
            to_visit += new
        result.add((one, min(reached), len(reached)))
    return result


def test_long_chains_and_shared_devices_are_one_person(spark):
    chain = [(f"u{(n * 7) % 60:02}", f"d{(n * 11 + step) % 60:02}") for n in range(59) for step in (0, 11)]
    shared = [(f"s{n}", "shared") for n in range(50)]
    pairs = chain + shared + [("-1", "alone"), ("only", ""), ("0", ""), (" only", ""), ("", "D00")] + shared[:3]
    found = spark_rows(link_readers(spark.createDataFrame(pairs, "uid string, appudid string")))
    assert len(found) == len(set(found))
    assert set(found) == persons_by_search(pairs)


def test_persons_of_the_log_match_a_search(spark, sf0001):
    from chapterlens.plans.daily import select_event_fields

    pairs = [tuple(r) for r in select_event_fields(spark, sf0001).select("uid", "appudid").collect()]
    assert set(spark_rows(readers.link_readers(spark, sf0001))) == persons_by_search(pairs)


def test_books_that_leave_or_change_back_get_new_periods(spark):
    days = [dt.date(2025, 1, d) for d in (1, 5, 9, 20)]
    lines = [
        *[(day, "i_1\tname\tSame") for day in days],
        *[(day, f"i_2\tname\t{name}") for day, name in zip(days, ("Old", "New", "Old", "Old"))],
        (days[0], "i_3\tname\tGone"), (days[2], "i_3\tname\tGone"),
        (days[1], "i_4\tname\tTie\tci\t1"), (days[1], "i_4\tname\tTie\tby\t2"),
    ]
    history = catalog_history(spark.createDataFrame(lines, "snapshot date, line string"))

    def day(n):
        return f"2025-01-{n:02}"

    assert sorted(spark_rows(history.select("book_id", "valid_from", "valid_to", "name", "by")), key=str) == [
        ("i_1", day(1), None, "Same", ""),
        ("i_2", day(1), day(4), "Old", ""), ("i_2", day(5), day(8), "New", ""), ("i_2", day(9), None, "Old", ""),
        ("i_3", day(1), day(4), "Gone", ""), ("i_3", day(9), day(19), "Gone", ""),
        ("i_4", day(5), day(8), "Tie", "2"),
    ]


def test_progress_survives_replays_merges_and_late_reads(spark, tmp_path):
    batches = [[(100, 5)], [(50, 9)], [(100, 7), (90, 8)], [(200, -1)], [(150, 3)]]
    table = ProgressTable(spark, str(tmp_path), merge_every=2)
    for number, reads in enumerate(batches):
        rows = spark.createDataFrame([("a", "r", "b", *r) for r in reads], "app_id string, reader_id string, book_id string, read_ms bigint, chapter int")
        table(rows, number)
        table(rows, number)
    assert spark_rows(table.read()) == [("a", "r", "b", 200, -1, 9)]
    assert spark_rows(ProgressTable(spark, str(tmp_path)).read()) == [("a", "r", "b", 200, -1, 9)]
