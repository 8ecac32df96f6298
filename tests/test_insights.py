"""Related books, periods, log alerts, paths to paid reading and the audience cube."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from chapterlens.operators import breaks, related, sequences
from chapterlens.operators.arrivals import log_day_alerts
from chapterlens.operators.returning import return_forecast
from chapterlens.plans import insights, insights_sql
from chapterlens.plans.daily_sql import BILLED_READS_SQL, VALID_READS_SQL
from chapterlens.sources.reader_days import ReaderDays
from chapterlens.sources.revisions import RevisedDays, day_digests
from chapterlens.tables import on_days
from tests.compare import assert_matches_sql, register_views, spark_rows

CASES = [
    (insights.also_read_books, insights_sql.ALSO_READ_BOOKS_SQL),
    (insights.period_readers, insights_sql.PERIOD_READERS_SQL),
    (insights.log_day_alerts, insights_sql.LOG_DAY_ALERTS_SQL),
    (insights.paid_after_free, insights_sql.PAID_AFTER_FREE_SQL),
    (insights.audience_cube, insights_sql.AUDIENCE_CUBE_SQL),
    (insights.reader_recommendations, insights_sql.READER_RECOMMENDATIONS_SQL),
    (insights.audience_overlap, insights_sql.AUDIENCE_OVERLAP_SQL),
    (insights.chapter_survival, insights_sql.CHAPTER_SURVIVAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, duck_sf001, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, sf001), duck_sf001, sql)
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def plain_related(pairs, k):
    """The most similar books of each book, from all pairs."""
    readers = {}
    for app, book, reader in pairs:
        readers.setdefault((app, book), set()).add(reader)
    rows = []
    for (app, book), own in readers.items():
        found = []
        for (other_app, other), others in readers.items():
            if app == other_app and book != other and own & others:
                found.append((-len(own & others) / len(own | others), -len(own & others), other))
        rows += [(app, book, rank, other, -common, -alike) for rank, (alike, common, other) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def test_related_books_with_busy_readers_and_popular_books(spark, monkeypatch):
    # Books with more than 30 readers are dealt over several tasks, and pairs are counted a few at a time.
    monkeypatch.setattr(related, "PART_READERS", 30)
    monkeypatch.setattr(related, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(related, "BLOCK_BOOKS", 4)
    pick = random.Random(4)
    pairs = {("a", f"i_{pick.randrange(12) ** 2}", f"r{pick.randrange(80)}") for _ in range(700)}
    pairs |= {(app, f"i_{n}", "busy") for n in range(150) for app in ("a", "b")}
    table = spark.createDataFrame(sorted(pairs), "app_id string, book_id string, reader_id string")
    assert sorted(map(tuple, related.related_books(table, 5).collect())) == plain_related(pairs, 5)
    assert related.related_books(table.limit(0)).count() == 0


def test_periods_are_answered_without_the_log_and_days_are_read_once(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/read_log.parquet")
    store = ReaderDays(spark, str(tmp_path / "days"))
    days = ["2025-03-01", "2025-03-02", "2025-03-03"]
    for upto in (1, 3):
        # Days that are stored already have no lines any more; they must not be read again.
        store.add_days(on_days(log, days[:upto]) if upto == 1 else on_days(log, days[1:]))
    numbers = [row.number for row in spark.read.parquet(str(tmp_path / "days" / "numbers")).collect()]
    assert len(set(numbers)) == len(numbers)
    periods = [(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in itertools.combinations_with_replacement(days, 2)]
    found = store.count(spark.createDataFrame(periods * 2, "first_day date, last_day date"))
    expected = insights.period_readers(spark, sf0001, [(str(a), str(b)) for a, b in periods])
    assert sorted(spark_rows(found)) == sorted(spark_rows(expected)) != []


def test_missing_and_partial_days_are_told_from_quiet_weekdays(spark):
    first = dt.date(2025, 1, 6)
    rows = []
    for n in range(35):
        lines = (20 if n % 7 < 5 else 4) + n % 3
        if n == 10:
            continue
        rows += [(first + dt.timedelta(n), str(i)) for i in range(3 if n == 17 else lines)] * 2
    log = spark.createDataFrame(rows, "ds date, line string")
    states = {(row.log, (row.ds - first).days): row.state for row in log_day_alerts({"read": log, "visit": log.limit(0)}).collect()}
    assert {n for (name, n), state in states.items() if name == "read" and state != "complete"} == {10, 17}
    assert states["read", 10] == "missing" and states["read", 17] == "partial"
    assert {state for (name, _), state in states.items() if name == "visit"} == {"missing"}
    assert log_day_alerts({"read": log.limit(0), "visit": log.limit(0)}).count() == 0


def test_book_sequences_match_sql_up_to_three_books(spark, sf001, duck_sf001):
    found = insights.book_sequences(spark, sf001).where("size(books) <= 3")
    assert_matches_sql(found, duck_sf001, insights_sql.SHORT_BOOK_SEQUENCES_SQL)


def test_book_sequences_skip_books_and_ignore_those_started_at_once(spark):
    orders = [["a", "b", "c", "d"], ["a", "x", "b", "c", "d"], ["b", "a", "c", "d"]]
    rows = [(f"r{i}", book, 10 * n + repeat) for i, order in enumerate(orders) for n, book in enumerate(order) for repeat in (0, 5)]
    rows += [("r9", book, 7) for book in "abcd"]
    reads = spark.createDataFrame(rows, "reader_id string, book_id string, read_ms bigint")
    found = {("".join(row.books), row.readers) for row in sequences.book_sequences(reads, 0.0, 2).collect()}
    expected = {}
    for order in orders:
        for size in (2, 3, 4, 5):
            for some in itertools.combinations(order, size):
                expected["".join(some)] = expected.get("".join(some), 0) + 1
    assert found == {(books, n) for books, n in expected.items() if n >= 2}
    assert sequences.book_sequences(reads.limit(0)).count() == 0


def test_reading_quantiles_are_within_half_a_percent(spark, sf001, duck_sf001):
    days = duck_sf001.sql(
        f"SELECT date_trunc('week', ds)::DATE AS week, app_id, count(DISTINCT (book_id, chapter)) AS n FROM ({VALID_READS_SQL}) "
        "WHERE app_id IN ('10001', '20001') GROUP BY ds, app_id, reader_id"
    ).fetchall()
    groups = {}
    for week, app, n in days:
        groups.setdefault((week, app), []).append(n)
    rows = insights.reading_quantiles(spark, sf001).collect()
    assert len(rows) == 5 * len(groups)
    for row in rows:
        values = groups[row.week, row.app_id]
        assert row.reader_days == len(values) and row.chapters in values
        assert sum(n < row.chapters for n in values) <= (row.percent + 0.5) / 100 * len(values)
        assert sum(n <= row.chapters for n in values) >= (row.percent - 0.5) / 100 * len(values)


def plain_stretches(values):
    """Steady stretches, by the rule as it is stated, with fractions."""
    n, total = len(values), sum(values)
    apart = [abs(sum(values[:k]) - Fraction(k * total, n)) for k in range(1, n)]
    variance = Fraction(sum(v * v for v in values), n) - Fraction(total, n) ** 2
    if apart and max(apart) ** 2 > Fraction(1358, 1000) ** 2 * variance * n:
        k = apart.index(max(apart)) + 1
        return plain_stretches(values[:k]) + [(start + k, end + k) for start, end in plain_stretches(values[k:])]
    return [(0, n)]


def test_value_breaks_equal_a_plain_restatement(spark, sf001, duck_sf001):
    pick = random.Random(2)
    for _ in range(300):
        values = [pick.randrange(4) + 9 * (i > pick.randrange(30)) for i in range(pick.randrange(1, 36))]
        assert sorted(breaks.steady_stretches(np.array(values))) == plain_stretches(values)
    worth = {}
    for book, app, day, value in duck_sf001.sql(
        f"SELECT book_id, app_id, ds, sum(CASE WHEN is_paid THEN 225 ELSE 25 END)::BIGINT FROM ({BILLED_READS_SQL}) WHERE book_id <> '' GROUP BY ALL"
    ).fetchall():
        worth.setdefault((book, app), {})[day] = value
    first = dt.date(2025, 3, 1)
    expected = set()
    for (book, app), days in worth.items():
        values = [days.get(first + dt.timedelta(n), 0) for n in range(35)]
        for start, end in plain_stretches(values):
            mean = round(sum(values[start:end]) / 10_000 / (end - start), 9)
            expected.add((book, app, first + dt.timedelta(start), first + dt.timedelta(end - 1), mean))
    rows = insights.value_breaks(spark, sf001).collect()
    assert {(*row[:4], round(row.daily_value, 9)) for row in rows} == expected and len(rows) == len(expected)


def test_changed_days_are_published_again_and_others_stay(spark, tmp_path):
    first, second = (dt.date(2025, 1, n) for n in (1, 2))
    reads = spark.createDataFrame([(first, "a"), (first, "a"), (second, "b")], "ds date, line string")
    table = RevisedDays(spark, str(tmp_path), "ds date, lines bigint")

    def run(log, delivery):
        return table.publish(day_digests(log, reads), lambda days: on_days(log, days).groupBy("ds").agg(F.count("*").alias("lines")), delivery)

    assert table.read().count() == 0
    assert run(reads.where("line = 'a'"), 1) == [str(first)]
    assert run(reads.orderBy("line", ascending=False), 2) == [str(second)]
    assert run(reads, 3) == []
    changed = reads.union(reads.where("line = 'a'").limit(1))

    def stopped(days):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.publish(day_digests(changed, reads), stopped, 4)
    assert sorted(map(tuple, table.read().select("ds", "lines", "delivery", "revision").collect())) == [(first, 2, 1, 1), (second, 1, 2, 1)]
    assert run(changed, 5) == [str(first)]
    assert sorted(map(tuple, table.read().select("ds", "lines", "delivery", "revision").collect())) == [(first, 3, 5, 2), (second, 1, 2, 1)]


def pairs_in_order(chances, returned):
    """Share of pairs of a returning and a lost reader in which the first has the higher chance; equal ones count half."""
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(chances, returned) if x for b, y in zip(chances, returned) if not y]
    return sum(pairs) / len(pairs)


def test_return_forecast_against_the_following_week(spark, data_root):
    folder = f"{data_root}/sf0.1"
    con = duckdb.connect()
    register_views(con, folder)
    reads = con.sql(f"SELECT DISTINCT app_id, reader_id, ds FROM ({VALID_READS_SQL}) WHERE app_id IN ('10001', '20001')").fetchall()
    cutoff = dt.date(2025, 3, 28)
    expected, back = {}, set()
    for app, reader, day in reads:
        if 0 <= (cutoff - day).days < 21:
            days, last = expected.get((app, reader), (0, day))
            expected[app, reader] = days + 1, max(last, day)
        elif 0 < (day - cutoff).days <= 7:
            back.add((app, reader))
    rows = insights.reader_return_forecast(spark, folder).collect()
    assert {(r.app_id, r.reader_id): (r.days_read, r.last_day) for r in rows} == expected and len(rows) == len(expected)
    for app in ("10001", "20001"):
        own = [r for r in rows if r.app_id == app]
        returned = [(app, r.reader_id) in back for r in own]
        chances = [r.return_probability for r in own]
        assert len(own) >= 1000 and 0 <= min(chances) and max(chances) <= 1
        assert pairs_in_order(chances, returned) >= pairs_in_order([r.days_read for r in own], returned) - 0.01
        assert abs(sum(chances) - sum(returned)) <= 0.05 * len(own)


def test_return_forecast_of_odd_logs(spark):
    day = dt.date(2025, 3, 28)
    rows = [("a", "r", day), ("a", "r", day), ("a", "s", day - dt.timedelta(20)), ("a", "t", day - dt.timedelta(21)), ("b", "r", day)]
    reads = spark.createDataFrame(rows, "app_id string, reader_id string, ds date")
    later = reads.union(spark.createDataFrame([("a", "s", day + dt.timedelta(1)), ("a", "new", day + dt.timedelta(1))], reads.schema))
    found = [sorted(map(tuple, return_forecast(table, day, ("a", "c")).collect())) for table in (reads, later)]
    assert found[0] == found[1]
    assert [row[:4] for row in found[0]] == [("a", "r", 1, day), ("a", "s", 1, day - dt.timedelta(20))]
    young = return_forecast(reads.where("ds = '2025-03-28'"), day, ("a",)).collect()
    assert [r.return_probability for r in young] == [0.5]
    assert return_forecast(reads.limit(0), day, ("a",)).count() == 0
