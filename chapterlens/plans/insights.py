"""Queries about readers and their taste over a data folder: related books, periods, levels and paths to paid reading."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES
from chapterlens.operators import arrivals, breaks, cube, first_paid, intensity, overlap, recommend, related, returning, sequences, survival
from chapterlens.operators.reads import classify_billing, reads_from_log, timed_valid_reads, valid_classified_reads
from chapterlens.plans import report
from chapterlens.sources.reader_days import ReaderDays
from chapterlens.tables import in_days, read_table
from chapterlens.workspace import materialize, run_folder


def _in_reading_apps(reads: DataFrame) -> DataFrame:
    return reads.where(F.col("app_id").isin(*DEFAULT_RULES.reading_apps))


def _readers_of_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct readers of each book in the reading apps, stored."""
    reads = _in_reading_apps(valid_classified_reads(read_table(spark, data_dir, "read_log")))
    return materialize(reads.select("app_id", "book_id", "reader_id").distinct(), "readers-of-books")


def also_read_books(spark: SparkSession, data_dir: str, k: int = 10, as_of: str | None = None) -> DataFrame:
    """For each catalogued book, the ``k`` books of its app whose readers overlap most with its own."""
    return _also_read(_readers_of_books(spark, data_dir), materialize(report.latest_snapshot(spark, data_dir, as_of), "catalog"), k)


def _also_read(readers: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    pairs = readers.join(books.select("book_id"), "book_id", "left_semi")
    names = books.select(F.col("book_id").alias("other_book_id"), F.col("name").alias("other_name"), F.col("author").alias("other_author"))
    return related.related_books(pairs, k).join(names, "other_book_id").select(
        "app_id", "book_id", "rank", "other_book_id", "other_name", "other_author", "common_readers", "similarity"
    )


def period_readers(
    spark: SparkSession, data_dir: str, periods: Iterable[tuple[str, str]] | None = None, root: str | None = None
) -> DataFrame:
    """Exact readers and paying readers per app of periods, from what each day has stored under ``root``.

    ``periods`` are pairs of first and last day; the default is the 7 and the 30
    days that end on each day of the log, as far as the log goes back.
    """
    read_log = read_table(spark, data_dir, "read_log")
    store = ReaderDays(spark, root or run_folder(spark, "reader_days"))
    store.add_days(read_log)
    if periods is None:
        days = sorted(row.ds for row in read_log.select("ds").distinct().collect())
        starts = [(day - dt.timedelta(length - 1), day) for day in days for length in (7, 30)]
        chosen = [period for period in starts if period[0] >= days[0]]
    else:
        chosen = [tuple(map(dt.date.fromisoformat, period)) for period in periods]
    return store.count(spark.createDataFrame(chosen, "first_day date, last_day date"))


def log_day_alerts(spark: SparkSession, data_dir: str, limit: float = 5) -> DataFrame:
    """Days whose read or visit log is missing or has only partly arrived."""
    return arrivals.log_day_alerts({log: read_table(spark, data_dir, f"{log}_log") for log in ("read", "visit")}, limit)


def paid_after_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each reader last read for free before first reading something that earns money."""
    return first_paid.paid_after_free(timed_valid_reads(read_table(spark, data_dir, "read_log"), keep=("category",)))


def audience_cube(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Books, readers and chapter reads of a period at every level of app, category, provider and area."""
    reads = report.enrich_reads(spark, data_dir, first, last).select(*cube.LEVELS, "book_id", "reader_id", "chapter").distinct()
    return cube.audience_cube(materialize(reads, "period-reads"))


def reader_recommendations(spark: SparkSession, data_dir: str, k: int = 10, as_of: str | None = None) -> DataFrame:
    """For each reader of the reading apps, the ``k`` unread books that fit their books best."""
    readers = _readers_of_books(spark, data_dir)
    books = materialize(report.latest_snapshot(spark, data_dir, as_of), "catalog")
    offers = recommend.reader_recommendations(readers, materialize(_also_read(readers, books), "also-read"), k)
    return offers.join(books.select("book_id", "name", "author"), "book_id").select(
        "app_id", "reader_id", "rank", "book_id", "name", "author", "score", "because_of"
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers of each pair of providers of a reading app, and how many they share."""
    return overlap.audience_overlap(report.enrich_reads(spark, data_dir))


def reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapters that light, typical and heavy readers read in a day, per week and reading app."""
    return intensity.reading_quantiles(_in_reading_apps(valid_classified_reads(read_table(spark, data_dir, "read_log"))))


def chapter_survival(spark: SparkSession, data_dir: str, idle_days: int = 7) -> DataFrame:
    """The share of each book's readers who read on past each chapter; who read lately has not stopped."""
    read_log = read_table(spark, data_dir, "read_log")
    progress = timed_valid_reads(read_log).groupBy("app_id", "reader_id", "book_id").agg(
        F.max("read_ms").alias("last_read_ms"), F.max("chapter").alias("furthest_chapter")
    )
    last = read_log.agg(F.max("ds")).first()[0] or dt.date(1970, 1, 1)
    idle_since = ((last - dt.date(1970, 1, 1)).days - idle_days) * 86_400_000
    return survival.chapter_survival(progress, F.col("last_read_ms") < idle_since)


def value_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days in which a book earned steadily, with its mean value a day."""
    read_log = read_table(spark, data_dir, "read_log")
    first, last = read_log.agg(F.min("ds"), F.max("ds")).first()
    epoch = dt.date(1970, 1, 1)
    return breaks.value_breaks(classify_billing(reads_from_log(read_log)), first or epoch, last or epoch)


def book_sequences(spark: SparkSession, data_dir: str, min_share: float = 0.002, min_readers: int = 10) -> DataFrame:
    """Sequences of books that many readers of a reading app took up one after another."""
    reads = materialize(timed_valid_reads(read_table(spark, data_dir, "read_log")).select("app_id", "reader_id", "book_id", "read_ms"), "starts")
    found = [
        sequences.book_sequences(reads.where(F.col("app_id") == app), min_share, min_readers).select(F.lit(app).alias("app_id"), "books", "readers")
        for app in DEFAULT_RULES.reading_apps
    ]
    return reduce(DataFrame.union, found)


def reader_return_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-28") -> DataFrame:
    """How likely each reader of the three weeks up to ``cutoff`` is to read again in the week after it."""
    reads = valid_classified_reads(in_days(read_table(spark, data_dir, "read_log"), end=cutoff))
    return returning.return_forecast(reads, dt.date.fromisoformat(cutoff), DEFAULT_RULES.reading_apps)
