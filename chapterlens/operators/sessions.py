"""Reading sessions: runs of chapter reads without a long pause.

A reader's time line is cut into days, so that even a reader with a large share
of all reads is spread over many tasks.  Sessions are found within each day first.
One small row per reader and day then tells which session of an earlier day the
first reads of a day continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
READER = ("app_id", "reader_id")


def reading_sessions(timed_reads: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session with its first and last time, books and chapter reads.

    A read more than ``gap_minutes`` after the reader's previous one in the same
    app starts a new session.
    """
    gap = gap_minutes * 60_000
    reads = timed_reads.select(*READER, "book_id", "chapter", "read_ms").distinct()
    in_day = Window.partitionBy(*READER, "day").orderBy("read_ms")
    previous = F.lag("read_ms").over(in_day)
    marked = (
        reads.withColumn("day", F.floor(F.col("read_ms") / DAY_MS))
        .withColumn("start", F.when(F.col("read_ms") - previous > gap, F.col("read_ms")))
        .withColumn("started_ms", F.max("start").over(in_day))
    )

    by_day = Window.partitionBy(*READER).orderBy("day")
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = marked.groupBy(*READER, "day").agg(
        F.min("read_ms").alias("first_ms"), F.max("read_ms").alias("last_ms"), F.max("start").alias("last_start")
    )
    last_before = F.lag("last_ms").over(by_day)
    carried = (
        days.withColumn("opening", F.when(last_before.isNull() | (F.col("first_ms") - last_before > gap), F.col("first_ms")))
        .withColumn("latest", F.coalesce("last_start", "opening"))
        .select(*READER, "day", F.coalesce("opening", F.max("latest").over(earlier_days)).alias("carried_ms"))
    )
    return (
        marked.join(carried, [*READER, "day"])
        .groupBy(*READER, F.coalesce("started_ms", "carried_ms").alias("started_ms"))
        .agg(
            F.max("read_ms").alias("ended_ms"),
            F.count_distinct("book_id").alias("books"),
            F.count_distinct("book_id", "chapter").alias("chapter_reads"),
        )
        .select(*READER, "started_ms", "ended_ms", "books", "chapter_reads")
    )
