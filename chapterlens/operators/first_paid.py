"""What readers last read for free before they first read something that earns money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READER = ("app_id", "reader_id")
PAYING = ("paid", "subscription")
FREE = ("limited_free", "free_provider", "free_subscription_book", "free_preview", "web")


def paid_after_free(timed_reads: DataFrame) -> DataFrame:
    """One row per app and reader with a paying read; ``timed_reads`` have a ``category``.

    Both steps are aggregates with partial results, so a reader with very many reads
    is no burden for one task.  Reads at the same time are ordered by book and chapter.
    """
    first = timed_reads.where(F.col("category").isin(*PAYING)).groupBy(*READER).agg(
        F.min(F.struct("read_ms", "book_id")).alias("first")
    ).select(*READER, F.col("first.read_ms").alias("first_paid_ms"), F.col("first.book_id").alias("paid_book"))
    free = timed_reads.where(F.col("category").isin(*FREE)).select(*READER, "read_ms", "book_id", "chapter").distinct()
    before = free.join(first.select(*READER, "first_paid_ms"), list(READER)).where("read_ms < first_paid_ms")
    last = before.groupBy(*READER).agg(
        F.min(F.struct((-F.col("read_ms")).alias("back"), "book_id", "chapter")).alias("last"),
        F.count_distinct("book_id", "chapter").alias("free_chapters"),
    )
    last_free = -F.col("last.back")
    return first.join(last, list(READER), "left").select(
        *READER, "first_paid_ms", "paid_book", last_free.alias("last_free_ms"), F.col("last.book_id").alias("free_book"),
        F.col("last.chapter").alias("free_chapter"), (F.col("first_paid_ms") - last_free).alias("wait_ms"),
        F.coalesce("free_chapters", F.lit(0)).cast("bigint").alias("free_chapters"),
    )
