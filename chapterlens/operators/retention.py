"""Reader retention: do a day's readers come back within a week?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reader_retention(valid_reads: DataFrame, within_days: int = 7) -> DataFrame:
    """Per app and day: readers, readers who read again within ``within_days`` days, and the share.

    Reads are reduced to one row per (app, reader, day) first; each reader's
    next reading day then comes from a window over that reader's days, so the
    work per reader grows with their number of days, never with pairs of them.
    """
    days = valid_reads.select("app_id", "reader_id", "ds").distinct()
    following = Window.partitionBy("app_id", "reader_id").orderBy("ds")
    with_next = days.withColumn("next_ds", F.lead("ds").over(following))
    returned = F.col("next_ds").isNotNull() & (F.datediff("next_ds", "ds") <= within_days)
    counts = with_next.groupBy("ds", "app_id").agg(
        F.count("*").alias("readers"),
        F.count(F.when(returned, F.lit(1))).alias("returning"),
    )
    return counts.withColumn(
        "share", F.round(F.lit(100.0) * F.col("returning") / F.col("readers"), 3).cast("double")
    ).select("ds", "app_id", "readers", "returning", "share")


def book_completion(valid_reads: DataFrame) -> DataFrame:
    """Per app and book: readers who reached each tenth of the book's furthest chapter.

    A reader reaches tenth ``t`` (1..10) when their highest chapter is at least
    ``t / 10`` of the highest chapter any reader of the book reached in that
    app; reads with no chapter number (0 or below) do not count.  Counts are
    cumulative, so the ten rows of a book show where its readers drop off.
    Reads are first reduced to one row per (app, book, reader), and each reader
    then adds one row per tenth reached, at most ten.
    """
    per_reader = (
        valid_reads.where(F.col("chapter") > 0)
        .groupBy("app_id", "book_id", "reader_id")
        .agg(F.max("chapter").alias("furthest"))
    )
    book_max = per_reader.groupBy("app_id", "book_id").agg(F.max("furthest").alias("book_furthest"))
    reached = per_reader.join(book_max, ["app_id", "book_id"]).select(
        "app_id", "book_id",
        F.floor(F.col("furthest").cast("bigint") * 10 / F.col("book_furthest")).cast("int").alias("reached"),
    )
    counts = (
        reached.where(F.col("reached") >= 1)
        .select("app_id", "book_id", F.explode(F.sequence(F.lit(1), F.col("reached"))).alias("tenth"))
        .groupBy("app_id", "book_id", "tenth")
        .agg(F.count("*").alias("readers"))
    )
    grid = book_max.select("app_id", "book_id", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("tenth"))
    return grid.join(counts, ["app_id", "book_id", "tenth"], "left").select(
        "app_id", "book_id", "tenth", F.coalesce(F.col("readers"), F.lit(0)).cast("bigint").alias("readers")
    )
