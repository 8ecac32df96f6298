"""The share of a book's readers who read on past each chapter (product-limit estimate)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOOK = ("app_id", "book_id")


def chapter_survival(progress: DataFrame, stopped: Column) -> DataFrame:
    """One row for each chapter at which readers stopped.

    ``progress`` has one row per app, reader and book with the ``furthest_chapter``;
    ``stopped`` tells who has given up.  The others are still reading: they count as
    readers of the chapters behind them and say nothing of those ahead.
    """
    chapters = progress.where("furthest_chapter >= 1").groupBy(*BOOK, F.col("furthest_chapter").alias("chapter")).agg(
        F.count("*").alias("readers"), F.count_if(stopped).alias("stopped")
    )
    onwards = Window.partitionBy(*BOOK).orderBy(F.desc("chapter"))
    so_far = Window.partitionBy(*BOOK).orderBy("chapter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risks = chapters.withColumn("at_risk", F.sum("readers").over(onwards)).where("stopped > 0")
    return risks.select(*BOOK, "chapter", "at_risk", "stopped", F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far).alias("survival"))
