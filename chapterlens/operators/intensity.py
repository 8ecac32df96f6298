"""How much light, typical and heavy readers read in a day, from quantile sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTS = (25, 50, 75, 90, 99)
#: Size of a sketch; ranks are off by less than 0.2 %.
SKETCH_SIZE = 4000


def reading_quantiles(reads: DataFrame, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Chapters that a reader reads in a day, per week (by its Monday), app and percentage of the readers' days."""
    chapters = reads.groupBy("ds", "app_id", "reader_id").agg(F.count_distinct("book_id", "chapter").alias("chapters"))
    week = F.date_trunc("week", "ds").cast("date")
    sketches = chapters.groupBy(week.alias("week"), "app_id").agg(
        F.count("*").alias("reader_days"), F.kll_sketch_agg_bigint("chapters", SKETCH_SIZE).alias("sketch")
    )
    found = [
        F.struct(F.lit(percent).alias("percent"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias("chapters"))
        for percent in percents
    ]
    return sketches.select("week", "app_id", "reader_days", F.inline(F.array(*found))).select(
        "week", "app_id", "percent", "reader_days", "chapters"
    )
