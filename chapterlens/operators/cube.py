"""Exact audience counts at every level of app, payment category, provider and region."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("app_id", "category", "provider", "area")
#: What is counted, by the columns that tell it apart.
MEASURES = {"books": ("book_id",), "readers": ("reader_id",), "chapter_reads": ("book_id", "reader_id", "chapter")}


def audience_cube(reads: DataFrame) -> DataFrame:
    """Distinct books, readers and chapter reads for each of the 16 subsets of ``LEVELS``; a column outside is null.

    All rows of what is counted are brought together once.  Its levels are made and
    told apart in place, so the rows that are multiplied are never shuffled.
    """
    subsets = F.array(*[
        F.struct(*[(F.col(name) if level >> at & 1 else F.lit(None)).alias(name) for at, name in enumerate(LEVELS)], F.lit(level).alias("level"))
        for level in reversed(range(1 << len(LEVELS)))
    ])
    counted = []
    for name, columns in MEASURES.items():
        together = reads.select(*LEVELS, *columns).distinct().repartition(*columns)
        each = together.select(*columns, F.inline(subsets)).distinct().groupBy(*LEVELS, "level").agg(F.count("*").alias("n"))
        counted.append(each.select(*LEVELS, "level", *[(F.col("n") if name == other else F.lit(0)).alias(other) for other in MEASURES]))
    return reduce(DataFrame.union, counted).groupBy(*LEVELS, "level").agg(*[F.sum(name).alias(name) for name in MEASURES]).drop("level")
