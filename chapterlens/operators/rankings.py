"""Audience bands, shares and top-k rankings for the daily reading report.

Shares and ranks are window functions partitioned by the report's grouping
(day, app and category or day and app), never over the whole table.  Top-k
filters on ``row_number`` let Spark insert a per-partition group limit before
the shuffle, so only candidate rows are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES, Rules

MEASURES = ("books", "readers", "chapter_reads")


def band_of(readers, rules: Rules = DEFAULT_RULES):
    """Audience band of a book by its daily readers (upper bounds inclusive)."""
    expr = None
    for band, _, _, high in rules.bands:
        if high is None:
            expr = expr.otherwise(F.lit(band))
        else:
            expr = (F.when if expr is None else expr.when)(readers <= high, F.lit(band))
    return expr


def audience_bands(stats: DataFrame, rules: Rules = DEFAULT_RULES, groups: DataFrame | None = None) -> DataFrame:
    """Books per audience band for each day, app and category, all five bands present.

    ``groups`` lists the days, apps and categories to report, read or not; by
    default those with a read book.
    """
    grouped = (
        stats.withColumn("band", band_of(F.col("readers"), rules))
        .groupBy("ds", "app_id", "category", "band")
        .agg(F.count("*").alias("books"), F.sum("readers").alias("readers"), F.sum("chapter_reads").alias("chapter_reads"))
    )
    band_table = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(label).alias("label")) for b, label, _, _ in rules.bands])
    grid = (stats if groups is None else groups).select("ds", "app_id", "category").distinct().select(
        "ds", "app_id", "category", F.inline(band_table)
    )
    return grid.join(grouped, ["ds", "app_id", "category", "band"], "left").select(
        "ds", "app_id", "category", "band", "label",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
    )


def _shares(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys)
    names = {"books": "book_share", "readers": "reader_share", "chapter_reads": "chapter_share"}
    for m in MEASURES:
        total = F.sum(m).over(w)
        df = df.withColumn(names[m], F.when(total != 0, F.lit(100.0) * F.col(m) / total).cast("double"))
    return df


def band_shares(bands: DataFrame) -> DataFrame:
    """Each band's percentage of its category's books, readers and chapter reads."""
    return _shares(bands.drop("label"), ["ds", "app_id", "category"])


def order_bands(bands: DataFrame) -> DataFrame:
    """Position 1..5 of each band by summed readers, ties by band."""
    w = Window.partitionBy("ds", "app_id", "category").orderBy(F.desc("readers"), F.asc("band"))
    return bands.select("ds", "app_id", "category", "band", "readers", F.row_number().over(w).alias("position"))


def provider_shares(stats: DataFrame) -> DataFrame:
    """Each provider's percentage of the day's summed books, readers and chapter reads."""
    return _shares(stats, ["ds", "app_id"])


def top_books(stats_with_meta: DataFrame, areas: DataFrame, k: int = DEFAULT_RULES.top_books) -> DataFrame:
    """Top ``k`` catalogued books by readers per day, app and category, ties by book id."""
    w = Window.partitionBy("ds", "app_id", "category").orderBy(F.desc("readers"), F.asc("book_id"))
    ranked = stats_with_meta.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(areas, ["ds", "app_id", "book_id"]).select(
        "ds", "app_id", "category", "rank", "book_id", "name", "author", "provider", "areas", "readers", "chapter_reads"
    )


def top_providers(stats: DataFrame, k: int = DEFAULT_RULES.top_providers, apps: DataFrame | None = None) -> DataFrame:
    """Top ``k`` providers by readers per day and app, then one 'other' row for the rest.

    The 'other' row is always present, takes the next rank and sums the
    providers ranked after ``k`` (zero when there are none).  ``apps`` lists the
    days and apps that have it even where nothing was read.
    """
    w = Window.partitionBy("ds", "app_id").orderBy(F.desc("readers"), F.asc("provider"))
    ranked = stats.withColumn("rank", F.row_number().over(w))
    head = ranked.where(F.col("rank") <= k).select(
        "ds", "app_id", "rank", "provider", F.lit(False).alias("is_other"), *MEASURES
    )
    tail = ranked.groupBy("ds", "app_id").agg(
        (F.least(F.count("*"), F.lit(k)) + 1).cast("int").alias("rank"),
        *[F.coalesce(F.sum(F.when(F.col("rank") > k, F.col(m))), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
    )
    if apps is not None:
        tail = apps.join(tail, ["ds", "app_id"], "left").fillna({"rank": 1, **dict.fromkeys(MEASURES, 0)})
    other = tail.select(
        "ds", "app_id", "rank", F.lit(None).cast("string").alias("provider"), F.lit(True).alias("is_other"), *MEASURES
    )
    return head.select("ds", "app_id", F.col("rank").cast("int").alias("rank"), "provider", "is_other", *MEASURES).unionByName(other)
