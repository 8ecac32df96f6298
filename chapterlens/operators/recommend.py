"""The books to offer each reader next, drawn from what readers of their books also read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READER = ("app_id", "reader_id")


def reader_recommendations(pairs: DataFrame, related: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best unread books of each reader.

    ``pairs`` are the distinct ``app_id, reader_id, book_id``; ``related`` lists a few
    similar books of each book.  A book's ``score`` is the sum of its similarities to
    the reader's books, and ``because_of`` the most similar of them.
    """
    offer = F.struct(F.col("other_book_id").alias("offer"), "similarity")
    listed = related.groupBy("app_id", "book_id").agg(F.collect_list(offer).alias("offers"))
    # The book itself is listed too, without a similarity, which tells that the reader knows it.
    own = F.array(F.struct(F.col("book_id").alias("offer"), F.lit(None).cast("double").alias("similarity")))
    lists = pairs.join(listed, ["app_id", "book_id"], "left").select(
        *READER, "book_id", F.when(F.col("offers").isNull(), own).otherwise(F.concat("offers", own)).alias("offers")
    )
    # A reader's lists are brought together before they are taken apart, so offers are never shuffled.
    offers = lists.repartition(*READER).select(*READER, "book_id", F.inline("offers")).groupBy(*READER, "offer").agg(
        F.round(F.sum("similarity"), 9).alias("score"), F.min(F.struct(-F.col("similarity"), "book_id")).alias("closest"),
        F.bool_or(F.col("similarity").isNull()).alias("known"),
    )
    unread = offers.where(~F.col("known"))
    order = Window.partitionBy(*READER).orderBy(F.desc("score"), "offer")
    return unread.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        *READER, "rank", F.col("offer").alias("book_id"), "score", F.col("closest.book_id").alias("because_of")
    )
