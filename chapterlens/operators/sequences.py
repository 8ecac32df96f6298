"""Books that many readers take up one after another, by sequential pattern growth."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.workspace import materialize

LONGEST = 2**31 - 1


def book_sequences(timed_reads: DataFrame, min_share: float = 0.002, min_readers: int = 10) -> DataFrame:
    """Sequences of two or more books that enough readers of one app started in that order.

    Books that a reader started at the same time have no order.  ``min_share`` is a
    share of all readers with a read.
    """
    starts = timed_reads.groupBy("reader_id", "book_id").agg(F.min("read_ms").alias("start"))
    at_once = starts.groupBy("reader_id", "start").agg(F.collect_list("book_id").alias("books"))
    in_order = F.sort_array(F.collect_list(F.struct("start", "books")))
    sequences = at_once.groupBy("reader_id").agg(in_order.alias("starts")).select(F.col("starts.books").alias("sequence"))
    sequences = materialize(sequences, "sequences")
    readers = sequences.count()
    enough = max(min_readers, math.ceil(round(min_share * readers, 6)), 1)
    if readers < enough:
        return timed_reads.sparkSession.createDataFrame([], "books array<string>, readers bigint")
    # Half a reader less than enough, so that rounding the share never asks for one more.
    growth = PrefixSpan(minSupport=(enough - 0.5) / readers, maxPatternLength=LONGEST, sequenceCol="sequence")
    found = growth.findFrequentSequentialPatterns(sequences)
    one_by_one = (F.size("sequence") >= 2) & F.forall("sequence", lambda books: F.size(books) == 1)
    return found.where(one_by_one).select(F.flatten("sequence").alias("books"), F.col("freq").alias("readers"))
