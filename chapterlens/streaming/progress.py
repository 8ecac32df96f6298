"""Each reader's place in every book, kept up to date from the read stream.

Places are maxima: a batch that is repeated or late changes nothing that it
should not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chapterlens.streaming.merged import MergedTable

KEYS = ("app_id", "reader_id", "book_id")
SCHEMA = """app_id string, reader_id string, book_id string,
    last struct<read_ms: bigint, chapter: int>, furthest_chapter int"""


def latest_places(rows: DataFrame) -> DataFrame:
    """The latest read and the furthest chapter per app, reader and book."""
    return rows.groupBy(*KEYS).agg(F.max("last").alias("last"), F.max("furthest_chapter").alias("furthest_chapter"))


class ProgressTable:
    """The progress table under a folder; also the sink of the stream that feeds it."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 20):
        self.table = MergedTable(spark, root, SCHEMA, latest_places, merge_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        places = batch.select(*KEYS, F.struct("read_ms", "chapter").alias("last"), F.col("chapter").alias("furthest_chapter"))
        self.table.update(places, batch_id)

    def read(self) -> DataFrame:
        """One row per app, reader and book."""
        return self.table.read().select(
            *KEYS, F.col("last.read_ms").alias("last_read_ms"), F.col("last.chapter").alias("last_chapter"), "furthest_chapter"
        )
