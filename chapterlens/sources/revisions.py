"""Daily figures that are published again when more of a day's lines arrive.

Each run compares a digest of every day's lines with that of its last publication.
The figures of new and changed days are written to a new folder, and then one small
file names, for each of these days, the folder that now holds it.  Before that file is
there, readers see the former figures; so no day is ever half replaced, and stored
rows of other days are not touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "ds date, folder string, digest string, delivery int, revision int"


def day_digests(*logs: DataFrame) -> DataFrame:
    """``ds`` and a ``digest`` of its lines for each day that has lines in all logs; repeats count, order does not."""
    days = None
    for i, log in enumerate(logs):
        sums = [F.sum(F.xxhash64("line", F.lit(seed)).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
        digest = log.groupBy("ds").agg(F.concat_ws(":", F.count("*").cast("string"), *sums).alias(f"digest_{i}"))
        days = digest if days is None else days.join(digest, "ds")
    return days.select("ds", F.concat_ws("/", *[f"digest_{i}" for i in range(len(logs))]).alias("digest"))


class RevisedDays:
    """The published table under a folder, with a single writer; ``schema`` are the columns of a day's rows."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _index(self) -> DataFrame:
        """The last publication of each day."""
        try:
            index = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/index")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            index = self.spark.createDataFrame([], INDEX_SCHEMA)
        columns = ("folder", "digest", "delivery", "revision")
        return index.groupBy("ds").agg(F.max_by(F.struct(*columns), "revision").alias("last")).select("ds", *[f"last.{c}" for c in columns])

    def publish(self, digests: DataFrame, figures: Callable[[list[str]], DataFrame], delivery: int) -> list[str]:
        """Publish the days whose digest is new, with the rows that ``figures`` gives for them; returns these days."""
        last = self._index().select("ds", F.col("digest").alias("published"), "revision")
        changed = digests.join(last, "ds", "left").where("published is null or published != digest").collect()
        days = sorted(row.ds.isoformat() for row in changed)
        if days:
            folder = f"figures/{delivery}-{uuid.uuid4().hex}"
            figures(days).write.parquet(f"{self.root}/{folder}")
            rows = [(row.ds, folder, row.digest, delivery, (row.revision or 0) + 1) for row in changed]
            self.spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/index")
        return days

    def read(self) -> DataFrame:
        """The figures of all published days with their ``delivery`` and ``revision``."""
        index = self._index()
        folders = [row.folder for row in index.select("folder").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], f"{self.schema}, delivery int, revision int")
        rows = None
        for folder in folders:
            stored = self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}").withColumn("folder", F.lit(folder))
            rows = stored if rows is None else rows.union(stored)
        return rows.join(index.select("ds", "folder", "delivery", "revision"), ["ds", "folder"]).drop("folder")
