"""Who read on each day, stored as bitmaps, so that readers of any period are counted without the log.

Every reader gets a number once and for all.  A day's readers are a row of bits for
each app and range of numbers; combining the bits of several days counts nobody twice.
Adding a day reads the log of that day only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chapterlens.operators.reads import valid_classified_reads
from chapterlens.sources.publish import completed_days, mark_complete, write_partitions
from chapterlens.tables import on_days
from chapterlens.workspace import materialize

#: Readers are numbered in so many parallel series, which take turns, so that all numbers are used.
SERIES = 256
PAYING = ("paid", "subscription")
NUMBERS_SCHEMA = "reader_id string, number bigint"
DAYS_SCHEMA = "ds date, app_id string, bucket bigint, readers binary, paying binary"


class ReaderDays:
    """The tables ``numbers`` and ``days`` under a folder, with a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def add_days(self, read_log: DataFrame) -> None:
        """Store the days of the log that are not stored yet.  After a stop, the same call goes on."""
        days = {row.ds.isoformat() for row in read_log.select("ds").distinct().collect()}
        new = sorted(days - completed_days(self.spark, self.root))
        if not new:
            return
        reads = valid_classified_reads(on_days(read_log, new))
        seen = materialize(
            reads.groupBy("ds", "app_id", "reader_id").agg(F.max(F.col("category").isin(*PAYING)).alias("pays")), "day-readers"
        )
        self._number(seen.select("reader_id").distinct())
        position = F.bitmap_bit_position("number")
        bits = seen.join(self._read("numbers", NUMBERS_SCHEMA), "reader_id").groupBy(
            "ds", "app_id", F.bitmap_bucket_number("number").alias("bucket")
        ).agg(F.bitmap_construct_agg(position).alias("readers"), F.bitmap_construct_agg(F.when(F.col("pays"), position)).alias("paying"))
        write_partitions(bits, f"{self.root}/days")
        mark_complete(self.spark, self.root, new)

    def _number(self, readers: DataFrame) -> None:
        """Give numbers to readers that have none, each series going on after its last one."""
        numbers = self._read("numbers", NUMBERS_SCHEMA)
        last = numbers.groupBy(F.pmod("number", F.lit(SERIES)).alias("series")).agg(F.max("number").alias("last"))
        new = readers.join(numbers, "reader_id", "left_anti").withColumn("series", F.pmod(F.xxhash64("reader_id"), F.lit(SERIES)))
        place = F.row_number().over(Window.partitionBy("series").orderBy("reader_id"))
        numbered = new.withColumn("place", place).join(F.broadcast(last), "series", "left").select(  # at most ``SERIES`` rows
            "reader_id", (F.coalesce("last", "series") + F.col("place") * SERIES).alias("number")
        )
        numbered.write.mode("append").parquet(f"{self.root}/numbers")

    def count(self, periods: DataFrame) -> DataFrame:
        """Readers and paying readers by app for each distinct ``first_day`` and ``last_day``, both included."""
        days = periods.distinct().filter("first_day <= last_day").select(
            "first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("ds")
        )
        group = ["first_day", "last_day", "app_id"]
        bits = self._read("days", DAYS_SCHEMA).join(days, "ds").groupBy(*group, "bucket").agg(
            F.bitmap_or_agg("readers").alias("readers"), F.bitmap_or_agg("paying").alias("paying")
        )
        return bits.groupBy(*group).agg(
            F.sum(F.bitmap_count("readers")).alias("readers"), F.sum(F.bitmap_count("paying")).alias("paying_readers")
        )
