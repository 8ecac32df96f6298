"""A Parquet-backed revenue metric history with first-write-wins appends.

Appends never rewrite stored files: each append writes only rows whose id is
not stored yet, as new files in the same folder.  Running the same append
twice therefore adds nothing the second time.  A single writer is assumed,
like the relational table this replaces.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chapterlens.operators.history import new_history_rows

COLUMNS = ("id", "app", "value_type", "value", "time_stamp")
SCHEMA = "id string, app int, value_type int, value string, time_stamp int"


class HistoryStore:
    """The history table in a folder: ``id, app, value_type, value, time_stamp``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        try:
            self.spark.read.schema(SCHEMA).parquet(self.path)
            return True
        except AnalysisException:
            return False

    def read(self) -> DataFrame:
        """The stored rows; none before the first write."""
        if not self.exists():
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def seed(self, history: DataFrame) -> None:
        """Store the rows of an existing history whose id is absent.

        A seed that was stopped half way is completed by the next one.
        """
        absent = history.select(*COLUMNS).join(self.read().select("id"), "id", "left_anti")
        absent.select(*COLUMNS).write.mode("append").parquet(self.path)

    def append(self, metric_rows: DataFrame) -> None:
        """Store metric rows whose id is absent.

        The stored files are listed when the append is planned, so the new
        files written by this append are never read by it.
        """
        new_rows = new_history_rows(metric_rows, self.read()).select(*COLUMNS)
        new_rows.write.mode("append").parquet(self.path)
