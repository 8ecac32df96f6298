"""Streaming versions of the daily counts, the read ingest and book valuation.

Each function starts a Structured Streaming query over the log tables of a
data folder, processes everything available (``availableNow``) and returns the
maintained result table.  Passing the same ``root`` again resumes from the
checkpoints there: nothing is counted twice and nothing is lost.

Distinct-count streams store the distinct rows that they have seen.
``state_retention`` (a delay such as ``"2 days"``) drops the rows of days that are
older than the delay; lines carry their arrival day, so in arrival order no later
line belongs to such a day.  Without it every day is kept, which suits backfills.

A batch reads waiting files up to ``batch_bytes`` together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES
from chapterlens.operators import audience, summary
from chapterlens.operators.reads import reads_from_log, timed_valid_reads, valid_classified_reads, with_billing, with_category
from chapterlens.sources import catalog as cat
from chapterlens.sources.visits import ingest_visits, map_app_keys, valid_visits
from chapterlens.streaming.progress import ProgressTable
from chapterlens.tables import last_day, read_table, table_path
from chapterlens.workspace import run_folder

LOG_SCHEMA = "ds date, line string"


def _rows_of(rows: DataFrame, log: str) -> DataFrame:
    return rows.where((F.col("log") == log) & F.col("app_id").isNotNull())


def _days_of(rows: DataFrame, log: str) -> DataFrame:
    return rows.where(F.col("log") == log).select("ds")
