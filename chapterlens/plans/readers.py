"""Queries about readers and books over a data folder: sessions, persons, conversion and catalog history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chapterlens.operators import conversion, persons, reads, sessions
from chapterlens.plans.daily import valid_visits
from chapterlens.sources import catalog
from chapterlens.tables import read_table


def reading_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Reading sessions per app and reader, with their books and chapter reads."""
    return sessions.reading_sessions(reads.timed_valid_reads(read_table(spark, data_dir, "read_log")), gap_minutes)


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per day and reading app, how many of them read, and how many read paid chapters."""
    fields = reads.select_event_fields(read_table(spark, data_dir, "read_log"))
    return conversion.visit_conversion(valid_visits(spark, data_dir), fields, read_table(spark, data_dir, "visit_log"))


def link_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each account and device of the read log."""
    return persons.link_readers(reads.select_event_fields(read_table(spark, data_dir, "read_log")))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's attributes by the period in which the catalog listed them unchanged."""
    return catalog.catalog_history(read_table(spark, data_dir, "book_catalog"))
