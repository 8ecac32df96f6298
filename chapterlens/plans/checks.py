"""Data-quality, reconciliation and approximate-count queries over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES
from chapterlens.operators import approx, audit
from chapterlens.operators import books as book_ops
from chapterlens.operators.reads import (
    normalize_reads,
    reads_from_log,
    select_event_fields,
    valid_classified_reads,
    with_billing,
    with_category,
)
from chapterlens.sources import catalog as cat
from chapterlens.sources import visits as visit_source
from chapterlens.sources.publish import write_partitions
from chapterlens.tables import last_day, read_table
from chapterlens.workspace import run_folder


def _catalog_for_log(spark: SparkSession, data_dir: str, log: DataFrame, catalog: DataFrame):
    first, last = log.agg(F.min("ds"), F.max("ds")).first()
    provider_names = read_table(spark, data_dir, "provider_names")
    if first is None:
        return [], cat.books_of(catalog, provider_names, [])
    return cat.catalog_for_days(catalog, provider_names, first, last)


def read_log_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per-day defect counts of the raw read lines; rejected lines go to a quarantine table."""
    log = read_table(spark, data_dir, "read_log")
    write_partitions(audit.rejected_lines(log), quarantine or run_folder(spark, "quarantine"))
    return audit.read_log_validation(log)


def catalog_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-snapshot defect counts of the catalog."""
    catalog = read_table(spark, data_dir, "book_catalog")
    books = cat.select_book_attrs(cat.ingest_catalog(catalog), ("ncp",))
    return audit.catalog_quality(catalog, books, read_table(spark, data_dir, "provider_names"))


def unmapped_app_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits and devices of app keys missing from the lookup."""
    visits = visit_source.ingest_visits(read_table(spark, data_dir, "visit_log"))
    return audit.unmapped_app_keys(visits, read_table(spark, data_dir, "app_keys"))


def billing_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where the audience category and the valuation paid flag disagree."""
    reads = with_billing(with_category(reads_from_log(read_table(spark, data_dir, "read_log"))))
    return audit.billing_disagreement(reads)


def uncatalogued_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reading-app reads of books missing from the day's catalog."""
    log = read_table(spark, data_dir, "read_log")
    catalog = read_table(spark, data_dir, "book_catalog")
    snapshots, books = _catalog_for_log(spark, data_dir, log, catalog)
    return audit.uncatalogued_reads(valid_classified_reads(log), snapshots, books)


def late_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads per arrival day, app and days of delay after the client time."""
    fields = select_event_fields(read_table(spark, data_dir, "read_log"), headers=["time"])
    return audit.late_reads(normalize_reads(fields, keep=["header_time"]))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily active users per reading app."""
    visit_log = read_table(spark, data_dir, "visit_log")
    mapped = visit_source.map_app_keys(visit_source.ingest_visits(visit_log), read_table(spark, data_dir, "app_keys"))
    return approx.approx_daily_active_users(visit_source.valid_visits(mapped), visit_log, DEFAULT_RULES.reading_apps)


def approx_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct audience per day, app and category."""
    return approx.approx_category_totals(valid_classified_reads(read_table(spark, data_dir, "read_log")))


def approx_provider_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct audience per day, app and provider."""
    log = read_table(spark, data_dir, "read_log")
    catalog = read_table(spark, data_dir, "book_catalog")
    snapshots, books = _catalog_for_log(spark, data_dir, log, catalog)
    sketches = approx.book_sketches(book_ops.reading_app_reads(valid_classified_reads(log)))
    return approx.approx_provider_stats(book_ops.catalogued(sketches, snapshots, books))


def approx_period_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct readers and books per app over the whole log."""
    return approx.approx_period_readers(valid_classified_reads(read_table(spark, data_dir, "read_log")))


def book_profile(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Documented wide profile per book and reading app for one day."""
    log = read_table(spark, data_dir, "read_log")
    day = day or last_day(log)
    day_reads = with_category(reads_from_log(log.where(F.col("ds") == F.lit(day).cast("date"))))
    day_reads = day_reads.where((F.col("book_id") != "") & (F.col("app_id") != "") & (F.col("reader_id") != ""))
    catalog = read_table(spark, data_dir, "book_catalog")
    chosen = cat.snapshot_on(cat.snapshot_dates(catalog), dt.date.fromisoformat(day))
    lines = catalog.where(F.col("snapshot") == F.lit(chosen)) if chosen else catalog.limit(0)
    attrs = cat.select_book_attrs(cat.ingest_catalog(lines))
    return book_ops.book_profile(day_reads, attrs)
