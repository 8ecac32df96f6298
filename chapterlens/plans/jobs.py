"""Restartable nightly jobs that write day-partitioned tables.

Each job writes under an output folder (a new run folder under the session's
shared checkpoint folder by default).  Passing the same folder again resumes:
days already marked complete are skipped and their stored rows returned.  A day is
marked complete only once all the logs that its rows come from have arrived; until
then each run computes it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES
from chapterlens.operators import audience, books as book_ops, summary
from chapterlens.operators import value as value_ops
from chapterlens.operators.reads import reads_from_log, valid_reads, with_billing, with_category
from chapterlens.sources import catalog as cat
from chapterlens.sources import visits as visit_source
from chapterlens.sources.days import missing_days, scan_days
from chapterlens.sources.publish import completed_days, mark_complete, read_partitions, write_partitions
from chapterlens.sources.revisions import RevisedDays, day_digests
from chapterlens.tables import last_day, on_days, read_table
from chapterlens.workspace import materialize, run_folder

HEADLINE_COLUMNS = ("ds", "app_id", "books", "readers", "chapter_reads", "dau")
TOTALS_SCHEMA = "ds date, app_id string, books bigint, readers bigint, chapter_reads bigint"
USERS_SCHEMA = "ds date, app_id string, dau bigint"
SUMMARY_SCHEMA = f"{TOTALS_SCHEMA}, dau bigint, revenue bigint, per_user decimal(20,3)"
VALUE_SCHEMA = f"ds date, book_id string, app_id string, value {value_ops.VALUE_TYPE}, name string, author string, provider string"


def _active_users(visit_log: DataFrame, app_keys: DataFrame, days: Sequence[str]) -> DataFrame:
    log = on_days(visit_log, days)
    mapped = visit_source.map_app_keys(visit_source.ingest_visits(log), app_keys)
    return audience.daily_active_users(visit_source.valid_visits(mapped), log)


def day_active_users(spark: SparkSession, data_dir: str, days: Sequence[str]) -> DataFrame:
    """Active users of the listed days; only their visit lines are read."""
    return _active_users(read_table(spark, data_dir, "visit_log"), read_table(spark, data_dir, "app_keys"), days)


def summary_of_days(read_log: DataFrame, visit_log: DataFrame, app_keys: DataFrame, days: Sequence[str]) -> DataFrame:
    """Headline rows of the listed days; only their lines are read."""
    lines = on_days(read_log, days)
    totals = audience.totals_with_revenue(valid_reads(with_category(reads_from_log(lines))))
    return summary.daily_summary(totals, None, _active_users(visit_log, app_keys, days), lines)


def days_with_lines(log: DataFrame, days: Sequence[str]) -> set[str]:
    """Those of the days for which the log has any line."""
    return {row["ds"].isoformat() for row in on_days(log, days).select("ds").distinct().collect()}


def arrived_days(spark: SparkSession, data_dir: str, days: Sequence[str]) -> set[str]:
    """Those of the days for which both the read log and the visit log have arrived."""
    return set.intersection(*(days_with_lines(read_table(spark, data_dir, log), days) for log in ("read_log", "visit_log")))


def _headline(totals: DataFrame, dau: DataFrame, days: DataFrame) -> DataFrame:
    grid = audience.day_app_grid(days, DEFAULT_RULES.summary_apps)
    reading = F.col("app_id").isin(*DEFAULT_RULES.reading_apps)
    return grid.join(totals, ["ds", "app_id"], "left").join(dau, ["ds", "app_id"], "left").select(
        "ds", "app_id",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("books", "readers", "chapter_reads")],
        F.when(reading, F.coalesce(F.col("dau"), F.lit(0))).cast("bigint").alias("dau"),
    )


def daily_read_job(spark: SparkSession, data_dir: str, day: str | None = None, out: str | None = None) -> DataFrame:
    """Nightly audience job for one day; returns the day's headline rows.

    Writes the day's partitions of ``app_totals``, ``category_totals``,
    ``daily_active_users`` and ``book_detail`` under ``out``, then marks the day
    complete.  The day's valid reads are staged once as Parquet and every table
    is computed from that stage, so the raw lines are parsed once and a lost
    executor recomputes from files rather than from the raw log.
    """
    read_log = read_table(spark, data_dir, "read_log")
    day = day or last_day(read_log)
    out = out or run_folder(spark, "daily")
    if day not in completed_days(spark, out):
        day_lit = F.lit(day).cast("date")
        lines = read_log.where(F.col("ds") == day_lit)
        staged = valid_reads(with_category(reads_from_log(lines)))
        staged = staged.select("ds", "book_id", "app_id", "reader_id", "chapter", "area", "category", "usertype", "booktype")
        write_partitions(staged, f"{out}/_stage/valid_reads")
        reads = read_partitions(spark, f"{out}/_stage/valid_reads", staged.schema, [day])
        write_partitions(audience.app_totals(reads), f"{out}/app_totals")
        write_partitions(audience.category_totals(reads), f"{out}/category_totals")
        write_partitions(day_active_users(spark, data_dir, [day]), f"{out}/daily_active_users")
        catalog = read_table(spark, data_dir, "book_catalog")
        the_day = dt.date.fromisoformat(day)
        snapshots, books = cat.catalog_for_days(catalog, read_table(spark, data_dir, "provider_names"), the_day, the_day)
        books = materialize(books)
        detail = book_ops.book_detail(
            book_ops.book_read_sets(reads, snapshots, books), book_ops.book_areas(reads, snapshots, books)
        )
        write_partitions(detail, f"{out}/book_detail")
        mark_complete(spark, out, arrived_days(spark, data_dir, [day]))
    totals = read_partitions(spark, f"{out}/app_totals", TOTALS_SCHEMA, [day])
    dau = read_partitions(spark, f"{out}/daily_active_users", USERS_SCHEMA, [day])
    days = spark.range(1).select(F.lit(day).cast("date").alias("ds"))
    return _headline(totals, dau, days).select(*HEADLINE_COLUMNS)


def publish_days(spark: SparkSession, data_dir: str, days: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """Publish the daily summary of each requested day once; returns the published rows.

    All pending days are computed in one job and written with dynamic
    partition overwrite (only their partitions change), then marked complete.  A
    day without read lines has no rows yet.  One whose visits are still to come has
    them, but stays pending, so a later run replaces them.
    """
    read_log = read_table(spark, data_dir, "read_log")
    out = out or run_folder(spark, "published")
    if days is None:
        days = [r[0].isoformat() for r in read_log.select("ds").distinct().collect()]
    days = sorted(set(days))
    pending = sorted(days_with_lines(read_log, sorted(set(days) - completed_days(spark, out))))
    if pending:
        logs = (read_table(spark, data_dir, name) for name in ("read_log", "visit_log", "app_keys"))
        write_partitions(summary_of_days(*logs, pending), f"{out}/daily_summary")
        mark_complete(spark, out, arrived_days(spark, data_dir, pending))
    elif not completed_days(spark, out):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    published = read_partitions(spark, f"{out}/daily_summary", SUMMARY_SCHEMA, days)
    return published.select(*HEADLINE_COLUMNS, "revenue", "per_user")


def revise_days(read_log: DataFrame, visit_log: DataFrame, app_keys: DataFrame, delivery: int, root: str) -> DataFrame:
    """Publish new days, and again those whose lines have changed since; returns all that is published under ``root``.

    Only days with lines in both logs are published.  ``delivery`` is the number of
    this run; each day tells the run that last published it and how many have.
    """
    table = RevisedDays(read_log.sparkSession, root, SUMMARY_SCHEMA)
    table.publish(day_digests(read_log, visit_log), lambda days: summary_of_days(read_log, visit_log, app_keys, days), delivery)
    return table.read()


def book_value_job(
    spark: SparkSession,
    data_dir: str,
    end: str | None = None,
    days: int = 30,
    allow_missing: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Trailing-window book value with catalog metadata, written per end day.

    Fails when a window day has no log line unless ``allow_missing``.  An end
    day whose whole window had lines is not recomputed; windows of different
    lengths are kept apart.
    """
    read_log = read_table(spark, data_dir, "read_log")
    end = end or last_day(read_log)
    out = f"{out or run_folder(spark, 'book_value')}/{days}-days"
    if end not in completed_days(spark, out):
        billed = with_billing(reads_from_log(scan_days(read_log, end, days, allow_missing)))
        books = cat.latest_snapshot(read_table(spark, data_dir, "book_catalog"), read_table(spark, data_dir, "provider_names"), end)
        values = value_ops.enrich_values(value_ops.book_value(value_ops.billing_counts(billed)), books)
        write_partitions(values.withColumn("ds", F.lit(end).cast("date")), f"{out}/book_value")
        if not missing_days(read_log, end, days):
            mark_complete(spark, out, [end])
    return read_partitions(spark, f"{out}/book_value", VALUE_SCHEMA, [end]).select(
        "book_id", "app_id", "value", "name", "author", "provider"
    )
