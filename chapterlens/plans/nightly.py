"""The nightly report: everything that the report mail of one day shows, as one stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES
from chapterlens.operators import audience, books as book_ops, rankings, summary
from chapterlens.operators.reads import valid_classified_reads
from chapterlens.plans.jobs import day_active_users
from chapterlens.plans.report import long_table
from chapterlens.plans.trend import revenue_history_job
from chapterlens.sources import catalog as cat
from chapterlens.sources.publish import read_partitions, write_partitions
from chapterlens.tables import last_day, read_table
from chapterlens.workspace import materialize, run_folder

REPORT_SCHEMA = """section string, ds date, app_id string, category string, position int, item string, name string,
    author string, provider string, areas array<int>, books bigint, readers bigint, chapter_reads bigint,
    book_share double, reader_share double, chapter_share double, dau bigint, revenue bigint,
    per_user decimal(20,3), value decimal(20,3)"""


def _position_in(column: str, values: tuple[str, ...]) -> Column:
    return F.array_position(F.array(*[F.lit(v) for v in values]), F.col(column))


def _sections(spark: SparkSession, data_dir: str, day: str) -> dict[str, DataFrame]:
    """The parts of the report that depend on the lines of the day alone."""
    rules = DEFAULT_RULES
    date = dt.date.fromisoformat(day)
    days = spark.range(1).select(F.lit(date).alias("ds"))
    lines = read_table(spark, data_dir, "read_log").where(F.col("ds") == F.lit(date))
    # Every figure is a distinct count, so distinct reads give the same ones.
    valid = materialize(valid_classified_reads(lines).distinct(), "day-reads")
    snapshots, books = cat.catalog_for_days(
        read_table(spark, data_dir, "book_catalog"), read_table(spark, data_dir, "provider_names"), date, date
    )
    books = materialize(books, "day-books")

    grid = audience.category_grid(audience.category_totals(valid), days)
    reported = valid.where(F.col("category").isin(*rules.category_codes()))
    stats = materialize(book_ops.book_stats_with_meta(reported, snapshots, books), "book-stats")
    bands = rankings.audience_bands(stats, groups=grid)
    labels = F.array(*[F.lit(label) for _, label, _, _ in rules.bands])
    providers = rankings.top_providers(book_ops.provider_stats(valid, snapshots, books), apps=audience.day_app_grid(days, rules.reading_apps))
    return {
        "app": summary.daily_summary(
            audience.totals_with_revenue(valid), None, day_active_users(spark, data_dir, [day]), days
        ).withColumn("position", F.lit(1)).withColumn("category", F.lit("")),
        "category": grid.withColumn("position", _position_in("category", rules.category_codes())),
        "band": rankings.band_shares(bands)
        .join(rankings.order_bands(bands).drop("readers"), ["ds", "app_id", "category", "band"])
        .withColumn("item", F.get(labels, F.col("band") - 1)),
        "book": rankings.top_books(stats, book_ops.book_areas(valid, snapshots, books))
        .withColumnsRenamed({"rank": "position", "book_id": "item"}),
        "provider": rankings.provider_shares(providers).withColumnRenamed("rank", "position").withColumn("category", F.lit("")),
    }


def nightly_report_job(spark: SparkSession, data_dir: str, day: str | None = None, out: str | None = None) -> DataFrame:
    """Build and store the report of one day (default: the log's last); returns its rows.

    The sections are ``app`` (headline figures), ``category``, ``band`` (audience
    bands), ``book`` and ``provider`` (rankings) and ``trend`` (eight days of
    revenue).  ``position`` orders the rows of a section; columns that a section
    lacks are null.  A rerun in the same folder replaces that day's report only.
    The revenue metrics go to the history under ``out``, where stored values stay.
    """
    day = day or last_day(read_table(spark, data_dir, "read_log"))
    out = out or run_folder(spark, "nightly")
    sections = _sections(spark, data_dir, day)
    by_date = Window.partitionBy("app_id", "category").orderBy("ds")
    sections["trend"] = (
        revenue_history_job(spark, data_dir, day, f"{out}/history")
        .withColumnRenamed("metric", "category")
        .withColumn("position", F.row_number().over(by_date))
    )
    report = long_table(sections, REPORT_SCHEMA)
    write_partitions(report.withColumn("report_day", F.lit(day).cast("date")), f"{out}/report", "report_day")
    stored = read_partitions(spark, f"{out}/report", f"{REPORT_SCHEMA}, report_day date", [day], "report_day")
    return stored.drop("report_day")
