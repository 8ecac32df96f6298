"""Writing and reading the exchanged text files for one day or one value window."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chapterlens.operators import audience
from chapterlens.operators import books as book_ops
from chapterlens.operators.reads import valid_classified_reads
from chapterlens.plans.valuation import enrich_values
from chapterlens.sources import catalog as cat
from chapterlens.sources import exchange as ex
from chapterlens.sources import visits as visit_source
from chapterlens.sources.shareable import shareable_reads, shareable_visits
from chapterlens.tables import last_day, read_table
from chapterlens.workspace import run_folder


def _day(spark: SparkSession, data_dir: str, day: str | None) -> str:
    return day or last_day(read_table(spark, data_dir, "read_log"))


def summary_of_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Summary lines of one day (totals, category counts, DAU)."""
    day_lit = F.lit(day).cast("date")
    lines = read_table(spark, data_dir, "read_log").where(F.col("ds") == day_lit)
    valid = valid_classified_reads(lines)
    visits_log = read_table(spark, data_dir, "visit_log").where(F.col("ds") == day_lit)
    mapped = visit_source.map_app_keys(visit_source.ingest_visits(visits_log), read_table(spark, data_dir, "app_keys"))
    dau = audience.daily_active_users(visit_source.valid_visits(mapped), visits_log)
    return ex.summary_lines(audience.app_totals(valid), audience.category_totals(valid), dau, day)


def export_summary(spark: SparkSession, data_dir: str, day: str | None = None, out: str | None = None) -> DataFrame:
    """Write one day's summary as a text folder and return the written lines."""
    day = _day(spark, data_dir, day)
    path = f"{out or run_folder(spark, 'summary')}/ds={day}"
    ex.write_lines(summary_of_day(spark, data_dir, day), path)
    return ex.read_lines(spark, path)


def import_summary(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Read an exported day summary back into long-form rows."""
    return ex.parse_summary(export_summary(spark, data_dir, day))


def detail_of_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Book detail rows of one day."""
    lines = read_table(spark, data_dir, "read_log").where(F.col("ds") == F.lit(day).cast("date"))
    valid = valid_classified_reads(lines)
    catalog = read_table(spark, data_dir, "book_catalog")
    the_day = dt.date.fromisoformat(day)
    snapshots, books = cat.catalog_for_days(catalog, read_table(spark, data_dir, "provider_names"), the_day, the_day)
    return book_ops.book_detail(
        book_ops.book_read_sets(valid, snapshots, books), book_ops.book_areas(valid, snapshots, books)
    )


def export_book_detail(spark: SparkSession, data_dir: str, day: str | None = None, out: str | None = None) -> DataFrame:
    """Write one day's book detail as packed text lines and return them."""
    day = _day(spark, data_dir, day)
    path = f"{out or run_folder(spark, 'book_detail')}/ds={day}"
    ex.write_lines(ex.book_detail_lines(detail_of_day(spark, data_dir, day)), path)
    return ex.read_lines(spark, path)


def import_book_detail(spark: SparkSession, data_dir: str, day: str | None = None, app: str = "10001") -> DataFrame:
    """Unpack an exported day's book detail of one app into reader-chapter rows."""
    return ex.parse_book_detail(export_book_detail(spark, data_dir, day), app)


def export_book_value(
    spark: SparkSession, data_dir: str, end: str | None = None, days: int = 30, out: str | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Write catalogued book values as tab-separated text and return the lines."""
    end = _day(spark, data_dir, end)
    path = f"{out or run_folder(spark, 'book_value_text')}/ds={end}"
    ex.write_lines(ex.book_value_lines(enrich_values(spark, data_dir, end, days, allow_missing)), path)
    return ex.read_lines(spark, path)


def import_book_value(spark: SparkSession, data_dir: str, end: str | None = None, days: int = 30) -> DataFrame:
    """Read exported book value text back into typed rows."""
    return ex.parse_book_value(export_book_value(spark, data_dir, end, days))


def shareable_logs(spark: SparkSession, data_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Both logs without recognisable accounts and devices, stored by log and day under ``out``.

    The same ``secret`` gives the same replacements on every run; without one, the run makes up its own.
    """
    secret = secret or secrets.token_hex(32)
    path = out or run_folder(spark, "shareable_logs")
    reads = shareable_reads(read_table(spark, data_dir, "read_log"), secret).withColumn("log", F.lit("read"))
    visits = shareable_visits(read_table(spark, data_dir, "visit_log"), secret).withColumn("log", F.lit("visit"))
    reads.unionByName(visits).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log", "ds").parquet(path)
    return spark.read.schema("line string, log string, ds date").parquet(path).select("log", "ds", "line")
