"""Daily audience and revenue queries over a data folder.

Each function takes a Spark session and a data folder and returns a lazy
DataFrame; nothing is collected.  ``start`` and ``end`` restrict a query to a range of days.  They compose the operators of
:mod:`chapterlens.operators` and :mod:`chapterlens.sources`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chapterlens.operators import audience, reads, revenue, summary
from chapterlens.sources import visits as visit_source
from chapterlens.sources.read_log import ingest_read_log as _ingest_read_log
from chapterlens.tables import in_days, read_table


def _read_log(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return in_days(read_table(spark, data_dir, "read_log"), start, end)


def _valid(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return reads.valid_classified_reads(_read_log(spark, data_dir, start, end))


def _valid_visits(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    mapped = visit_source.map_app_keys(
        visit_source.ingest_visits(in_days(read_table(spark, data_dir, "visit_log"), start, end)),
        read_table(spark, data_dir, "app_keys"),
    )
    return visit_source.valid_visits(mapped)


def ingest_read_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw read lines parsed into headers, parameter map and server time.

    The parsed lines are stored as Parquet partitioned by day under ``out``
    (a new run folder by default), so later jobs prune days and never re-parse
    text; the stored table is returned.

    Lines are brought together by day, in parts of bounded size, and put in order
    before they are parsed: sorting parsed rows takes more than twice the memory.
    """
    from chapterlens.config import READ_LOG_HEADERS
    from chapterlens.sources.read_log import write_parsed
    from chapterlens.workspace import run_folder

    path = out or run_folder(spark, "parsed_read_log")
    lines = _read_log(spark, data_dir).hint("rebalance", "ds").sortWithinPartitions("ds")
    write_parsed(_ingest_read_log(lines), path)
    return spark.read.parquet(path).select("ds", *READ_LOG_HEADERS, "params", "server_time")


def select_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine fields the jobs use from every parseable read line."""
    return reads.select_event_fields(_read_log(spark, data_dir))


def normalize_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book, app, reader, chapter, area and type fields of every read line."""
    return reads.reads_from_log(_read_log(spark, data_dir))


def classify_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every read with its payment category."""
    return reads.classify_reads(reads.reads_from_log(_read_log(spark, data_dir)))


def classify_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every read with the valuation paid flag."""
    return reads.classify_billing(reads.reads_from_log(_read_log(spark, data_dir)))


def valid_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the daily audience reports count."""
    return _valid(spark, data_dir)


def slice_reads(
    spark: SparkSession,
    data_dir: str,
    apps: Sequence[str] = ("10001",),
    categories: Sequence[str] = ("paid", "subscription"),
) -> DataFrame:
    """Valid reads of chosen apps and payment categories."""
    return reads.slice_reads(_valid(spark, data_dir), apps, categories)


def ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit lines parsed into day, app key and device."""
    return visit_source.ingest_visits(read_table(spark, data_dir, "visit_log"))


def map_app_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed visit with its app id."""
    return visit_source.map_app_keys(
        visit_source.ingest_visits(read_table(spark, data_dir, "visit_log")),
        read_table(spark, data_dir, "app_keys"),
    )


def valid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with an app or a device."""
    return _valid_visits(spark, data_dir)


def daily_active_users(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct devices per day and reading app, zero rows included."""
    visit_days = in_days(read_table(spark, data_dir, "visit_log"), start, end)
    return audience.daily_active_users(_valid_visits(spark, data_dir, start, end), visit_days)


def app_totals(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct books, readers and chapter reads per day and app."""
    return audience.app_totals(_valid(spark, data_dir, start, end))


def category_totals(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct books, readers and chapter reads per day, app and category."""
    return audience.category_totals(_valid(spark, data_dir, start, end))


def category_grid(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The seven report categories per reading app and day, zero-filled."""
    return audience.category_grid(audience.category_totals(_valid(spark, data_dir, start, end)), _read_log(spark, data_dir, start, end))


def daily_revenue(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Weighted revenue score per day and app, split into ad and paid parts."""
    return revenue.daily_revenue(audience.category_totals(_valid(spark, data_dir, start, end)))


def revenue_per_dau(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Revenue score per daily active user, per reading app and day."""
    rev = revenue.daily_revenue(audience.category_totals(_valid(spark, data_dir, start, end)))
    return revenue.revenue_per_dau(rev, daily_active_users(spark, data_dir, start, end))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report category's contribution to the revenue score and its share."""
    return revenue.category_revenue_share(category_grid(spark, data_dir))


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and revenue per user as revenue-history rows."""
    return revenue.metric_rows(revenue_per_dau(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Headline row per day and app: audience, dau, revenue and revenue per user."""
    totals = audience.totals_with_revenue(_valid(spark, data_dir, start, end))
    dau = daily_active_users(spark, data_dir, start, end)
    return summary.daily_summary(totals, None, dau, _read_log(spark, data_dir, start, end))


def label_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary rows with each app's display name."""
    from chapterlens.operators.labels import label_apps as _label

    return _label(daily_summary(spark, data_dir), read_table(spark, data_dir, "app_labels")).select(
        "ds", "app_id", "app_name", "books", "readers", "chapter_reads", "dau", "revenue", "per_user"
    )


def union_logs(spark: SparkSession, data_dir: str, days: Sequence[str] | None = None) -> DataFrame:
    """Normalised reads of the listed days, concatenated with repeats kept.

    Without ``days`` every day of the log is taken once.  A day listed twice
    contributes its rows twice.
    """
    log = _read_log(spark, data_dir)
    if days is None:
        return reads.reads_from_log(log)
    from collections import Counter

    listed = spark.createDataFrame(
        [(d, n) for d, n in sorted(Counter(days).items())], "day string, times int"
    ).select(F.col("day").cast("date").alias("ds"), "times")
    repeated = log.join(F.broadcast(listed), "ds").select(
        "ds", "line", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")
    )
    return reads.reads_from_log(repeated)


def reader_retention(spark: SparkSession, data_dir: str, within_days: int = 7) -> DataFrame:
    """Per reading app and day, readers who read again within a week, and their share."""
    from chapterlens.config import DEFAULT_RULES
    from chapterlens.operators.retention import reader_retention as _retention

    valid = _valid(spark, data_dir).where(F.col("app_id").isin(*DEFAULT_RULES.reading_apps))
    return _retention(valid, within_days)


def book_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading app and book, readers reaching each tenth of the furthest chapter read."""
    from chapterlens.config import DEFAULT_RULES
    from chapterlens.operators.retention import book_completion as _completion

    return _completion(_valid(spark, data_dir).where(F.col("app_id").isin(*DEFAULT_RULES.reading_apps)))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per reading app and ISO week."""
    return audience.weekly_active_users(_valid_visits(spark, data_dir))
