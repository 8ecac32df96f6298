"""Per-book reading statistics of catalogued books.

Book rankings only count books of the catalog in force on the day of the read.
Because the catalog join only filters and attaches metadata (one catalog row
per snapshot and book), every aggregate here is computed on the reads first and
joined to the catalog afterwards: the join then sees one row per book instead of
one per read, and a book that holds a large share of all reads cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens import config as C
from chapterlens.config import DEFAULT_RULES, Rules
from chapterlens.sources.catalog import with_snapshot

META = ("name", "author", "provider")


def reading_app_reads(valid_reads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid reads of the reading apps (comics and other apps excluded)."""
    return valid_reads.where(F.col("app_id").isin(*rules.reading_apps))


def reading_grain(valid_reads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (day, app, category, book, reader, chapter, area) reads of the reading apps.

    Every per-book and per-provider statistic is a distinct count, so it is
    the same over this set as over the raw reads.  A report that derives all of
    its tables from one grain parses the log once: Spark computes the grain's
    shuffle once and reuses it for every consumer.
    """
    return (
        reading_app_reads(valid_reads, rules)
        .select("ds", "app_id", "category", "book_id", "reader_id", "chapter", "area")
        .distinct()
    )


def catalogued(rows: DataFrame, snapshots: list, books: DataFrame) -> DataFrame:
    """Keep rows whose ``book_id`` is in the day's snapshot and attach its metadata.

    ``rows`` carry ``ds`` and ``book_id``; ``snapshots`` are the catalog's
    snapshot dates and ``books`` one row per ``(snapshot, book_id)`` with name,
    author and provider.  Each row's snapshot is computed from its day, so the
    join is an equi-join on (snapshot, book_id).
    """
    return with_snapshot(rows, snapshots).join(books, ["snapshot", "book_id"]).drop("snapshot")


def enrich_reads(valid_reads: DataFrame, snapshots: list, books: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Row-level reads of the reading apps with catalog metadata; uncatalogued books dropped."""
    return catalogued(reading_app_reads(valid_reads, rules), snapshots, books).select(
        "ds", "app_id", "book_id", "reader_id", "chapter", "area", "category", *META
    )


def book_areas(valid_reads: DataFrame, snapshots: list, books: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sorted distinct non-zero reader areas per day, app and catalogued book."""
    areas = (
        reading_app_reads(valid_reads, rules)
        .groupBy("ds", "app_id", "book_id")
        .agg(F.array_sort(F.collect_set(F.when(F.col("area") != 0, F.col("area")))).alias("areas"))
    )
    return catalogued(areas, snapshots, books).select("ds", "app_id", "book_id", "areas")


def book_stats_with_meta(valid_reads: DataFrame, snapshots: list, books: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct readers and (reader, chapter) pairs per day, app, category and book, with metadata."""
    stats = (
        reading_app_reads(valid_reads, rules)
        .groupBy("ds", "app_id", "category", "book_id")
        .agg(
            F.count_distinct("reader_id").alias("readers"),
            F.count_distinct("reader_id", "chapter").alias("chapter_reads"),
        )
    )
    return catalogued(stats, snapshots, books)


def book_stats(valid_reads: DataFrame, snapshots: list, books: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct readers and (reader, chapter) pairs per day, app, category and catalogued book."""
    return book_stats_with_meta(valid_reads, snapshots, books, rules).select(
        "ds", "app_id", "category", "book_id", "readers", "chapter_reads"
    )


def book_read_sets(valid_reads: DataFrame, snapshots: list, books: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sorted distinct (reader_id, chapter) pairs per day, app, book and category.

    Repeats are removed by a distributed distinct before the pairs of a group
    are gathered, so each pair crosses the network once.  The gathered list is
    the output itself: one row per book and category.
    """
    pairs = (
        reading_app_reads(valid_reads, rules)
        .select("ds", "app_id", "book_id", "category", "reader_id", "chapter")
        .distinct()
    )
    sets = pairs.groupBy("ds", "app_id", "book_id", "category").agg(
        F.array_sort(F.collect_list(F.struct("reader_id", "chapter"))).alias("reads")
    )
    return catalogued(sets, snapshots, books).select(
        "ds", "app_id", "book_id", "category", *META, "reads"
    )


def book_detail(read_sets: DataFrame, areas: DataFrame) -> DataFrame:
    """Read sets with the book's area list over all its categories."""
    return read_sets.join(areas, ["ds", "app_id", "book_id"]).select(
        "ds", "app_id", "book_id", "category", *META, "areas", "reads"
    )


def provider_stats(valid_reads: DataFrame, snapshots: list, books: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct books, readers and (reader, chapter) pairs per day, app and provider.

    Reads are first reduced to distinct (day, app, book, reader, chapter) so
    repeats never reach the catalog join.  A reader's chapter 2 of two books of
    one provider counts once in ``chapter_reads``.
    """
    distinct_reads = (
        reading_app_reads(valid_reads, rules)
        .select("ds", "app_id", "book_id", "reader_id", "chapter")
        .distinct()
    )
    return (
        catalogued(distinct_reads, snapshots, books)
        .groupBy("ds", "app_id", "provider")
        .agg(
            F.count_distinct("book_id").alias("books"),
            F.count_distinct("reader_id").alias("readers"),
            F.count_distinct("reader_id", "chapter").alias("chapter_reads"),
        )
    )


def book_profile(day_reads: DataFrame, attrs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Wide profile per book and reading app: ten catalog attributes and audience.

    ``day_reads`` are the valid normalised reads of one day (with ``usertype``
    and ``booktype``); ``attrs`` the attribute columns of one snapshot.
    Subscriber groups cover subscription books only, split by the reader's
    user type.
    """
    sub_book = F.col("booktype") == C.BOOK_TYPE_SUBSCRIPTION
    subscriber = F.col("usertype") == C.USER_TYPE_SUBSCRIBER

    def group(cond, name):
        pair = F.when(cond, F.struct("reader_id", "chapter"))
        return [
            F.count_distinct(F.when(cond, F.col("reader_id"))).alias(f"{name}users"),
            F.count_distinct(pair).alias(f"{name}chapters"),
        ]

    profile = (
        day_reads.where(F.col("app_id").isin(*rules.reading_apps))
        .groupBy("book_id", "app_id")
        .agg(
            *group(F.lit(True), ""),
            *group(sub_book & subscriber, "sub_"),
            *group(sub_book & ~subscriber, "nonsub_"),
        )
    )
    return profile.join(attrs.drop("snapshot"), "book_id").select(
        "book_id", "app_id", *C.BOOK_PROFILE_ATTRS,
        "users", "chapters", "sub_users", "sub_chapters", "nonsub_users", "nonsub_chapters",
    )
