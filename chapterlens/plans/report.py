"""Catalog and reading-report queries over a data folder.

The catalog in force on a day is the newest whole snapshot on or before it.
Report statistics count valid reads of the reading apps whose book is in that
snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chapterlens.config import DEFAULT_RULES
from chapterlens.operators import books as book_ops
from chapterlens.operators import rankings
from chapterlens.operators.reads import valid_classified_reads
from chapterlens.sources import catalog as cat
from chapterlens.tables import in_days, last_day, read_table
from chapterlens.workspace import materialize as materialize_df

REPORT_SCHEMA = """section string, ds date, app_id string, category string, rank int, item string, name string,
    author string, provider string, areas array<int>, books bigint, readers bigint, chapter_reads bigint,
    book_share double, reader_share double, chapter_share double"""


class _Inputs:
    """The tables a report query reads, and the catalog in force per read day.

    ``valid`` are the valid reads.  With ``materialize`` their distinct grain
    and the catalog books in force are stored in the session's shared
    checkpoint folder first, so a report with several branches parses the log
    and the catalog once and every branch reads the stored rows (which also
    survive the loss of the executors that computed them).
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, materialize: bool = False, start: str | None = None, end: str | None = None
    ):
        self.read_log = in_days(read_table(spark, data_dir, "read_log"), start, end)
        self.book_catalog = read_table(spark, data_dir, "book_catalog")
        self.provider_names = read_table(spark, data_dir, "provider_names")
        self.valid_rows = valid_classified_reads(self.read_log)
        self.valid = materialize_df(book_ops.reading_grain(self.valid_rows)) if materialize else self.valid_rows
        # With a stored grain, its day span is read from the small stored table.
        first, last = (self.valid if materialize else self.read_log).agg(F.min("ds"), F.max("ds")).first()
        if first is None:
            self.snapshots, books = [], cat.books_of(self.book_catalog, self.provider_names, [])
        else:
            self.snapshots, books = cat.catalog_for_days(self.book_catalog, self.provider_names, first, last)
        self.books = materialize_df(books) if materialize else books

    def args(self):
        return self.valid, self.snapshots, self.books


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines parsed into one attribute map per snapshot and book."""
    return cat.ingest_catalog(read_table(spark, data_dir, "book_catalog"))


def select_book_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog book with its ten named attributes."""
    return cat.select_book_attrs(cat.ingest_catalog(read_table(spark, data_dir, "book_catalog")))


def name_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog book with its provider's display name."""
    return cat.named_books(read_table(spark, data_dir, "book_catalog"), read_table(spark, data_dir, "provider_names"))


def latest_snapshot(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Books of the newest snapshot on or before ``as_of`` (default: the log's last day)."""
    as_of = as_of or last_day(read_table(spark, data_dir, "read_log"))
    return cat.latest_snapshot(
        read_table(spark, data_dir, "book_catalog"), read_table(spark, data_dir, "provider_names"), as_of
    )


def catalog_by_app(spark: SparkSession, data_dir: str, as_of: str | None = None, mode: str = "daily") -> DataFrame:
    """Each book of the chosen snapshot paired with each app eligible for a report.

    ``mode`` 'daily' pairs with the reading apps, 'value' with the valuation apps.
    """
    apps = DEFAULT_RULES.reading_apps if mode == "daily" else DEFAULT_RULES.value_apps
    books = latest_snapshot(spark, data_dir, as_of)
    return books.select(
        "book_id", F.explode(F.array(*[F.lit(a) for a in apps])).alias("app_id"), "name", "author", "provider"
    )


def enrich_reads(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Valid reads of the reading apps with the day's catalog metadata."""
    inputs = _Inputs(spark, data_dir, start=start, end=end)
    return book_ops.enrich_reads(inputs.valid_rows, inputs.snapshots, inputs.books)


def book_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-zero reader areas per day, app and catalogued book."""
    return book_ops.book_areas(*_Inputs(spark, data_dir).args())


def book_read_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (reader, chapter) pairs per day, app, book and category."""
    return book_ops.book_read_sets(*_Inputs(spark, data_dir).args())


def book_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readers and reader-chapter pairs per day, app, category and book."""
    return book_ops.book_stats(*_Inputs(spark, data_dir).args())


def book_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book metadata, area list and read set per day, app, book and category."""
    inputs = _Inputs(spark, data_dir, materialize=True)
    return book_ops.book_detail(book_ops.book_read_sets(*inputs.args()), book_ops.book_areas(*inputs.args()))


def audience_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per audience band per day, app and category."""
    return rankings.audience_bands(book_ops.book_stats(*_Inputs(spark, data_dir).args()))


def band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audience band's share of its category."""
    return rankings.band_shares(audience_bands(spark, data_dir))


def order_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience bands ordered by summed readers."""
    return rankings.order_bands(audience_bands(spark, data_dir))


def provider_stats(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct books, readers and reader-chapter pairs per day, app and provider."""
    return book_ops.provider_stats(*_Inputs(spark, data_dir, start=start, end=end).args())


def provider_shares(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each provider's share of the day's audience."""
    return rankings.provider_shares(provider_stats(spark, data_dir, start, end))


def top_books(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_RULES.top_books, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Top books by readers per day, app and category, with metadata and areas."""
    inputs = _Inputs(spark, data_dir, materialize=True, start=start, end=end)
    stats = book_ops.book_stats_with_meta(*inputs.args())
    return rankings.top_books(stats, book_ops.book_areas(*inputs.args()), k)


def top_providers(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_RULES.top_providers, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Top providers by readers per day and app plus an 'other' row."""
    return rankings.top_providers(provider_stats(spark, data_dir, start, end), k)


def reading_report(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The daily per-app reading report as one long table with a ``section`` column.

    Sections: ``band`` (audience bands with shares and position), ``book``
    (top books per category with author, provider and areas) and ``provider``
    (top providers with shares and the 'other' row).  Columns not used by a
    section are null.  ``start`` and ``end`` restrict the report to a range of days.
    """
    inputs = _Inputs(spark, data_dir, materialize=True, start=start, end=end)
    stats = materialize_df(book_ops.book_stats_with_meta(*inputs.args()))
    bands = rankings.audience_bands(stats)
    positions = rankings.order_bands(bands).select("ds", "app_id", "category", "band", F.col("position").alias("rank"))
    providers = rankings.top_providers(book_ops.provider_stats(*inputs.args()))
    sections = {
        "band": rankings.band_shares(bands)
        .join(positions, ["ds", "app_id", "category", "band"])
        .withColumn("item", F.col("band").cast("string")),
        "book": rankings.top_books(stats, book_ops.book_areas(*inputs.args())).withColumnRenamed("book_id", "item"),
        # The ranked rows and the 'other' row add up to all providers, so their shares are shares of all.
        "provider": rankings.provider_shares(providers).withColumn("item", F.coalesce("provider", F.lit("other"))),
    }
    return long_table(sections, REPORT_SCHEMA)


def long_table(sections: dict[str, DataFrame], schema: str) -> DataFrame:
    """The rows of all sections with their name in ``section``; columns that a section lacks are null."""
    columns = StructType.fromDDL(schema)
    parts = [
        rows.withColumn("section", F.lit(name)).select(*[
            (F.col(c.name) if c.name == "section" or c.name in rows.columns else F.lit(None)).cast(c.dataType).alias(c.name)
            for c in columns
        ])
        for name, rows in sections.items()
    ]
    return reduce(DataFrame.unionByName, parts)
