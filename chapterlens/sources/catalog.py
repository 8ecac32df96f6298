"""Book catalog snapshots: parsing, attribute selection and snapshot choice.

Each snapshot is a whole catalog.  A catalog line is the book id followed by
alternating keys and values, tab-separated.  A day's reports use the newest
snapshot on or before that day, taken whole: a book missing from it is not
catalogued that day even if an older snapshot lists it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chapterlens import config as C
from chapterlens.functions.text import attribute_arrays, attribute_map, is_blank, pick_param, split_keep_empty


def _attr(name: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("attrs"), F.lit(name)), F.lit(""))


def ingest_catalog(book_catalog: DataFrame, sep: str = "\t") -> DataFrame:
    """``(snapshot, book_id, attrs)``, one row per book and snapshot.

    Lines whose id is empty or white space are dropped.  When an id occurs on
    several lines of one snapshot, the line with the greatest
    ``(name, author, ncp)`` wins (absent attributes count as '').
    """
    fields = split_keep_empty(F.col("line"), sep)
    parsed = (
        book_catalog.select("snapshot", fields.alias("f"))
        .where(~is_blank(F.col("f")[0]))
        .select("snapshot", F.col("f")[0].alias("book_id"), attribute_map(F.col("f")).alias("attrs"))
    )
    return parsed.groupBy("snapshot", "book_id").agg(
        F.max_by("attrs", F.struct(_attr("name"), _attr("author"), _attr("ncp"))).alias("attrs")
    )


def select_book_attrs(catalog: DataFrame, keys: tuple[str, ...] = C.BOOK_ATTRIBUTES) -> DataFrame:
    """The book id and the named attributes as text columns ('' when absent)."""
    return catalog.select("snapshot", "book_id", *[_attr(k).alias(k) for k in keys])


def name_providers(books: DataFrame, provider_names: DataFrame) -> DataFrame:
    """Replace the ``ncp`` provider id by its display name; unknown ids pass through.

    ``provider_names`` is a dimension table; the planner broadcasts it while its
    measured size is under the broadcast threshold.
    """
    names = provider_names.select(F.col("provider_id").alias("ncp"), F.col("provider").alias("provider_name"))
    return books.join(names, "ncp", "left").withColumn(
        "provider", F.coalesce(F.col("provider_name"), F.col("ncp"))
    ).drop("provider_name")


def book_triples(book_catalog: DataFrame, sep: str = "\t") -> DataFrame:
    """``(snapshot, book_id, name, author, ncp)`` per book and snapshot.

    The same rows as :func:`select_book_attrs` of :func:`ingest_catalog` for
    these three attributes: the winning line of a repeated id is the one with
    the greatest triple, so the triple itself is the maximum and no attribute
    map has to be built or aggregated.
    """
    fields = split_keep_empty(F.col("line"), sep)
    lines = book_catalog.select("snapshot", fields.alias("f")).where(~is_blank(F.col("f")[0]))
    arrays = lines.select("snapshot", F.col("f")[0].alias("book_id"), *[
        a.alias(n) for a, n in zip(attribute_arrays(F.col("f")), ("keys", "values"))
    ])
    triple = F.struct(*[pick_param(F.col("keys"), F.col("values"), k).alias(k) for k in ("name", "author", "ncp")])
    return (
        arrays.groupBy("snapshot", "book_id")
        .agg(F.max(triple).alias("t"))
        .select("snapshot", "book_id", "t.name", "t.author", "t.ncp")
    )


def named_books(book_catalog: DataFrame, provider_names: DataFrame) -> DataFrame:
    """Every parsed catalog book with name, author and named provider."""
    return name_providers(book_triples(book_catalog), provider_names).select(
        "snapshot", "book_id", "name", "author", "provider"
    )


def snapshot_dates(book_catalog: DataFrame) -> list[dt.date]:
    """The catalog's snapshot dates, ascending.

    This is catalog metadata (one value per snapshot), read with a distinct over
    the snapshot column only; a catalog stored partitioned by snapshot answers
    it from its partition values.
    """
    return sorted(r[0] for r in book_catalog.select("snapshot").distinct().collect())


def snapshot_on(dates: list[dt.date], day: dt.date) -> dt.date | None:
    """The newest snapshot date on or before ``day`` (None when there is none)."""
    earlier = [d for d in dates if d <= day]
    return earlier[-1] if earlier else None


def snapshots_in_force(dates: list[dt.date], first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    """The snapshots in force on some day of ``[first_day, last_day]``."""
    start = snapshot_on(dates, first_day)
    return [d for d in dates if (start is not None and d == start) or first_day < d <= last_day]


def snapshot_in_force(day: Column, dates: list[dt.date]) -> Column:
    """Per row, the newest snapshot date on or before ``day``; null when there is none."""
    if not dates:
        return F.lit(None).cast("date")
    return F.array_max(F.filter(F.array(*[F.lit(d) for d in dates]), lambda s: s <= day))


def with_snapshot(rows: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Add ``snapshot``: the snapshot in force on each row's ``ds`` (null when none)."""
    return rows.withColumn("snapshot", snapshot_in_force(F.col("ds"), dates))


def books_of(book_catalog: DataFrame, provider_names: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """Named books of the given snapshots only; the snapshot filter reaches the scan."""
    lines = book_catalog.where(F.col("snapshot").isin([F.lit(d) for d in snapshots])) if snapshots else book_catalog.limit(0)
    return named_books(lines, provider_names)


def latest_snapshot(book_catalog: DataFrame, provider_names: DataFrame, as_of: str) -> DataFrame:
    """All books of the newest whole snapshot on or before ``as_of`` (empty if none)."""
    chosen = snapshot_on(snapshot_dates(book_catalog), dt.date.fromisoformat(as_of))
    return books_of(book_catalog, provider_names, [chosen] if chosen else [])


def catalog_for_days(book_catalog: DataFrame, provider_names: DataFrame, first_day: dt.date, last_day: dt.date):
    """The snapshots in force on ``[first_day, last_day]`` and their named books.

    For any day of the range, the newest of these snapshots on or before the
    day is the newest of all snapshots, so the per-row choice only has to look
    at the few snapshots of the range, however long the catalog's history.
    """
    used = snapshots_in_force(snapshot_dates(book_catalog), first_day, last_day)
    return used, books_of(book_catalog, provider_names, used)


def catalog_history(book_catalog: DataFrame, sep: str = "\t") -> DataFrame:
    """One row per book and period in which successive snapshots list it unchanged.

    ``valid_to`` is the day before the snapshot that ends the period, null for
    books that the newest snapshot still lists that way.  Of several lines of a
    book in one snapshot, the one with the greatest name, author and provider
    counts, then the one with the greatest other attributes.
    """
    first = ("name", "author", "ncp")
    order = (*first, *(k for k in C.BOOK_ATTRIBUTES if k not in first))
    fields = split_keep_empty(F.col("line"), sep)
    lines = (
        book_catalog.select("snapshot", fields.alias("f"))
        .where(~is_blank(F.col("f")[0]))
        .select("snapshot", F.col("f")[0].alias("book_id"), attribute_map(F.col("f")).alias("attrs"))
    )
    books = lines.groupBy("snapshot", "book_id").agg(F.max(F.struct(*[_attr(k).alias(k) for k in order])).alias("book"))

    dates = snapshot_dates(book_catalog)
    all_dates = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    by_date = Window.partitionBy("book_id").orderBy("position")
    unchanged = (F.lag("position").over(by_date) == F.col("position") - 1) & (F.lag("book").over(by_date) == F.col("book"))
    periods = (
        books.withColumn("position", F.array_position(all_dates, F.col("snapshot")))
        .withColumn("starts", F.when(unchanged, 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(by_date))
        .groupBy("book_id", "period")
        .agg(F.min("snapshot").alias("valid_from"), F.max("position").alias("last"), F.first("book").alias("book"))
    )
    # The position counts from 1, so it is the index of the following date.
    valid_to = F.date_sub(F.get(all_dates, F.col("last").cast("int")), 1)
    return periods.select("book_id", "valid_from", valid_to.alias("valid_to"), *[f"book.{k}" for k in C.BOOK_ATTRIBUTES])
