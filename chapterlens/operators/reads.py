"""From parsed read lines to normalised, classified reads.

The chain is ``select_event_fields`` -> ``normalize_reads`` -> ``with_category``
/ ``with_billing`` -> ``valid_reads``.  Every step is a projection or filter, so
Spark fuses the whole chain with the scan into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chapterlens import config as C
from chapterlens.config import DEFAULT_RULES, Rules
from chapterlens.functions import classify
from chapterlens.functions.identity import coerce_int, normalize_book_id, resolve_reader, route_app
from chapterlens.functions.text import bag_keys, bag_values, has_key, pick_param, split_keep_empty

READ_COLUMNS = ("ds", "book_id", "app_id", "reader_id", "chapter", "area", "category")


def select_event_fields(
    read_log: DataFrame, keys: Iterable[str] = C.EVENT_KEYS, headers: Iterable[str] = ()
) -> DataFrame:
    """``ds`` plus the named fields of every parseable raw line, as text; see :func:`line_fields`."""
    return line_fields(read_log, keys, headers).where(F.col("n_fields") >= C.READ_LOG_MIN_FIELDS).drop("n_fields")


def line_fields(
    read_log: DataFrame, keys: Iterable[str] = C.EVENT_KEYS, headers: Iterable[str] = (), keep: Iterable[str] = ()
) -> DataFrame:
    """``ds``, ``n_fields`` and the named fields of every raw line, short ones included, as text.

    A field is the parameter of that key if present, else the header of that
    name, else ''.  ``headers`` adds raw header fields by name (as
    ``header_<name>``), for checks that need the header itself; ``keep`` names
    columns of ``read_log`` to carry along.

    Each line is split once and its parameter bag turned into key and value
    arrays once.  The fields are produced by a one-row generator: filters that
    later jobs place on these fields (valid reads, one app, one day) are then
    evaluated on the produced values and are not pushed below the parser, where
    the optimizer would inline and re-run the parsing for every predicate.
    """
    keys, keep = [k.strip() for k in keys], list(keep)
    fields = split_keep_empty(F.col("line"), C.FIELD_SEP)
    parsed = read_log.select(
        "ds",
        *keep,
        F.size(fields).alias("n_fields"),
        fields.alias("f"),
    ).select(
        "ds",
        *keep,
        "n_fields",
        "f",
        bag_keys(F.get(F.col("f"), C.PARAMS_POSITION)).alias("bag_keys"),
        bag_values(F.get(F.col("f"), C.PARAMS_POSITION)).alias("bag_values"),
    )

    def field(key: str) -> Column:
        value = pick_param(F.col("bag_keys"), F.col("bag_values"), key)
        if key in C.READ_LOG_HEADERS:
            fallback = F.get(F.col("f"), C.READ_LOG_HEADERS.index(key))
            return F.when(has_key(F.col("bag_keys"), key), value).otherwise(fallback)
        return value

    record = F.struct(
        F.col("ds").alias("ds"),
        F.col("n_fields").alias("n_fields"),
        *[F.col(k).alias(k) for k in keep],
        *[field(k).alias(k) for k in keys],
        *[F.get(F.col("f"), C.READ_LOG_HEADERS.index(h)).alias(f"header_{h}") for h in headers],
    )
    return parsed.select(F.inline(F.array(record)))


def normalize_reads(fields: DataFrame, rules: Rules = DEFAULT_RULES, keep: Iterable[str] = ()) -> DataFrame:
    """Book, app, reader, chapter and area of every read, with its type fields.

    * ``book_id`` is ``i_`` + gid, or '' when gid is '' or '0' (textual test).
    * ``app_id`` is appid ('' becomes the default app); a gid at or above the
      comic threshold routes the read to the comic app.
    * ``reader_id`` is uid unless it is '', '-1' or '0', then appudid.
    * ``chapter`` and ``area`` are lenient integers (0 when unparsable).
    """
    gid = F.col("gid")
    return fields.select(
        "ds",
        normalize_book_id(gid).alias("book_id"),
        route_app(F.col("appid"), gid, rules).alias("app_id"),
        resolve_reader(F.col("uid"), F.col("appudid")).alias("reader_id"),
        coerce_int(F.col("sort")).alias("chapter"),
        coerce_int(F.col("userarea")).alias("area"),
        "usertype",
        "booktype",
        F.col("ischapterincharged").alias("flag"),
        *keep,
    )


def with_category(reads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the payment ``category`` used by audience and revenue reports."""
    return reads.withColumn(
        "category", classify.category(F.col("booktype"), F.col("usertype"), F.col("flag"), rules)
    )


def with_billing(reads: DataFrame) -> DataFrame:
    """Add ``is_paid``, the valuation rule's paid flag."""
    return reads.withColumn("is_paid", classify.is_paid(F.col("booktype"), F.col("usertype"), F.col("flag")))


def classify_reads(reads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalised reads with their payment category."""
    return with_category(reads, rules).select(*READ_COLUMNS)


def classify_billing(reads: DataFrame) -> DataFrame:
    """Normalised reads with the valuation paid flag."""
    return with_billing(reads).select("ds", "book_id", "app_id", "reader_id", "chapter", "is_paid")


def is_valid_read() -> Column:
    """A read counted by the daily reports: known book, app and reader."""
    return (F.col("book_id") != "") & (F.col("app_id") != "") & (F.col("reader_id") != "")


def valid_reads(classified: DataFrame) -> DataFrame:
    """Reads with a non-empty book, app and reader; repeats kept."""
    return classified.where(is_valid_read())


def slice_reads(reads: DataFrame, apps: Iterable[str], categories: Iterable[str]) -> DataFrame:
    """Restrict reads to chosen apps and categories (exact match)."""
    return reads.where(F.col("app_id").isin(*list(apps)) & F.col("category").isin(*list(categories)))


def reads_from_log(read_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw read-log lines to normalised reads (all columns of :func:`normalize_reads`)."""
    return normalize_reads(select_event_fields(read_log), rules)


def valid_classified_reads(read_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw read-log lines to the valid, classified reads of the daily reports."""
    return valid_reads(classify_reads(reads_from_log(read_log, rules), rules))


def timed_valid_reads(read_log: DataFrame, rules: Rules = DEFAULT_RULES, keep: Iterable[str] = ()) -> DataFrame:
    """Valid reads with ``read_ms``, the client time in epoch milliseconds, and other columns named in ``keep``.

    Reads whose time header is not a number of ASCII digits that fits 64 bits are left out.
    """
    reads = with_category(normalize_reads(select_event_fields(read_log, headers=("time",)), rules, keep=("header_time",)), rules)
    time = F.col("header_time")
    return (
        reads.where(is_valid_read() & time.rlike(r"^[0-9]+\z"))
        .select("ds", "app_id", "reader_id", "book_id", "chapter", time.try_cast("bigint").alias("read_ms"), *keep)
        .where(F.col("read_ms").isNotNull())
    )
