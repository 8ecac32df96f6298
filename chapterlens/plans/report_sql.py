"""Reference SQL (DuckDB dialect) for the catalog and reading-report queries.

Catalog lines are parsed with list functions; the catalog in force on a day
is the newest snapshot on or before it.  Defaults follow the query functions:
the as-of day is the last day of the read log.
"""

from __future__ import annotations

from chapterlens.plans.daily_sql import VALID_READS_SQL

_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _attr(key: str) -> str:
    # Last key-value pair of the line whose trimmed key is ``key``; '' when absent.
    return f"coalesce(list_filter(pairs, lambda p: p[1] = '{key}')[-1][2], '')"


CATALOG_PAIRS_SQL = f"""
SELECT snapshot, f[1] AS book_id,
       list_transform(range(1, (len(f) - 1) // 2 + 1),
                      lambda j: [regexp_replace(f[2 * j], {_TRIM}, '', 'g'), f[2 * j + 1]]) AS pairs
FROM (SELECT snapshot, string_split(line, chr(9)) AS f FROM book_catalog)
WHERE regexp_replace(f[1], {_TRIM}, '', 'g') <> ''
"""

BOOK_ATTRS_SQL = f"""
SELECT snapshot, book_id, name, author, mask_level, fee_flag, ncp, "by", tf, fc, ii, ci FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot, book_id ORDER BY name DESC, author DESC, ncp DESC) AS rn
  FROM (SELECT snapshot, book_id,
               {_attr('name')} AS name, {_attr('author')} AS author, {_attr('mask_level')} AS mask_level,
               {_attr('fee_flag')} AS fee_flag, {_attr('ncp')} AS ncp, {_attr('by')} AS "by",
               {_attr('tf')} AS tf, {_attr('fc')} AS fc, {_attr('ii')} AS ii, {_attr('ci')} AS ci
        FROM ({CATALOG_PAIRS_SQL})))
WHERE rn = 1
"""

NAMED_BOOKS_SQL = f"""
SELECT b.snapshot, b.book_id, b.name, b.author, coalesce(p.provider, b.ncp) AS provider
FROM ({BOOK_ATTRS_SQL}) b LEFT JOIN provider_names p ON p.provider_id = b.ncp
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT snapshot, book_id, name, author, provider FROM ({NAMED_BOOKS_SQL})
WHERE snapshot = (SELECT max(snapshot) FROM book_catalog WHERE snapshot <= (SELECT max(ds) FROM read_log))
"""

CATALOG_BY_APP_SQL = f"""
SELECT book_id, a.app_id, name, author, provider
FROM ({LATEST_SNAPSHOT_SQL}) CROSS JOIN (VALUES ('10001'), ('20001')) a(app_id)
"""

DAY_SNAPSHOTS_SQL = """
SELECT d.ds, max(s.snapshot) AS snapshot
FROM (SELECT DISTINCT ds FROM read_log) d JOIN (SELECT DISTINCT snapshot FROM book_catalog) s ON s.snapshot <= d.ds
GROUP BY d.ds
"""

ENRICHED_READS_SQL = f"""
SELECT r.ds, r.app_id, r.book_id, r.reader_id, r.chapter, r.area, r.category, b.name, b.author, b.provider
FROM ({VALID_READS_SQL}) r
JOIN ({DAY_SNAPSHOTS_SQL}) d ON d.ds = r.ds
JOIN ({NAMED_BOOKS_SQL}) b ON b.snapshot = d.snapshot AND b.book_id = r.book_id
WHERE r.app_id IN ('10001', '20001')
"""

BOOK_AREAS_SQL = f"""
SELECT ds, app_id, book_id,
       coalesce(list_sort(list_distinct(list(area) FILTER (WHERE area <> 0))), []::INTEGER[]) AS areas
FROM ({ENRICHED_READS_SQL}) GROUP BY ds, app_id, book_id
"""

BOOK_STATS_SQL = f"""
SELECT ds, app_id, category, book_id, count(DISTINCT reader_id)::BIGINT AS readers,
       count(DISTINCT (reader_id, chapter))::BIGINT AS chapter_reads
FROM ({ENRICHED_READS_SQL}) GROUP BY ds, app_id, category, book_id
"""

BOOK_META_SQL = f"""
SELECT DISTINCT ds, app_id, book_id, name, author, provider FROM ({ENRICHED_READS_SQL})
"""

AUDIENCE_BANDS_SQL = f"""
WITH banded AS (
  SELECT *, CASE WHEN readers <= 10 THEN 1 WHEN readers <= 100 THEN 2 WHEN readers <= 1000 THEN 3
                 WHEN readers <= 10000 THEN 4 ELSE 5 END AS band
  FROM ({BOOK_STATS_SQL})),
grid AS (
  SELECT g.ds, g.app_id, g.category, b.band, b.label
  FROM (SELECT DISTINCT ds, app_id, category FROM banded) g
  CROSS JOIN (VALUES (1, '1-10'), (2, '11-100'), (3, '101-1000'), (4, '1001-10000'), (5, '>10000')) b(band, label))
SELECT g.ds, g.app_id, g.category, g.band, g.label,
       count(s.book_id)::BIGINT AS books, coalesce(sum(s.readers), 0)::BIGINT AS readers,
       coalesce(sum(s.chapter_reads), 0)::BIGINT AS chapter_reads
FROM grid g LEFT JOIN banded s ON s.ds = g.ds AND s.app_id = g.app_id AND s.category = g.category AND s.band = g.band
GROUP BY g.ds, g.app_id, g.category, g.band, g.label
"""

BAND_SHARES_SQL = f"""
SELECT ds, app_id, category, band, books, readers, chapter_reads,
       CASE WHEN sum(books) OVER w <> 0 THEN 100.0 * books / sum(books) OVER w END AS book_share,
       CASE WHEN sum(readers) OVER w <> 0 THEN 100.0 * readers / sum(readers) OVER w END AS reader_share,
       CASE WHEN sum(chapter_reads) OVER w <> 0 THEN 100.0 * chapter_reads / sum(chapter_reads) OVER w END AS chapter_share
FROM ({AUDIENCE_BANDS_SQL}) WINDOW w AS (PARTITION BY ds, app_id, category)
"""

ORDER_BANDS_SQL = f"""
SELECT ds, app_id, category, band, readers,
       row_number() OVER (PARTITION BY ds, app_id, category ORDER BY readers DESC, band)::INTEGER AS position
FROM ({AUDIENCE_BANDS_SQL})
"""

PROVIDER_STATS_SQL = f"""
SELECT ds, app_id, provider, count(DISTINCT book_id)::BIGINT AS books, count(DISTINCT reader_id)::BIGINT AS readers,
       count(DISTINCT (reader_id, chapter))::BIGINT AS chapter_reads
FROM ({ENRICHED_READS_SQL}) GROUP BY ds, app_id, provider
"""

PROVIDER_SHARES_SQL = f"""
SELECT ds, app_id, provider, books, readers, chapter_reads,
       CASE WHEN sum(books) OVER w <> 0 THEN 100.0 * books / sum(books) OVER w END AS book_share,
       CASE WHEN sum(readers) OVER w <> 0 THEN 100.0 * readers / sum(readers) OVER w END AS reader_share,
       CASE WHEN sum(chapter_reads) OVER w <> 0 THEN 100.0 * chapter_reads / sum(chapter_reads) OVER w END AS chapter_share
FROM ({PROVIDER_STATS_SQL}) WINDOW w AS (PARTITION BY ds, app_id)
"""

TOP_BOOKS_SQL = f"""
SELECT s.ds, s.app_id, s.category, s.rank, s.book_id, m.name, m.author, m.provider, a.areas, s.readers, s.chapter_reads
FROM (SELECT *, row_number() OVER (PARTITION BY ds, app_id, category ORDER BY readers DESC, book_id)::INTEGER AS rank
      FROM ({BOOK_STATS_SQL})) s
JOIN ({BOOK_META_SQL}) m ON m.ds = s.ds AND m.app_id = s.app_id AND m.book_id = s.book_id
JOIN ({BOOK_AREAS_SQL}) a ON a.ds = s.ds AND a.app_id = s.app_id AND a.book_id = s.book_id
WHERE s.rank <= 10
"""

TOP_PROVIDERS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ds, app_id ORDER BY readers DESC, provider) AS rank
  FROM ({PROVIDER_STATS_SQL}))
SELECT ds, app_id, rank::INTEGER AS rank, provider, false AS is_other, books, readers, chapter_reads
FROM ranked WHERE rank <= 9
UNION ALL
SELECT ds, app_id, (least(count(*), 9) + 1)::INTEGER AS rank, NULL AS provider, true AS is_other,
       coalesce(sum(books) FILTER (WHERE rank > 9), 0)::BIGINT,
       coalesce(sum(readers) FILTER (WHERE rank > 9), 0)::BIGINT,
       coalesce(sum(chapter_reads) FILTER (WHERE rank > 9), 0)::BIGINT
FROM ranked GROUP BY ds, app_id
"""

BOOK_READ_SETS_SQL = f"""
SELECT ds, app_id, book_id, category, name, author, provider,
       list_sort(list(DISTINCT {{'reader_id': reader_id, 'chapter': chapter}})) AS reads
FROM ({ENRICHED_READS_SQL}) GROUP BY ds, app_id, book_id, category, name, author, provider
"""

BOOK_DETAIL_SQL = f"""
SELECT s.ds, s.app_id, s.book_id, s.category, s.name, s.author, s.provider, a.areas, s.reads
FROM ({BOOK_READ_SETS_SQL}) s
JOIN ({BOOK_AREAS_SQL}) a ON a.ds = s.ds AND a.app_id = s.app_id AND a.book_id = s.book_id
"""

INGEST_CATALOG_SQL = f"""
SELECT snapshot, book_id,
       map_from_entries(list_filter(kv, lambda p, i:
           len(kv) - list_position(list_reverse(list_transform(kv, lambda q: q.k)), p.k) + 1 = i)) AS attrs
FROM (
  SELECT snapshot, book_id, list_transform(pairs, lambda p: {{'k': p[1], 'v': p[2]}}) AS kv,
         row_number() OVER (PARTITION BY snapshot, book_id
                            ORDER BY {_attr('name')} DESC, {_attr('author')} DESC, {_attr('ncp')} DESC) AS rn
  FROM ({CATALOG_PAIRS_SQL}))
WHERE rn = 1
"""
