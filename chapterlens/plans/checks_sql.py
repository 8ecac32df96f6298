"""Reference SQL (DuckDB dialect) for the data-quality and reconciliation checks."""

from __future__ import annotations

from chapterlens.plans.daily_sql import (
    CLASSIFIED_READS_SQL,
    EVENT_FIELDS_SQL,
    NORMALIZED_READS_SQL,
    TIMED_READS_SQL,
    VALID_READS_SQL,
    _int,
)
from chapterlens.plans.report_sql import BOOK_ATTRS_SQL, DAY_SNAPSHOTS_SQL, NAMED_BOOKS_SQL

_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

READ_LOG_VALIDATION_SQL = f"""
WITH raw AS (
  SELECT ds, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE line = '')::BIGINT AS blank,
         count(*) FILTER (WHERE line <> '' AND len(string_split(line, chr(1))) < 23)::BIGINT AS short,
         count(*) FILTER (WHERE len(string_split(line, chr(1))) > 23)::BIGINT AS wide,
         (count(*) - count(DISTINCT line))::BIGINT AS duplicates
  FROM read_log GROUP BY ds),
parsed AS (
  SELECT ds,
         count(*) FILTER (WHERE sort <> '' AND {_int('sort')} = 0 AND NOT regexp_full_match(sort, '[+-]?0+'))::BIGINT AS bad_chapter,
         count(*) FILTER (WHERE gid IN ('', '0'))::BIGINT AS no_book,
         count(*) FILTER (WHERE (CASE WHEN uid IN ('', '-1', '0') THEN appudid ELSE uid END) = '')::BIGINT AS no_reader
  FROM ({EVENT_FIELDS_SQL}) GROUP BY ds)
SELECT r.ds, r.lines, r.blank, r.short, r.wide,
       coalesce(p.bad_chapter, 0)::BIGINT AS bad_chapter, coalesce(p.no_book, 0)::BIGINT AS no_book,
       coalesce(p.no_reader, 0)::BIGINT AS no_reader, r.duplicates
FROM raw r LEFT JOIN parsed p ON p.ds = r.ds
"""

CATALOG_QUALITY_SQL = f"""
WITH lines AS (
  SELECT snapshot, f[1] AS book_id, regexp_replace(f[1], {_TRIM}, '', 'g') = '' AS empty_id,
         len(f) % 2 = 0 AS dangling,
         list_transform(range(1, (len(f) - 1) // 2 + 1), lambda j: regexp_replace(f[2 * j], {_TRIM}, '', 'g')) AS ks
  FROM (SELECT snapshot, string_split(line, chr(9)) AS f FROM book_catalog)),
per_line AS (
  SELECT snapshot, count(*)::BIGINT AS lines, count(*) FILTER (WHERE empty_id)::BIGINT AS empty_id,
         count(DISTINCT book_id) FILTER (WHERE NOT empty_id)::BIGINT AS books,
         count(*) FILTER (WHERE dangling)::BIGINT AS dangling_key,
         count(*) FILTER (WHERE len(list_distinct(ks)) < len(ks))::BIGINT AS repeated_key
  FROM lines GROUP BY snapshot),
repeated AS (
  SELECT snapshot, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_ids
  FROM (SELECT snapshot, book_id, count(*) AS n FROM lines WHERE NOT empty_id GROUP BY snapshot, book_id)
  GROUP BY snapshot),
providers AS (
  SELECT b.snapshot, count(*) FILTER (WHERE b.ncp = '')::BIGINT AS no_provider,
         count(*) FILTER (WHERE b.ncp <> '' AND p.provider_id IS NULL)::BIGINT AS unnamed_provider
  FROM ({BOOK_ATTRS_SQL}) b LEFT JOIN provider_names p ON p.provider_id = b.ncp GROUP BY b.snapshot)
SELECT l.snapshot, l.lines, l.empty_id, l.books, coalesce(r.repeated_ids, 0)::BIGINT AS repeated_ids,
       l.dangling_key, l.repeated_key, coalesce(p.no_provider, 0)::BIGINT AS no_provider,
       coalesce(p.unnamed_provider, 0)::BIGINT AS unnamed_provider
FROM per_line l LEFT JOIN repeated r ON r.snapshot = l.snapshot LEFT JOIN providers p ON p.snapshot = l.snapshot
"""

UNMAPPED_APP_KEYS_SQL = """
SELECT ds, app_key, count(*)::BIGINT AS visits, count(DISTINCT device_id)::BIGINT AS devices
FROM (SELECT ds, CASE WHEN len(f) >= 4 THEN f[1] ELSE '' END AS app_key,
             CASE WHEN len(f) >= 4 THEN f[4] ELSE '' END AS device_id
      FROM (SELECT ds, string_split(line, chr(1)) AS f FROM visit_log WHERE line <> ''))
WHERE app_key NOT IN (SELECT app_key FROM app_keys)
GROUP BY ds, app_key
"""

BILLING_DISAGREEMENT_SQL = f"""
SELECT ds, app_id, category,
       count(*) FILTER (WHERE is_paid AND category NOT IN ('paid', 'subscription'))::BIGINT AS paid_not_category,
       count(*) FILTER (WHERE NOT is_paid AND category IN ('paid', 'subscription'))::BIGINT AS category_not_paid
FROM (SELECT *, (usertype = '包月' AND booktype = '包月')
                OR ((lower(flag) = 'yes' OR flag IN ('付费', '包月')) AND booktype NOT IN ('免费CP书', '赠书', '断更')) AS is_paid
      FROM ({CLASSIFIED_READS_SQL}))
WHERE is_paid <> (category IN ('paid', 'subscription'))
GROUP BY ds, app_id, category
"""

UNCATALOGUED_READS_SQL = f"""
SELECT r.ds, r.app_id, count(DISTINCT r.book_id)::BIGINT AS books, count(DISTINCT r.reader_id)::BIGINT AS readers,
       count(*)::BIGINT AS reads
FROM ({VALID_READS_SQL}) r
LEFT JOIN ({DAY_SNAPSHOTS_SQL}) d ON d.ds = r.ds
WHERE r.app_id IN ('10001', '20001')
  AND NOT EXISTS (SELECT 1 FROM ({NAMED_BOOKS_SQL}) b WHERE b.snapshot = d.snapshot AND b.book_id = r.book_id)
GROUP BY r.ds, r.app_id
"""

LATE_READS_SQL = f"""
SELECT ds, app_id, lag_days::INTEGER AS lag_days, count(*)::BIGINT AS reads,
       count(DISTINCT book_id) FILTER (WHERE book_id <> '')::BIGINT AS books
FROM (SELECT *, date_diff('day', DATE '1970-01-01' + CAST(try_cast(header_time AS BIGINT) // 86400000 AS INTEGER), ds) AS lag_days
      FROM ({TIMED_READS_SQL})
      WHERE regexp_full_match(header_time, '[0-9]+') AND try_cast(header_time AS BIGINT) IS NOT NULL)
WHERE lag_days >= 1
GROUP BY ds, app_id, lag_days
"""

BOOK_PROFILE_SQL = f"""
WITH day_reads AS (
  SELECT * FROM ({NORMALIZED_READS_SQL})
  WHERE ds = (SELECT max(ds) FROM read_log) AND book_id <> '' AND app_id <> '' AND reader_id <> ''
    AND app_id IN ('10001', '20001')),
attrs AS (
  SELECT * FROM ({BOOK_ATTRS_SQL})
  WHERE snapshot = (SELECT max(snapshot) FROM book_catalog WHERE snapshot <= (SELECT max(ds) FROM read_log)))
SELECT r.book_id, r.app_id, a.name, a.author, a.ncp, a.mask_level, a.fee_flag, a."by", a.tf, a.fc, a.ii, a.ci,
       count(DISTINCT r.reader_id)::BIGINT AS users,
       count(DISTINCT (r.reader_id, r.chapter))::BIGINT AS chapters,
       count(DISTINCT r.reader_id) FILTER (WHERE r.booktype = '包月' AND r.usertype = '包月')::BIGINT AS sub_users,
       count(DISTINCT (r.reader_id, r.chapter)) FILTER (WHERE r.booktype = '包月' AND r.usertype = '包月')::BIGINT AS sub_chapters,
       count(DISTINCT r.reader_id) FILTER (WHERE r.booktype = '包月' AND r.usertype <> '包月')::BIGINT AS nonsub_users,
       count(DISTINCT (r.reader_id, r.chapter)) FILTER (WHERE r.booktype = '包月' AND r.usertype <> '包月')::BIGINT AS nonsub_chapters
FROM day_reads r JOIN attrs a ON a.book_id = r.book_id
GROUP BY ALL
"""
