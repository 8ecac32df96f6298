"""Reference SQL (DuckDB dialect) for the queries about readers and the catalog history."""

from __future__ import annotations

from chapterlens.plans.daily_sql import CLASSIFIED_READS_SQL, DAILY_ACTIVE_USERS_SQL, EVENT_FIELDS_SQL, VALID_VISITS_SQL, _int, _param
from chapterlens.plans.report_sql import CATALOG_PAIRS_SQL, _attr

TIMED_VALID_READS_SQL = f"""
SELECT * FROM (
  SELECT CASE WHEN gid IN ('', '0') THEN '' ELSE 'i_' || gid END AS book_id,
         CASE WHEN {_int('gid')} >= 200000000 THEN '20001_1' WHEN appid = '' THEN '10001' ELSE appid END AS app_id,
         CASE WHEN uid IN ('', '-1', '0') THEN appudid ELSE uid END AS reader_id,
         {_int('sort')} AS chapter,
         CASE WHEN regexp_full_match(f[20], '[0-9]+') THEN try_cast(f[20] AS BIGINT) END AS read_ms
  FROM (SELECT f, {_param('gid')} AS gid, {_param('appid')} AS appid, {_param('uid')} AS uid,
               {_param('appudid')} AS appudid, {_param('sort')} AS sort
        FROM (SELECT f, string_split(f[22], chr(2)) AS entries
              FROM (SELECT string_split(line, chr(1)) AS f FROM read_log) WHERE len(f) >= 23)))
WHERE book_id <> '' AND app_id <> '' AND reader_id <> '' AND read_ms IS NOT NULL
"""

READING_SESSIONS_SQL = f"""
SELECT app_id, reader_id, min(read_ms) AS started_ms, max(read_ms) AS ended_ms,
       count(DISTINCT book_id) AS books, count(DISTINCT (book_id, chapter)) AS chapter_reads
FROM (SELECT *, sum(starts) OVER (PARTITION BY app_id, reader_id ORDER BY read_ms) AS session
      FROM (SELECT *, CASE WHEN read_ms - lag(read_ms) OVER (PARTITION BY app_id, reader_id ORDER BY read_ms) <= 1800000
                           THEN 0 ELSE 1 END AS starts
            FROM ({TIMED_VALID_READS_SQL})))
GROUP BY app_id, reader_id, session
"""

READING_PROGRESS_SQL = f"""
SELECT app_id, reader_id, book_id, max(read_ms) AS last_read_ms,
       max(chapter) FILTER (read_ms = latest) AS last_chapter, max(chapter) AS furthest_chapter
FROM (SELECT *, max(read_ms) OVER (PARTITION BY app_id, reader_id, book_id) AS latest FROM ({TIMED_VALID_READS_SQL}))
GROUP BY app_id, reader_id, book_id
"""

# The classified reads lack the device, so the category is taken through a reader id that is the device.
_DEVICE_READS_SQL = CLASSIFIED_READS_SQL.replace(
    EVENT_FIELDS_SQL, f"SELECT * REPLACE ('' AS uid, CASE WHEN gid IN ('', '0') THEN gid ELSE '1' END AS gid) FROM ({EVENT_FIELDS_SQL})"
)

VISIT_CONVERSION_SQL = f"""
SELECT ds, app_id, visitors, reading, paying,
       CASE WHEN visitors > 0 THEN 100.0::DOUBLE * reading / visitors END AS reading_share,
       CASE WHEN reading > 0 THEN 100.0::DOUBLE * paying / reading END AS paying_share
FROM (SELECT g.ds, g.app_id, count(DISTINCT v.device_id) AS visitors, count(DISTINCT r.reader_id) AS reading,
             count(DISTINCT r.reader_id) FILTER (r.category IN ('paid', 'subscription')) AS paying
      FROM ({DAILY_ACTIVE_USERS_SQL}) g
      LEFT JOIN (SELECT DISTINCT * FROM ({VALID_VISITS_SQL}) WHERE device_id <> '') v ON v.ds = g.ds AND v.app_id = g.app_id
      LEFT JOIN (SELECT DISTINCT ds, app_id, reader_id, category FROM ({_DEVICE_READS_SQL}) WHERE book_id <> '') r
             ON r.ds = v.ds AND r.app_id = v.app_id AND r.reader_id = v.device_id
      GROUP BY g.ds, g.app_id)
"""

_ATTRIBUTES = ("name", "author", "mask_level", "fee_flag", "ncp", "by", "tf", "fc", "ii", "ci")
_BOOK = ", ".join(f'"{a}"' for a in _ATTRIBUTES)

# A period is a run in which the snapshot's number less the row's number, per book and attributes, stays the same.
CATALOG_HISTORY_SQL = f"""
WITH dates AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS n,
                      lead(snapshot) OVER (ORDER BY snapshot) AS following
               FROM (SELECT DISTINCT snapshot FROM book_catalog)),
     lines AS (SELECT snapshot, book_id, {", ".join(f'{_attr(a)} AS "{a}"' for a in _ATTRIBUTES)} FROM ({CATALOG_PAIRS_SQL})),
     books AS (SELECT * FROM lines QUALIFY row_number() OVER (
                 PARTITION BY snapshot, book_id
                 ORDER BY name DESC, author DESC, ncp DESC, mask_level DESC, fee_flag DESC, "by" DESC, tf DESC, fc DESC,
                          ii DESC, ci DESC) = 1),
     runs AS (SELECT *, n - row_number() OVER (PARTITION BY book_id, {_BOOK} ORDER BY n) AS run FROM books JOIN dates USING (snapshot))
SELECT book_id, min(snapshot) AS valid_from, (arg_max(coalesce(following, DATE '9999-01-01'), n)) AS valid_to, {_BOOK}
FROM runs GROUP BY book_id, {_BOOK}, run
"""
CATALOG_HISTORY_SQL = f"""
SELECT * REPLACE (CASE WHEN valid_to < DATE '9999-01-01' THEN (valid_to - INTERVAL 1 DAY)::DATE END AS valid_to)
FROM ({CATALOG_HISTORY_SQL})
"""
