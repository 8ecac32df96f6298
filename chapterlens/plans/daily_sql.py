"""Reference SQL (DuckDB dialect) for the daily audience and revenue queries.

Each constant states in plain SQL what one query of :mod:`chapterlens.plans.daily`
returns, over the input tables registered as views under their own names.  The
SQL parses the text formats with list functions rather than the regular
expressions the Spark code uses, so the two implementations check each other.
"""

from __future__ import annotations

# Surrounding characters removed from keys: control characters and space.
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _param(key: str) -> str:
    # Last entry of the bag whose trimmed key is ``key``; '' when absent or bare.
    return (
        "coalesce(split_part(list_filter(entries, lambda e: "
        f"regexp_replace(split_part(e, chr(3), 1), {_TRIM}, '', 'g') = '{key}')[-1], chr(3), 2), '')"
    )


def _int(col: str) -> str:
    # Lenient 32-bit integer: signed ASCII digits in range, else 0.
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN coalesce(try_cast({col} AS INTEGER), 0) ELSE 0 END)"


EVENT_FIELDS_SQL = f"""
SELECT ds,
       {_param('uid')} AS uid, {_param('appudid')} AS appudid, {_param('sort')} AS sort,
       {_param('usertype')} AS usertype, {_param('booktype')} AS booktype, {_param('gid')} AS gid,
       {_param('appid')} AS appid, {_param('ischapterincharged')} AS ischapterincharged,
       {_param('userarea')} AS userarea
FROM (SELECT ds, f, string_split(f[22], chr(2)) AS entries
      FROM (SELECT ds, string_split(line, chr(1)) AS f FROM read_log)
      WHERE len(f) >= 23)
"""

TIMED_READS_SQL = f"""
SELECT ds,
       CASE WHEN gid IN ('', '0') THEN '' ELSE 'i_' || gid END AS book_id,
       CASE WHEN {_int('gid')} >= 200000000 THEN '20001_1' WHEN appid = '' THEN '10001' ELSE appid END AS app_id,
       f[20] AS header_time
FROM (SELECT ds, f, {_param('gid')} AS gid, {_param('appid')} AS appid
      FROM (SELECT ds, f, string_split(f[22], chr(2)) AS entries
            FROM (SELECT ds, string_split(line, chr(1)) AS f FROM read_log)
            WHERE len(f) >= 23))
"""

NORMALIZED_READS_SQL = f"""
SELECT ds,
       CASE WHEN gid IN ('', '0') THEN '' ELSE 'i_' || gid END AS book_id,
       CASE WHEN {_int('gid')} >= 200000000 THEN '20001_1' WHEN appid = '' THEN '10001' ELSE appid END AS app_id,
       CASE WHEN uid IN ('', '-1', '0') THEN appudid ELSE uid END AS reader_id,
       {_int('sort')} AS chapter,
       {_int('userarea')} AS area,
       usertype, booktype, ischapterincharged AS flag
FROM ({EVENT_FIELDS_SQL})
"""

CLASSIFIED_READS_SQL = f"""
SELECT ds, book_id, app_id, reader_id, chapter, area,
       CASE WHEN booktype = '免费互联网书' THEN 'web'
            WHEN booktype = '包月' AND usertype = '包月' THEN 'subscription'
            WHEN booktype IN ('免费CP书', '赠书', '断更') THEN 'free_provider'
            WHEN booktype = '包月' AND base = 'free_provider' THEN 'free_subscription_book'
            WHEN booktype = '按章计费' AND base = 'free_provider' THEN 'free_preview'
            ELSE base END AS category,
       usertype, booktype, flag
FROM (SELECT *,
             CASE WHEN flag = '' OR lower(flag) = 'no' OR flag = '免费' THEN 'free_provider'
                  WHEN lower(flag) = 'yes' THEN 'paid'
                  WHEN flag = '付费' THEN 'paid'
                  WHEN flag = '限免' THEN 'limited_free'
                  WHEN flag = '包月' THEN 'subscription'
                  WHEN flag = '免费(免费cp)' THEN 'free_provider'
                  WHEN flag = '免费(包月书)' THEN 'free_subscription_book'
                  WHEN flag = '免费(按章计费)' THEN 'free_preview'
                  WHEN flag = '互联网' THEN 'web'
                  ELSE flag END AS base
      FROM ({NORMALIZED_READS_SQL}))
"""

BILLED_READS_SQL = f"""
SELECT ds, book_id, app_id, reader_id, chapter,
       (usertype = '包月' AND booktype = '包月')
       OR ((lower(flag) = 'yes' OR flag IN ('付费', '包月')) AND booktype NOT IN ('免费CP书', '赠书', '断更')) AS is_paid
FROM ({NORMALIZED_READS_SQL})
"""

VALID_READS_SQL = f"""
SELECT ds, book_id, app_id, reader_id, chapter, area, category
FROM ({CLASSIFIED_READS_SQL})
WHERE book_id <> '' AND app_id <> '' AND reader_id <> ''
"""

VALID_VISITS_SQL = """
SELECT ds, app_id, device_id FROM (
  SELECT v.ds, coalesce(k.app_id, v.app_key) AS app_id, v.device_id
  FROM (SELECT ds,
               CASE WHEN len(f) >= 4 THEN f[1] ELSE '' END AS app_key,
               CASE WHEN len(f) >= 4 THEN f[4] ELSE '' END AS device_id
        FROM (SELECT ds, string_split(line, chr(1)) AS f FROM visit_log WHERE line <> '')) v
  LEFT JOIN app_keys k ON k.app_key = v.app_key)
WHERE app_id <> '' OR device_id <> ''
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT d.ds, a.app_id, coalesce(c.dau, 0)::BIGINT AS dau
FROM (SELECT DISTINCT ds FROM visit_log) d
CROSS JOIN (VALUES ('10001'), ('20001')) a(app_id)
LEFT JOIN (SELECT ds, app_id, count(DISTINCT device_id) AS dau FROM ({VALID_VISITS_SQL}) GROUP BY ALL) c
  ON c.ds = d.ds AND c.app_id = a.app_id
"""

APP_TOTALS_SQL = f"""
SELECT ds, app_id, count(DISTINCT book_id)::BIGINT AS books, count(DISTINCT reader_id)::BIGINT AS readers,
       count(DISTINCT (book_id, reader_id, chapter))::BIGINT AS chapter_reads
FROM ({VALID_READS_SQL}) GROUP BY ds, app_id
"""

CATEGORY_TOTALS_SQL = f"""
SELECT ds, app_id, category, count(DISTINCT book_id)::BIGINT AS books,
       count(DISTINCT reader_id)::BIGINT AS readers,
       count(DISTINCT (book_id, reader_id, chapter))::BIGINT AS chapter_reads
FROM ({VALID_READS_SQL}) GROUP BY ds, app_id, category
"""

DAILY_REVENUE_SQL = f"""
SELECT ds, app_id, ad_value, paid_value, (ad_value + paid_value)::BIGINT AS revenue FROM (
  SELECT ds, app_id,
         coalesce(sum(CASE WHEN category IN ('limited_free', 'free_provider', 'web') THEN chapter_reads END), 0)::BIGINT AS ad_value,
         coalesce(sum(CASE WHEN category IN ('paid', 'subscription') THEN 5 * chapter_reads END), 0)::BIGINT AS paid_value
  FROM ({CATEGORY_TOTALS_SQL}) GROUP BY ds, app_id)
"""

REVENUE_PER_DAU_SQL = f"""
SELECT u.ds, u.app_id, coalesce(r.revenue, 0)::BIGINT AS revenue, u.dau,
       CASE WHEN u.dau > 0 THEN round(coalesce(r.revenue, 0)::DECIMAL(20,0) / u.dau::DECIMAL(20,0), 3)::DECIMAL(20,3) END AS per_user
FROM ({DAILY_ACTIVE_USERS_SQL}) u
LEFT JOIN ({DAILY_REVENUE_SQL}) r ON r.ds = u.ds AND r.app_id = u.app_id
"""

DAILY_SUMMARY_SQL = f"""
SELECT d.ds, a.app_id,
       coalesce(t.books, 0)::BIGINT AS books, coalesce(t.readers, 0)::BIGINT AS readers,
       coalesce(t.chapter_reads, 0)::BIGINT AS chapter_reads,
       CASE WHEN a.app_id <> '20001_1' THEN coalesce(u.dau, 0) END::BIGINT AS dau,
       CASE WHEN a.app_id <> '20001_1' THEN coalesce(r.revenue, 0) END::BIGINT AS revenue,
       CASE WHEN a.app_id <> '20001_1' AND coalesce(u.dau, 0) > 0
            THEN round(coalesce(r.revenue, 0)::DECIMAL(20,0) / u.dau::DECIMAL(20,0), 3) END::DECIMAL(20,3) AS per_user
FROM (SELECT DISTINCT ds FROM read_log) d
CROSS JOIN (VALUES ('10001'), ('20001'), ('20001_1')) a(app_id)
LEFT JOIN ({APP_TOTALS_SQL}) t ON t.ds = d.ds AND t.app_id = a.app_id
LEFT JOIN ({DAILY_ACTIVE_USERS_SQL}) u ON u.ds = d.ds AND u.app_id = a.app_id
LEFT JOIN ({DAILY_REVENUE_SQL}) r ON r.ds = d.ds AND r.app_id = a.app_id
"""

_HEADERS = (
    "os", "phone_udid2", "phone_softversion", "last_cpid", "package_name", "appkey", "sdk_version",
    "cpid", "currentnetworktype", "type", "phone_imei", "phone_apn", "phone_udid", "gatewayip",
    "phone_mac", "phone_imsi", "phone_city", "src_code", "status", "time", "event_id",
)

INGEST_READ_LOG_SQL = f"""
SELECT ds, {', '.join(f'f[{i + 1}] AS {h}' for i, h in enumerate(_HEADERS))},
       map_from_entries(list_filter(pairs, lambda p, i:
           len(pairs) - list_position(list_reverse(list_transform(pairs, lambda q: q.k)), p.k) + 1 = i)) AS params,
       f[23] AS server_time
FROM (SELECT ds, f,
             list_transform(string_split(f[22], chr(2)), lambda e: {{
                 'k': regexp_replace(split_part(e, chr(3), 1), {_TRIM}, '', 'g'),
                 'v': CASE WHEN strpos(e, chr(3)) > 0 THEN split_part(e, chr(3), 2) ELSE '' END}}) AS pairs
      FROM (SELECT ds, string_split(line, chr(1)) AS f FROM read_log)
      WHERE len(f) >= 23)
"""

SELECT_EVENT_FIELDS_SQL = EVENT_FIELDS_SQL

CLASSIFY_READS_SQL = f"""
SELECT ds, book_id, app_id, reader_id, chapter, area, category FROM ({CLASSIFIED_READS_SQL})
"""

INGEST_VISITS_SQL = """
SELECT ds, CASE WHEN len(f) >= 4 THEN f[1] ELSE '' END AS app_key,
       CASE WHEN len(f) >= 4 THEN f[4] ELSE '' END AS device_id
FROM (SELECT ds, string_split(line, chr(1)) AS f FROM visit_log WHERE line <> '')
"""

MAP_APP_KEYS_SQL = f"""
SELECT v.ds, v.app_key, coalesce(k.app_id, v.app_key) AS app_id, v.device_id
FROM ({INGEST_VISITS_SQL}) v LEFT JOIN app_keys k ON k.app_key = v.app_key
"""

SLICE_READS_SQL = f"""
SELECT * FROM ({VALID_READS_SQL}) WHERE app_id IN ('10001') AND category IN ('paid', 'subscription')
"""

SCAN_DAYS_SQL = f"""
SELECT * FROM ({NORMALIZED_READS_SQL})
WHERE ds BETWEEN (SELECT max(ds) FROM read_log) - INTERVAL 29 DAY AND (SELECT max(ds) FROM read_log)
"""

CATEGORY_GRID_SQL = f"""
SELECT d.ds, a.app_id, c.category, coalesce(t.books, 0)::BIGINT AS books, coalesce(t.readers, 0)::BIGINT AS readers,
       coalesce(t.chapter_reads, 0)::BIGINT AS chapter_reads
FROM (SELECT DISTINCT ds FROM read_log) d
CROSS JOIN (VALUES ('10001'), ('20001')) a(app_id)
CROSS JOIN (VALUES ('paid'), ('limited_free'), ('subscription'), ('free_provider'), ('free_subscription_book'),
                   ('free_preview'), ('web')) c(category)
LEFT JOIN ({CATEGORY_TOTALS_SQL}) t ON t.ds = d.ds AND t.app_id = a.app_id AND t.category = c.category
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT ds, app_id, category, chapter_reads, weight, contribution,
       CASE WHEN sum(contribution) OVER w > 0 THEN 100.0 * contribution / sum(contribution) OVER w END AS share
FROM (SELECT *, (chapter_reads * weight)::BIGINT AS contribution
      FROM (SELECT ds, app_id, category, chapter_reads,
                   CASE WHEN category IN ('paid', 'subscription') THEN 5
                        WHEN category IN ('limited_free', 'free_provider', 'web') THEN 1 ELSE 0 END AS weight
            FROM ({CATEGORY_GRID_SQL})))
WINDOW w AS (PARTITION BY ds, app_id)
"""

LABEL_APPS_SQL = f"""
SELECT s.ds, s.app_id, coalesce(nullif(l.app_name, ''), s.app_id) AS app_name, s.books, s.readers, s.chapter_reads,
       s.dau, s.revenue, s.per_user
FROM ({DAILY_SUMMARY_SQL}) s LEFT JOIN app_labels l ON l.app_id = s.app_id
"""

DAILY_READ_JOB_SQL = f"""
SELECT ds, app_id, books, readers, chapter_reads, dau FROM ({DAILY_SUMMARY_SQL})
WHERE ds = (SELECT max(ds) FROM read_log)
"""

BILLED_ROWS_SQL = f"""
SELECT r.ds, r.book_id, r.app_id, r.reader_id, r.chapter, r.area, r.category,
       (r.usertype = '包月' AND r.booktype = '包月')
       OR ((lower(r.flag) = 'yes' OR r.flag IN ('付费', '包月')) AND r.booktype NOT IN ('免费CP书', '赠书', '断更')) AS is_paid
FROM ({CLASSIFIED_READS_SQL}) r
"""

READER_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT app_id, reader_id, ds FROM ({VALID_READS_SQL}) WHERE app_id IN ('10001', '20001'))
SELECT d.ds, d.app_id, count(*)::BIGINT AS readers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM days n WHERE n.app_id = d.app_id AND n.reader_id = d.reader_id
                                      AND n.ds > d.ds AND n.ds <= d.ds + INTERVAL 7 DAY))::BIGINT AS returning,
       round(100.0 * count(*) FILTER (WHERE EXISTS (SELECT 1 FROM days n WHERE n.app_id = d.app_id
             AND n.reader_id = d.reader_id AND n.ds > d.ds AND n.ds <= d.ds + INTERVAL 7 DAY)) / count(*), 3)::DOUBLE AS share
FROM days d GROUP BY d.ds, d.app_id
"""

BOOK_COMPLETION_SQL = f"""
WITH per_reader AS (
  SELECT app_id, book_id, reader_id, max(chapter) AS furthest
  FROM ({VALID_READS_SQL}) WHERE app_id IN ('10001', '20001') AND chapter > 0
  GROUP BY app_id, book_id, reader_id),
books AS (SELECT app_id, book_id, max(furthest) AS book_furthest FROM per_reader GROUP BY app_id, book_id)
SELECT b.app_id, b.book_id, t.tenth::INTEGER AS tenth,
       count(p.reader_id) FILTER (WHERE p.furthest::BIGINT * 10 >= t.tenth * b.book_furthest)::BIGINT AS readers
FROM books b CROSS JOIN range(1, 11) t(tenth)
LEFT JOIN per_reader p ON p.app_id = b.app_id AND p.book_id = b.book_id
GROUP BY b.app_id, b.book_id, t.tenth
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('week', ds) AS DATE) AS week_start, app_id, count(DISTINCT device_id)::BIGINT AS wau
FROM ({VALID_VISITS_SQL}) WHERE app_id IN ('10001', '20001')
GROUP BY ALL
"""
