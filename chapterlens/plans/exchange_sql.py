"""Reference SQL (DuckDB dialect) for the exchanged text formats, for the last log day."""

from __future__ import annotations

from chapterlens.plans.daily_sql import APP_TOTALS_SQL, CATEGORY_TOTALS_SQL, DAILY_ACTIVE_USERS_SQL
from chapterlens.plans.report_sql import BOOK_DETAIL_SQL, BOOK_READ_SETS_SQL
from chapterlens.plans.valuation_sql import ENRICH_VALUES_SQL

_DAY = "(SELECT max(ds) FROM read_log)"
_SHORT = "CASE app_id WHEN '10001' THEN 'lantern' WHEN '20001' THEN 'quill' WHEN '20001_1' THEN 'comic' ELSE app_id END"
_LABEL = (
    "CASE category WHEN 'paid' THEN '付费' WHEN 'limited_free' THEN '限免' WHEN 'subscription' THEN '包月' "
    "WHEN 'free_provider' THEN '免费(免费cp)' WHEN 'free_subscription_book' THEN '免费(包月书)' "
    "WHEN 'free_preview' THEN '免费(按章计费)' WHEN 'web' THEN '互联网' ELSE category END"
)

EXPORT_SUMMARY_SQL = f"""
SELECT s || '_item' || chr(9) || books || chr(9) || s || '_user' || chr(9) || readers || chr(9)
       || s || '_chapter' || chr(9) || chapter_reads AS line
FROM (SELECT {_SHORT} AS s, coalesce(t.books, 0) AS books, coalesce(t.readers, 0) AS readers,
             coalesce(t.chapter_reads, 0) AS chapter_reads
      FROM (VALUES ('10001'), ('20001'), ('20001_1')) a(app_id)
      LEFT JOIN (SELECT * FROM ({APP_TOTALS_SQL}) WHERE ds = {_DAY}) t USING (app_id))
UNION ALL
SELECT {_SHORT} || '_' || m || chr(9) || {_LABEL} || chr(9) || n
FROM (SELECT app_id, category, unnest(['item', 'user', 'chapter']) AS m, unnest([books, readers, chapter_reads]) AS n
      FROM ({CATEGORY_TOTALS_SQL}) WHERE ds = {_DAY} AND app_id IN ('10001', '20001'))
UNION ALL
SELECT {_SHORT} || '_dau' || chr(9) || dau FROM ({DAILY_ACTIVE_USERS_SQL}) WHERE ds = {_DAY}
"""

IMPORT_SUMMARY_SQL = f"""
SELECT 'total' AS section, {_SHORT} AS name, m AS measure, NULL AS label, n::BIGINT AS value
FROM (SELECT app_id, unnest(['item', 'user', 'chapter']) AS m,
             unnest([coalesce(books, 0), coalesce(readers, 0), coalesce(chapter_reads, 0)]) AS n
      FROM (VALUES ('10001'), ('20001'), ('20001_1')) a(app_id)
      LEFT JOIN (SELECT * FROM ({APP_TOTALS_SQL}) WHERE ds = {_DAY}) t USING (app_id))
UNION ALL
SELECT 'category', {_SHORT}, m, {_LABEL}, n::BIGINT
FROM (SELECT app_id, category, unnest(['item', 'user', 'chapter']) AS m, unnest([books, readers, chapter_reads]) AS n
      FROM ({CATEGORY_TOTALS_SQL}) WHERE ds = {_DAY} AND app_id IN ('10001', '20001'))
UNION ALL
SELECT 'dau', {_SHORT}, 'dau', NULL, dau::BIGINT FROM ({DAILY_ACTIVE_USERS_SQL}) WHERE ds = {_DAY}
"""

EXPORT_BOOK_DETAIL_SQL = f"""
SELECT concat_ws('{{]', book_id, app_id, name, author, provider, category, array_to_string(areas, ','))
       || chr(9) || array_to_string(list_transform(reads, lambda r: r.reader_id || '|' || r.chapter), '{{]') AS line
FROM ({BOOK_DETAIL_SQL}) WHERE ds = {_DAY}
"""

IMPORT_BOOK_DETAIL_SQL = f"""
SELECT book_id, app_id, name, author, provider, category, r.reader_id AS reader_id, r.chapter AS chapter
FROM (SELECT *, unnest(reads) AS r FROM ({BOOK_READ_SETS_SQL}) WHERE ds = {_DAY} AND app_id = '10001')
"""

EXPORT_BOOK_VALUE_SQL = f"""
SELECT concat_ws(chr(9), book_id, app_id, CAST(value AS VARCHAR), name, author, provider) AS line
FROM ({ENRICH_VALUES_SQL})
"""

IMPORT_BOOK_VALUE_SQL = ENRICH_VALUES_SQL
