"""Reference SQL (DuckDB dialect) for the book valuation queries.

The window is the 30 days ending on the last day of the read log; every
parsed line of the window is billed, repeats and readerless reads included.
"""

from __future__ import annotations

from chapterlens.plans.daily_sql import BILLED_READS_SQL
from chapterlens.plans.report_sql import LATEST_SNAPSHOT_SQL, NAMED_BOOKS_SQL

_WINDOW = "ds BETWEEN (SELECT max(ds) FROM read_log) - INTERVAL 29 DAY AND (SELECT max(ds) FROM read_log)"

BILLING_COUNTS_SQL = f"""
SELECT book_id, app_id, is_paid, count(*)::BIGINT AS events
FROM ({BILLED_READS_SQL}) WHERE {_WINDOW}
GROUP BY book_id, app_id, is_paid
"""

BOOK_VALUE_SQL = f"""
SELECT book_id, app_id,
       sum(CASE WHEN is_paid THEN 0.0225 ELSE 0.0025 END * events)::DECIMAL(20,4) AS value
FROM ({BILLING_COUNTS_SQL}) GROUP BY book_id, app_id
"""

ENRICH_VALUES_SQL = f"""
SELECT v.book_id, v.app_id, v.value, b.name, b.author, b.provider
FROM ({BOOK_VALUE_SQL}) v JOIN ({LATEST_SNAPSHOT_SQL}) b ON b.book_id = v.book_id
WHERE v.app_id IN ('10001', '20001', '10003', '20001_1')
"""

TOP_BOOKS_BY_VALUE_SQL = f"""
SELECT app_id, rank, book_id, value, name, author, provider FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY value DESC, book_id)::INTEGER AS rank
  FROM ({ENRICH_VALUES_SQL}))
WHERE rank <= 100
"""

VALUE_TOP100_SQL = f"""
SELECT t.app_id, coalesce(nullif(l.app_name, ''), t.app_id) AS app_name, t.rank, t.book_id, t.value,
       t.name, t.author, t.provider
FROM ({TOP_BOOKS_BY_VALUE_SQL}) t LEFT JOIN app_labels l ON l.app_id = t.app_id
"""

VALUE_BY_PROVIDER_SQL = f"""
SELECT app_id, provider, books, value,
       row_number() OVER (PARTITION BY app_id ORDER BY value DESC, provider)::INTEGER AS rank
FROM (SELECT app_id, provider, count(*)::BIGINT AS books, sum(value)::DECIMAL(20,4) AS value
      FROM ({ENRICH_VALUES_SQL}) GROUP BY app_id, provider)
"""

ROLLING_BOOK_VALUE_SQL = f"""
WITH span AS (SELECT min(ds) AS lo, max(ds) AS hi FROM read_log),
ends AS (SELECT unnest(range((SELECT lo FROM span) + INTERVAL 29 DAY, (SELECT hi FROM span) + INTERVAL 1 DAY,
                             INTERVAL 1 DAY))::DATE AS end_day),
billed AS (SELECT * FROM ({BILLED_READS_SQL}) WHERE app_id IN ('10001', '20001', '10003', '20001_1')),
valued AS (
  SELECT e.end_day, b.book_id, b.app_id,
         sum(CASE WHEN b.is_paid THEN 0.0225 ELSE 0.0025 END)::DECIMAL(20,4) AS value
  FROM ends e JOIN billed b ON b.ds BETWEEN e.end_day - INTERVAL 29 DAY AND e.end_day
  GROUP BY e.end_day, b.book_id, b.app_id),
end_snapshots AS (
  SELECT e.end_day, max(s.snapshot) AS snapshot
  FROM ends e JOIN (SELECT DISTINCT snapshot FROM book_catalog) s ON s.snapshot <= e.end_day
  GROUP BY e.end_day)
SELECT v.end_day, v.book_id, v.app_id, v.value, b.name, b.author, b.provider
FROM valued v
JOIN end_snapshots s ON s.end_day = v.end_day
JOIN ({NAMED_BOOKS_SQL}) b ON b.snapshot = s.snapshot AND b.book_id = v.book_id
"""

STREAM_BOOK_VALUE_SQL = f"""
SELECT v.book_id, v.app_id, v.value, b.name, b.author, b.provider
FROM (SELECT book_id, app_id, sum(CASE WHEN is_paid THEN 0.0225 ELSE 0.0025 END)::DECIMAL(20,4) AS value
      FROM ({BILLED_READS_SQL}) GROUP BY book_id, app_id) v
JOIN ({LATEST_SNAPSHOT_SQL}) b ON b.book_id = v.book_id
WHERE v.app_id IN ('10001', '20001', '10003', '20001_1')
"""

PROVIDER_VALUE_TREND_SQL = f"""
SELECT end_day, app_id, provider, count(*)::BIGINT AS books, sum(value)::DECIMAL(20,4) AS value
FROM ({ROLLING_BOOK_VALUE_SQL}) GROUP BY end_day, app_id, provider
"""
