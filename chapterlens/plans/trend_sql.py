"""Reference SQL (DuckDB dialect) for the revenue history queries.

The default range is the eight days ending on the last stored history day.
"""

from __future__ import annotations

from chapterlens.plans.daily_sql import REVENUE_PER_DAU_SQL

_LAST = "strptime(CAST((SELECT max(time_stamp) FROM earn_history) AS VARCHAR), '%Y%m%d')::DATE"

SCAN_METRICS_SQL = f"""
SELECT strptime(CAST(time_stamp AS VARCHAR), '%Y%m%d')::DATE AS ds, app, value_type,
       try_cast(value AS DECIMAL(20,3)) AS value
FROM earn_history
WHERE app = 1 AND value_type = 1
  AND strptime(CAST(time_stamp AS VARCHAR), '%Y%m%d')::DATE BETWEEN {_LAST} - INTERVAL 7 DAY AND {_LAST}
"""

HISTORY_AXIS_SQL = f"""
SELECT DISTINCT strptime(CAST(time_stamp AS VARCHAR), '%Y%m%d')::DATE AS ds
FROM earn_history
WHERE app IN (1, 2) AND value_type IN (1, 2)
  AND strptime(CAST(time_stamp AS VARCHAR), '%Y%m%d')::DATE BETWEEN {_LAST} - INTERVAL 7 DAY AND {_LAST}
"""

ALIGN_HISTORY_SQL = f"""
SELECT a.ds, s.app_id, s.metric, coalesce(try_cast(h.value AS DECIMAL(20,3)), 0)::DECIMAL(20,3) AS value
FROM ({HISTORY_AXIS_SQL}) a
CROSS JOIN (VALUES ('10001', 1, 'earn_sum', 1), ('10001', 1, 'earn_aver', 2),
                   ('20001', 2, 'earn_sum', 1), ('20001', 2, 'earn_aver', 2)) s(app_id, app, metric, value_type)
LEFT JOIN earn_history h
  ON h.app = s.app AND h.value_type = s.value_type
 AND strptime(CAST(h.time_stamp AS VARCHAR), '%Y%m%d')::DATE = a.ds
"""

METRIC_ROWS_SQL = f"""
SELECT CAST(code AS VARCHAR) || '-' || CAST(value_type AS VARCHAR) || '-' || strftime(ds, '%Y%m%d') AS id,
       ds, app_id, code AS app, metric, value_type, value
FROM (
  SELECT ds, app_id, CASE app_id WHEN '10001' THEN 1 ELSE 2 END AS code, 'earn_sum' AS metric, 1 AS value_type,
         revenue::DECIMAL(20,3) AS value
  FROM ({REVENUE_PER_DAU_SQL})
  UNION ALL
  SELECT ds, app_id, CASE app_id WHEN '10001' THEN 1 ELSE 2 END, 'earn_aver', 2, per_user::DECIMAL(20,3)
  FROM ({REVENUE_PER_DAU_SQL}))
"""

APPEND_METRICS_SQL = f"""
SELECT id, app, value_type, value, time_stamp FROM earn_history
UNION ALL
SELECT id, app, value_type, CAST(value AS VARCHAR) AS value, CAST(strftime(ds, '%Y%m%d') AS INTEGER) AS time_stamp
FROM ({METRIC_ROWS_SQL})
WHERE value IS NOT NULL AND id NOT IN (SELECT id FROM earn_history)
"""

REVENUE_HISTORY_JOB_SQL = f"""
WITH h AS ({APPEND_METRICS_SQL}),
last AS (SELECT max(ds) AS d FROM read_log),
axis AS (
  SELECT DISTINCT strptime(CAST(time_stamp AS VARCHAR), '%Y%m%d')::DATE AS ds FROM h
  WHERE app IN (1, 2) AND value_type IN (1, 2)
    AND strptime(CAST(time_stamp AS VARCHAR), '%Y%m%d')::DATE BETWEEN (SELECT d FROM last) - INTERVAL 7 DAY
                                                              AND (SELECT d FROM last))
SELECT a.ds, s.app_id, s.metric, coalesce(try_cast(h.value AS DECIMAL(20,3)), 0)::DECIMAL(20,3) AS value
FROM axis a
CROSS JOIN (VALUES ('10001', 1, 'earn_sum', 1), ('10001', 1, 'earn_aver', 2),
                   ('20001', 2, 'earn_sum', 1), ('20001', 2, 'earn_aver', 2)) s(app_id, app, metric, value_type)
LEFT JOIN h ON h.app = s.app AND h.value_type = s.value_type
 AND strptime(CAST(h.time_stamp AS VARCHAR), '%Y%m%d')::DATE = a.ds
"""
