"""Reference SQL (DuckDB dialect) for the queries of :mod:`chapterlens.plans.insights`."""

from __future__ import annotations

from chapterlens.plans.daily_sql import CLASSIFIED_READS_SQL, EVENT_FIELDS_SQL, VALID_READS_SQL
from chapterlens.plans.readers_sql import READING_PROGRESS_SQL, TIMED_VALID_READS_SQL
from chapterlens.plans.report_sql import ENRICHED_READS_SQL, LATEST_SNAPSHOT_SQL

ALSO_READ_BOOKS_SQL = f"""
WITH books AS ({LATEST_SNAPSHOT_SQL}),
pairs AS (SELECT DISTINCT app_id, book_id, reader_id FROM ({VALID_READS_SQL})
          WHERE app_id IN ('10001', '20001') AND book_id IN (SELECT book_id FROM books)),
sizes AS (SELECT app_id, book_id, count(*) AS readers FROM pairs GROUP BY ALL),
shared AS (SELECT a.app_id, a.book_id, b.book_id AS other_book_id, count(*) AS common_readers
           FROM pairs a JOIN pairs b ON a.app_id = b.app_id AND a.reader_id = b.reader_id AND a.book_id <> b.book_id GROUP BY ALL),
alike AS (SELECT s.*, s.common_readers / (a.readers + b.readers - s.common_readers) AS similarity
          FROM shared s JOIN sizes a ON a.app_id = s.app_id AND a.book_id = s.book_id
          JOIN sizes b ON b.app_id = s.app_id AND b.book_id = s.other_book_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY app_id, book_id
                                        ORDER BY similarity DESC, common_readers DESC, other_book_id) AS rank FROM alike)
SELECT app_id, r.book_id, rank, other_book_id, name AS other_name, author AS other_author, common_readers, similarity
FROM ranked r JOIN books ON books.book_id = other_book_id WHERE rank <= 10
"""

PERIOD_READERS_SQL = f"""
WITH days AS (SELECT DISTINCT ds FROM read_log),
periods AS (SELECT ds - n + 1 AS first_day, ds AS last_day FROM days, (VALUES (7), (30)) l(n)
            WHERE ds - n + 1 >= (SELECT min(ds) FROM days)),
readers AS (SELECT ds, app_id, reader_id, bool_or(category IN ('paid', 'subscription')) AS pays FROM ({VALID_READS_SQL}) GROUP BY ALL)
SELECT first_day, last_day, app_id, count(DISTINCT reader_id) AS readers, count(DISTINCT reader_id) FILTER (pays) AS paying_readers
FROM periods JOIN readers ON ds BETWEEN first_day AND last_day GROUP BY ALL
"""

LOG_DAY_ALERTS_SQL = """
WITH lines AS (SELECT 'read' AS log, ds, line FROM read_log UNION ALL SELECT 'visit', ds, line FROM visit_log),
days AS (SELECT log, unnest(generate_series((SELECT min(ds) FROM lines), (SELECT max(ds) FROM lines), INTERVAL 1 DAY))::DATE AS ds
         FROM (VALUES ('read'), ('visit')) l(log)),
counts AS (SELECT d.log, d.ds, count(DISTINCT line) FILTER (line <> '') AS lines
           FROM days d LEFT JOIN lines l ON l.log = d.log AND l.ds = d.ds GROUP BY ALL),
expected AS (SELECT a.*, median(b.lines) AS expected
             FROM counts a LEFT JOIN counts b ON a.log = b.log AND a.ds <> b.ds AND dayofweek(a.ds) = dayofweek(b.ds)
             GROUP BY ALL),
usual AS (SELECT log, median(abs(lines - expected)) AS typical_deviation FROM expected GROUP BY log)
SELECT log, ds, lines, expected, typical_deviation,
       CASE WHEN lines = 0 THEN 'missing' WHEN lines < expected - 5 * typical_deviation THEN 'partial' ELSE 'complete' END AS state
FROM expected JOIN usual USING (log)
"""

# The client time takes the place of the arrival day, which this query does not need.
_BY_TIME_SQL = CLASSIFIED_READS_SQL.replace(EVENT_FIELDS_SQL, EVENT_FIELDS_SQL.replace("SELECT ds,", "SELECT f[20] AS ds,", 1))

PAID_AFTER_FREE_SQL = f"""
WITH reads AS (
  SELECT DISTINCT app_id, reader_id, book_id, chapter, try_cast(ds AS BIGINT) AS ms, category IN ('paid', 'subscription') AS pays
  FROM ({_BY_TIME_SQL})
  WHERE book_id <> '' AND app_id <> '' AND reader_id <> '' AND regexp_full_match(ds, '[0-9]+') AND try_cast(ds AS BIGINT) IS NOT NULL
    AND category IN ('paid', 'subscription', 'limited_free', 'free_provider', 'free_subscription_book', 'free_preview', 'web')),
paid AS (SELECT *, row_number() OVER (PARTITION BY app_id, reader_id ORDER BY ms, book_id) AS place FROM reads WHERE pays),
free AS (SELECT f.*, row_number() OVER (PARTITION BY app_id, reader_id ORDER BY f.ms DESC, f.book_id, f.chapter) AS place
         FROM reads f JOIN paid p USING (app_id, reader_id) WHERE NOT f.pays AND p.place = 1 AND f.ms < p.ms),
chapters AS (SELECT app_id, reader_id, count(DISTINCT (book_id, chapter)) AS n FROM free GROUP BY ALL)
SELECT p.app_id, p.reader_id, p.ms AS first_paid_ms, p.book_id AS paid_book, f.ms AS last_free_ms, f.book_id AS free_book,
       f.chapter AS free_chapter, p.ms - f.ms AS wait_ms, coalesce(n, 0) AS free_chapters
FROM paid p LEFT JOIN free f ON f.app_id = p.app_id AND f.reader_id = p.reader_id AND f.place = 1
LEFT JOIN chapters c ON c.app_id = p.app_id AND c.reader_id = p.reader_id
WHERE p.place = 1
"""

AUDIENCE_CUBE_SQL = f"""
SELECT app_id, category, provider, area, count(DISTINCT book_id) AS books, count(DISTINCT reader_id) AS readers,
       count(DISTINCT (book_id, reader_id, chapter)) AS chapter_reads
FROM ({ENRICHED_READS_SQL}) GROUP BY CUBE (app_id, category, provider, area)
"""

READER_RECOMMENDATIONS_SQL = f"""
WITH pairs AS (SELECT DISTINCT app_id, reader_id, book_id FROM ({VALID_READS_SQL}) WHERE app_id IN ('10001', '20001')),
offers AS (SELECT p.app_id, p.reader_id, r.other_book_id AS book_id, r.other_name AS name, r.other_author AS author,
                  round(sum(similarity), 9) AS score, first(p.book_id ORDER BY similarity DESC, p.book_id) AS because_of
           FROM pairs p JOIN ({ALSO_READ_BOOKS_SQL}) r ON r.app_id = p.app_id AND r.book_id = p.book_id
           WHERE (p.app_id, p.reader_id, r.other_book_id) NOT IN (SELECT (app_id, reader_id, book_id) FROM pairs) GROUP BY ALL)
SELECT app_id, reader_id, rank, book_id, name, author, score, because_of
FROM (SELECT *, row_number() OVER (PARTITION BY app_id, reader_id ORDER BY score DESC, book_id) AS rank FROM offers) WHERE rank <= 10
"""

# Exact counts; sketches give the same ones for up to 65,536 readers of a provider.
AUDIENCE_OVERLAP_SQL = f"""
WITH pairs AS (SELECT DISTINCT app_id, provider, reader_id FROM ({ENRICHED_READS_SQL})),
sizes AS (SELECT app_id, provider, count(*) AS readers FROM pairs GROUP BY ALL),
shared AS (SELECT a.app_id, a.provider, b.provider AS other_provider, count(*) AS n
           FROM pairs a JOIN pairs b ON a.app_id = b.app_id AND a.reader_id = b.reader_id AND a.provider < b.provider GROUP BY ALL)
SELECT a.app_id, a.provider, b.provider AS other_provider, a.readers, b.readers AS other_readers, coalesce(n, 0) AS shared_readers
FROM sizes a JOIN sizes b ON a.app_id = b.app_id AND a.provider < b.provider
LEFT JOIN shared s ON s.app_id = a.app_id AND s.provider = a.provider AND s.other_provider = b.provider
"""

CHAPTER_SURVIVAL_SQL = f"""
WITH places AS (SELECT *, last_read_ms < epoch_ms((SELECT max(ds) FROM read_log)::TIMESTAMP - INTERVAL 7 DAY) AS stopped
                FROM ({READING_PROGRESS_SQL}) WHERE furthest_chapter >= 1),
stops AS (SELECT app_id, book_id, furthest_chapter AS chapter, count(*) AS stopped FROM places WHERE stopped GROUP BY ALL),
risks AS (SELECT s.*, count(*) AS at_risk FROM stops s JOIN places p
          ON p.app_id = s.app_id AND p.book_id = s.book_id AND p.furthest_chapter >= s.chapter GROUP BY ALL)
SELECT app_id, book_id, chapter, at_risk, stopped,
       product(1 - stopped / at_risk) OVER (PARTITION BY app_id, book_id ORDER BY chapter) AS survival
FROM risks
"""

# Sequences of two and three books; longer ones are rare and follow the same rule.
SHORT_BOOK_SEQUENCES_SQL = f"""
WITH starts AS (SELECT app_id, reader_id, book_id, min(read_ms) AS start FROM ({TIMED_VALID_READS_SQL})
                WHERE app_id IN ('10001', '20001') GROUP BY ALL),
enough AS (SELECT app_id, greatest(10, 0.002 * count(DISTINCT reader_id)) AS least FROM starts GROUP BY app_id),
pairs AS (SELECT a.app_id, a.reader_id, b.start, [a.book_id, b.book_id] AS books
          FROM starts a JOIN starts b ON a.app_id = b.app_id AND a.reader_id = b.reader_id AND a.start < b.start),
triples AS (SELECT a.app_id, a.reader_id, list_append(a.books, b.book_id) AS books
            FROM pairs a JOIN starts b ON a.app_id = b.app_id AND a.reader_id = b.reader_id AND a.start < b.start)
SELECT app_id, books, count(*) AS readers
FROM (SELECT app_id, reader_id, books FROM pairs UNION ALL SELECT * FROM triples) JOIN enough USING (app_id)
GROUP BY app_id, books, least HAVING count(*) >= least
"""
