"""Reference SQL (DuckDB dialect) for the audit-trail and page queries."""

from homemart.plans.sql_listings import CURRENT_LISTINGS_CTE

CURSOR_CTE = """a AS (SELECT DISTINCT * FROM audit_log),
cursor AS (
  SELECT feed, city, CAST(coalesce(sum(record_count), 0) AS BIGINT) AS total_records,
         count(record_count) AS rows,
         arg_max(record_count, (ingestion_timestamp, ingestion_id)) FILTER (WHERE record_count IS NOT NULL) AS latest_count
  FROM a GROUP BY feed, city
)"""

RESUME_OFFSETS_SQL = "WITH " + CURSOR_CTE + " SELECT * FROM cursor"

PLAN_CTE = CURSOR_CTE + """,
cities AS (SELECT DISTINCT feed, city FROM listing_pages),
plan AS (
SELECT c.feed, c.city,
       CASE WHEN coalesce(k.rows, 0) = 0 THEN 'FIRST' WHEN k.latest_count < 5 THEN 'SKIP' ELSE 'CONTINUE' END AS action,
       CASE WHEN coalesce(k.rows, 0) = 0 THEN 0 WHEN k.latest_count < 5 THEN NULL ELSE k.total_records END AS page_offset,
       CAST(coalesce(k.total_records, 0) AS BIGINT) AS total_records,
       CASE WHEN coalesce(k.rows, 0) > 0 THEN k.latest_count END AS latest_count
FROM cities c LEFT JOIN cursor k ON c.feed = k.feed AND c.city = k.city
)"""

PLAN_NEXT_REQUESTS_SQL = "WITH " + PLAN_CTE + " SELECT * FROM plan"

TOP_CITIES_BY_RECORDS_SQL = "WITH " + CURSOR_CTE + """,
r AS (SELECT feed, city, total_records,
             row_number() OVER (PARTITION BY feed ORDER BY total_records DESC, city) AS rank FROM cursor)
SELECT feed, rank, city, total_records FROM r WHERE rank <= 10"""

FEED_HEALTH_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_log)
SELECT feed, CAST(ingestion_timestamp AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'Success') AS successes,
       count(*) FILTER (WHERE status = 'Failed') AS failures,
       count(*) FILTER (WHERE error_message = 'No Data available in this city') AS no_data,
       CAST(coalesce(sum(record_count) FILTER (WHERE status = 'Success'), 0) AS BIGINT) AS records,
       count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_rate
FROM a GROUP BY feed, CAST(ingestion_timestamp AS DATE)"""

STREAM_AUDIT_HEALTH_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_log)
SELECT feed, date_trunc('hour', ingestion_timestamp) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'Success') AS successes,
       count(*) FILTER (WHERE status = 'Failed') AS failures,
       CAST(sum(record_count) AS BIGINT) AS records
FROM a GROUP BY feed, date_trunc('hour', ingestion_timestamp)"""

OUTCOMES_CTE = """p AS (SELECT DISTINCT * FROM listing_pages),
j AS (SELECT *, json_valid(body) AND json_type(body) = 'ARRAY' AS is_array FROM p),
outcomes AS (
SELECT page_id, feed, city, page_offset, http_status, body,
       CASE WHEN http_status <> 200 THEN 'error' WHEN NOT is_array THEN 'malformed'
            WHEN json_array_length(body) = 0 THEN 'exhausted' ELSE 'data' END AS outcome,
       CASE WHEN http_status = 200 AND is_array THEN CAST(json_array_length(body) AS BIGINT) END AS documents
FROM j)"""

PAGE_OUTCOMES_SQL = "WITH " + OUTCOMES_CTE + """
SELECT page_id, feed, city, page_offset, http_status, outcome, documents FROM outcomes"""

PAGE_AUDIT_ROWS_SQL = "WITH " + OUTCOMES_CTE + """,
h AS (SELECT *, md5('page:' || CAST(page_id AS VARCHAR)) AS h FROM outcomes)
SELECT page_id,
       concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12))
         AS ingestion_id,
       'API' AS source, TIMESTAMP '2025-07-01 00:00:00' AS ingestion_timestamp,
       CASE outcome WHEN 'data' THEN documents WHEN 'exhausted' THEN 0 END AS record_count,
       CASE WHEN outcome = 'data' THEN 'Success' ELSE 'Failed' END AS status,
       CASE outcome WHEN 'exhausted' THEN 'No Data available in this city'
                    WHEN 'malformed' THEN 'Malformed response body: not a JSON array'
                    WHEN 'error' THEN 'HTTP ' || CAST(http_status AS VARCHAR) || ': ' || coalesce(body, '')
       END AS error_message,
       city, feed
FROM h"""

PAGE_SLICE_SQL = "WITH " + PLAN_CTE + ", " + CURRENT_LISTINGS_CTE + """,
scope AS (SELECT * FROM (VALUES ('sale_active', 'FOR SALE', 'Active'), ('sale_inactive', 'FOR SALE', 'Inactive'),
                                ('rent_active', 'RENT', 'Active'), ('rent_inactive', 'RENT', 'Inactive'))
          t(feed, market, status)),
cand AS (
  SELECT r.feed, r.city, r.page_offset, c.id,
         row_number() OVER (PARTITION BY r.feed, r.city, r.page_offset ORDER BY c.id) AS n
  FROM plan r JOIN scope s ON s.feed = r.feed
  JOIN current_listings c ON c.market = s.market AND c.status = s.status AND c.city = upper(trim(r.city))
  WHERE r.action IN ('FIRST', 'CONTINUE')
)
SELECT feed, city, page_offset, CAST(n - page_offset AS INTEGER) AS position, id
FROM cand WHERE n > page_offset AND n <= page_offset + 500"""

INGEST_RUNS_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_log),
g AS (SELECT *, CASE WHEN ingestion_timestamp - lag(ingestion_timestamp) OVER (PARTITION BY feed ORDER BY ingestion_timestamp)
                          < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts FROM a),
r AS (SELECT *, sum(starts) OVER (PARTITION BY feed ORDER BY ingestion_timestamp) AS run FROM g)
SELECT feed, min(ingestion_timestamp) AS run_start, max(ingestion_timestamp) AS run_end, count(*) AS attempts,
       count(DISTINCT city) AS cities, count(*) FILTER (WHERE status = 'Failed') AS failures,
       CAST(coalesce(sum(record_count) FILTER (WHERE status = 'Success'), 0) AS BIGINT) AS records
FROM r GROUP BY feed, run"""

ANSWERED_REQUESTS_SQL = "WITH " + OUTCOMES_CTE + ", " + PLAN_CTE + """,
landed AS (
SELECT o.feed, o.city, o.page_offset, count(*) AS attempts, count(*) FILTER (WHERE outcome IN ('error', 'malformed')) AS failed,
       max(struct_pack(f := p.fetched_at, i := o.page_id, d := documents)) FILTER (WHERE outcome IN ('data', 'exhausted')) AS best
FROM outcomes o JOIN p ON o.page_id = p.page_id GROUP BY o.feed, o.city, o.page_offset),
planned AS (SELECT DISTINCT feed, city, page_offset FROM plan WHERE action <> 'SKIP'),
requests AS (SELECT feed, city, page_offset FROM landed UNION SELECT * FROM planned)
SELECT r.feed, r.city, r.page_offset, q.feed IS NOT NULL AS planned, coalesce(attempts, 0) AS attempts, coalesce(failed, 0) AS failed_attempts,
       best.i AS page_id, best.f AS fetched_at, best.d AS documents,
       CASE WHEN best IS NOT NULL THEN 'ANSWERED' WHEN attempts > 0 THEN 'FAILED' ELSE 'OPEN' END AS state
FROM requests r
LEFT JOIN landed l ON r.feed IS NOT DISTINCT FROM l.feed AND r.city IS NOT DISTINCT FROM l.city AND r.page_offset IS NOT DISTINCT FROM l.page_offset
LEFT JOIN planned q ON r.feed IS NOT DISTINCT FROM q.feed AND r.city IS NOT DISTINCT FROM q.city AND r.page_offset IS NOT DISTINCT FROM q.page_offset"""
