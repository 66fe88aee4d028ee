"""Reference SQL (DuckDB dialect) for the listing queries.

Each constant states, over the stored tables registered as views under
their own names, what the query of the same name returns.  Tests run them
in DuckDB and compare with the Spark results.
"""

# County spelling -> group, as a SQL CASE over upper(county).
_GROUP_ID = """CASE
  WHEN upper(county) IN ('DALLAS', 'DALLAS COUNTY', 'TARRANT COUNTY', 'KAUFMAN COUNTY', 'ELLIS COUNTY') THEN 1
  WHEN upper(county) IN ('DENTON', 'DENTON COUNTY', 'COOKE COUNTY', 'GRAYSON COUNTY') THEN 2
  WHEN upper(county) IN ('COLLIN', 'COLLIN COUNTY', 'ROCKWALL COUNTY', 'HUNT COUNTY') THEN 3
  ELSE 4 END"""
_GROUP_NAME = """CASE
  WHEN upper(county) IN ('DALLAS', 'DALLAS COUNTY', 'TARRANT COUNTY', 'KAUFMAN COUNTY', 'ELLIS COUNTY') THEN 'DALLAS'
  WHEN upper(county) IN ('DENTON', 'DENTON COUNTY', 'COOKE COUNTY', 'GRAYSON COUNTY') THEN 'DENTON'
  WHEN upper(county) IN ('COLLIN', 'COLLIN COUNTY', 'ROCKWALL COUNTY', 'HUNT COUNTY') THEN 'COLLIN'
  END"""

RAW_LISTINGS_CTE = """raw_listings AS (
  SELECT 'FOR SALE' AS market, id, city, zip_code, county, property_type, bedrooms,
         CAST(bathrooms AS DOUBLE) AS bathrooms, square_footage, price, status, days_on_market,
         listed_date, removed_date, last_seen_date, latitude, longitude, listing_agent_name,
         listing_office_name, hash_value, ingestion_timestamp, history
  FROM sale_listings
  UNION ALL
  SELECT 'RENT', id, city, zip_code, county, property_type, bedrooms, bathrooms, square_footage, price,
         status, days_on_market, listed_date, removed_date, last_seen_date, latitude, longitude,
         listing_agent_name, listing_office_name, hash_value, ingestion_timestamp, history
  FROM rent_listings
)"""

CURRENT_LISTINGS_CTE = RAW_LISTINGS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market, id ORDER BY last_seen_date DESC NULLS LAST,
         ingestion_timestamp DESC NULLS LAST, price DESC NULLS LAST, hash_value DESC NULLS LAST) AS rn
  FROM raw_listings WHERE id IS NOT NULL AND id <> ''
),
current_listings AS (
  SELECT market, id, upper(trim(city)) AS city, zip_code,
         """ + _GROUP_ID + """ AS county_id, """ + _GROUP_NAME + """ AS county_name,
         property_type, bedrooms, bathrooms, square_footage, price, status, days_on_market,
         listed_date, removed_date, last_seen_date, latitude, longitude, listing_agent_name,
         listing_office_name
  FROM ranked WHERE rn = 1
)"""

CURRENT_LISTINGS_SQL = "WITH " + CURRENT_LISTINGS_CTE + " SELECT * FROM current_listings"

COUNTY_GROUPS_SQL = "WITH " + RAW_LISTINGS_CTE + """
SELECT county, """ + _GROUP_ID + """ AS county_id, """ + _GROUP_NAME + """ AS county_name,
       count(*) AS listings
FROM raw_listings GROUP BY county"""

AVG_PRICE_BY_AREA_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT market, county_id, city, count(*) AS listings, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM current_listings WHERE price > 0 GROUP BY market, county_id, city"""

DAYS_ON_MARKET_STATS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT market, county_id, city, count(*) AS listings, avg(days_on_market) AS avg_days,
       quantile_cont(days_on_market, 0.5) AS median_days, max(days_on_market) AS max_days,
       avg(CASE WHEN status = 'Active' THEN 1.0 ELSE 0.0 END) AS active_share
FROM current_listings GROUP BY market, county_id, city"""

PRICE_VARIATION_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
p AS (SELECT * FROM current_listings WHERE price > 0),
county AS (SELECT market, county_id, avg(price) AS county_mean FROM p GROUP BY market, county_id)
SELECT c.market, c.county_id, c.city, count(*) AS listings,
       quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, avg(price) AS city_mean, any_value(k.county_mean) AS county_mean,
       avg(price) / any_value(k.county_mean) AS ratio
FROM p c JOIN county k USING (market, county_id)
GROUP BY c.market, c.county_id, c.city"""

RENT_COMPARABLES_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
r AS (SELECT * FROM current_listings WHERE market = 'RENT' AND price > 0),
g AS (SELECT city, property_type, bedrooms, count(*) AS peers, quantile_cont(price, 0.5) AS peer_median
      FROM r GROUP BY city, property_type, bedrooms)
SELECT r.id, r.city, r.property_type, r.bedrooms, r.price, g.peers, g.peer_median,
       r.price / g.peer_median AS ratio,
       CASE WHEN r.price / g.peer_median < 0.9 THEN 'BELOW'
            WHEN r.price / g.peer_median > 1.1 THEN 'ABOVE' ELSE 'AT' END AS band
FROM r JOIN g ON r.city IS NOT DISTINCT FROM g.city
  AND r.property_type IS NOT DISTINCT FROM g.property_type AND r.bedrooms IS NOT DISTINCT FROM g.bedrooms"""

MAP_POINTS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT market, id, latitude, longitude, price, city, property_type FROM current_listings
WHERE status = 'Active' AND latitude BETWEEN 32.70 AND 33.10 AND longitude BETWEEN -97.00 AND -96.60
  AND NOT (latitude = 0 AND longitude = 0)"""

PRICE_PER_SQFT_BY_ZIP_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT market, substr(zip_code, 1, 5) AS zip5, count(*) AS listings,
       quantile_cont(price / square_footage, 0.5) AS median_ppsf
FROM current_listings
WHERE price > 0 AND square_footage > 0 AND regexp_matches(substr(zip_code, 1, 5), '^[0-9]{5}$')
GROUP BY market, substr(zip_code, 1, 5)"""

PROPERTY_TYPE_MIX_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
t AS (SELECT market, county_id,
             CASE WHEN property_type IS NULL OR property_type = '' THEN 'UNKNOWN' ELSE property_type END AS property_type
      FROM current_listings)
SELECT market, county_id, property_type, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY market, county_id) AS share
FROM t GROUP BY market, county_id, property_type"""

CROSS_MARKET_PROPERTIES_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT s.id, s.city, s.county_id, s.price AS sale_price, r.price AS monthly_rent,
       12 * r.price / s.price * 100 AS gross_yield_pct
FROM current_listings s JOIN current_listings r ON s.id = r.id
WHERE s.market = 'FOR SALE' AND r.market = 'RENT' AND s.price > 0 AND r.price > 0"""

LISTING_CONSISTENCY_CHECK_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT market, id, 'REMOVED_BEFORE_LISTED' AS rule FROM current_listings WHERE removed_date < listed_date
UNION ALL SELECT market, id, 'SEEN_BEFORE_LISTED' FROM current_listings WHERE last_seen_date < listed_date
UNION ALL SELECT market, id, 'INACTIVE_NOT_REMOVED' FROM current_listings WHERE status = 'Inactive' AND removed_date IS NULL
UNION ALL SELECT market, id, 'ACTIVE_REMOVED' FROM current_listings WHERE status = 'Active' AND removed_date IS NOT NULL
UNION ALL SELECT market, id, 'ZERO_PRICE' FROM current_listings WHERE price <= 0
UNION ALL SELECT market, id, 'NO_LOCATION' FROM current_listings WHERE latitude = 0 AND longitude = 0
UNION ALL SELECT market, id, 'NO_AREA' FROM current_listings
  WHERE square_footage <= 0 AND property_type IS DISTINCT FROM 'Land'"""

PRICE_OUTLIERS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
p AS (SELECT * FROM current_listings WHERE price > 0),
q AS (SELECT market, city, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM p GROUP BY market, city HAVING count(*) >= 8)
SELECT p.market, p.id, p.city, p.price, q.q1, q.q3,
       CASE WHEN p.price < q.q1 - 3 * (q.q3 - q.q1) THEN 'LOW' ELSE 'HIGH' END AS side
FROM p JOIN q ON p.market = q.market AND p.city IS NOT DISTINCT FROM q.city
WHERE p.price < q.q1 - 3 * (q.q3 - q.q1) OR p.price > q.q3 + 3 * (q.q3 - q.q1)"""

PRICE_TREND_MONTHLY_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
m AS (SELECT market, county_id, CAST(date_trunc('month', listed_date) AS DATE) AS month,
             count(*) AS listings, avg(price) AS avg_price
      FROM current_listings WHERE price > 0 AND listed_date IS NOT NULL
      GROUP BY market, county_id, CAST(date_trunc('month', listed_date) AS DATE))
SELECT a.market, a.county_id, a.month, a.listings, a.avg_price, b.avg_price AS prev_avg_price,
       (a.avg_price - b.avg_price) * 100 / b.avg_price AS change_pct
FROM m a LEFT JOIN m b ON a.market = b.market AND a.county_id = b.county_id
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

NEW_LISTINGS_WEEKLY_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT market, county_id, CAST(date_trunc('week', listed_date) AS DATE) AS week, count(*) AS new_listings,
       quantile_cont(price, 0.5) FILTER (WHERE price > 0) AS median_price
FROM current_listings WHERE listed_date IS NOT NULL
GROUP BY market, county_id, CAST(date_trunc('week', listed_date) AS DATE)"""

STALE_ACTIVE_LISTINGS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT market, id, city, last_seen_date,
       CAST(floor(date_diff('second', last_seen_date, TIMESTAMP '2025-07-01 00:00:00') / 86400) AS BIGINT) AS days_unseen
FROM current_listings
WHERE status = 'Active' AND (last_seen_date IS NULL OR last_seen_date < TIMESTAMP '2025-06-01 00:00:00')"""

INGEST_LAG_REPORT_SQL = "WITH " + RAW_LISTINGS_CTE + """,
l AS (SELECT market, CAST(date_trunc('month', ingestion_timestamp) AS DATE) AS month,
             date_diff('microsecond', last_seen_date, ingestion_timestamp) / 3.6e9 AS lag_hours
      FROM raw_listings WHERE last_seen_date IS NOT NULL)
SELECT market, month, count(*) AS rows, quantile_cont(lag_hours, 0.5) AS median_lag_hours,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE lag_hours > 168) AS late_rows,
       count(*) FILTER (WHERE lag_hours < 0) AS early_rows
FROM l GROUP BY market, month"""

TOP_AGENTS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
a AS (SELECT market, trim(listing_agent_name) AS agent, count(*) AS listings, sum(price) AS total_price,
             avg(days_on_market) AS avg_days
      FROM current_listings WHERE trim(listing_agent_name) <> '' GROUP BY market, trim(listing_agent_name)),
r AS (SELECT *, row_number() OVER (PARTITION BY market ORDER BY listings DESC, total_price DESC, agent) AS rank FROM a)
SELECT market, rank, agent, listings, total_price, avg_days FROM r WHERE rank <= 10"""

TOP_OFFICES_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
o AS (SELECT market, county_id, trim(listing_office_name) AS office, count(*) AS listings
      FROM current_listings GROUP BY market, county_id, trim(listing_office_name)),
t AS (SELECT *, sum(listings) OVER (PARTITION BY market, county_id) AS total FROM o),
r AS (SELECT *, row_number() OVER (PARTITION BY market, county_id ORDER BY listings DESC, office) AS rank
      FROM t WHERE office <> '')
SELECT market, county_id, rank, office, listings, listings / total AS share FROM r WHERE rank <= 5"""

APPROX_DISTINCT_AGENTS_EXACT_SQL = "WITH " + RAW_LISTINGS_CTE + """
SELECT market, """ + _GROUP_ID + """ AS county_id, count(*) AS rows,
       count(DISTINCT CASE WHEN trim(listing_agent_name) <> '' THEN trim(listing_agent_name) END) AS agents
FROM raw_listings GROUP BY market, """ + _GROUP_ID

ACTIVE_INVENTORY_DAILY_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
s AS (SELECT market, county_id, price, CAST(listed_date AS DATE) AS d0,
             CAST(coalesce(removed_date, last_seen_date) AS DATE) AS d1
      FROM current_listings WHERE listed_date IS NOT NULL AND coalesce(removed_date, last_seen_date) IS NOT NULL),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 DAY))
SELECT market, county_id, day, count(*) AS active,
       quantile_cont(price, 0.5) FILTER (WHERE price > 0) AS median_price
FROM s JOIN days ON s.d0 <= days.day AND days.day < s.d1
GROUP BY market, county_id, day"""

ABSORPTION_RATE_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
s AS (SELECT market, county_id, status, removed_date, CAST(listed_date AS DATE) AS d0,
             CAST(coalesce(removed_date, last_seen_date) AS DATE) AS d1
      FROM current_listings WHERE listed_date IS NOT NULL AND coalesce(removed_date, last_seen_date) IS NOT NULL),
months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)),
a AS (SELECT market, county_id, month, count(*) AS active_at_start
      FROM s JOIN months ON s.d0 <= months.month AND months.month < s.d1 GROUP BY ALL),
r AS (SELECT market, county_id, CAST(date_trunc('month', removed_date) AS DATE) AS month, count(*) AS removed
      FROM s WHERE status = 'Inactive' AND removed_date IS NOT NULL
        AND CAST(date_trunc('month', removed_date) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-01'
      GROUP BY ALL)
SELECT coalesce(a.market, r.market) AS market, coalesce(a.county_id, r.county_id) AS county_id,
       coalesce(a.month, r.month) AS month, coalesce(active_at_start, 0) AS active_at_start,
       coalesce(removed, 0) AS removed,
       CASE WHEN coalesce(active_at_start, 0) > 0 THEN coalesce(removed, 0) / active_at_start END AS absorption
FROM a FULL OUTER JOIN r ON a.market = r.market AND a.county_id = r.county_id AND a.month = r.month"""

BUILD_COUNTY_DIM_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
dim AS (SELECT * FROM (VALUES
  (1, 'DALLAS', ['DALLAS', 'DALLAS COUNTY', 'ELLIS COUNTY', 'KAUFMAN COUNTY', 'TARRANT COUNTY']),
  (2, 'DENTON', ['COOKE COUNTY', 'DENTON', 'DENTON COUNTY', 'GRAYSON COUNTY']),
  (3, 'COLLIN', ['COLLIN', 'COLLIN COUNTY', 'HUNT COUNTY', 'ROCKWALL COUNTY']),
  (4, 'OTHER', CAST([] AS VARCHAR[]))) t(county_id, county_name, spellings)),
n AS (SELECT county_id, count(*) AS listings FROM current_listings GROUP BY county_id)
SELECT d.county_id, d.county_name, d.spellings,
       EXISTS (SELECT 1 FROM counties c WHERE c.county_id = d.county_id AND c.county_name = d.county_name) AS in_source,
       coalesce(n.listings, 0) AS listings
FROM dim d LEFT JOIN n USING (county_id)"""

HISTORY_EVENTS_CTE = CURRENT_LISTINGS_CTE + """,
entries AS (
  SELECT market, id, k AS key, json_extract(history, '$."' || k || '"') AS ev
  FROM ranked, unnest(json_keys(history)) AS t(k)
  WHERE rn = 1 AND json_valid(history) AND json_type(history) = 'OBJECT'
),
history_events AS (
  SELECT market, id, CAST(key AS DATE) AS event_date,
         json_extract_string(ev, '$.event') AS event,
         TRY_CAST(json_extract_string(ev, '$.price') AS DOUBLE) AS price,
         json_extract_string(ev, '$.listingType') AS listing_type,
         TRY_CAST(json_extract_string(ev, '$.listedDate') AS TIMESTAMP) AS listed_date,
         TRY_CAST(json_extract_string(ev, '$.removedDate') AS TIMESTAMP) AS removed_date,
         CAST(trunc(TRY_CAST(json_extract_string(ev, '$.daysOnMarket') AS DOUBLE)) AS BIGINT) AS days_on_market
  FROM entries
  WHERE regexp_matches(key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(key AS DATE) IS NOT NULL
)"""

LISTING_HISTORY_EVENTS_SQL = "WITH " + HISTORY_EVENTS_CTE + " SELECT * FROM history_events"

PRICE_CHANGES_SQL = "WITH " + HISTORY_EVENTS_CTE + """,
p AS (SELECT market, id, event_date, price,
             lag(price) OVER (PARTITION BY market, id ORDER BY event_date) AS old_price
      FROM history_events WHERE price IS NOT NULL)
SELECT market, id, event_date, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN (price - old_price) / old_price * 100 END AS change_pct
FROM p WHERE old_price IS NOT NULL AND old_price <> price"""

PRICE_DROP_LISTINGS_SQL = "WITH " + HISTORY_EVENTS_CTE + """,
o AS (SELECT market, id, arg_min(price, event_date) AS original_price FROM history_events
      WHERE price > 0 GROUP BY market, id)
SELECT c.market, c.id, c.city, c.price, o.original_price, o.original_price - c.price AS drop,
       (o.original_price - c.price) / o.original_price * 100 AS drop_pct
FROM current_listings c JOIN o USING (market, id)
WHERE c.status = 'Active' AND c.price > 0 AND c.price < o.original_price"""

NEARBY_COMPARABLES_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
homes AS (SELECT id, property_type, latitude AS lat, longitude AS lon, price / square_footage AS price_per_sqft
          FROM current_listings WHERE market = 'FOR SALE' AND status = 'Active' AND price > 0
            AND square_footage > 0 AND NOT (latitude = 0 AND longitude = 0)),
near AS (SELECT a.id, count(*) AS comparables, median(b.price_per_sqft) AS median_price_per_sqft
         FROM homes a JOIN homes b ON a.property_type IS NOT DISTINCT FROM b.property_type AND a.id <> b.id
          AND 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 2
         GROUP BY a.id)
SELECT id, property_type, price_per_sqft, coalesce(comparables, 0) AS comparables, median_price_per_sqft,
       price_per_sqft / median_price_per_sqft AS ratio
FROM homes LEFT JOIN near USING (id)"""

TIME_ON_MARKET_CURVE_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
d AS (SELECT market, county_id, coalesce(status = 'Inactive' AND removed_date IS NOT NULL, false) AS gone,
             date_diff('day', CAST(listed_date AS DATE), CAST(CASE WHEN gone THEN removed_date ELSE last_seen_date END AS DATE)) AS days
      FROM current_listings),
e AS (SELECT market, county_id, days, count(*) AS ended, count(*) FILTER (WHERE gone) AS left_market
      FROM d WHERE days >= 0 GROUP BY market, county_id, days),
r AS (SELECT *, CAST(sum(ended) OVER (PARTITION BY market, county_id ORDER BY days DESC) AS BIGINT) AS at_risk FROM e)
SELECT market, county_id, CAST(days AS INTEGER) AS days, at_risk, left_market,
       product(1 - left_market / at_risk) OVER (PARTITION BY market, county_id ORDER BY days) AS share_remaining
FROM r WHERE left_market > 0"""
