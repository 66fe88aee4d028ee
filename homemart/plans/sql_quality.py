"""Reference SQL (DuckDB dialect) for the data tests and quality reports."""

from pyspark.sql import types as T

from homemart.sources.tables import RENT_LISTINGS, SALE_LISTINGS

UNIQUE_CHECK_SQL = """
SELECT 'sale_listings.id' AS target, id AS value, count(*) AS occurrences FROM sale_listings
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'rent_listings.id', id, count(*) FROM rent_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'listing_pages.page_id', CAST(page_id AS VARCHAR), count(*) FROM listing_pages
  WHERE page_id IS NOT NULL GROUP BY page_id HAVING count(*) > 1
UNION ALL SELECT 'audit_log.ingestion_id', ingestion_id, count(*) FROM audit_log
  WHERE ingestion_id IS NOT NULL GROUP BY ingestion_id HAVING count(*) > 1
UNION ALL SELECT 'crime_agencies.yearly_agency_id', CAST(yearly_agency_id AS VARCHAR), count(*) FROM crime_agencies
  WHERE yearly_agency_id IS NOT NULL GROUP BY yearly_agency_id HAVING count(*) > 1
UNION ALL SELECT 'crime_incidents.incident_id', CAST(incident_id AS VARCHAR), count(*) FROM crime_incidents
  WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1
UNION ALL SELECT 'crime_offenses.offense_id', CAST(offense_id AS VARCHAR), count(*) FROM crime_offenses
  WHERE offense_id IS NOT NULL GROUP BY offense_id HAVING count(*) > 1"""

NOT_NULL_CHECK_SQL = """
WITH c AS (
  SELECT 'sale_listings.id' AS target, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM sale_listings
  UNION ALL SELECT 'sale_listings.price', count(*) FILTER (WHERE price IS NULL) FROM sale_listings
  UNION ALL SELECT 'sale_listings.status', count(*) FILTER (WHERE status IS NULL) FROM sale_listings
  UNION ALL SELECT 'sale_listings.county', count(*) FILTER (WHERE county IS NULL) FROM sale_listings
  UNION ALL SELECT 'sale_listings.last_seen_date', count(*) FILTER (WHERE last_seen_date IS NULL) FROM sale_listings
  UNION ALL SELECT 'rent_listings.id', count(*) FILTER (WHERE id IS NULL) FROM rent_listings
  UNION ALL SELECT 'rent_listings.price', count(*) FILTER (WHERE price IS NULL) FROM rent_listings
  UNION ALL SELECT 'rent_listings.status', count(*) FILTER (WHERE status IS NULL) FROM rent_listings
  UNION ALL SELECT 'rent_listings.county', count(*) FILTER (WHERE county IS NULL) FROM rent_listings
  UNION ALL SELECT 'rent_listings.last_seen_date', count(*) FILTER (WHERE last_seen_date IS NULL) FROM rent_listings
  UNION ALL SELECT 'crime_agencies.county_name', count(*) FILTER (WHERE county_name IS NULL) FROM crime_agencies
  UNION ALL SELECT 'crime_incidents.incident_id', count(*) FILTER (WHERE incident_id IS NULL) FROM crime_incidents
)
SELECT target, null_rows, null_rows = 0 AS passed FROM c"""

NON_NEGATIVE_CHECK_SQL = """
WITH t AS (
  SELECT 'sale_listings' AS tbl, id, ingestion_timestamp, price, hoa_fee, bedrooms, CAST(bathrooms AS DOUBLE) AS bathrooms,
         square_footage, lot_size, year_built, days_on_market FROM sale_listings
  UNION ALL SELECT 'rent_listings', id, ingestion_timestamp, price, hoa_fee, bedrooms, bathrooms,
         square_footage, lot_size, year_built, days_on_market FROM rent_listings
),
u AS (UNPIVOT t ON price, hoa_fee, bedrooms, bathrooms, square_footage, lot_size, year_built, days_on_market
      INTO NAME col VALUE v)
SELECT tbl AS "table", col AS "column", id, CAST(v AS DOUBLE) AS value, ingestion_timestamp FROM u WHERE v < 0"""

RAW_DUPLICATE_IDS_SQL = """
WITH s AS (SELECT 'sale_listings' AS tbl, id, price, last_seen_date, ingestion_timestamp,
                  md5(CAST(s AS VARCHAR)) AS r FROM sale_listings s),
r AS (SELECT 'rent_listings' AS tbl, id, price, last_seen_date, ingestion_timestamp,
             md5(CAST(x AS VARCHAR)) AS r FROM rent_listings x),
a AS (SELECT * FROM s UNION ALL SELECT * FROM r)
SELECT tbl AS "table", id, count(*) AS rows, count(DISTINCT r) AS distinct_rows, count(DISTINCT price) AS prices,
       coalesce(arg_max(last_seen_date, (ingestion_timestamp, last_seen_date)) < max(last_seen_date), false)
         AS older_state_later
FROM a WHERE id IS NOT NULL GROUP BY tbl, id HAVING count(*) > 1"""


def _quality_rows(table: str, schema: T.StructType) -> str:
    numeric = (T.LongType, T.IntegerType, T.DoubleType, T.DecimalType)
    parts = []
    for f in schema.fields:
        c = f'"{f.name}"'
        empties = f"count(*) FILTER (WHERE trim({c}) = '')" if isinstance(f.dataType, T.StringType) else "0"
        negatives = f"count(*) FILTER (WHERE {c} < 0)" if isinstance(f.dataType, numeric) else "0"
        parts.append(f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", count(*) AS rows, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {empties} AS empties, "
                     f"{negatives} AS negatives, 0 AS repeated FROM {table}")
    parts.append(f"SELECT '{table}', '*', count(*), 0, 0, 0, count(*) - count(DISTINCT md5(CAST(t AS VARCHAR))) "
                 f"FROM {table} t")
    return "\nUNION ALL ".join(parts)


# One row per column of both raw listing tables, plus a whole-row row per table.
QUALITY_REPORT_SQL = _quality_rows("sale_listings", SALE_LISTINGS) + "\nUNION ALL " + \
    _quality_rows("rent_listings", RENT_LISTINGS)
