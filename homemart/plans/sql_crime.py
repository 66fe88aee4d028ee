"""Reference SQL (DuckDB dialect) for the crime queries."""

STAGED_AGENCIES_CTE = """staged AS (
  SELECT yearly_agency_id, any_value(agency_id) AS agency_id, any_value(data_year) AS data_year,
         any_value(ori) AS ori, any_value(pub_agency_name) AS pub_agency_name,
         any_value(agency_type_name) AS agency_type_name,
         any_value(CASE WHEN county_name LIKE '%DALLAS%' THEN 'DALLAS'
                        WHEN county_name LIKE '%DENTON%' THEN 'DENTON'
                        WHEN county_name LIKE '%COLLIN%' THEN 'COLLIN' END) AS county_name,
         any_value(population) AS population, any_value(publishable_flag) AS publishable_flag
  FROM crime_agencies
  WHERE county_name LIKE '%DALLAS%' OR county_name LIKE '%DENTON%' OR county_name LIKE '%COLLIN%'
  GROUP BY yearly_agency_id
)"""

MART_CTE = STAGED_AGENCIES_CTE + """,
inc AS (SELECT DISTINCT incident_id, agency_id, data_year FROM crime_incidents),
off AS (SELECT DISTINCT offense_id, incident_id, offense_code FROM crime_offenses),
pairs AS (SELECT DISTINCT agency_id, county_name FROM staged),
mart AS (
  SELECT i.incident_id, i.data_year AS year, p.county_name, o.offense_id, t.offense_name,
         t.offense_category_name, c.county_id
  FROM inc i JOIN pairs p ON i.agency_id = p.agency_id
  JOIN off o ON o.incident_id = i.incident_id
  JOIN offense_types t ON t.offense_code = o.offense_code
  JOIN counties c ON c.county_name = p.county_name
)"""

STAGE_AGENCIES_SQL = "WITH " + STAGED_AGENCIES_CTE + " SELECT * FROM staged"

BUILD_CRIME_MART_SQL = "WITH " + MART_CTE + " SELECT * FROM mart"

TEST_CRIME_MART_SQL = "WITH " + MART_CTE + """,
t AS (
SELECT 'mart_incident_unique' AS test, (SELECT count(*) FROM (SELECT incident_id FROM mart
  WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'mart_incident_not_null', (SELECT count(*) FROM mart WHERE incident_id IS NULL)
UNION ALL SELECT 'mart_offense_unique', (SELECT count(*) FROM (SELECT offense_id FROM mart
  WHERE offense_id IS NOT NULL GROUP BY offense_id HAVING count(*) > 1))
UNION ALL SELECT 'staged_county_not_null', (SELECT count(*) FROM staged WHERE county_name IS NULL)
UNION ALL SELECT 'incidents_unique', (SELECT count(*) FROM (SELECT incident_id FROM crime_incidents
  WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1))
UNION ALL SELECT 'incidents_not_null', (SELECT count(*) FROM crime_incidents WHERE incident_id IS NULL))
SELECT test, failures, failures = 0 AS passed FROM t"""

CRIME_TREND_SQL = "WITH " + MART_CTE + """,
y AS (SELECT county_name, offense_category_name, year, count(*) AS offenses,
             count(DISTINCT incident_id) AS incidents
      FROM mart WHERE year IS NOT NULL GROUP BY ALL)
SELECT a.county_name, a.offense_category_name, a.year, a.offenses, a.incidents, b.offenses AS prev_offenses,
       a.offenses - b.offenses AS offense_change
FROM y a LEFT JOIN y b ON a.county_name = b.county_name AND a.offense_category_name = b.offense_category_name
  AND b.year = a.year - 1"""

CRIME_RATE_BY_COUNTY_SQL = "WITH " + MART_CTE + """,
o AS (SELECT county_name, year, count(*) AS offenses FROM mart WHERE year IS NOT NULL GROUP BY ALL),
p AS (SELECT county_name, data_year AS year, sum(population) AS population FROM staged GROUP BY ALL)
SELECT o.county_name, o.year, o.offenses, CAST(p.population AS BIGINT) AS population,
       CASE WHEN p.population <> 0 THEN o.offenses * 100000.0 / p.population END AS rate
FROM o LEFT JOIN p ON o.county_name = p.county_name AND o.year = p.year"""

OFFENSE_CATEGORY_SHARE_SQL = "WITH " + MART_CTE + """,
c AS (SELECT county_name, year, offense_category_name, count(*) AS offenses FROM mart
      WHERE year IS NOT NULL GROUP BY ALL)
SELECT county_name, year, offense_category_name, offenses,
       offenses / sum(offenses) OVER (PARTITION BY county_name, year) AS share,
       dense_rank() OVER (PARTITION BY county_name, year ORDER BY offenses DESC) AS rank
FROM c"""

INCIDENTS_PER_AGENCY_YEAR_SQL = """
WITH inc AS (SELECT DISTINCT incident_id, agency_id, data_year FROM crime_incidents),
off AS (SELECT DISTINCT offense_id, incident_id FROM crime_offenses),
per AS (SELECT i.agency_id, i.data_year, count(DISTINCT i.incident_id) AS incidents,
               count(DISTINCT o.offense_id) AS offenses
        FROM inc i LEFT JOIN off o ON o.incident_id = i.incident_id GROUP BY ALL),
names AS (SELECT agency_id, data_year, min(pub_agency_name) AS agency_name FROM crime_agencies GROUP BY ALL)
SELECT p.agency_id, p.data_year, p.incidents, p.offenses, n.agency_name,
       p.agency_id IN (SELECT agency_id FROM crime_agencies) AS known
FROM per p LEFT JOIN names n ON n.agency_id = p.agency_id AND n.data_year = p.data_year"""

REPEATED_INCIDENT_REPORT_SQL = "WITH " + MART_CTE + """
SELECT incident_id, count(*) AS rows, count(DISTINCT offense_id) AS offenses,
       count(DISTINCT county_name) AS counties
FROM mart GROUP BY incident_id HAVING count(*) > 1"""

ORPHAN_REFERENCES_SQL = """
SELECT 'crime_incidents.agency_id' AS relation, CAST(agency_id AS VARCHAR) AS key_value, count(*) AS rows
FROM crime_incidents WHERE agency_id IS NOT NULL
  AND agency_id NOT IN (SELECT agency_id FROM crime_agencies WHERE agency_id IS NOT NULL) GROUP BY agency_id
UNION ALL
SELECT 'crime_offenses.incident_id', CAST(incident_id AS VARCHAR), count(*) FROM crime_offenses
WHERE incident_id IS NOT NULL
  AND incident_id NOT IN (SELECT incident_id FROM crime_incidents WHERE incident_id IS NOT NULL) GROUP BY incident_id
UNION ALL
SELECT 'crime_offenses.offense_code', offense_code, count(*) FROM crime_offenses
WHERE offense_code IS NOT NULL
  AND offense_code NOT IN (SELECT offense_code FROM offense_types WHERE offense_code IS NOT NULL) GROUP BY offense_code
UNION ALL
SELECT 'fin_gdp.county_id', CAST(county_id AS VARCHAR), count(*) FROM fin_gdp
WHERE county_id IS NOT NULL AND county_id NOT IN (SELECT county_id FROM counties) GROUP BY county_id
UNION ALL
SELECT 'fin_income.county_id', CAST(county_id AS VARCHAR), count(*) FROM fin_income
WHERE county_id IS NOT NULL AND county_id NOT IN (SELECT county_id FROM counties) GROUP BY county_id
UNION ALL
SELECT 'fin_housing_cost.county_id', CAST(county_id AS VARCHAR), count(*) FROM fin_housing_cost
WHERE county_id IS NOT NULL AND county_id NOT IN (SELECT county_id FROM counties) GROUP BY county_id"""
