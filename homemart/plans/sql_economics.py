"""Reference SQL (DuckDB dialect) for the county-economics queries."""

from homemart.plans.sql_crime import MART_CTE
from homemart.plans.sql_listings import CURRENT_LISTINGS_CTE

ECONOMICS_CTE = """g AS (SELECT county_id, year, count(DISTINCT gdp) AS k, max(gdp) AS v FROM fin_gdp GROUP BY ALL),
i AS (SELECT county_id, year, count(DISTINCT household_income) AS k, max(household_income) AS v FROM fin_income GROUP BY ALL),
h AS (SELECT county_id, year, count(DISTINCT monthly_cost) AS k, max(monthly_cost) AS v FROM fin_housing_cost GROUP BY ALL),
keys AS (SELECT county_id, year FROM g UNION SELECT county_id, year FROM i UNION SELECT county_id, year FROM h),
econ AS (
  SELECT k.county_id, k.year, c.county_name,
         CASE WHEN coalesce(g.k, 0) <= 1 THEN g.v END AS gdp,
         CASE WHEN coalesce(i.k, 0) <= 1 THEN i.v END AS household_income,
         CASE WHEN coalesce(h.k, 0) <= 1 THEN h.v END AS monthly_cost,
         coalesce(g.k, 0) > 1 OR coalesce(i.k, 0) > 1 OR coalesce(h.k, 0) > 1 AS conflict
  FROM keys k LEFT JOIN g USING (county_id, year) LEFT JOIN i USING (county_id, year)
  LEFT JOIN h USING (county_id, year) LEFT JOIN counties c ON c.county_id = k.county_id
),
latest_income AS (
  SELECT e.county_id, e.year AS income_year, e.household_income AS income, e.monthly_cost
  FROM econ e JOIN (SELECT county_id, max(year) AS year FROM econ WHERE household_income IS NOT NULL
                    GROUP BY county_id) m ON e.county_id = m.county_id AND e.year = m.year
)"""

LOAD_COUNTY_ECONOMICS_SQL = "WITH " + ECONOMICS_CTE + " SELECT * FROM econ"

GDP_GROWTH_SQL = "WITH " + ECONOMICS_CTE + """,
e AS (SELECT county_id, year, gdp FROM econ WHERE gdp IS NOT NULL)
SELECT a.county_id, a.year, a.gdp, b.gdp AS prev_gdp,
       CASE WHEN b.gdp <> 0 THEN CAST(a.gdp - b.gdp AS DOUBLE) / CAST(b.gdp AS DOUBLE) * 100 END AS growth_pct
FROM e a LEFT JOIN e b ON a.county_id = b.county_id AND b.year = a.year - 1"""

HOUSING_COST_BURDEN_SQL = "WITH " + ECONOMICS_CTE + """,
b AS (SELECT county_id, year, 12 * CAST(monthly_cost AS DOUBLE) / CAST(household_income AS DOUBLE) AS burden
      FROM econ WHERE monthly_cost IS NOT NULL AND household_income IS NOT NULL AND household_income <> 0)
SELECT a.county_id, a.year, a.burden, a.burden - p.burden AS change
FROM b a LEFT JOIN b p ON a.county_id = p.county_id AND p.year = a.year - 1"""

FINANCE_COVERAGE_GAPS_SQL = """
WITH files AS (
  SELECT 'fin_gdp' AS file, county_id, year, gdp IS NULL AS is_null, md5(CAST(ROW(county_id, county_name, year, gdp) AS VARCHAR)) AS r FROM fin_gdp
  UNION ALL SELECT 'fin_income', county_id, year, household_income IS NULL, md5(CAST(ROW(county_id, county_name, year, household_income) AS VARCHAR)) FROM fin_income
  UNION ALL SELECT 'fin_housing_cost', county_id, year, monthly_cost IS NULL, md5(CAST(ROW(county_id, county_name, year, monthly_cost) AS VARCHAR)) FROM fin_housing_cost
),
per AS (SELECT file, county_id, min(year) AS first_year, max(year) AS last_year, list(DISTINCT year) AS years,
               count(*) FILTER (WHERE is_null) AS null_values, count(*) - count(DISTINCT r) AS repeated_rows
        FROM files GROUP BY file, county_id)
SELECT file, county_id, first_year, last_year,
       list_sort(list_filter(range(first_year, last_year + 1), lambda y: NOT list_contains(years, y))) AS missing_years,
       null_values, repeated_rows
FROM per"""

AFFORDABILITY_INDEX_SQL = "WITH " + CURRENT_LISTINGS_CTE + ", " + ECONOMICS_CTE + """,
s AS (SELECT county_id, avg(price) AS avg_sale_price FROM current_listings
      WHERE market = 'FOR SALE' AND price > 0 AND county_id BETWEEN 1 AND 3 GROUP BY county_id),
groups AS (SELECT * FROM (VALUES (1, 'DALLAS'), (2, 'DENTON'), (3, 'COLLIN')) t(county_id, county_name))
SELECT g.county_id, g.county_name, s.avg_sale_price, l.income_year, l.income, l.monthly_cost,
       CASE WHEN l.income <> 0 THEN s.avg_sale_price / CAST(l.income AS DOUBLE) END AS price_to_income,
       CASE WHEN l.income <> 0 THEN 12 * CAST(l.monthly_cost AS DOUBLE) / CAST(l.income AS DOUBLE) END AS cost_share
FROM groups g LEFT JOIN s USING (county_id) LEFT JOIN latest_income l USING (county_id)"""

AFFORDABLE_SQFT_SQL = "WITH " + CURRENT_LISTINGS_CTE + ", " + ECONOMICS_CTE + """,
s AS (SELECT city, county_id, count(*) AS listings, sum(price) / sum(square_footage) AS price_per_sqft
      FROM current_listings
      WHERE market = 'FOR SALE' AND price > 0 AND square_footage > 0 AND county_id BETWEEN 1 AND 3
      GROUP BY city, county_id)
SELECT s.city, s.county_id, s.listings, s.price_per_sqft, l.income,
       CAST(l.income AS DOUBLE) * 3 / s.price_per_sqft AS affordable_sqft
FROM s LEFT JOIN latest_income l USING (county_id)"""

RENT_BURDEN_SQL = "WITH " + CURRENT_LISTINGS_CTE + ", " + ECONOMICS_CTE + """,
r AS (SELECT county_id, count(*) AS rentals, quantile_cont(price, 0.5) AS median_rent FROM current_listings
      WHERE market = 'RENT' AND price > 0 AND county_id BETWEEN 1 AND 3 GROUP BY county_id)
SELECT r.county_id, r.rentals, r.median_rent, l.income,
       CASE WHEN l.income <> 0 THEN 12 * r.median_rent / CAST(l.income AS DOUBLE) END AS rent_share
FROM r LEFT JOIN latest_income l USING (county_id)"""

PRICE_TO_INCOME_TREND_SQL = "WITH " + CURRENT_LISTINGS_CTE + ", " + ECONOMICS_CTE + """,
s AS (SELECT county_id, year(listed_date) AS year, count(*) AS listings, avg(price) AS avg_sale_price
      FROM current_listings
      WHERE market = 'FOR SALE' AND price > 0 AND county_id BETWEEN 1 AND 3 AND listed_date IS NOT NULL
      GROUP BY ALL)
SELECT s.county_id, s.year, s.listings, s.avg_sale_price, e.household_income,
       s.avg_sale_price / CAST(e.household_income AS DOUBLE) AS ratio
FROM s JOIN econ e ON e.county_id = s.county_id AND e.year = s.year
WHERE e.household_income IS NOT NULL AND e.household_income <> 0"""

CRIME_VS_PRICE_SQL = "WITH " + CURRENT_LISTINGS_CTE + ", " + MART_CTE + """,
o AS (SELECT county_name, year, count(*) AS offenses FROM mart WHERE year IS NOT NULL GROUP BY ALL),
p AS (SELECT county_name, data_year AS year, sum(population) AS population FROM staged GROUP BY ALL),
rate AS (SELECT o.county_name, o.year, CASE WHEN p.population <> 0 THEN o.offenses * 100000.0 / p.population END AS rate
         FROM o LEFT JOIN p ON o.county_name = p.county_name AND o.year = p.year),
price AS (SELECT county_name, year(listed_date) AS year, avg(price) AS avg_sale_price, count(*) AS listings
          FROM current_listings
          WHERE market = 'FOR SALE' AND price > 0 AND county_id BETWEEN 1 AND 3 AND listed_date IS NOT NULL
          GROUP BY ALL),
j AS (SELECT r.county_name, r.year, r.rate, p.avg_sale_price, p.listings FROM rate r JOIN price p USING (county_name, year)),
c AS (SELECT count(rate) AS n,
             covar_samp(CASE WHEN rate IS NOT NULL THEN avg_sale_price END, rate) AS cov,
             stddev_samp(CASE WHEN rate IS NOT NULL THEN avg_sale_price END) AS sx, stddev_samp(rate) AS sy FROM j)
SELECT j.*, CASE WHEN c.n >= 3 AND c.sx * c.sy <> 0 THEN c.cov / (c.sx * c.sy) END AS correlation
FROM j, c"""
