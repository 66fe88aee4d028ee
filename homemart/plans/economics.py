"""County economics: GDP, household income and housing cost per county and
year, and the affordability figures that set listing prices against them.

The finance files are small and do not grow with the listings, but the
listing side of every figure is aggregated to one row per county (or city)
before it meets them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.functions.counties import COUNTY_GROUPS
from homemart.operators.checks import bounded_broadcast
from homemart.operators.effects import two_way_effects
from homemart.operators.quantiles import exact_percentiles
from homemart.plans.crime import crime_rate_by_county
from homemart.plans.listings import FOR_SALE, RENT, current_listings
from homemart.session import new_work_dir
from homemart.sources.tables import read_table

# Finance file name and the measure it carries.
FINANCE_FILES = (("fin_gdp", "gdp"), ("fin_income", "household_income"), ("fin_housing_cost", "monthly_cost"))

ECONOMICS_COLUMNS = ["county_id", "year", "county_name", "gdp", "household_income", "monthly_cost", "conflict"]


def _measure_per_year(df: DataFrame, measure: str) -> DataFrame:
    """One row per county and year; conflicting distinct values give NULL and a flag."""
    agg = (df.dropDuplicates().groupBy("county_id", "year")
           .agg(F.count_distinct(measure).alias("_k"), F.max(measure).alias("_v")))
    return agg.select("county_id", "year",
                      F.when(F.col("_k") <= 1, F.col("_v")).alias(measure),
                      (F.col("_k") > 1).alias(f"_conflict_{measure}"))


def combine_economics(files: dict[str, DataFrame], counties: DataFrame) -> DataFrame:
    parts = [_measure_per_year(files[name], measure) for name, measure in FINANCE_FILES]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.join(p, ["county_id", "year"], "full_outer")
    conflict = F.lit(False)
    for _, measure in FINANCE_FILES:
        conflict = conflict | F.coalesce(F.col(f"_conflict_{measure}"), F.lit(False))
    names = bounded_broadcast(counties.select("county_id", "county_name"))
    return (combined.join(names, "county_id", "left")
            .select("county_id", "year", "county_name", "gdp", "household_income", "monthly_cost",
                    conflict.alias("conflict")))


def county_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined county-year table as a lazy DataFrame."""
    files = {name: read_table(spark, data_dir, name) for name, _ in FINANCE_FILES}
    return combine_economics(files, read_table(spark, data_dir, "counties"))


def load_county_economics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the three finance files with their schemas, combine and write one row per county-year."""
    out = out_dir or new_work_dir(spark, "county_economics")
    county_economics(spark, data_dir).write.mode("overwrite").parquet(f"{out}/county_economics")
    return spark.read.parquet(f"{out}/county_economics")


def gdp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year GDP growth in per cent per county (no carrying across missing years)."""
    econ = county_economics(spark, data_dir).where(F.col("gdp").isNotNull()).select("county_id", "year", "gdp")
    prev = econ.select("county_id", (F.col("year") + 1).alias("year"), F.col("gdp").alias("prev_gdp"))
    growth = F.when(F.col("prev_gdp") != 0,
                    (F.col("gdp") - F.col("prev_gdp")).cast("double") / F.col("prev_gdp").cast("double") * 100)
    return (econ.join(prev, ["county_id", "year"], "left")
            .select("county_id", "year", "gdp", "prev_gdp", growth.alias("growth_pct")))


def latest_income(econ: DataFrame) -> DataFrame:
    """Per county, the latest year with a known household income, with that year's housing cost."""
    known = econ.where(F.col("household_income").isNotNull())
    best = known.groupBy("county_id").agg(
        F.max(F.struct("year", "household_income", "monthly_cost")).alias("_b"))
    return best.select("county_id", F.col("_b.year").alias("income_year"),
                       F.col("_b.household_income").alias("income"),
                       F.col("_b.monthly_cost").alias("monthly_cost"))


def _group_ids(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(gid, name) for gid, name, _ in COUNTY_GROUPS],
                                 "county_id int, county_name string")


def _metro_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_listings(spark, data_dir).where(
        (F.col("market") == FOR_SALE) & (F.col("price") > 0) & F.col("county_id").between(1, 3))


def affordability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county group, mean sale price and yearly housing cost as multiples of income."""
    sales = _metro_sales(spark, data_dir).groupBy("county_id").agg(F.avg("price").alias("avg_sale_price"))
    income = latest_income(county_economics(spark, data_dir))
    inc = F.col("income").cast("double")
    return (_group_ids(spark).join(sales, "county_id", "left").join(income, "county_id", "left")
            .select("county_id", "county_name", "avg_sale_price", "income_year", "income", "monthly_cost",
                    F.when(inc != 0, F.col("avg_sale_price") / inc).alias("price_to_income"),
                    F.when(inc != 0, 12 * F.col("monthly_cost").cast("double") / inc).alias("cost_share")))


def affordable_sqft(spark: SparkSession, data_dir: str, multiple: float = 3.0) -> DataFrame:
    """Square feet a household on the county income can buy in each city at ``multiple`` x income."""
    sales = _metro_sales(spark, data_dir).where(F.col("square_footage") > 0)
    per_city = sales.groupBy("city", "county_id").agg(
        F.count(F.lit(1)).alias("listings"),
        (F.sum("price") / F.sum("square_footage")).alias("price_per_sqft"))
    income = bounded_broadcast(latest_income(county_economics(spark, data_dir)).select("county_id", "income"))
    return (per_city.join(income, "county_id", "left")
            .select("city", "county_id", "listings", "price_per_sqft", "income",
                    (F.col("income").cast("double") * multiple / F.col("price_per_sqft")).alias("affordable_sqft")))


def housing_cost_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of household income spent on housing per county and year, with the yearly change."""
    econ = county_economics(spark, data_dir).where(
        F.col("monthly_cost").isNotNull() & F.col("household_income").isNotNull()
        & (F.col("household_income") != 0))
    burden = econ.select("county_id", "year",
                         (12 * F.col("monthly_cost").cast("double")
                          / F.col("household_income").cast("double")).alias("burden"))
    prev = burden.select("county_id", (F.col("year") + 1).alias("year"), F.col("burden").alias("_prev"))
    return (burden.join(prev, ["county_id", "year"], "left")
            .select("county_id", "year", "burden", (F.col("burden") - F.col("_prev")).alias("change")))


def rent_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median asking rent per county group as a share of household income."""
    rents = current_listings(spark, data_dir).where(
        (F.col("market") == RENT) & (F.col("price") > 0) & F.col("county_id").between(1, 3))
    med = exact_percentiles(rents, ["county_id"], "price", {"median_rent": 0.5}, count_name="rentals")
    income = latest_income(county_economics(spark, data_dir)).select("county_id", "income")
    return (med.join(income, "county_id", "left")
            .select("county_id", "rentals", "median_rent", "income",
                    F.try_divide(12 * F.col("median_rent"), F.col("income").cast("double")).alias("rent_share")))


def finance_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finance file and county: year range, missing years inside it, null measures, repeated rows."""
    out = None
    for name, measure in FINANCE_FILES:
        df = read_table(spark, data_dir, name)
        per = df.groupBy("county_id").agg(
            F.min("year").alias("first_year"), F.max("year").alias("last_year"),
            F.collect_set("year").alias("_years"),
            F.count_if(F.col(measure).isNull()).alias("null_values"),
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*df.columns))).alias("repeated_rows"))
        missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), F.col("_years")))
        part = per.select(F.lit(name).alias("file"), "county_id", "first_year", "last_year",
                          missing.alias("missing_years"), "null_values", "repeated_rows")
        out = part if out is None else out.unionByName(part)
    return out


def price_to_income_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale price over household income per county group and listing year."""
    sales = _metro_sales(spark, data_dir).where(F.col("listed_date").isNotNull())
    yearly = sales.groupBy("county_id", F.year("listed_date").alias("year")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_sale_price"))
    econ = county_economics(spark, data_dir).where(
        F.col("household_income").isNotNull() & (F.col("household_income") != 0)) \
        .select("county_id", "year", "household_income")
    return (yearly.join(econ, ["county_id", "year"])
            .select("county_id", "year", "listings", "avg_sale_price", "household_income",
                    (F.col("avg_sale_price") / F.col("household_income").cast("double")).alias("ratio")))


def crime_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime rate beside mean sale price per county and year, with their correlation."""
    from pyspark.sql import Window

    from homemart.functions.counties import group_name_of_id
    from homemart.plans.crime import crime_rate_of, crime_mart_of, stage_agencies, _crime_inputs

    staged = stage_agencies(spark, data_dir)
    rate = crime_rate_of(crime_mart_of(staged, *_crime_inputs(spark, data_dir)), staged) \
        .select("county_name", "year", "rate")
    sales = _metro_sales(spark, data_dir).where(F.col("listed_date").isNotNull())
    price = sales.groupBy(group_name_of_id(F.col("county_id")).alias("county_name"),
                          F.year("listed_date").alias("year")) \
        .agg(F.avg("price").alias("avg_sale_price"), F.count(F.lit(1)).alias("listings"))
    both = rate.join(price, ["county_name", "year"])
    # The joined table has one row per county and year, so a single window
    # over it stays small.
    everything = Window.partitionBy()
    x = F.when(F.col("rate").isNotNull(), F.col("avg_sale_price"))
    y = F.col("rate")
    n = F.count(y).over(everything)
    corr = F.try_divide(F.covar_samp(x, y).over(everything),
                        F.stddev_samp(x).over(everything) * F.stddev_samp(y).over(everything))
    return both.select("county_name", "year", "rate", "avg_sale_price", "listings",
                       F.when(n >= 3, corr).alias("correlation"))


PRICE_TERMS = ("log_square_footage", "bedrooms", "bathrooms", "crime_rate")


def crime_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How crime, size and rooms relate to log asking prices, with place and month held fixed."""
    rates = crime_rate_by_county(spark, data_dir).join(read_table(spark, data_dir, "counties").select("county_id", "county_name").distinct(), "county_name")
    rates = F.broadcast(rates.where("rate IS NOT NULL").select("county_id", "year", F.col("rate").alias("crime_rate")))  # a row per county and year
    homes = (current_listings(spark, data_dir).where((F.col("market") == FOR_SALE) & F.col("county_id").isin(1, 2, 3))
             .where("price > 0 AND square_footage > 0 AND listed_date IS NOT NULL").withColumn("year", F.year("listed_date")).join(rates, ["county_id", "year"]))
    rows = homes.select("city", F.trunc("listed_date", "month").alias("month"), F.log("price").alias("log_price"),
                        F.log("square_footage").alias("log_square_footage"), "bedrooms", "bathrooms", "crime_rate")
    factors, used = two_way_effects(rows, "log_price", PRICE_TERMS, "city", "month")
    return spark.createDataFrame([(term, factor, used) for term, factor in zip(PRICE_TERMS, factors)], "term string, coefficient double, listings bigint")
