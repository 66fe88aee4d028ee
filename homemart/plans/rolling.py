"""Market figures over the last twelve months, kept up to date from small monthly summaries.

A summary holds, per month and city, the number of rows and two mergeable sketches: of the
distinct agents and of the prices.  New rows only add summaries; the figures of any
period and level are merged from them without reading a listing again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.functions.counties import county_id
from homemart.plans.listings import normalise_city, raw_listings
from homemart.session import new_work_dir

AGENT_BITS = 14  # standard error of distinct counts: 0.8 %
PRICE_SIZE = 1600  # rank error of price medians: 0.3 %


def monthly_summaries(raw: DataFrame) -> DataFrame:
    """One summary per market, county, city and month of ingestion; rows without that time are left out.

    ``raw`` may be any part of the listings: summaries of further parts are simply added.
    """
    agent = F.trim("listing_agent_name")
    return (raw.where("ingestion_timestamp IS NOT NULL")
            .groupBy("market", county_id(F.col("county")).alias("county_id"), normalise_city(F.col("city")).alias("city"),
                     F.trunc("ingestion_timestamp", "month").alias("month"))
            .agg(F.count("*").alias("rows"), F.hll_sketch_agg(F.when(agent != "", agent), AGENT_BITS).alias("agents"),
                 F.count_if(F.col("price") > 0).alias("prices"),
                 F.kll_sketch_agg_double(F.when(F.col("price") > 0, F.col("price")), PRICE_SIZE).alias("price_ranks")))


def rolling_summary(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Rows, distinct agents and median price of the last ``months`` months, for every month and level.

    Levels are ALL, COUNTY and CITY; a null city is one of its own.  Months go up to the latest summary;
    a place without rows in the period has no row.
    """
    last = F.broadcast(summaries.agg(F.max("month").alias("last")))  # one row
    place = lambda level, county, city: F.struct(F.lit(level).alias("level"), county.alias("county_id"), city.alias("city"))
    no_county, no_city = F.lit(None).cast("int"), F.lit(None).cast("string")
    levels = F.array(place("ALL", no_county, no_city), place("COUNTY", F.col("county_id"), no_city), place("CITY", F.col("county_id"), F.col("city")))
    until = F.least(F.add_months("month", months - 1), "last")
    counted = (summaries.crossJoin(last).withColumn("ending", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))))
               .select("market", "ending", "rows", "agents", "prices", "price_ranks", F.explode(levels).alias("place")))
    median = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(F.when(F.col("prices") > 0, F.col("price_ranks")), PRICE_SIZE), F.lit(0.5))
    return (counted.groupBy("market", "place", "ending")
            .agg(F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("agents")).alias("agents"),
                 F.when(F.sum("prices") > 0, median).alias("median_price"))
            .select("market", "place.level", "place.county_id", "place.city", F.col("ending").cast("date").alias("month"), "rows", "agents", "median_price"))


def rolling_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of every month, after adding the latest month to the stored summaries of those before."""
    raw, stored = raw_listings(spark, data_dir), new_work_dir(spark, "monthly_summaries")
    newest = raw.agg(F.trunc(F.max("ingestion_timestamp"), "month")).first()[0] or dt.date(1970, 1, 1)
    since = F.lit(dt.datetime.combine(newest, dt.time())).cast("timestamp_ntz")
    for part in (raw.where(F.col("ingestion_timestamp") < since), raw.where(F.col("ingestion_timestamp") >= since)):
        monthly_summaries(part).write.mode("append").parquet(stored)
    return rolling_summary(spark.read.parquet(stored))
