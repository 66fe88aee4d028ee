"""Approximate summaries and review samples of the listing tables.

These use Spark's mergeable sketches (``percentile_approx``'s quantile
summary, ``approx_count_distinct``'s HyperLogLog++), which combine map-side
and keep per-group state small however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.functions.counties import county_id
from homemart.plans.listings import current_listings, normalise_city, raw_listings

# Relative accuracy of the quantile summary: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per market and city."""
    cur = current_listings(spark, data_dir).where(F.col("price") > 0)
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (cur.groupBy("market", "city").agg(F.count(F.lit(1)).alias("listings"), q.alias("_q"))
            .select("market", "city", "listings", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def approx_distinct_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listing agents per market and county group over all raw rows."""
    raw = raw_listings(spark, data_dir)
    agent = F.trim(F.col("listing_agent_name"))
    named = F.when(agent != "", agent)
    return (raw.groupBy("market", county_id(F.col("county")).alias("county_id"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(named, DISTINCT_RSD).alias("agents_estimate")))


def approx_top_cities(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Cities holding at least ``share`` of a market's raw rows.

    City cardinality is small next to the row count, so the per-city counts
    are exact: a map-side combined count per (market, city) is as cheap as a
    frequency sketch and has no error.
    """
    raw = raw_listings(spark, data_dir)
    per_city = raw.groupBy("market", normalise_city(F.col("city")).alias("city")) \
        .agg(F.count(F.lit(1)).alias("count_estimate"))
    w = Window.partitionBy("market")
    return (per_city.withColumn("_n", F.sum("count_estimate").over(w))
            .where(F.col("count_estimate") >= F.lit(share) * F.col("_n"))
            .select("market", "city", "count_estimate"))


def sample_listings_by_city(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of ``k`` current listings per market and city.

    Each listing draws a pseudo-random number from a hash of the seed and its
    key, so the same seed gives the same sample on every run and cluster;
    the ``k`` smallest draws of each group are kept (top-k runs map-side).
    """
    cur = current_listings(spark, data_dir)
    draw = F.xxhash64(F.lit(seed), F.col("market"), F.col("id"))
    w = Window.partitionBy("market", "city").orderBy(draw, F.col("id"))
    return (cur.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("market", "city", "id", "price"))
