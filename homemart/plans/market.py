"""Market activity over time: price trends, inventory, new listings,
absorption, stale listings and ingest lag.

Daily inventory adds up the listings that start and stop being active in each
price slice, so its size depends on the days covered, not on how many listings
are active on them.  Monthly inventory expands a listing over its months inside
each task and counts them before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.operators.joins import join_null_safe
from homemart.operators.quantiles import exact_percentiles, slice_of, slices_holding, values_at
from homemart.plans.listings import current_listings, raw_listings

AREA = ["market", "county_id"]


def month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def week_monday(c: Column) -> Column:
    """The Monday on or before the day of ``c``."""
    d = F.to_date(c)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def price_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean asking price per market, county group and listing month, against the month before."""
    cur = current_listings(spark, data_dir).where((F.col("price") > 0) & F.col("listed_date").isNotNull())
    monthly = (cur.groupBy(*AREA, month_start(F.col("listed_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price")))
    w = Window.partitionBy(*AREA).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_avg = F.lag("avg_price").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    out = monthly.withColumn("prev_avg_price", F.when(adjacent, prev_avg))
    return out.select(*AREA, "month", "listings", "avg_price", "prev_avg_price",
                      F.try_divide((F.col("avg_price") - F.col("prev_avg_price")) * 100,
                                   F.col("prev_avg_price")).alias("change_pct"))


# Period covered by the inventory reports (inclusive first and last day).
INVENTORY_FIRST_DAY = dt.date(2023, 1, 1)
INVENTORY_LAST_DAY = dt.date(2025, 6, 30)


def _active_span(cur: DataFrame) -> DataFrame:
    """Listings with both a listed date and an end (removed, else last seen), as dates."""
    end = F.coalesce(F.col("removed_date"), F.col("last_seen_date"))
    return (cur.where(F.col("listed_date").isNotNull() & end.isNotNull())
            .withColumn("_from", F.to_date("listed_date"))
            .withColumn("_until", F.to_date(end)))


def active_inventory_daily(spark: SparkSession, data_dir: str,
                           first_day: dt.date = INVENTORY_FIRST_DAY,
                           last_day: dt.date = INVENTORY_LAST_DAY) -> DataFrame:
    """Active listings per market, county group and day, with their median asking price."""
    return inventory_of(current_listings(spark, data_dir), first_day, last_day)


def inventory_of(current: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    span = (_active_span(current)
            .select(*AREA, F.when(F.col("price") > 0, F.col("price")).alias("_v"),
                    F.greatest("_from", F.lit(first_day)).alias("_from"),
                    F.least("_until", F.lit(last_day + dt.timedelta(days=1))).alias("_until"))
            .where(F.col("_from") < F.col("_until"))
            .groupBy(*AREA, "_v", "_from", "_until").agg(F.count(F.lit(1)).alias("_c"))
            .withColumn("_slice", slice_of(F.col("_v"))))
    # Listings that start or stop being active, summed over time: how many each price slice has on each day.
    change = F.explode(F.array(F.struct(F.col("_from").alias("day"), F.col("_c").alias("by")),
                               F.struct(F.col("_until").alias("day"), (-F.col("_c")).alias("by"))))
    in_time = Window.partitionBy(*AREA, "_slice").orderBy("day")
    stretches = (span.select(*AREA, "_slice", change.alias("c"))
                 .groupBy(*AREA, "_slice", F.col("c.day").alias("day")).agg(F.sum("c.by").alias("by"))
                 .select(*AREA, "_slice", "day", F.lead("day").over(in_time).alias("_next"),
                         F.sum("by").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("_in_slice"))
                 .where(F.col("_in_slice") > 0))
    per_day = stretches.select(*AREA, "_slice", "_in_slice",
                               F.explode(F.sequence("day", F.date_sub("_next", 1))).alias("day"))
    active = per_day.groupBy(*AREA, "day").agg(F.sum("_in_slice").alias("active"))
    # Only the slice with the middle price of a day is looked at listing by listing.
    middle = (F.col("_n") - 1) / 2
    positions = {"_low": F.floor(middle), "_high": F.ceil(middle)}
    wanted = slices_holding(per_day.where(F.col("_slice").isNotNull()), [*AREA, "day"], positions.values())
    inside = (span.join(wanted, [*AREA, "_slice"])
              .where((F.col("_from") <= F.col("day")) & (F.col("day") < F.col("_until")))
              .groupBy(*AREA, "day", "_slice", "_before", "_n", "_v").agg(F.sum("_c").alias("_c")))
    medians = values_at(inside, [*AREA, "day"], positions)
    return (active.join(medians, [*AREA, "day"], "left")
            .select(*AREA, "day", "active", ((F.col("_low") + F.col("_high")) / 2).alias("median_price")))


def new_listings_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New listings per market, county group and week (Monday), with their median price."""
    cur = current_listings(spark, data_dir).where(F.col("listed_date").isNotNull()) \
        .withColumn("week", week_monday(F.col("listed_date")))
    keys = [*AREA, "week"]
    counts = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("new_listings"))
    med = exact_percentiles(cur.where(F.col("price") > 0), keys, "price", {"median_price": 0.5})
    return join_null_safe(counts, med, keys, "left").select(*keys, "new_listings", "median_price")


def absorption_rate(spark: SparkSession, data_dir: str,
                    first_month: dt.date = INVENTORY_FIRST_DAY,
                    last_month: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """Listings removed in a month relative to those active on its first day."""
    span = _active_span(current_listings(spark, data_dir))
    # First days of month d with _from <= d < _until.
    first = F.when(F.dayofmonth("_from") == 1, F.col("_from")) \
        .otherwise(F.add_months(F.trunc("_from", "month"), 1))
    last = F.trunc(F.date_sub(F.col("_until"), 1), "month")
    lo = F.greatest(first, F.lit(first_month))
    hi = F.least(last, F.lit(last_month))
    starts = (span.where(lo <= hi)
              .select(*AREA, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
              .groupBy(*AREA, "month").agg(F.count(F.lit(1)).alias("active_at_start")))
    removed_month = F.trunc(F.to_date("removed_date"), "month")
    removed = (span.where((F.col("status") == "Inactive") & F.col("removed_date").isNotNull())
               .where(removed_month.between(F.lit(first_month), F.lit(last_month)))
               .groupBy(*AREA, removed_month.alias("month")).agg(F.count(F.lit(1)).alias("removed")))
    keys = [*AREA, "month"]
    both = starts.join(removed, keys, "full_outer")
    a = F.coalesce(F.col("active_at_start"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("removed"), F.lit(0)).cast("bigint")
    return both.select(*keys, a.alias("active_at_start"), r.alias("removed"),
                       F.when(a > 0, r / a).alias("absorption"))


# Reference time and threshold of the stale-listing report.
STALE_AS_OF = dt.datetime(2025, 7, 1)
STALE_DAYS = 30


def stale_active_listings(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = STALE_AS_OF, days: int = STALE_DAYS) -> DataFrame:
    """Active listings the feed has not seen for more than ``days`` days before ``as_of``."""
    cur = current_listings(spark, data_dir)
    as_of_c = F.lit(as_of).cast("timestamp_ntz")
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    seen = F.col("last_seen_date")
    unseen_secs = F.timestamp_diff("SECOND", seen, as_of_c)
    return (cur.where((F.col("status") == "Active") & (seen.isNull() | (seen < cutoff)))
            .select("market", "id", "city", "last_seen_date",
                    F.floor(unseen_secs / 86400).cast("bigint").alias("days_unseen")))


def ingest_lag_report(spark: SparkSession, data_dir: str, late_hours: float = 168.0) -> DataFrame:
    """Lag from a listing's last sighting to its ingestion, per market and ingestion month."""
    raw = raw_listings(spark, data_dir).where(F.col("last_seen_date").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("last_seen_date"), F.col("ingestion_timestamp")) / 3.6e9
    rows = raw.select("market", month_start(F.col("ingestion_timestamp")).alias("month"),
                      lag.alias("lag_hours"))
    keys = ["market", "month"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > late_hours).alias("late_rows"),
        F.count_if(F.col("lag_hours") < 0).alias("early_rows"))
    med = exact_percentiles(rows, keys, "lag_hours", {"median_lag_hours": 0.5})
    return join_null_safe(stats, med, keys, "left").select(
        *keys, "rows", "median_lag_hours", "max_lag_hours", "late_rows", "early_rows")


def share_remaining(listings: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per market and county: the share still on the market after each number of days.

    ``listings`` holds market, county_id, status and the listed, removed and last seen dates.  A listing
    that was not removed counts as long as it was seen.  Listings without dates or with negative days are left out.
    """
    left = F.coalesce((F.col("status") == "Inactive") & F.col("removed_date").isNotNull(), F.lit(False))
    end = F.when(left, F.col("removed_date")).otherwise(F.col("last_seen_date"))
    group = ["market", "county_id"]
    per_day = (listings.select(*group, F.datediff(end, "listed_date").alias("days"), left.alias("left")).where("days >= 0")
               .groupBy(*group, "days").agg(F.count("*").alias("ended"), F.count_if("left").alias("left_market")))
    longer = Window.partitionBy(*group).orderBy(F.desc("days"))
    shorter = Window.partitionBy(*group).orderBy("days")
    return (per_day.withColumn("at_risk", F.sum("ended").over(longer)).where("left_market > 0")
            .withColumn("share_remaining", F.product(1 - F.col("left_market") / F.col("at_risk")).over(shorter))
            .select(*group, "days", "at_risk", "left_market", "share_remaining"))


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings still on the market after each number of days, per market and county."""
    return share_remaining(current_listings(spark, data_dir))
