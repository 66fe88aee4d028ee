"""Current listings and the area KPIs of the housing dashboard.

``current_listings`` is the base of every listing KPI: the latest known
state of each listing per market, with the city normalised and the county
mapped to its group.  Sale prices and monthly rents are never mixed: every
KPI keeps ``market`` in its grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.functions.counties import (COUNTY_GROUPS, OTHER_COUNTY_ID, OTHER_COUNTY_NAME, county_id,
                                         county_name)
from homemart.operators.dedup import latest_per_key
from homemart.operators.joins import join_null_safe
from homemart.operators.quantiles import exact_percentiles
from homemart.sources.tables import read_table

FOR_SALE = "FOR SALE"
RENT = "RENT"

# Columns every raw listing row carries after the two tables are combined.
RAW_COLUMNS = [
    "market", "id", "formatted_address", "address_line1", "address_line2", "city", "state",
    "zip_code", "county", "latitude", "longitude", "property_type", "bedrooms", "bathrooms",
    "square_footage", "lot_size", "year_built", "hoa_fee", "status", "price", "listing_type",
    "listed_date", "removed_date", "created_date", "last_seen_date", "days_on_market",
    "mls_name", "mls_number", "listing_agent_name", "listing_agent_phone", "listing_agent_email",
    "listing_agent_website", "listing_office_name", "listing_office_phone", "listing_office_email",
    "listing_office_website", "history", "hash_value", "ingestion_timestamp",
]

def combine_markets(sale: DataFrame, rent: DataFrame) -> DataFrame:
    """Both raw tables in one shape, tagged with their market; bathrooms as double."""
    sale = (sale.withColumn("market", F.lit(FOR_SALE))
            .withColumn("bathrooms", F.col("bathrooms").cast("double"))
            .withColumn("listing_office_website", F.lit(None).cast("string")))
    rent = rent.withColumn("market", F.lit(RENT))
    return sale.select(*RAW_COLUMNS).unionByName(rent.select(*RAW_COLUMNS))


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_markets(read_table(spark, data_dir, "sale_listings"),
                           read_table(spark, data_dir, "rent_listings"))


def normalise_city(city):
    """Trim surrounding blanks and upper-case (Unicode-aware)."""
    return F.upper(F.trim(city))


# Order that picks the current raw row of a listing.
CURRENT_ORDER = ["last_seen_date", "ingestion_timestamp", "price", "hash_value"]


def latest_raw_rows(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The raw row that is the current state of each (market, id).

    Rows without an id are dropped.  Order: latest last_seen_date (NULLs last),
    then latest ingestion, then larger price, then larger fingerprint.  Only
    ``columns`` (plus key and order columns) are carried through the shuffle.
    """
    keyed = raw.where(F.col("id").isNotNull() & (F.col("id") != ""))
    if columns is not None:
        keep = list(dict.fromkeys(["market", "id", *CURRENT_ORDER, *columns]))
        keyed = keyed.select(*keep)
    return latest_per_key(keyed, ["market", "id"], CURRENT_ORDER)


def to_current(latest: DataFrame) -> DataFrame:
    return latest.select(
        "market", "id", normalise_city(F.col("city")).alias("city"), "zip_code",
        county_id(F.col("county")).alias("county_id"), county_name(F.col("county")).alias("county_name"),
        "property_type", "bedrooms", F.col("bathrooms").cast("double").alias("bathrooms"),
        "square_footage", "price", "status", "days_on_market", "listed_date", "removed_date",
        "last_seen_date", "latitude", "longitude", "listing_agent_name", "listing_office_name",
    )


# Raw columns that current_listings needs.
CURRENT_SOURCE_COLUMNS = [
    "city", "zip_code", "county", "property_type", "bedrooms", "bathrooms", "square_footage", "price",
    "status", "days_on_market", "listed_date", "removed_date", "last_seen_date", "latitude", "longitude",
    "listing_agent_name", "listing_office_name",
]


def current_from_raw(raw: DataFrame) -> DataFrame:
    return to_current(latest_raw_rows(raw, CURRENT_SOURCE_COLUMNS))


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every sale and rental listing, with city and county group normalised."""
    return current_from_raw(raw_listings(spark, data_dir))


def county_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county spelling in both raw tables with its group and number of rows."""
    raw = raw_listings(spark, data_dir)
    counts = raw.groupBy("county").agg(F.count(F.lit(1)).alias("listings"))
    return counts.select("county", county_id(F.col("county")).alias("county_id"),
                         county_name(F.col("county")).alias("county_name"), "listings")


def build_county_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county dimension: the three groups with their spellings, the catch-all, and listing counts."""
    groups = [(gid, name, sorted(spellings)) for gid, name, spellings in COUNTY_GROUPS]
    groups.append((OTHER_COUNTY_ID, OTHER_COUNTY_NAME, []))
    dim = spark.createDataFrame(groups, "county_id int, county_name string, spellings array<string>")
    source = read_table(spark, data_dir, "counties").select("county_id", F.col("county_name").alias("_source_name"))
    counts = current_listings(spark, data_dir).groupBy("county_id").agg(F.count(F.lit(1)).alias("listings"))
    in_source = F.coalesce(F.max(F.col("_source_name") == F.col("county_name")), F.lit(False))
    named = dim.join(source, "county_id", "left").groupBy("county_id", "county_name", "spellings") \
        .agg(in_source.alias("in_source"))
    return (named.join(counts, "county_id", "left")
            .select("county_id", "county_name", "spellings", "in_source",
                    F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings")))


def avg_price_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min and max asking price per market, county group and city."""
    return avg_price_of(current_listings(spark, data_dir))


def avg_price_of(current: DataFrame) -> DataFrame:
    return (current.where(F.col("price") > 0)
            .groupBy("market", "county_id", "city")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def days_on_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and maximum days on market, plus the active share, per area."""
    cur = current_listings(spark, data_dir)
    keys = ["market", "county_id", "city"]
    stats = cur.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("days_on_market").alias("avg_days"),
        F.max("days_on_market").alias("max_days"),
        F.avg(F.when(F.col("status") == "Active", 1.0).otherwise(0.0)).alias("active_share"),
    )
    med = exact_percentiles(cur, keys, "days_on_market", {"median_days": 0.5})
    return (join_null_safe(stats, med, keys, "left")
            .select(*keys, "listings", "avg_days", "median_days", "max_days", "active_share"))


def price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles per market and city, and the city mean against its county group mean."""
    cur = current_listings(spark, data_dir).where(F.col("price") > 0)
    keys = ["market", "county_id", "city"]
    city = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("city_mean"))
    county = cur.groupBy("market", "county_id").agg(F.avg("price").alias("county_mean"))
    quart = exact_percentiles(cur, keys, "price", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = join_null_safe(city, quart, keys, "left")
    return (out.join(F.broadcast(county), ["market", "county_id"], "left")
            .select(*keys, "listings", "q1", "median", "q3", "city_mean", "county_mean",
                    (F.col("city_mean") / F.col("county_mean")).alias("ratio")))


def rent_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rental's rent against the median rent of its peers (city, type, bedrooms)."""
    rents = (current_listings(spark, data_dir)
             .where((F.col("market") == RENT) & (F.col("price") > 0)))
    keys = ["city", "property_type", "bedrooms"]
    peers = exact_percentiles(rents, keys, "price", {"peer_median": 0.5}, count_name="peers")
    joined = join_null_safe(rents, peers, keys, "inner")
    ratio = F.try_divide(F.col("price"), F.col("peer_median"))
    return joined.select(
        "id", "city", "property_type", "bedrooms", "price", "peers", "peer_median", ratio.alias("ratio"),
        F.when(ratio < 0.9, "BELOW").when(ratio > 1.1, "ABOVE").otherwise("AT").alias("band"),
    )


# Default bounding box of the property map (inclusive).
MAP_BOX = {"lat_min": 32.70, "lat_max": 33.10, "lon_min": -97.00, "lon_max": -96.60}


def map_points(spark: SparkSession, data_dir: str, box: dict | None = None) -> DataFrame:
    """Active current listings inside the map bounding box, leaving out the (0, 0) placeholder."""
    b = box or MAP_BOX
    cur = current_listings(spark, data_dir)
    inside = (F.col("latitude").between(b["lat_min"], b["lat_max"])
              & F.col("longitude").between(b["lon_min"], b["lon_max"]))
    not_origin = ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    return (cur.where((F.col("status") == "Active") & inside & not_origin)
            .select("market", "id", "latitude", "longitude", "price", "city", "property_type"))


def price_per_sqft_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per square foot per market and five-digit ZIP code."""
    cur = current_listings(spark, data_dir).where((F.col("price") > 0) & (F.col("square_footage") > 0))
    z = cur.withColumn("zip5", F.substring("zip_code", 1, 5)).where(F.col("zip5").rlike("^[0-9]{5}$"))
    return exact_percentiles(z, ["market", "zip5"], F.col("price") / F.col("square_footage"),
                             {"median_ppsf": 0.5}, count_name="listings")


def property_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of property types per market and county group."""
    cur = current_listings(spark, data_dir)
    pt = F.when(F.col("property_type").isNull() | (F.col("property_type") == ""), "UNKNOWN") \
        .otherwise(F.col("property_type"))
    counts = cur.groupBy("market", "county_id", pt.alias("property_type")).agg(
        F.count(F.lit(1)).alias("listings"))
    group = Window.partitionBy("market", "county_id")
    return counts.withColumn("share", F.col("listings") / F.sum("listings").over(group))


def cross_market_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties listed for sale and for rent, with the implied gross rental yield."""
    cur = current_listings(spark, data_dir).where(F.col("price") > 0)
    sale = cur.where(F.col("market") == FOR_SALE).select("id", "city", "county_id", F.col("price").alias("sale_price"))
    rent = cur.where(F.col("market") == RENT).select("id", F.col("price").alias("monthly_rent"))
    return (sale.join(rent, "id")
            .select("id", "city", "county_id", "sale_price", "monthly_rent",
                    (F.lit(12.0) * F.col("monthly_rent") / F.col("sale_price") * 100).alias("gross_yield_pct")))


# Date checks of a listing's own fields; each failing rule gives one row.
CONSISTENCY_RULES = (
    "REMOVED_BEFORE_LISTED", "SEEN_BEFORE_LISTED", "INACTIVE_NOT_REMOVED", "ACTIVE_REMOVED",
    "ZERO_PRICE", "NO_LOCATION", "NO_AREA",
)


def listing_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings whose fields contradict each other, one row per failed rule."""
    cur = current_listings(spark, data_dir)
    c = F.col
    conds = {
        "REMOVED_BEFORE_LISTED": c("removed_date") < c("listed_date"),
        "SEEN_BEFORE_LISTED": c("last_seen_date") < c("listed_date"),
        "INACTIVE_NOT_REMOVED": (c("status") == "Inactive") & c("removed_date").isNull(),
        "ACTIVE_REMOVED": (c("status") == "Active") & c("removed_date").isNotNull(),
        "ZERO_PRICE": c("price") <= 0,
        "NO_LOCATION": (c("latitude") == 0) & (c("longitude") == 0),
        "NO_AREA": (c("square_footage") <= 0) & ~c("property_type").eqNullSafe(F.lit("Land")),
    }
    rules = F.array(*[F.when(F.coalesce(conds[r], F.lit(False)), F.lit(r)) for r in CONSISTENCY_RULES])
    return (cur.select("market", "id", F.explode(F.array_compact(rules)).alias("rule")))


def price_outliers(spark: SparkSession, data_dir: str, fence: float = 3.0, min_group: int = 8) -> DataFrame:
    """Listings priced beyond ``fence`` inter-quartile ranges from their city's quartiles."""
    cur = current_listings(spark, data_dir).where(F.col("price") > 0)
    keys = ["market", "city"]
    q = exact_percentiles(cur, keys, "price", {"q1": 0.25, "q3": 0.75}, count_name="_n") \
        .where(F.col("_n") >= min_group)
    j = join_null_safe(cur, q, keys, "inner")
    iqr = F.col("q3") - F.col("q1")
    low = F.col("price") < F.col("q1") - fence * iqr
    high = F.col("price") > F.col("q3") + fence * iqr
    return (j.where(low | high)
            .select("market", "id", "city", "price", "q1", "q3",
                    F.when(low, "LOW").otherwise("HIGH").alias("side")))
