"""Listing histories: the nested, date-keyed price and status history that
each listing document carries, unpacked into rows.

The history is stored as JSON text.  It is parsed on the executors with
``from_json`` into a map of date key to the raw JSON text of each event, so
an absent field and a field that is not a number can be told apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.functions.counties import county_id
from homemart.plans.listings import current_listings, latest_raw_rows, raw_listings

# Schema of one history event, for readers that want typed access.
HISTORY_SCHEMA = ("map<string, struct<event: string, price: double, listingType: string, "
                  "listedDate: string, removedDate: string, daysOnMarket: bigint>>")

_DATE_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def explode_history(latest: DataFrame, *keep: str) -> DataFrame:
    """One row per (market, id, event date) of the rows' history JSON; ``keep`` names further columns to carry."""
    entries = latest.select(
        "market", "id", *keep,
        F.explode(F.from_json(F.col("history"), "map<string,string>")).alias("_key", "_event"))
    ev = F.from_json(F.col("_event"), "map<string,string>")
    day = F.when(F.col("_key").rlike(_DATE_KEY), F.col("_key").try_cast("date"))
    return (entries.select("market", "id", *keep, day.alias("event_date"), ev.alias("_ev"))
            .where(F.col("event_date").isNotNull())
            .select(
                "market", "id", *keep, "event_date",
                F.col("_ev")["event"].alias("event"),
                F.col("_ev")["price"].try_cast("double").alias("price"),
                F.col("_ev")["listingType"].alias("listing_type"),
                F.col("_ev")["listedDate"].try_cast("timestamp_ntz").alias("listed_date"),
                F.col("_ev")["removedDate"].try_cast("timestamp_ntz").alias("removed_date"),
                F.col("_ev")["daysOnMarket"].try_cast("double").try_cast("bigint").alias("days_on_market"),
            ))


def listing_history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of every current listing, one row per listing and event date."""
    return explode_history(latest_raw_rows(raw_listings(spark, data_dir), ["history"]))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of price between consecutive history events of a listing."""
    ev = listing_history_events(spark, data_dir).where(F.col("price").isNotNull())
    w = Window.partitionBy("market", "id").orderBy("event_date")
    old = F.lag("price").over(w)
    return (ev.select("market", "id", "event_date", old.alias("old_price"), F.col("price").alias("new_price"))
            .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
            .select("market", "id", "event_date", "old_price", "new_price",
                    F.when(F.col("old_price") != 0,
                           (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100)
                    .alias("change_pct")))


def price_drop_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active listings asking less than the price of their earliest priced history event."""
    latest = latest_raw_rows(raw_listings(spark, data_dir), ["history"])
    first = (explode_history(latest).where(F.col("price") > 0)
             .groupBy("market", "id").agg(F.min_by("price", "event_date").alias("original_price")))
    cur = current_listings(spark, data_dir).where((F.col("status") == "Active") & (F.col("price") > 0))
    j = cur.join(first, ["market", "id"]).where(F.col("price") < F.col("original_price"))
    drop = F.col("original_price") - F.col("price")
    return j.select("market", "id", "city", "price", "original_price", drop.alias("drop"),
                    (drop / F.col("original_price") * 100).alias("drop_pct"))


def listing_exposure_of(latest: DataFrame) -> DataFrame:
    """Days on the market per listing over all its relistings, from its current raw row.

    Periods run from listed to removed date, or to the day the listing was last seen
    if it was never removed.  Days covered twice count once; periods that touch or
    overlap form one spell.
    """
    row = latest.select("market", "id", "history", "listed_date", "removed_date", F.col("last_seen_date").alias("seen"),
                        F.col("days_on_market").alias("days"))
    columns = ("market", "id", "seen", "days", "listed_date", "removed_date")
    periods = (explode_history(row, "seen", "days").select(*columns).unionByName(row.select(*columns))
               .select("market", "id", "days", F.to_date("listed_date").alias("start"),
                       F.to_date(F.coalesce("removed_date", "seen")).alias("end"))
               .where(F.col("start") < F.col("end")))
    in_order = Window.partitionBy("market", "id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Days already covered by an earlier period are left out of a later one.
    fresh = F.greatest(F.datediff("end", F.greatest("start", F.coalesce("reached", "start"))), F.lit(0))
    return (periods.withColumn("reached", reached).groupBy("market", "id")
            .agg(F.sum(fresh).cast("bigint").alias("days_exposed"),
                 F.count_if(F.col("reached").isNull() | (F.col("start") > F.col("reached"))).alias("spells"),
                 F.min("start").alias("first_day"), F.date_sub(F.max("end"), 1).alias("last_day"),
                 F.first("days").alias("days_on_market")))


def listing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real time on the market per listing, as the feeds' own count starts anew with each relisting."""
    columns = ["history", "listed_date", "removed_date", "days_on_market"]
    return listing_exposure_of(latest_raw_rows(raw_listings(spark, data_dir), columns))


def _fit_index(base_year: int):
    """Least-squares yearly price levels of one market and county group from its summed pairs of years."""
    def fit(links: pd.DataFrame) -> pd.DataFrame:
        years = sorted(set(links["from_year"]) | set(links["to_year"]))
        place = {year: i for i, year in enumerate(years)}
        s, t = links["from_year"].map(place).to_numpy(), links["to_year"].map(place).to_numpy()
        n, growth = links["pairs"].to_numpy(float), links["growth"].to_numpy(float)
        weights, pull = np.zeros((len(years), len(years))), np.zeros(len(years))
        np.add.at(weights, (s, t), n)
        np.add.at(weights, (t, s), n)
        np.add.at(pull, t, growth)
        np.add.at(pull, s, -growth)
        linked = np.array([year == base_year for year in years])
        for _ in years:
            linked |= weights[linked].any(axis=0)
        level = np.full(len(years), np.nan)
        solved = np.flatnonzero(linked & (np.array(years) != base_year))
        level[linked] = 0.0
        if len(solved):
            laplacian = np.diag(weights.sum(axis=1)) - weights
            level[solved] = np.linalg.solve(laplacian[np.ix_(solved, solved)], pull[solved])
        index = [None if np.isnan(b) else float(100 * np.exp(b)) for b in level]
        return pd.DataFrame({"market": links["market"].iloc[0], "county_id": links["county_id"].iloc[0], "year": years,
                             "pairs": weights.sum(axis=1).astype("int64"), "price_index": pd.Series(index, dtype=object)})
    return fit


def repeat_index_of(events: DataFrame, base_year: int = 2024) -> DataFrame:
    """Price index per market, county group and year from homes priced in different years.

    ``events`` has market, id, county_id, event_date and price.  Each home's
    successive prices form pairs; yearly levels fit the pairs' growth by least squares,
    with ``base_year`` at 100.  Pairs are summed per pair of years before the fit, so
    what is solved does not grow with the number of homes.
    """
    by_date = Window.partitionBy("market", "id").orderBy("event_date")
    pairs = (events.where(F.col("price") > 0)
             .select("market", "county_id", F.year("event_date").alias("to_year"), F.log("price").alias("to_price"),
                     F.lag(F.year("event_date")).over(by_date).alias("from_year"),
                     F.lag(F.log("price")).over(by_date).alias("from_price"))
             .where(F.col("from_year") != F.col("to_year")))
    links = (pairs.groupBy("market", "county_id", "from_year", "to_year")
             .agg(F.count(F.lit(1)).alias("pairs"), F.sum(F.col("to_price") - F.col("from_price")).alias("growth")))
    return links.groupBy("market", "county_id").applyInPandas(
        _fit_index(base_year), "market string, county_id int, year int, pairs bigint, price_index double")


def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price trend of homes priced repeatedly, which a changing mix of homes does not distort."""
    latest = latest_raw_rows(raw_listings(spark, data_dir), ["history", "county"])
    return repeat_index_of(explode_history(latest.withColumn("county_id", county_id(F.col("county"))), "county_id"))
