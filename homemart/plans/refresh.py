"""The daily run: ingest all four feeds, then merge both property
dimensions, then the listing fact.

A run starts from the tables of the run before and writes all of them anew into
its own folder, from which the next run can start.  Each step reads the previous
step's written output, so no plan is run twice and lineage is cut between steps.

Merging the raw rows of a listing without new documents changes nothing in a star schema
that holds them already, so only a first run merges all listings and later ones those delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.operators.checks import bounded_broadcast
from homemart.operators.scd2 import apply_versions, empty_dimension
from homemart.plans.ingest import DEFAULT_RUN_TIME, audit_rows_of, merge_rent, merge_sale, parsed_pages
from homemart.plans.listings import FOR_SALE, RENT, combine_markets
from homemart.plans.star import dimension_events, empty_fact, fact_events, map_fact_source, merge_fact
from homemart.session import new_work_dir
from homemart.session import written as stored
from homemart.sources import documents as D
from homemart.sources.tables import read_table, table_path

# More delivered listings than these are joined by a shuffle (ids take some 50 bytes).
MAX_BROADCAST_IDS = 100_000

# Tables a refresh writes into its folder.
REFRESH_TABLES = ("sale_listings", "rent_listings", "audit_log", "quarantine", "dim_property_sale",
                  "dim_property_rent", "fact_listings")


def refresh_star(spark: SparkSession, pages: DataFrame, state_dir: str, now: dt.datetime, first_run: bool = False,
                 out_dir: str | None = None) -> str:
    """Run one daily refresh of ``pages``; returns the folder holding every table it wrote.

    ``state_dir`` is the folder of the run before.  A first run takes only the raw
    tables and the audit log from there and starts with an empty star schema.
    """
    out = out_dir or new_work_dir(spark, "daily_refresh")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(table_path(out, name))
        return spark.read.schema(table.schema).parquet(table_path(out, name))

    # All pages are parsed once; each market then merges its own documents.
    parsed, summary, flat = parsed_pages(D.classify_pages(pages))
    try:
        written(flat.where(~F.col("accepted")).select("page_id", "position", "feed", "market", "id", "reason", "doc"),
                "quarantine")
        audit = read_table(spark, state_dir, "audit_log")
        new_audit = audit_rows_of(summary, now).drop("page_id")
        written(audit.unionByName(new_audit.join(audit.select("ingestion_id"), "ingestion_id", "left_anti")), "audit_log")
        sale = written(merge_sale(flat.where(F.col("market") == D.FOR_SALE),
                                  read_table(spark, state_dir, "sale_listings"), now), "sale_listings")
        rent = written(merge_rent(flat.where(F.col("market") == D.RENT),
                                  read_table(spark, state_dir, "rent_listings"), now), "rent_listings")
        if not first_run:
            ids = flat.where("accepted").select("market", "id").distinct()
            delivered = bounded_broadcast(stored(ids, "delivered-ids"), MAX_BROADCAST_IDS)
    finally:
        parsed.unpersist()

    if not first_run:
        # Histories are the longest texts and no part of the star schema, so they are not read.
        sale, rent = [stored(raw.withColumn("history", F.lit(None).cast("string"))
                             .join(delivered.where(F.col("market") == market), "id", "left_semi"), "delivered-rows")
                      for market, raw in ((FOR_SALE, sale), (RENT, rent))]
    dims = []
    for market, raw, name in ((FOR_SALE, sale, "dim_property_sale"), (RENT, rent, "dim_property_rent")):
        previous = empty_dimension(spark) if first_run else spark.read.parquet(table_path(state_dir, name))
        dims.append(written(apply_versions(previous, dimension_events(raw, market, None, now)), name))

    fact = empty_fact(spark) if first_run else spark.read.parquet(table_path(state_dir, "fact_listings"))
    versions = dims[0].unionByName(dims[1])
    if not first_run:
        versions = versions.join(delivered.select("id"), "id", "left_semi")
    mapped = map_fact_source(fact_events(combine_markets(sale, rent), None), versions)
    written(merge_fact(fact, mapped, now), "fact_listings")
    return out


def daily_refresh(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Run the daily refresh from the given tables and report the rows of every table it wrote."""
    out = refresh_star(spark, read_table(spark, data_dir, "listing_pages"), data_dir, now, first_run=True)
    summary = None
    for name in REFRESH_TABLES:
        rows = (spark.read.parquet(table_path(out, name)).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table"), "rows"))
        summary = rows if summary is None else summary.unionByName(rows)
    return summary.withColumn("folder", F.lit(out))


def consecutive_refresh_runs(spark: SparkSession, data_dir: str, first: dt.datetime = dt.datetime(2024, 7, 1),
                             second: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The listing fact after two daily runs, the second starting from all tables of the first.

    The first run takes the pages fetched before it, the second the others.
    """
    pages = read_table(spark, data_dir, "listing_pages")
    earlier = F.col("fetched_at") < F.lit(first).cast("timestamp_ntz")
    state = refresh_star(spark, pages.where(earlier), data_dir, first, first_run=True)
    state = refresh_star(spark, pages.where(~earlier), state, second)
    return spark.read.parquet(table_path(state, "fact_listings"))
