"""Ingest of landed listing pages into the raw sale and rent tables.

One run takes every landed page attempt of the four feeds and:

1. classifies each page (data, exhausted, malformed, error);
2. splits usable pages into documents and validates and flattens them
   (``homemart.sources.documents``), quarantining rejected documents with
   their page, position and reason;
3. keeps one document per listing id (latest last-seen date, then latest in
   fetch order) and merges it into the raw table: sale rows are overwritten
   unconditionally, rent rows only when the change fingerprint differs;
4. appends one audit row per page attempt.

The new table state is written to a fresh folder, never over the table
being read, and ids are stable per page, so replaying the same pages gives
the same tables.  Sale and rent share one code path; feeds are parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.operators.dedup import latest_per_key
from homemart.operators.merge import replace_if_changed, upsert
from homemart.session import new_work_dir
from homemart.sources import documents as D
from homemart.sources.tables import RENT_LISTINGS, SALE_LISTINGS, read_table

# Run time used when a caller does not pass one: the end of the listing period.
DEFAULT_RUN_TIME = dt.datetime(2025, 7, 1)

SALE_COLUMNS = [f.name for f in SALE_LISTINGS.fields]
RENT_COLUMNS = [f.name for f in RENT_LISTINGS.fields]

# Feeds whose documents may carry a null or empty square footage, read as 0.
SPARSE_AREA_FEEDS = ("rent_inactive",)


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def flattened(pages: DataFrame, on_error: str = "document") -> DataFrame:
    """Every document of usable pages of all four feeds, typed, with market and acceptance.

    ``on_error="page"`` rejects every document of a page that has a rejected
    document (reason ``page:<first reason>``), the all-or-nothing loading of
    a page; by default only the failing document is rejected.
    """
    return flattened_classified(D.classify_pages(pages), on_error)


def _of_known_feed() -> Column:
    return F.col("feed").isin(*D.SALE_FEEDS, *D.RENT_FEEDS)


def typed_documents(docs: DataFrame) -> DataFrame:
    """Documents split from pages, typed, with market and acceptance."""
    return D.flatten_documents(docs, SPARSE_AREA_FEEDS).withColumn("market", D.market_of_feed(F.col("feed")))


def flattened_classified(classified: DataFrame, on_error: str = "document") -> DataFrame:
    """As ``flattened``, for pages already classified by ``classify_pages``."""
    both = typed_documents(D.page_documents(classified).where(_of_known_feed()))
    if on_error == "page":
        # A page holds at most one page size of documents, so this window is bounded.
        first = F.min(F.when(F.col("reason").isNotNull(), F.struct("position", "reason"))).over(
            Window.partitionBy("page_id"))
        both = both.withColumn("reason", F.coalesce(
            F.col("reason"), F.concat(F.lit("page:"), first["reason"]))) \
            .withColumn("accepted", F.col("reason").isNull())
    return both


def parsed_pages(classified: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The summary of every page and all flattened documents, from bodies that are parsed once for both.

    Returns the persisted rows that hold both (to be unpersisted after use), ``page_summary`` and
    ``flattened_classified`` of the pages.
    """
    docs = D.page_documents(classified, with_pages=True)
    rows = typed_documents(docs).persist()
    flat = rows.where(F.col("position").isNotNull() & _of_known_feed()).drop("page")
    return rows, rows.where(F.col("page").isNotNull()).select("page.*"), flat


# ---------------------------------------------------------------- reports

def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed page attempt (distinct page_id) as data, exhausted, malformed or error."""
    c = D.classify_pages(read_table(spark, data_dir, "listing_pages"))
    return c.select("page_id", "feed", "city", "page_offset", "http_status", "outcome", "documents")


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per document of usable pages, accepted or rejected, with its position."""
    f = flattened(read_table(spark, data_dir, "listing_pages"))
    return f.select("page_id", "position", "market", "id", "city", "county", "price", "bathrooms", "hoa_fee",
                    "bedrooms", "square_footage", "status", "last_seen_date", "address_line2",
                    D.spaced_json(F.col("history")).alias("history"), "accepted", "reason")


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: rejected documents per feed and reason, with the first example."""
    f = flattened(read_table(spark, data_dir, "listing_pages")).where(~F.col("accepted"))
    return (f.groupBy("feed", "reason")
            .agg(F.count(F.lit(1)).alias("rejected"),
                 F.min(F.struct("page_id", "position")).alias("_first"))
            .select("feed", "reason", "rejected", F.col("_first.page_id").alias("example_page_id"),
                    F.col("_first.position").alias("example_position")))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change fingerprint of every document of usable pages."""
    docs = D.page_documents(D.classify_pages(read_table(spark, data_dir, "listing_pages")))
    m = F.col("_m")
    return docs.select("page_id", "position", F.when(D._present(m, "id"), m["id"]).alias("id"),
                       D.fingerprint(m).alias("fingerprint"))


def ingestion_id(page_id: Column) -> Column:
    """A UUID-shaped text id derived from the page id, stable across reruns."""
    h = F.md5(F.concat(F.lit("page:"), page_id.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def audit_rows_of(classified: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """One audit row per page attempt: Success with the documents consumed, or Failed."""
    o = F.col("outcome")
    status = F.when(o == "data", F.lit("Success")).otherwise(F.lit("Failed"))
    count = F.when(o == "data", F.col("documents")).when(o == "exhausted", F.lit(0).cast("bigint"))
    error = (F.when(o == "exhausted", F.lit(D.NO_DATA_MESSAGE))
             .when(o == "malformed", F.lit("Malformed response body: not a JSON array"))
             .when(o == "error", F.concat(F.lit("HTTP "), F.col("http_status").cast("string"), F.lit(": "),
                                          F.coalesce(F.col("body"), F.lit("")))))
    return classified.select(
        "page_id", ingestion_id(F.col("page_id")).alias("ingestion_id"), F.lit("API").alias("source"),
        _ts(now).alias("ingestion_timestamp"), count.cast("bigint").alias("record_count"),
        status.alias("status"), error.alias("error_message"), "city", "feed")


def page_audit_rows(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The audit rows an ingest run appends, one per distinct page attempt."""
    return audit_rows_of(D.classify_pages(read_table(spark, data_dir, "listing_pages")), now)


# ---------------------------------------------------------------- merges

def chosen_documents(flat: DataFrame) -> DataFrame:
    """One accepted document per (market, id): latest last seen (NULLs last), then latest fetched."""
    accepted = flat.where(F.col("accepted")).drop("doc", "reason", "accepted")
    return latest_per_key(accepted, ["market", "id"], ["last_seen_date", "fetched_at", "page_id", "position"])


def merge_sale(flat: DataFrame, target: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Next sale table: each chosen document replaces all stored rows of its id."""
    chosen = chosen_documents(flat).withColumn("ingestion_timestamp", _ts(now)) \
        .withColumn("bathrooms", F.col("bathrooms").try_cast("bigint")) \
        .withColumn("history", D.spaced_json(F.col("history")))
    return upsert(target.select(*SALE_COLUMNS), chosen.select(*SALE_COLUMNS), "id")


def merge_rent(flat: DataFrame, target: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Next rent table: a chosen document replaces its id's rows only if the fingerprint changed."""
    chosen = chosen_documents(flat).withColumn("ingestion_timestamp", _ts(now)) \
        .withColumn("history", D.spaced_json(F.col("history")))
    return replace_if_changed(target.select(*RENT_COLUMNS), chosen.select(*RENT_COLUMNS), "id", "hash_value")


def run_ingest(spark: SparkSession, pages: DataFrame, target: DataFrame, audit: DataFrame,
               now: dt.datetime | Column, sale: bool, out: str, on_error: str = "document") -> str:
    """One ingest run of one market: quarantine, audit rows and the new table under ``out``.

    The flattened documents feed three outputs, so they are persisted for
    the run (recomputed from the pages if an executor is lost).
    """
    classified = D.classify_pages(pages)
    summary = D.page_summary(classified).persist()
    flat = flattened_classified(classified, on_error=on_error).persist()
    try:
        (flat.where(~F.col("accepted"))
         .select("page_id", "position", "feed", "market", "id", "reason", "doc")
         .write.mode("overwrite").parquet(f"{out}/quarantine"))
        new_audit = audit_rows_of(summary, now).drop("page_id")
        # Audit rows of a replayed page carry the same id, so they are not added twice.
        (audit.unionByName(new_audit.join(audit.select("ingestion_id"), "ingestion_id", "left_anti"))
         .write.mode("overwrite").parquet(f"{out}/audit_log"))
        merged = merge_sale(flat, target, now) if sale else merge_rent(flat, target, now)
        merged.write.mode("overwrite").parquet(f"{out}/table")
    finally:
        flat.unpersist()
        summary.unpersist()
    return out


def ingest_sale_pages(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_RUN_TIME,
                      out_dir: str | None = None, on_error: str = "document") -> DataFrame:
    """Load the sale feeds' landed pages into the raw sale table (upsert on id)."""
    pages = read_table(spark, data_dir, "listing_pages").where(F.col("feed").isin(*D.SALE_FEEDS))
    out = run_ingest(spark, pages, read_table(spark, data_dir, "sale_listings"),
                     read_table(spark, data_dir, "audit_log"), now, True,
                     out_dir or new_work_dir(spark, "ingest_sale"), on_error)
    return spark.read.schema(SALE_LISTINGS).parquet(f"{out}/table")


def ingest_rent_pages(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_RUN_TIME,
                      out_dir: str | None = None, on_error: str = "document") -> DataFrame:
    """Load the rent feeds' landed pages into the raw rent table (replace when the fingerprint changed)."""
    pages = read_table(spark, data_dir, "listing_pages").where(F.col("feed").isin(*D.RENT_FEEDS))
    out = run_ingest(spark, pages, read_table(spark, data_dir, "rent_listings"),
                     read_table(spark, data_dir, "audit_log"), now, False,
                     out_dir or new_work_dir(spark, "ingest_rent"), on_error)
    return spark.read.schema(RENT_LISTINGS).parquet(f"{out}/table")


def ingest_changes_of(flat: DataFrame, sale: DataFrame, rent: DataFrame) -> DataFrame:
    """Per listing touched by the pages: what one ingest run does to it, with old and new price.

    ``change`` is ``insert`` for a new id, ``update`` when the stored rows
    are replaced (always for sale; for rent when a stored fingerprint
    differs) and ``keep`` when a rental's fingerprint is unchanged.
    """
    chosen = chosen_documents(flat).select("market", "id", F.col("price").alias("new_price"),
                                           F.col("hash_value").alias("new_hash"))
    stored = (sale.select("id", "price", "hash_value", "ingestion_timestamp").withColumn("market", F.lit(D.FOR_SALE))
              .unionByName(rent.select("id", "price", "hash_value", "ingestion_timestamp")
                           .withColumn("market", F.lit(D.RENT))))
    per_id = (stored.join(chosen.select("market", "id", "new_hash"), ["market", "id"], "left_semi")
              .join(chosen.select("market", "id", "new_hash"), ["market", "id"])
              .groupBy("market", "id")
              .agg(F.max(F.struct("ingestion_timestamp", "price", "hash_value")).alias("_latest"),
                   F.max((~F.col("hash_value").eqNullSafe(F.col("new_hash"))).cast("int")).alias("_differs")))
    j = chosen.join(per_id, ["market", "id"], "left")
    change = (F.when(F.col("_latest").isNull(), F.lit("insert"))
              .when((F.col("market") == D.FOR_SALE) | (F.col("_differs") == 1), F.lit("update"))
              .otherwise(F.lit("keep")))
    return j.select("market", "id", change.alias("change"), F.col("_latest.price").alias("old_price"),
                    "new_price", F.col("_latest.hash_value").alias("old_hash"), "new_hash")


def ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an ingest run of all landed pages would do to each listing it touches."""
    return ingest_changes_of(flattened(read_table(spark, data_dir, "listing_pages")),
                             read_table(spark, data_dir, "sale_listings"), read_table(spark, data_dir, "rent_listings"))
