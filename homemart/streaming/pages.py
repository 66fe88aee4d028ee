"""Streaming jobs over landed listing pages.

Pages arrive as files and are read as a file stream.  Every micro-batch
drops pages already seen in earlier batches (a page id counts once), then
writes per-batch outputs: page facts, accepted documents, quarantined
documents and audit rows.  Late landings (an older request fetched after a
newer one) are expected, so every stated result is computed in fetch order
from the durable per-batch outputs and does not depend on how pages fall
into batches or on restarts.

``stream_page_ingest`` also keeps the raw sale and rent tables up to date
after every batch: from the times and fingerprints of all documents so far it finds
which document each touched listing comes from, and writes the listings for
which that is another one than before.  Whole documents are read only from the batches that
hold such a one.  A reader takes each listing from the last batch that wrote it.
The result equals applying the batch ingest page by page in
fetch order with each page's fetch time as run time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.operators.dedup import latest_per_key
from homemart.plans.ingest import audit_rows_of, parsed_pages
from homemart.plans.listings import RAW_COLUMNS, combine_markets
from homemart.session import new_work_dir
from homemart.sources import documents as D
from homemart.sources.tables import LISTING_PAGES, read_table
from homemart.streaming.runner import batch_path, read_batches, read_landed_stream, run_until_caught_up

_MIXED = "<several stored fingerprints>"


def _new_pages(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> DataFrame:
    pages = D.distinct_pages(batch)
    seen = read_batches(spark, out, "pages", before=batch_id)
    if seen is not None:
        pages = pages.join(seen.select("page_id"), "page_id", "left_anti")
    return pages


def _write(df: DataFrame, out: str, part: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(out, part, batch_id))


def page_facts_of(classified: DataFrame, flat: DataFrame) -> DataFrame:
    """Per page: usable or not, documents, rejected documents, error status, fetch time."""
    rejected = (flat.where(~F.col("accepted")).groupBy("page_id")
                .agg(F.count(F.lit(1)).alias("rejected")))
    usable = F.col("outcome").isin("data", "exhausted")
    return (classified.join(rejected, "page_id", "left")
            .select("page_id", "feed", "city", "fetched_at", usable.alias("usable"),
                    F.when(usable, F.col("documents")).alias("documents"),
                    F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
                    (F.col("http_status") != 200).alias("error")))


ALL_PARTS = ("documents", "quarantine", "audit")


class BatchState(NamedTuple):
    """A small table kept across batches: ``after(documents, earlier)`` gives the rows that a batch adds to it."""

    name: str
    after: Callable[[DataFrame, DataFrame | None], DataFrame]


def _document_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int,
                    parts: tuple[str, ...] = ALL_PARTS, state: BatchState | None = None) -> None:
    """Write a batch's page facts and the requested outputs (accepted documents,
    quarantine, audit rows, or the ``state`` derived from the accepted documents).
    Page facts are written last: they also mark the batch's pages as seen."""
    parsed, summary, flat = parsed_pages(D.classify_pages(_new_pages(spark, out, batch, batch_id), distinct=False))
    try:
        if "documents" in parts:
            _write(flat.where(F.col("accepted")).drop("doc"), out, "documents", batch_id)
        if state is not None:
            _write(state.after(flat.where(F.col("accepted")), read_batches(spark, out, state.name, before=batch_id)),
                   out, state.name, batch_id)
        if "quarantine" in parts:
            _write(flat.where(~F.col("accepted")).select("page_id", "position", "feed", "market", "id", "reason",
                                                         "doc"), out, "quarantine", batch_id)
        if "audit" in parts:
            _write(audit_rows_of(summary, F.col("fetched_at")), out, "audit", batch_id)
        _write(page_facts_of(summary, flat), out, "pages", batch_id)
    finally:
        parsed.unpersist()


def _stream_documents(spark: SparkSession, data_dir: str, out: str, after_batch=None,
                      max_files_per_trigger: int | None = None, parts: tuple[str, ...] = ALL_PARTS,
                      state: BatchState | None = None) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _document_batch(spark, out, batch, batch_id, parts, state)
        if after_batch is not None:
            after_batch(batch_id)

    stream = read_landed_stream(spark, data_dir, "listing_pages", LISTING_PAGES, max_files_per_trigger)
    run_until_caught_up(stream, out, handle)


def _all_documents(spark: SparkSession, out: str, through: int | None = None) -> DataFrame | None:
    return read_batches(spark, out, "documents", before=None if through is None else through + 1)


# ---------------------------------------------------------------- city activity

def stream_city_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per feed and city: pages, usable pages, documents, rejects, errors and latest fetch."""
    out = out_dir or new_work_dir(spark, "stream_city_activity")
    _stream_documents(spark, data_dir, out, parts=())
    facts = read_batches(spark, out, "pages")
    if facts is None:
        facts = spark.createDataFrame([], "page_id bigint, feed string, city string, fetched_at timestamp_ntz, "
                                          "usable boolean, documents bigint, rejected bigint, error boolean")
    return (facts.groupBy("feed", "city")
            .agg(F.count(F.lit(1)).alias("pages"), F.count_if("usable").alias("usable_pages"),
                 F.coalesce(F.sum("documents"), F.lit(0)).cast("bigint").alias("documents"),
                 F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
                 F.count_if("error").alias("errors"), F.max("fetched_at").alias("last_fetched_at")))


# ---------------------------------------------------------------- alerts and dedup

def prices_after(docs: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Every price asked so far for the listings in ``docs``, each with the price before it.

    All of a listing's prices are kept, not the last one alone, because a page that lands
    late belongs between two earlier ones.
    """
    prices = docs.select("market", "id", "fetched_at", "page_id", "position", "price")
    if earlier is not None:
        touched = prices.select("market", "id").distinct()
        known = last_written(earlier.join(touched, ["market", "id"], "left_semi"))
        prices = prices.unionByName(known.select(*prices.columns))
    in_order = Window.partitionBy("market", "id").orderBy("fetched_at", "page_id", "position")
    return prices.withColumn("old_price", F.lag("price").over(in_order))


def stream_price_drop_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted documents asking less than the previous accepted document of the same listing, in fetch order."""
    out = out_dir or new_work_dir(spark, "stream_price_drop_alerts")
    _stream_documents(spark, data_dir, out, max_files_per_trigger=max_files_per_trigger, parts=(),
                      state=BatchState("prices", prices_after))
    prices = read_batches(spark, out, "prices")
    if prices is None:
        return spark.createDataFrame([], "market string, id string, page_id bigint, position int, "
                                         "old_price double, new_price double")
    return (last_written(prices).where(F.col("price") < F.col("old_price"))
            .select("market", "id", "page_id", "position", "old_price", F.col("price").alias("new_price")))


LISTING_STATE = ["market", "id", "fingerprint"]


def first_states(seen: DataFrame) -> DataFrame:
    """The first document (``place`` in fetch order) of each distinct state of a listing."""
    return seen.groupBy(*LISTING_STATE).agg(F.min("place").alias("place"))


def states_after(docs: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Listing states in ``docs`` that are new, or that a late page shows to be older than known."""
    states = first_states(docs.select("market", "id", F.col("hash_value").alias("fingerprint"),
                                      F.struct("fetched_at", "page_id", "position").alias("place")))
    if earlier is None:
        return states
    known = first_states(earlier).withColumnRenamed("place", "known")
    return (states.join(known, LISTING_STATE, "left")
            .where(F.col("known").isNull() | (F.col("place") < F.col("known"))).drop("known"))


def stream_dedup_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct listing state of the page stream once, dropping re-sent unchanged documents."""
    out = out_dir or new_work_dir(spark, "stream_dedup_documents")
    _stream_documents(spark, data_dir, out, max_files_per_trigger=max_files_per_trigger, parts=(),
                      state=BatchState("states", states_after))
    states = read_batches(spark, out, "states")
    if states is None:
        return spark.createDataFrame([], "market string, id string, fingerprint string, page_id bigint, position int")
    return first_states(states).select(*LISTING_STATE, "place.page_id", "place.position")


# ---------------------------------------------------------------- raw tables

PLACE = ["market", "id", "fetched_at", "page_id", "position", "last_seen_date", "hash_value", "batch_id"]


def current_documents(initial: DataFrame, places: DataFrame) -> DataFrame:
    """The document that each listing's raw row comes from after applying all pages one by one in fetch order.

    ``places`` holds the ``PLACE`` columns of the listings' documents, ``initial`` their
    stored rows (combined shape, with market).  Sale: the document of the last page
    wins.  Rent: a page's document replaces the rows only when its fingerprint differs
    from the stored one, so it is the document that started the last run of equal
    fingerprints, and none if no document changed the stored rows.
    """
    per_page = latest_per_key(places, ["market", "id", "page_id"], ["last_seen_date", "position"])
    sale = latest_per_key(per_page.where(F.col("market") == D.FOR_SALE), ["market", "id"], ["fetched_at", "page_id"])

    stored = (initial.where(F.col("market") == D.RENT).groupBy("market", "id")
              .agg(F.count_distinct("hash_value").alias("_k"), F.max("hash_value").alias("_h")))
    stored = stored.select("market", "id", F.when(F.col("_k") == 1, F.col("_h")).otherwise(F.lit(_MIXED)).alias("_h0"))
    w = Window.partitionBy("market", "id").orderBy("fetched_at", "page_id")
    with_prev = per_page.where(F.col("market") == D.RENT).join(stored, ["market", "id"], "left").withColumn(
        "_prev", F.coalesce(F.lag("hash_value").over(w), F.col("_h0")))
    changes = with_prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_value")))
    rent = latest_per_key(changes, ["market", "id"], ["fetched_at", "page_id"])
    return sale.select(*PLACE).unionByName(rent.select(*PLACE))


def last_written(written: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Each listing's rows from the last batch that wrote it, and with ``initial`` its rows there if no batch did."""
    newest = written.groupBy("market", "id").agg(F.max("batch_id").alias("batch_id"))
    if initial is None:
        return written.join(newest, ["market", "id", "batch_id"], "left_semi")
    # One join for both kinds of rows, so that what the batches wrote is grouped only once.
    rows = initial.withColumn("batch_id", F.lit(-1)).unionByName(written)
    return (rows.join(newest.withColumnRenamed("batch_id", "_newest"), ["market", "id"], "left")
            .where(F.col("batch_id") == F.coalesce("_newest", F.lit(-1))).drop("_newest"))


def newest_rows(initial: DataFrame, written: DataFrame) -> DataFrame:
    """The raw tables after all batches: listings that a batch wrote as last written, others as they were."""
    return last_written(written.select(*RAW_COLUMNS, "batch_id"), initial.select(*RAW_COLUMNS)).select(*RAW_COLUMNS)


def stream_page_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the page stream into the raw sale and rent tables; a batch writes only the listings it changes."""
    out = out_dir or new_work_dir(spark, "stream_page_ingest")
    initial = combine_markets(read_table(spark, data_dir, "sale_listings"),
                              read_table(spark, data_dir, "rent_listings"))

    def write_changed(batch_id: int) -> None:
        docs = _all_documents(spark, out, through=batch_id)
        places = docs.where(F.col("batch_id") == batch_id).select(*PLACE)
        earlier = _all_documents(spark, out, through=batch_id - 1)
        if earlier is not None:
            touched = places.select("market", "id").distinct()
            places = places.unionByName(earlier.select(*PLACE).join(touched, ["market", "id"], "left_semi"))
        places = places.repartition("market", "id").persist()  # as all steps below group them
        before = initial.join(places.select("market", "id").distinct(), ["market", "id"], "left_semi")
        document = ["batch_id", "page_id", "position"]
        known = current_documents(before, places.where(F.col("batch_id") < batch_id))
        changed = current_documents(before, places).join(known, document, "left_anti").select(*document).persist()
        try:
            # Mostly this batch alone; a late page can bring back a document of an earlier one.
            batches = [row[0] for row in changed.select("batch_id").distinct().collect()]
            rows = (docs.where(F.col("batch_id").isin(batches)).join(changed, document, "left_semi")
                    .withColumn("ingestion_timestamp", F.col("fetched_at"))
                    .withColumn("history", D.spaced_json(F.col("history"))))
            _write(rows.select(*RAW_COLUMNS), out, "listings", batch_id)
        finally:
            changed.unpersist()
            places.unpersist()

    _stream_documents(spark, data_dir, out, after_batch=write_changed,
                      max_files_per_trigger=max_files_per_trigger)
    written = read_batches(spark, out, "listings")
    final = initial if written is None else newest_rows(initial, written)
    return final.select("market", "id", "price", "status", "last_seen_date", "hash_value", "days_on_market",
                        "ingestion_timestamp")
