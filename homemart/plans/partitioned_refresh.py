"""A daily run that touches only the partitions its pages concern.

Raw tables, dimensions and fact are all partitioned by the same hash of the listing id.
A merge changes nothing for ids without new documents, so the run merges the rows of the
delivered ids alone, in every table, and reads only the partitions that hold them.  The result equals that of
``refresh.refresh_star``, which rewrites every table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.operators.checks import bounded_broadcast
from homemart.operators.partitions import Change, StoredTable, partition_of, replace_changed, store_partitioned
from homemart.operators.scd2 import apply_versions, empty_dimension
from homemart.plans.ingest import DEFAULT_RUN_TIME, audit_rows_of, chosen_documents, flattened_classified, merge_rent, merge_sale
from homemart.plans.listings import FOR_SALE, RENT, combine_markets
from homemart.plans.star import dimension_events, empty_fact, fact_events, map_fact_source, merge_fact
from homemart.session import new_work_dir, written
from homemart.sources import documents as D
from homemart.sources.tables import read_table

RAW_TABLES = {FOR_SALE: "sale_listings", RENT: "rent_listings"}
DIMENSIONS = {FOR_SALE: "sale_property_dim", RENT: "rent_property_dim"}
FACT = "listing_fact"
TABLES = (*RAW_TABLES.values(), *DIMENSIONS.values(), FACT)

# More delivered listings than these are joined by a shuffle (ids take some 50 bytes).
MAX_BROADCAST_IDS = 100_000

State = dict[str, StoredTable]


def save_state(spark: SparkSession, state: State, audit_log: list[str], folder: str) -> str:
    """Publish a state: once the list of its partitions is written, later runs can start from it."""
    rows = [(name, table.schema, p, path, table.rows[p]) for name, table in state.items() for p, path in table.folders.items()]
    rows += [(name, table.schema, None, None, None) for name, table in state.items()]  # also keeps tables without rows
    rows += [("audit_log", None, None, path, None) for path in audit_log]
    spark.createDataFrame(rows, "table string, schema string, partition int, folder string, rows bigint").coalesce(1).write.parquet(f"{folder}/state")
    return f"{folder}/state"


def load_state(spark: SparkSession, path: str) -> tuple[State, list[str]]:
    """The tables of a published state and the folders of its audit log."""
    rows = spark.read.parquet(path).collect()  # one row per partition
    state = {r["table"]: StoredTable(r["schema"], {}, {}) for r in rows if r["schema"]}
    for r in rows:
        if r["partition"] is not None:
            state[r["table"]].folders[r["partition"]] = r["folder"]
            state[r["table"]].rows[r["partition"]] = r["rows"]
    return state, [r["folder"] for r in rows if r["table"] == "audit_log"]


def first_state(spark: SparkSession, data_dir: str, now: dt.datetime, partitions: int, folder: str) -> str:
    """Store the given raw tables in partitions, and the star schema that one run over them builds."""
    raw = {market: read_table(spark, data_dir, name) for market, name in RAW_TABLES.items()}
    state = {RAW_TABLES[m]: store_partitioned(table, "id", partitions, f"{folder}/{RAW_TABLES[m]}") for m, table in raw.items()}
    for market, table in raw.items():
        versions = apply_versions(empty_dimension(spark), dimension_events(table, market, None, now))
        state[DIMENSIONS[market]] = store_partitioned(versions, "id", partitions, f"{folder}/{DIMENSIONS[market]}")
    dims = state[DIMENSIONS[FOR_SALE]].read(spark).unionByName(state[DIMENSIONS[RENT]].read(spark))
    source = map_fact_source(fact_events(combine_markets(raw[FOR_SALE], raw[RENT]), None), dims)
    fact = merge_fact(empty_fact(spark), source, now)
    state[FACT] = store_partitioned(fact, "id", partitions, f"{folder}/{FACT}")
    read_table(spark, data_dir, "audit_log").write.parquet(f"{folder}/audit_log")
    return save_state(spark, state, [f"{folder}/audit_log"], folder)


def refresh_partitions(spark: SparkSession, pages: DataFrame, state_path: str, now: dt.datetime, partitions: int,
                       folder: str) -> tuple[str, dict[str, Change]]:
    """Apply delivered ``pages`` to a published state; returns the new state's path and what changed in each table.

    Everything is written below ``folder``: changed partitions, the delivery's audit rows that the log
    lacks, its rejected documents (``quarantine``) and, last, the new state.
    """
    state, audit_log = load_state(spark, state_path)
    changes: dict[str, Change] = {}

    def replace(name: str, ids: DataFrame, touched: set[int], merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge the rows that a table's ``touched`` partitions hold for ``ids``; returns the rows they have now."""
        before = written(state[name].read(spark, touched).join(ids, "id", "left_semi"), "stored-rows")
        after = written(merge(before), "merged-rows")
        state[name], changes[name] = replace_changed(state[name], ids, before, after, "id", partitions, f"{folder}/{name}")
        return after

    classified = D.classify_pages(pages)
    summary, flat = D.page_summary(classified).persist(), flattened_classified(classified).persist()
    try:
        flat.where(~F.col("accepted")).select("page_id", "position", "feed", "market", "id", "reason", "doc").write.parquet(f"{folder}/quarantine")
        logged = spark.read.parquet(*audit_log).select("ingestion_id")
        audit_rows_of(summary, now).drop("page_id").join(logged, "ingestion_id", "left_anti").write.parquet(f"{folder}/audit_log")
        delivered = written(chosen_documents(flat).select("market", "id", partition_of("id", partitions).alias("partition")), "delivered-ids")
        found = delivered.select("market", "partition").distinct().collect()  # at most one row per market and partition
        delivered = bounded_broadcast(delivered, MAX_BROADCAST_IDS)
        ids = {market: delivered.where(F.col("market") == market).select("id") for market in RAW_TABLES}
        raw = {}
        for market, merge in ((FOR_SALE, merge_sale), (RENT, merge_rent)):
            documents, touched = flat.where(F.col("market") == market), {r["partition"] for r in found if r["market"] == market}
            raw[market] = replace(RAW_TABLES[market], ids[market], touched, lambda before: merge(documents, before, now))
    finally:
        flat.unpersist()
        summary.unpersist()

    changed = set().union(*[changes[name].rewritten for name in RAW_TABLES.values()])
    raw = {market: rows.where(partition_of("id", partitions).isin(sorted(changed))) for market, rows in raw.items()}
    dims = [replace(name, ids[market], changed, lambda before: apply_versions(before, dimension_events(raw[market], market, None, now)))
            for market, name in DIMENSIONS.items()]
    source = map_fact_source(fact_events(combine_markets(raw[FOR_SALE], raw[RENT]), None), dims[0].unionByName(dims[1]))
    replace(FACT, delivered.select("id"), changed, lambda before: merge_fact(before, source, now))
    return save_state(spark, state, [*audit_log, f"{folder}/audit_log"], folder), changes


def refresh_changed_partitions(spark: SparkSession, data_dir: str, first: dt.datetime = dt.datetime(2025, 6, 1),
                               second: dt.datetime = DEFAULT_RUN_TIME, partitions: int = 64) -> DataFrame:
    """Apply the pages fetched since ``first`` to the stored tables, and report per table what the run changed and wrote."""
    folder = new_work_dir(spark, "partitioned_refresh")
    state = first_state(spark, data_dir, first, partitions, f"{folder}/first")
    pages = read_table(spark, data_dir, "listing_pages").where(F.col("fetched_at") >= F.lit(first).cast("timestamp_ntz"))
    _, changes = refresh_partitions(spark, pages, state, second, partitions, f"{folder}/second")
    rows = [(name, c.rows_before, c.rows_gone, c.rows_added, c.rows_after, c.partitions, len(c.rewritten)) for name, c in changes.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_gone bigint, rows_added bigint, rows_after bigint, "
                                       "partitions bigint, partitions_rewritten bigint")
