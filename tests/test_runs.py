"""Daily runs in a row, and the fact history that many runs leave."""

from __future__ import annotations

import datetime as dt

from builders import doc, listing_row, listings_df, page, pages_df

from homemart.operators.scd2 import apply_versions, empty_dimension
from homemart.plans import refresh
from homemart.plans.listings import FOR_SALE, RENT, combine_markets
from homemart.plans.refresh import REFRESH_TABLES, refresh_star
from homemart.plans.star import (FACT_SCHEMA, dimension_events, fact_events, fact_history_of, map_fact_source,
                                 merge_fact)
from homemart.sources.tables import AUDIT_LOG, table_path

DAY1, DAY2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2)


def _rows(spark, folder: str, name: str) -> list:
    return sorted(map(str, spark.read.parquet(table_path(folder, name)).collect()))


def test_a_run_starts_from_all_tables_of_the_run_before(spark, tmp_path):
    start = str(tmp_path / "start")
    listings_df(spark, FOR_SALE, [listing_row(FOR_SALE, id="OLD")]).write.parquet(table_path(start, "sale_listings"))
    listings_df(spark, RENT, []).write.parquet(table_path(start, "rent_listings"))
    spark.createDataFrame([], AUDIT_LOG).write.parquet(table_path(start, "audit_log"))
    first = pages_df(spark, [page(1, "sale_active", [doc(id="A"), doc(id="B", bedrooms=None)], DAY1),
                             page(2, "rent_active", [doc(id="R")], DAY1)])
    second = pages_df(spark, [page(3, "sale_active", [doc(id="A", price=390000)], DAY2)])

    one = refresh_star(spark, first, start, DAY1, first_run=True)
    two = refresh_star(spark, second, one, DAY2)
    again = refresh_star(spark, second, two, DAY2)

    sale = spark.read.parquet(table_path(two, "sale_listings")).collect()
    assert {(r["id"], r["price"]) for r in sale} == {("OLD", 1000.0), ("A", 390000.0)}
    assert spark.read.parquet(table_path(two, "audit_log")).count() == 3
    fact = spark.read.parquet(table_path(two, "fact_listings")).collect()
    assert {(r["id"], r["price"], r["ingestion_timestamp"]) for r in fact} == {
        ("OLD", 1000.0, DAY1), ("A", 400000.0, DAY1), ("A", 390000.0, DAY2), ("R", 400000.0, DAY1)}
    versions = spark.read.parquet(table_path(two, "dim_property_sale")).where("id = 'A'").collect()
    assert {(r["price"], r["is_current"]) for r in versions} == {(400000.0, False), (390000.0, True)}
    for name in set(REFRESH_TABLES) - {"quarantine"}:
        assert _rows(spark, again, name) == _rows(spark, two, name)


def test_later_runs_merge_only_delivered_listings(spark, tmp_path, monkeypatch):
    start = str(tmp_path / "start")
    rows = [listing_row(FOR_SALE, id=i) for i in ("OLD", "A", "A", None, "")]
    listings_df(spark, FOR_SALE, rows).write.parquet(table_path(start, "sale_listings"))
    listings_df(spark, RENT, [listing_row(RENT, id="A")]).write.parquet(table_path(start, "rent_listings"))
    spark.createDataFrame([], AUDIT_LOG).write.parquet(table_path(start, "audit_log"))
    one = refresh_star(spark, pages_df(spark, []), start, DAY1, first_run=True)

    merged = []
    monkeypatch.setattr(refresh, "dimension_events", lambda raw, market, *times: (
        merged.append((market, [r["id"] for r in raw.collect()])), dimension_events(raw, market, *times))[1])
    two = refresh_star(spark, pages_df(spark, [page(1, "sale_active", [doc(id="A"), doc(id="B")], DAY2)]), one, DAY2)
    assert [(market, sorted(ids)) for market, ids in merged] == [(FOR_SALE, ["A", "B"]), (RENT, [])]
    fact = spark.read.parquet(table_path(two, "fact_listings")).collect()
    assert sorted((r["id"], r["listing_type"], r["ingestion_timestamp"]) for r in fact) == [
        ("A", FOR_SALE, DAY1), ("A", FOR_SALE, DAY2), ("A", RENT, DAY1), ("B", FOR_SALE, DAY2), ("OLD", FOR_SALE, DAY1)]


def test_fact_history_equals_runs_one_by_one(spark):
    day = dt.datetime(2025, 1, 1, 9)
    # Made-up sightings: (id, ingestion day, last seen day, price, days on market, property type, status).
    seen = [("A", 0, 0, 100.0, 1, "Condo", "Active"), ("A", 1, 1, 90.0, 2, "Condo", "Active"),
            ("A", 2, 2, 100.0, 1, "Condo", "Inactive"), ("A", 4, 1, 70.0, 9, "Land", "Active"),
            ("B", 1, None, 50.0, 1, None, "Active"), ("B", 3, 3, 50.0, 1, "Condo", "Active"), ("", 1, 1, 5.0, 1, "Condo", "Active")]

    def table(market, rows):
        return listings_df(spark, market, [
            listing_row(market, id=i, ingestion_timestamp=day + dt.timedelta(days=d), price=p, days_on_market=m,
                        last_seen_date=None if s is None else day + dt.timedelta(days=s), property_type=t, status=st)
            for i, d, s, p, m, t, st in rows])

    sale, rent = table(FOR_SALE, seen), table(RENT, seen[1:5])
    dims = {FOR_SALE: empty_dimension(spark), RENT: empty_dimension(spark)}
    fact = spark.createDataFrame([], FACT_SCHEMA)
    for d in range(5):
        now = dt.datetime(2025, 1, 2 + d)
        for market, raw in ((FOR_SALE, sale), (RENT, rent)):
            merged = apply_versions(dims[market], dimension_events(raw, market, now, now))
            dims[market] = spark.createDataFrame(merged.collect(), merged.schema)
        both = dims[FOR_SALE].unionByName(dims[RENT])
        merged = merge_fact(fact, map_fact_source(fact_events(combine_markets(sale, rent), now), both), now)
        fact = spark.createDataFrame(merged.collect(), merged.schema)
    held = {r["property_dim_id"]: r for r in both.collect()}
    want = {(r["listing_type"], r["id"], r["price"], r["days_on_market"], r["status"], r["ingestion_timestamp"],
             r["property_dim_id"], held[r["property_dim_id"]]["effective_end_date"] if r["property_dim_id"] else None)
            for r in fact.collect()}
    rows = fact_history_of(sale, rent).collect()
    got = {(r["listing_type"], r["id"], r["price"], r["days_on_market"], r["status"], r["written_at"],
            r["property_dim_id"], r["version_end"]) for r in rows}
    assert len(rows) == len(want) and got == want
    before = {(r["price"], r["previous_price"]) for r in rows if r["id"] == "A" and r["listing_type"] == FOR_SALE}
    assert before == {(90.0, None), (100.0, 90.0)}
