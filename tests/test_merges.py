"""Table merges: upsert, fingerprint-gated replace, type-2 versions and the fact merge."""

from __future__ import annotations

import datetime as dt
import random

from builders import doc, listing_row, listings_df, page, pages_df
from pyspark.sql import functions as F
from homemart.operators.scd2 import END_OF_TIME, apply_versions, empty_dimension
from homemart.plans.ingest import flattened, merge_rent, merge_sale
from homemart.plans.crime import crime_mart_of
from homemart.plans.star import (FACT_SCHEMA, dimension_attributes, dimension_events, dimension_through_runs,
                                 empty_fact, map_fact_source, merge_fact)

NOW = dt.datetime(2025, 2, 1)


def test_rent_ignores_changes_outside_the_fingerprint(spark):
    first = flattened(pages_df(spark, [page(1, "rent_active", [doc()], NOW)]))
    table = merge_rent(first, listings_df(spark, "RENT", []), NOW)
    later = NOW + dt.timedelta(days=1)
    bedrooms_only = flattened(pages_df(spark, [page(2, "rent_active", [doc(bedrooms=4)], later)]))
    same = merge_rent(bedrooms_only, table, later).collect()
    assert [(r["bedrooms"], r["ingestion_timestamp"]) for r in same] == [(3, NOW)]
    agent_changed = doc(listingAgent={"name": "Agent-2", "phone": "", "email": "", "website": ""})
    same = merge_rent(flattened(pages_df(spark, [page(3, "rent_active", [agent_changed], later)])), table, later).collect()
    assert [(r["listing_agent_name"], r["ingestion_timestamp"]) for r in same] == [("Agent-1", NOW)]
    changed = flattened(pages_df(spark, [page(4, "rent_active", [doc(price=500000)], later)]))
    rows = merge_rent(changed, table, later).collect()
    assert [(r["price"], r["ingestion_timestamp"]) for r in rows] == [(500000.0, later)]


def test_sale_upsert_takes_latest_document_and_nulls(spark):
    stored = listings_df(spark, "FOR SALE", [listing_row("FOR SALE", mls_name="Old", price=1.0),
                                             listing_row("FOR SALE", mls_name="Old", price=2.0)])
    docs = [doc(mlsName=None, lastSeenDate="2025-01-01T00:00:00.000Z"), doc(lastSeenDate=None, price=7)]
    flat = flattened(pages_df(spark, [page(1, "sale_active", docs, NOW)]))
    rows = merge_sale(flat, stored, NOW).collect()
    assert len(rows) == 1 and rows[0]["mls_name"] is None and rows[0]["price"] == 400000.0
    again = merge_sale(flat, spark.createDataFrame(rows, stored.schema), NOW).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]


def _events(spark, rows):
    raw = spark.createDataFrame(rows, "id string, latitude double, longitude double, price double, event_time timestamp_ntz")
    full = raw.select(
        "id", F.lit("").alias("formatted_address"), F.lit("").alias("address_line1"),
        F.lit("").alias("address_line2"), F.lit("").alias("city"), F.lit("").alias("state"),
        F.lit("").alias("zip_code"), F.lit("Collin").alias("county"), "latitude", "longitude",
        F.lit("Condo").alias("property_type"), F.lit(3).cast("bigint").alias("bedrooms"),
        F.lit(2.0).alias("bathrooms"), F.lit(1800).cast("bigint").alias("square_footage"),
        F.lit(5000).cast("bigint").alias("lot_size"), F.lit(1999).cast("bigint").alias("year_built"), "price",
        "event_time")
    return dimension_attributes(full, "FOR SALE", keep=("event_time",))


def _versions(df):
    return sorted((r["id"], r["latitude"], r["price"], r["effective_start_date"], r["effective_end_date"],
                   r["is_current"]) for r in df.collect())


def test_versions_in_one_pass_equal_merges_one_by_one(spark):
    d = [dt.datetime(2024, 1, i) for i in range(1, 6)]
    rows = [("K1", 33.0, -96.0, 100.0, d[0]), ("K1", 33.0, -96.0, 110.0, d[1]), ("K1", 33.0, -96.0, 110.0, d[2]),
            ("K1", 33.0, -96.0, 100.0, d[3]), ("K2", 33.0, -96.0, 5.0, d[1]), ("K1", 34.0, -96.0, 1.0, d[4])]
    events = _events(spark, rows)
    one_pass = apply_versions(empty_dimension(spark), events)
    dim = empty_dimension(spark)
    for t in d:
        dim = spark.createDataFrame(apply_versions(dim, events.where(F.col("event_time") == t)).collect(), dim.schema)
    assert _versions(one_pass) == _versions(dim)
    end = END_OF_TIME
    assert _versions(one_pass) == sorted([
        ("K1", 33.0, 100.0, d[0], d[1], False), ("K1", 33.0, 110.0, d[1], d[3], False),
        ("K1", 33.0, 100.0, d[3], end, True), ("K2", 33.0, 5.0, d[1], end, True),
        ("K1", 34.0, 1.0, d[4], end, True),
    ])
    ids = [r["property_dim_id"] for r in one_pass.collect()]
    assert len(set(ids)) == len(ids) and all(len(i) == 64 for i in ids)


def test_fact_merge_updates_changed_rows_null_safely(spark):
    schema = ("id string, listing_type string, latitude double, longitude double, price double, "
              "days_on_market bigint, status string, county_id int, listed_date timestamp_ntz, "
              "removed_date timestamp_ntz, last_seen_date timestamp_ntz, mls_number string, "
              "listing_agent_name string, listing_office_name string, property_dim_id string")
    first = spark.createDataFrame([("A", "RENT", 1.0, 2.0, 10.0, 1, "Active", 1, None, None, None, "m", "a", "o", "d1")],
                                  schema)
    fact = merge_fact(spark.createDataFrame([], FACT_SCHEMA), first, NOW)
    fact = spark.createDataFrame(fact.collect(), fact.schema)
    removed = spark.createDataFrame([("A", "RENT", 1.0, 2.0, 10.0, 1, "Inactive", 1, None, NOW, None, "m", "a", "o",
                                      "d1")], schema)
    later = NOW + dt.timedelta(days=1)
    rows = merge_fact(fact, removed, later).collect()
    assert [(r["status"], r["removed_date"], r["ingestion_timestamp"]) for r in rows] == [("Inactive", NOW, later)]
    new_key = spark.createDataFrame([("A", "RENT", 1.0, 2.0, 11.0, 2, "Active", 1, None, None, None, "m", "a", "o",
                                      "d1")], schema)
    assert merge_fact(fact, new_key, later).count() == 2


def test_fact_merge_as_written_misses_changes_from_null(spark):
    schema = ("id string, listing_type string, latitude double, longitude double, price double, "
              "days_on_market bigint, status string, county_id int, listed_date timestamp_ntz, "
              "removed_date timestamp_ntz, last_seen_date timestamp_ntz, mls_number string, "
              "listing_agent_name string, listing_office_name string, property_dim_id string")
    row = ("A", "RENT", 1.0, 2.0, 10.0, 1, "Active", 1, None, None, None, "m", "a", "o", "d1")
    fact = merge_fact(spark.createDataFrame([], FACT_SCHEMA), spark.createDataFrame([row], schema), NOW)
    fact = spark.createDataFrame(fact.collect(), fact.schema)
    removed = spark.createDataFrame([row[:9] + (NOW,) + row[10:]], schema)
    later = NOW + dt.timedelta(days=1)
    rows = merge_fact(fact, removed, later, null_safe=False).collect()
    assert [(r["removed_date"], r["ingestion_timestamp"]) for r in rows] == [(None, NOW)]


def test_mart_as_written_repeats_offenses_per_agency_year(spark):
    staged = spark.createDataFrame([(1, 10, 2020, "DALLAS"), (2, 10, 2021, "DALLAS")],
                                   "yearly_agency_id bigint, agency_id bigint, data_year int, county_name string")
    incidents = spark.createDataFrame([(100, 10, 2021)], "incident_id bigint, agency_id bigint, data_year int")
    offenses = spark.createDataFrame([(1000, 100, "13A"), (1001, 100, "13B"), (1001, 100, "13B")],
                                     "offense_id bigint, incident_id bigint, offense_code string")
    types = spark.createDataFrame([("13A", "Assault", "Assault Offenses"), ("13B", "Simple", "Assault Offenses")],
                                  "offense_code string, offense_name string, offense_category_name string")
    counties = spark.createDataFrame([(1, "DALLAS")], "county_id int, county_name string")
    assert crime_mart_of(staged, incidents, offenses, types, counties).count() == 2
    assert crime_mart_of(staged, incidents, offenses, types, counties, distinct_agencies=False).count() == 4


def test_fact_lookup_as_written_matches_every_version(spark):
    events = _events(spark, [("K1", 33.0, -96.0, 100.0, dt.datetime(2024, 1, 1)),
                             ("K1", 33.0, -96.0, 110.0, dt.datetime(2024, 1, 2))])
    dims = apply_versions(empty_dimension(spark), events)
    source = spark.createDataFrame([("K1", "FOR SALE", 33.0, -96.0)],
                                   "id string, listing_type string, latitude double, longitude double")
    assert map_fact_source(source, dims).count() == 1
    assert map_fact_source(source, dims, all_versions=True).count() == 2


def test_a_deferred_version_opens_with_the_next_merge(spark):
    d = [dt.datetime(2024, 1, i) for i in range(1, 5)]
    dim, open_prices = empty_dimension(spark), []
    for time, price in zip(d, (100.0, 110.0, 110.0, 110.0)):
        merged = apply_versions(dim, _events(spark, [("K", 33.0, -96.0, price, time)]), defer_insert=True)
        dim = spark.createDataFrame(merged.collect(), dim.schema)
        open_prices.append([r["price"] for r in dim.where("is_current").collect()])
    assert open_prices == [[100.0], [], [110.0], [110.0]]
    assert _versions(dim) == [("K", 33.0, 100.0, d[0], d[1], False), ("K", 33.0, 110.0, d[2], END_OF_TIME, True)]


def test_all_runs_from_one_pass_equal_run_after_run(spark):
    draw, start = random.Random(6), dt.datetime(2024, 1, 1)
    rows = [listing_row("FOR SALE", id=f"K{draw.randrange(12)}", listing_type="Standard", price=float(draw.randrange(3)),
                        ingestion_timestamp=draw.choice([None, start + dt.timedelta(days=draw.randrange(9))]))
            for _ in range(60)] + [listing_row("FOR SALE", id="only", ingestion_timestamp=None)]
    raw = listings_df(spark, "FOR SALE", rows)
    for last in (None, start + dt.timedelta(days=8)):
        runs = [(start + dt.timedelta(days=3), start + dt.timedelta(days=3)),
                (start + dt.timedelta(days=6), start + dt.timedelta(days=6)), (last, start + dt.timedelta(days=9))]
        dim = empty_dimension(spark)
        for until, now in runs:
            dim = spark.createDataFrame(apply_versions(dim, dimension_events(raw, "FOR SALE", until, now)).collect(), dim.schema)
        got = dimension_through_runs(raw, "FOR SALE", runs)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, dim.collect()))


def test_first_fact_is_planned_without_a_join(spark):
    source = spark.createDataFrame([], FACT_SCHEMA)
    plan = merge_fact(empty_fact(spark), source, NOW)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
