"""Operators and queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from homemart.functions.counties import county_id
from homemart.operators.dedup import latest_per_key
from homemart.operators.quantiles import exact_percentiles
from homemart.operators.scd2 import state_key
from homemart.plans import agents, sketches, star
from homemart.plans.listings import current_listings, normalise_city, raw_listings
from homemart.sources.tables import read_table


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.choice([rng.randint(0, 50), rng.random() * 100]))) for g in "abcde"
            for _ in range(rng.randint(1, 40))]
    rows += [("a", None), ("z", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q9": 0.9},
                                                count_name="n").collect()}
    for g in "abcde":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for name, p in (("q1", 25), ("med", 50), ("q9", 90)):
            assert abs(got[g][name] - np.percentile(vals, p)) < 1e-9
    assert "z" not in got


def test_latest_per_key_puts_nulls_last_and_is_deterministic(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 5, 2), ("k", 5, 3), ("j", None, 4)],
                               "k string, t int, v int")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"k": (5, 3), "j": (None, 4)}


def test_network_matches_union_find(spark):
    d = data_dir("sf0.01")
    edges = [tuple(r) for r in agents.agent_office_edges(current_listings(spark, d)).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, o in edges:
        parent[find(("a", a))] = find(("o", o))
    comps = {}
    for a, o in edges:
        comps.setdefault(find(("a", a)), set()).update({("a", a), ("o", o)})
    want = {}
    for members in comps.values():
        offices = sorted(m[1] for m in members if m[0] == "o")
        n_agents = sum(1 for m in members if m[0] == "a")
        for m in members:
            if m[0] == "a":
                want[m[1]] = (offices[0], len(offices), n_agents)
    got = {r["agent"]: (r["network"], r["offices"], r["agents"])
           for r in agents.agent_office_network(spark, d).collect()}
    assert got == want


def test_sample_has_min_k_n_rows_per_city_and_repeats(spark):
    d = data_dir("sf0.01")
    s1 = sketches.sample_listings_by_city(spark, d, k=3, seed=5)
    sizes = {(r["market"], r["city"]): r["count"] for r in s1.groupBy("market", "city").count().collect()}
    groups = {(r["market"], r["city"]): r["count"]
              for r in current_listings(spark, d).groupBy("market", "city").count().collect()}
    assert sizes == {k: min(3, n) for k, n in groups.items()}
    again = sketches.sample_listings_by_city(spark, d, k=3, seed=5)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, again.collect()))


def test_sketches_stay_within_their_bounds(spark):
    d = data_dir("sf0.01")
    cur = current_listings(spark, d).where(F.col("price") > 0)
    prices = {}
    for r in cur.select("market", "city", "price").collect():
        prices.setdefault((r["market"], r["city"]), []).append(r["price"])
    for r in sketches.approx_price_quantiles(spark, d).collect():
        vals = sorted(prices[(r["market"], r["city"])])
        n = len(vals)
        assert r["listings"] == n
        for p, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
    raw = raw_listings(spark, d)
    exact = {(r["market"], r["county_id"]): r["agents"] for r in raw.groupBy(
        "market", read_county_id(raw)).agg(F.count_distinct(
            F.when(F.trim("listing_agent_name") != "", F.trim("listing_agent_name"))).alias("agents")).collect()}
    for r in sketches.approx_distinct_agents(spark, d).collect():
        assert abs(r["agents_estimate"] - exact[(r["market"], r["county_id"])]) <= 0.05 * exact[(r["market"], r["county_id"])]
    counts = {}
    for r in raw.select("market", normalise_city(F.col("city")).alias("city")).collect():
        counts.setdefault(r["market"], {}).setdefault(r["city"], 0)
        counts[r["market"]][r["city"]] += 1
    top = {(r["market"], r["city"]): r["count_estimate"] for r in sketches.approx_top_cities(spark, d).collect()}
    for market, per_city in counts.items():
        n = sum(per_city.values())
        for city, c in per_city.items():
            if c >= 0.05 * n:
                assert abs(top[(market, city)] - c) <= 0.005 * n
            if c < 0.04 * n:
                assert (market, city) not in top


def read_county_id(raw):
    return county_id(F.col("county")).alias("county_id")


def test_replay_in_chunks_equals_one_chunk_and_resumes(spark, tmp_path):
    d = data_dir("sf0.001")
    raw = read_table(spark, d, "sale_listings")
    cols = ["id", "latitude", "longitude", "price", "effective_start_date", "effective_end_date", "is_current"]
    whole = star.replay_dimension(spark, raw, "FOR SALE", str(tmp_path / "one"), chunk_days=100000)
    chunked = star.replay_dimension(spark, raw, "FOR SALE", str(tmp_path / "many"), chunk_days=200)
    assert sorted(map(tuple, whole.select(*cols).collect())) == sorted(map(tuple, chunked.select(*cols).collect()))
    resumed = star.replay_dimension(spark, raw, "FOR SALE", str(tmp_path / "many"), chunk_days=200)
    assert sorted(map(tuple, resumed.select(*cols).collect())) == sorted(map(tuple, chunked.select(*cols).collect()))
    assert star.integrity_violations(whole).count() == 0


def test_dimensions_keep_one_current_version_per_key(spark):
    dim = star.load_sale_property_dim(spark, data_dir("sf0.001"))
    assert star.integrity_violations(dim).count() == 0
    fact = star.fact_source(spark, data_dir("sf0.001"))
    assert fact.count() == fact.select("id", "listing_type", "latitude", "longitude").distinct().count()


def test_property_keys_separate_neighbouring_fields(spark):
    keys = star.property_keys(spark, data_dir("sf0.001"))
    assert keys.count() == keys.select("property_key").distinct().count()
    assert keys.where(F.length("property_key") != 64).count() == 0
    a = spark.createDataFrame([(1, 12), (11, 2)], "x bigint, y bigint")
    assert a.select(state_key(["x", "y"])).distinct().count() == 2
    assert a.select(F.sha2(F.concat(F.col("x").cast("string"), F.col("y").cast("string")), 256)).distinct().count() == 1


def test_as_of_lookup_gives_one_valid_version_per_property(spark):
    d = data_dir("sf0.001")
    got = star.dimension_as_of(spark, d)
    key = ["listing_type", "id", "latitude", "longitude"]
    assert got.count() == got.select(*key).distinct().count() > 0
    full = star.dimension_through_runs(read_table(spark, d, "sale_listings"), "FOR SALE")
    t = star.AS_OF
    want = sorted(r["property_dim_id"] for r in full.collect()
                  if r["effective_start_date"] <= t < r["effective_end_date"])
    assert sorted(r["property_dim_id"] for r in got.where(F.col("listing_type") == "FOR SALE").collect()) == want


def test_percentiles_of_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", rng.uniform(-1e9, 1e9)) for _ in range(40000)] + [("hot", 7.5)] * 20000
    rows += [("cold", float(i)) for i in range(-3, 4)] + [(None, 0.25), (None, 0.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q9": 0.9}).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for g in ("hot", "cold", None):
        vals = np.array([v for k, v in rows if k == g])
        for name, p in (("q1", 25), ("med", 50), ("q9", 90)):
            assert got[g][name] == pytest.approx(np.percentile(vals, p), rel=1e-12)


def test_replay_takes_up_days_that_arrive_later(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "sale_listings")
    some = raw.where("ingestion_timestamp < '2024-07-01'")
    star.replay_dimension(spark, some, "FOR SALE", str(tmp_path / "grown"))
    grown = star.replay_dimension(spark, raw, "FOR SALE", str(tmp_path / "grown"))
    fresh = star.replay_dimension(spark, raw, "FOR SALE", str(tmp_path / "fresh"))
    assert sorted(map(repr, grown.collect())) == sorted(map(repr, fresh.collect()))
    assert some.count() < raw.count()


def test_a_table_with_a_renamed_column_is_refused(spark, tmp_path):
    counties = read_table(spark, data_dir("sf0.001"), "counties")
    counties.withColumnRenamed("state_abbr", "state").write.parquet(str(tmp_path / "counties.parquet"))
    with pytest.raises(ValueError, match="state_abbr"):
        read_table(spark, str(tmp_path), "counties")
