"""Deliveries of delimited files, and reports checked against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics

from builders import listing_row, listings_df
from conftest import data_dir
from pyspark.sql import functions as F
from homemart.plans.comparables import comparables_of
from homemart.plans.history import listing_exposure_of, repeat_index_of
from homemart.plans.listings import FOR_SALE
from homemart.plans.market import inventory_of
from homemart.sources.delimited import DELIMITED_FORMAT, column_counts, load_delivery
from homemart.sources.tables import OFFENSE_TYPES, read_table


def test_delivered_files_load_as_they_were_or_are_refused(spark, tmp_path):
    odd = ["", None, " a ", 'say "so"', "a,b", "line\nbreak", "back\\slash", "é ", "\\", '"', "'", "\ttab"]
    types = spark.createDataFrame([(t, "x", t, None, "") for t in odd + odd[:3]], OFFENSE_TYPES)
    files, given = [], {"offense_types": types, "fin_gdp": read_table(spark, data_dir("odd"), "fin_gdp"),
                        "crime_incidents": read_table(spark, data_dir("odd"), "crime_incidents")}
    for name, table in given.items():
        first, second, *others = table.columns
        for kind, header in (("right", table.columns), ("exchanged", [second, first, *others])):
            path = str(tmp_path / f"{name}_{kind}")
            table.toDF(*header).write.options(**DELIMITED_FORMAT).option("quoteAll", True).csv(path)
            files.append((name, path))
    unfit = tmp_path / "unfit.csv"
    unfit.write_text("county_id,county_name,year,gdp\n1,Made-up,2020,5.00\n1,Made-up,soon,5.00\n")
    delivery = load_delivery(spark, files, str(tmp_path / "loaded"))
    for name, table in given.items():
        assert sorted(map(str, delivery.tables[name].collect())) == sorted(map(str, table.collect()))
    assert {r["path"] for r in delivery.refused.collect()} == {p for _, p in files if p.endswith("exchanged")}
    counts = {r["column"]: tuple(r)[1:] for r in column_counts(delivery.tables["offense_types"]).collect()}
    assert counts["offense_code"] == (15, 2, 2, 11) and counts["offense_group"] == (15, 0, 15, 1)
    gdp = load_delivery(spark, [("fin_gdp", str(unfit))], str(tmp_path / "second")).tables["fin_gdp"]
    assert gdp.count() == 1
    assert spark.read.parquet(str(tmp_path / "second" / "unfit_lines" / "fin_gdp")).count() == 1


def test_exposure_counts_each_day_once(spark):
    draw, first = random.Random(2), dt.datetime(2025, 1, 1)
    rows, want = [], {}
    for i in range(40):
        spans = [(draw.randrange(60), draw.choice([None, draw.randrange(70)])) for _ in range(draw.randrange(1, 6))]
        day = [[None if d is None else first + dt.timedelta(days=d) for d in s] for s in spans]
        history = {f"2024-01-{n + 1:02}": {"listedDate": a.isoformat() + "Z", "removedDate": b and b.isoformat() + "Z"}
                   for n, (a, b) in enumerate(day[1:])}
        rows.append(listing_row(FOR_SALE, id=str(i), listed_date=day[0][0], removed_date=day[0][1],
                                last_seen_date=first + dt.timedelta(days=50), history=json.dumps(history)))
        days = {d for a, b in spans for d in range(a, 50 if b is None else b)}
        if days:
            want[str(i)] = (len(days), sum(d - 1 not in days for d in days), min(days), max(days))
    got = listing_exposure_of(listings_df(spark, FOR_SALE, rows).withColumn("market", F.lit(FOR_SALE))).collect()
    assert {r["id"]: (r["days_exposed"], r["spells"], (r["first_day"] - first.date()).days, (r["last_day"] - first.date()).days)
            for r in got} == want


def test_repeat_index_follows_homes_and_not_their_mix(spark):
    level = {2020: 0.8, 2022: 0.9, 2024: 1.0, 2025: 1.1}
    rows = [("M", str(h), 1, dt.date(y, 3, 1), 1000.0 * (h + 1) * level[y])
            for h, years in enumerate([(2020, 2024), (2022, 2025), (2024, 2025), (2020, 2022)]) for y in years]
    rows += [("M", "apart", 1, dt.date(y, 1, 1), 5.0) for y in (1990, 1991)] + [("M", "once", 1, dt.date(2023, 1, 1), 5.0)]
    got = {r["year"]: r["price_index"] for r in repeat_index_of(spark.createDataFrame(
        rows, "market string, id string, county_id int, event_date date, price double")).collect()}
    assert set(got) == {1990, 1991, *level} and got[1990] is None and got[1991] is None
    assert all(math.isclose(got[y], 100 * v) for y, v in level.items())


def test_comparables_match_pairwise_distances(spark):
    """Made-up homes: a tower with many flats, a street, both sides of the date line, a pole, and rows left out."""
    draw = random.Random(4)
    places = ([(33.0, -96.7)] * 60 + [(33.0 + draw.uniform(-.04, .04), -96.7 + draw.uniform(-.04, .04)) for _ in range(80)]
              + [(-17.0, 179.995), (-17.0, -179.995), (89.995, 10.0), (89.995, -170.0), (0.0, 0.0), (0.0, 0.001), (None, 5.0)])
    rows = [(str(i), draw.choice(["Condo", "", None]) if i < 140 else "Land", lat, lon, float(draw.randrange(1, 9)), 2,
             "active" if i % 50 == 7 else "Active") for i, (lat, lon) in enumerate(places)]
    kept = [r for r in rows if r[6] == "Active" and r[2:4] != (0.0, 0.0)]

    def km(a, b):
        if None in (a[2], b[2]):
            return math.inf
        (p, q), (r, s) = [map(math.radians, home[2:4]) for home in (a, b)]
        half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half))

    want = {}
    for home in kept:
        near = [o[4] / 2 for o in kept if o is not home and o[1] == home[1] and km(home, o) <= 2]
        want[home[0]] = (len(near), statistics.median(near) if near else None)
    schema = "id string, property_type string, latitude double, longitude double, price double, square_footage int, status string"
    got = comparables_of(spark.createDataFrame(rows, schema)).collect()
    assert {r["id"]: (r["comparables"], r["median_price_per_sqft"]) for r in got} == want and len(got) == len(want)
    assert want["140"][0] == want["142"][0] == 1 and want["146"][0] == 0


def test_crowded_comparables_are_not_paired_up(spark, monkeypatch):
    """Made-up homes close together: each finds all others, and no join brings the pairs of them together."""
    monkeypatch.setattr("homemart.plans.comparables.TILED_FROM", 100)
    homes = spark.range(600).selectExpr("string(id) id", "'Condo' property_type", "33 + id * 1e-5 latitude", "-96.7D longitude",
                                        "double(id + 1) price", "1 square_footage", "'Active' status")
    found = comparables_of(homes)
    assert {(r["comparables"], r["median_price_per_sqft"]) for r in found.collect()} == {(599, 300.0), (599, 301.0)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_daily_inventory_matches_a_count_day_by_day(spark):
    draw, first, last = random.Random(5), dt.date(2025, 1, 1), dt.date(2025, 2, 9)
    rows = []
    for _ in range(200):
        start = dt.datetime(2024, 12, 20, draw.randrange(24)) + dt.timedelta(days=draw.randrange(70))
        end = draw.choice([None, start + dt.timedelta(days=draw.randrange(-2, 30))])
        rows.append((FOR_SALE, draw.choice([1, 4]), draw.choice([None, 0.0, -5.0, 100.0, 100.0, 100.25, draw.uniform(1, 1e6)]),
                     draw.choice([start, start, None]), end, draw.choice([None, start + dt.timedelta(days=9)])))
    want = {}
    for county in (1, 4):
        for day in (first + dt.timedelta(days=d) for d in range((last - first).days + 1)):
            active = [r[2] for r in rows if r[1] == county and r[3] and (r[4] or r[5])
                      and r[3].date() <= day < (r[4] or r[5]).date()]
            if active:
                prices = [p for p in active if p and p > 0]
                want[county, day] = (len(active), statistics.median(prices) if prices else None)
    schema = ("market string, county_id int, price double, listed_date timestamp_ntz, removed_date timestamp_ntz, "
              "last_seen_date timestamp_ntz")
    got = inventory_of(spark.createDataFrame(rows, schema), first, last).collect()
    assert {(r["county_id"], r["day"]): (r["active"], r["median_price"]) for r in got} == want and len(got) == len(want)
