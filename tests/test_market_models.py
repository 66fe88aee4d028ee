"""Linked homes, rolling figures, ingest runs and map tiles against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from builders import listing_row, listings_df
from pyspark.sql import functions as F

from homemart.operators.matching import match_weights
from homemart.plans.homes import _each_once, link_homes
from homemart.plans.listings import combine_markets
from homemart.plans.rolling import monthly_summaries, rolling_summary
from homemart.plans.tiles import tile_tree
from homemart.session import written
from homemart.sources.tables import AUDIT_LOG
from homemart.streaming.runs import ingest_runs

HOMES = ("source string, address string, latitude double, longitude double, property_type string, bedrooms bigint, "
         "square_footage bigint, year_built bigint")


def misspelled(rng, text):
    """A made-up misspelling: one or two letters replaced or dropped, numbers left as they are."""
    for _ in range(rng.randrange(1, 3)):
        at = rng.choice([i for i, c in enumerate(text) if c.isalpha()])
        text = text[:at] + rng.choice(["", "x", text[at] * 2]) + text[at + 1:]
    return text


def test_misspelled_homes_are_linked(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        street = f"{rng.choice(['Oak', 'Elm', 'Basil', 'Heron'])} {rng.choice(['Row', 'Run', 'Hill'])} {rng.choice(['St', 'Dr'])}"
        flat = f", Apt {i}" if i % 3 == 0 else ""  # flats of one building share house number, street and place
        house = 7 if flat else 100 + i
        address = f"{house} {'Tower Way' if flat else street}{flat}, Town, TX 7500{0 if flat else i % 10}"
        place = (33.0, -97.0) if flat else (33 + rng.random() / 5, -97 + rng.random() / 5)
        home = (rng.choice(["Condo", "House"]), rng.randrange(1, 6), 800 if flat else rng.randrange(700, 4000), 1990 if flat else rng.randrange(1900, 2020))
        rows.append((str(i), address, *place, *home))
        rows.append((str(i), misspelled(rng, address), place[0] + 0.0002, place[1] - 0.0002, *home))
    rows += [("none", None, None, None, None, None, None, None), ("nowhere", "", 0.0, 0.0, "Condo", 0, 0, 0)]
    found = [(r["source"], r["home_id"]) for r in link_homes(spark.createDataFrame(rows, HOMES)).collect()]
    pairs = lambda keys: sum(n * (n - 1) // 2 for n in Counter(keys).values())
    right = pairs(found)
    assert len(found) == len(rows)
    assert right >= 0.98 * pairs(home for _, home in found) and right >= 0.95 * pairs(source for source, _ in found)
    assert link_homes(spark.createDataFrame([], HOMES)).count() == 0


def test_crowded_homes_are_compared_without_joins(spark, monkeypatch):
    rng, plans, frames = random.Random(4), {}, {}
    rows = [(str(i), f"{rng.randrange(3)} {rng.choice(['Oak', 'Elm', 'Fir'])} {rng.choice(['Row', 'Run'])} {chr(97 + i % 26)}, TX 75001", 33 + rng.choice([0.001, 0.003]), -97.001,
             "House", rng.randrange(3), rng.choice([None, 0, 900, 950]), rng.choice([None, 0, 1990, 1991])) for i in range(400)]

    def kept(frame, job):
        plans[job], frames[job] = frame._jdf.queryExecution().optimizedPlan().toString(), written(frame, job)
        return frames[job]

    monkeypatch.setattr("homemart.plans.homes.written", kept)
    assert link_homes(spark.createDataFrame(rows, HOMES)).count() == len(rows)
    assert "Join " not in plans["home-pairs"] and plans["home-pairs"].count("levenshtein(") == 1
    found = Counter(map(tuple, frames["home-pairs"].collect()))
    assert max(found.values()) > 1 and Counter(map(tuple, _each_once(frames["home-pairs"]).collect())) == Counter(found.keys())


def test_match_weights_find_the_chances_behind_patterns():
    rng = np.random.default_rng(2)
    matched = rng.random(20000) < 0.3
    levels = np.stack([np.where(matched, rng.random(20000) < m, rng.random(20000) < u) for m, u in ((0.1, 0.8), (0.05, 0.9), (0.2, 0.7))], axis=1)
    patterns, counts = np.unique(levels.astype(int), axis=0, return_counts=True)
    prior, weights = match_weights(patterns, counts, [2, 2, 2])
    assert prior == pytest.approx(math.log(0.3 / 0.7), abs=0.15)
    assert weights[0] == pytest.approx([math.log(0.9 / 0.2), math.log(0.1 / 0.8)], abs=0.25)


def test_rolling_figures_from_added_summaries(spark):
    rng = random.Random(3)
    rows = [dict(county=rng.choice(["Dallas", "Denton", None]), city=rng.choice(["plano ", "PLANO", "Allen", None]), price=rng.choice([None, 0.0, float(rng.randrange(1, 900))]),
                 listing_agent_name=rng.choice([None, "", " ", f" Agent {rng.randrange(60)}"]),
                 ingestion_timestamp=None if i % 50 == 0 else dt.datetime(2023 + rng.randrange(2), rng.choice([1, 2, 3, 11]), 1 + rng.randrange(28)))
            for i in range(900)]
    raw = combine_markets(listings_df(spark, "FOR SALE", [listing_row("FOR SALE", id=str(i), **r) for i, r in enumerate(rows)]),
                          listings_df(spark, "RENT", []))
    parts = [monthly_summaries(raw.where(F.col("id").cast("int") % 3 == k)) for k in range(3)]
    found = {tuple(r)[1:5]: tuple(r)[5:] for r in rolling_summary(parts[0].union(parts[1]).union(parts[2])).collect()}
    groups = {"Dallas": 1, "Denton": 2, None: 4}
    number = lambda t: 12 * t.year + t.month - 1
    latest, wanted = max(number(r["ingestion_timestamp"]) for r in rows if r["ingestion_timestamp"]), defaultdict(list)
    for r in rows:
        if r["ingestion_timestamp"]:
            start, county, city = number(r["ingestion_timestamp"]), groups[r["county"]], r["city"] and r["city"].strip().upper()
            for m in range(start, min(start + 11, latest) + 1):
                for place in (("ALL", None, None), ("COUNTY", county, None), ("CITY", county, city)):
                    wanted[*place, dt.date(m // 12, m % 12 + 1, 1)].append(r)
    assert found.keys() == wanted.keys()
    for key, group in wanted.items():
        n, agents, median = found[key]
        prices = sorted(r["price"] for r in group if r["price"])
        names = {r["listing_agent_name"].strip() for r in group if r["listing_agent_name"]} - {""}
        assert n == len(group) and abs(agents - len(names)) <= 0.05 * len(names)
        assert (median is None) == (not prices)
        if prices:
            assert prices[max(0, math.floor(len(prices) * 0.49 - 1))] <= median <= prices[min(len(prices) - 1, math.ceil(len(prices) * 0.51 + 1))]


def test_runs_do_not_depend_on_order_and_batches(spark, tmp_path):
    rng = random.Random(4)
    start, rows = dt.datetime(2025, 1, 1), []
    for i in range(300):
        at = start + dt.timedelta(minutes=30 * rng.randrange(2000) if i % 3 else 60 * i)  # some exactly an hour apart
        rows.append((f"id{i}", "API", at, rng.choice([None, 0, 500]), rng.choice(["Success", "Failed", "failed"]), None, rng.choice(["A", "a", None]), f"feed{i % 2}"))
    rows += rows[:20]
    rng.shuffle(rows)
    wanted = []
    for feed in ("feed0", "feed1"):
        run = []
        for row in [*sorted({r for r in rows if r[7] == feed}, key=lambda r: r[2]), None]:
            if run and (row is None or row[2] - run[-1][2] >= dt.timedelta(hours=1)):
                wanted.append((feed, run[0][2], run[-1][2], len(run), len({r[6] for r in run} - {None}), sum(r[4] == "Failed" for r in run),
                               sum(r[3] or 0 for r in run if r[4] == "Success")))
                run = []
            run.append(row)
    for k in range(5):
        spark.createDataFrame(rows[k::5], AUDIT_LOG).coalesce(1).write.parquet(str(tmp_path / "in" / f"audit_log-{k}.parquet"))
    found = ingest_runs(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1)
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)
    spark.createDataFrame([("late", "API", start, 1, "Success", None, "B", "feed9")], AUDIT_LOG).write.parquet(str(tmp_path / "in" / "audit_log-9.parquet"))
    assert ingest_runs(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == len(wanted) + 1


def test_tiles_split_where_listings_are_dense(spark):
    rng = random.Random(5)
    points = [("A", rng.gauss(33, 0.2), rng.gauss(-97, 0.2), rng.choice([None, 0.0, float(rng.randrange(1, 99))])) for _ in range(1500)]
    points += [("A", 33.0, -97.0, 5.0)] * 12 + [("B", -84.9, 179.99, 1.0), ("B", 84.9, -180.0, None)]
    wanted = {}

    def split(market, zoom, x, y, inside):
        deeper = len(inside) > 10 and zoom < 22
        prices = [p[3] for p in inside if p[3]]
        wanted[market, zoom, x, y] = (len(inside), deeper, statistics.median(prices) if prices else None)
        parts = defaultdict(list)
        for p in inside if deeper else ():
            lat, size = math.radians(p[1]), 2 ** (zoom + 1)
            parts[math.floor((p[2] + 180) / 360 * size), math.floor((1 - math.asinh(math.tan(lat)) / math.pi) / 2 * size)].append(p)
        for (px, py), part in parts.items():
            split(market, zoom + 1, px, py, part)

    for market in "AB":
        split(market, 0, 0, 0, [p for p in points if p[0] == market])
    found = tile_tree(spark.createDataFrame(points, "market string, latitude double, longitude double, price double"), limit=10)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == wanted
    assert max(zoom for _, zoom, _, _ in wanted) == 22
