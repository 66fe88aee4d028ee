"""Requests, schema drift, level shifts, dependencies, fixed effects and survival curves against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from builders import page, pages_df
from pyspark.sql import functions as F

from homemart.operators.effects import two_way_effects
from homemart.plans.breaks import segments
from homemart.plans.dependencies import _counter, _judged, dependencies
from homemart.plans.drift import schema_drift
from homemart.plans.market import share_remaining
from homemart.sources.documents import classify_pages

T0 = dt.datetime(2025, 1, 12)


def test_schema_drift_of_documents(spark):
    month = [dt.datetime(2025, m, 3) for m in range(1, 7)]
    pages = pages_df(spark, [
        page(1, "a", [{"id": 1, "hoa": {"fee": 2.0}, "history": {"2024-01-01": {"price": 1}, "2024-02-01": {"price": None}}}, {"id": None}, 7], month[0]),
        page(2, "a", [{"id": "x", "hoa": None, "new": [{"inner": 1}]}], month[3]), page(2, "a", [{"id": "x", "hoa": None, "new": [{"inner": 1}]}], month[3]),
        page(3, "a", [], month[4]), page(4, "a", None, month[4], body='[{"id": NaN}]'), page(5, "a", [{"id": "y"}], month[4], status=500),
        page(6, "b", [{"id": True}], month[3])])
    first, second = dt.date(2025, 1, 1), dt.date(2025, 4, 1)
    assert {tuple(r) for r in schema_drift(pages).collect()} == {
        ("a", first, "id", 2, "null,number", None, "FIRST"), ("a", first, "hoa", 1, "object", None, "FIRST"), ("a", first, "hoa.fee", 1, "number", None, "FIRST"),
        ("a", first, "history", 1, "object", None, "FIRST"), ("a", first, "history.*", 1, "object", None, "FIRST"),
        ("a", first, "history.*.price", 1, "null,number", None, "FIRST"), ("a", second, "id", 1, "text", "null,number", "RETYPED"),
        ("a", second, "hoa", 1, "null", "object", "RETYPED"), ("a", second, "hoa.fee", 0, None, "number", "GONE"), ("a", second, "new", 1, "array", None, "NEW"),
        ("a", second, "history", 0, None, "object", "GONE"), ("a", second, "history.*", 0, None, "object", "GONE"),
        ("a", second, "history.*.price", 0, None, "null,number", "GONE"), ("b", second, "id", 1, "boolean", None, "FIRST")}


@pytest.mark.parametrize("seed", range(6))
def test_segments_equal_exhaustive_search(seed):
    rng = random.Random(seed)
    values = [float(rng.choice([0, 0, 10]) + rng.randrange(4)) if seed else 5.0 for _ in range(13)]
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / 12 / 2
    ways = []
    for k in range(4):
        for cuts in combinations(range(3, 11), k):
            edges = (0, *cuts, 13)
            if min(b - a for a, b in zip(edges, edges[1:])) >= 3:
                spread = sum(sum((v - np.mean(values[a:b])) ** 2 for v in values[a:b]) for a, b in zip(edges, edges[1:]))
                ways.append((round(spread + 2 * math.log(13) * noise * (k + 1), 9), k, edges))
    edges = min(ways)[2]
    assert segments(values) == list(zip(edges, edges[1:]))
    assert segments(values[:5]) == [(0, 5)]


def test_dependencies_by_brute_force(spark):
    rng = random.Random(7)
    columns = ["zip", "city", "state", "kind", "agent", "office"]
    rows = []
    for _ in range(400):
        zip_code, agent = rng.randrange(20), rng.randrange(12)
        rows.append((str(zip_code), None if zip_code % 5 == 0 else f"c{zip_code // 3}", "TX" if rng.random() < 0.99 else "OK", rng.choice("xyz"), f"a{agent}",
                     f"o{agent + zip_code if rng.random() < 0.98 else 0}"))
    wanted = {}
    for size in range(3):
        for chosen in combinations(sorted(columns), size):
            for dependent in set(columns) - set(chosen):
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[columns.index(c)] for c in chosen)][row[columns.index(dependent)]] += 1
                checked, breaking = len(rows) - len(groups), sum(sum(g.values()) - max(g.values()) for g in groups.values())
                smaller = any(set(c.split(",")) - {""} <= set(chosen) and d == dependent for c, d in wanted if c != ",".join(chosen))
                if checked and breaking <= 0.05 * checked and not smaller:
                    wanted[",".join(chosen), dependent] = (checked, breaking, breaking / checked)
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in dependencies(table, columns).collect()} == wanted
    assert ("zip", "city") in wanted and ("agent,zip", "office") in wanted
    assert dependencies(table.limit(0), columns).count() == 0


def test_rules_over_rare_and_common_values(spark):
    rng = random.Random(3)
    rows = [(str(i // 3), None if rng.random() < 0.4 else str(rng.randrange(900)), rng.choice("xyz"), str(i // 3 % 400) if i % 7 else "none") for i in range(3000)]
    rules = [(givens, c) for size in range(4) for givens in combinations(range(4), size) for c in range(4) if c not in givens]
    wanted = {}
    for i, (givens, dependent) in enumerate(rules):
        groups = defaultdict(Counter)
        for row in rows:
            groups[tuple(row[c] for c in givens)][row[dependent]] += 1
        wanted[i] = (len(groups), sum(max(g.values()) for g in groups.values()))
    table = spark.createDataFrame(rows, "a string, b string, c string, d string").repartition(3)
    assert _judged(table, len(rows), table.columns, rules) == wanted


def test_whole_groups_leave_a_task_as_one_count_per_rule():
    codes = np.stack([np.arange(5000) // 2, np.arange(5000), np.arange(5000) % 2], axis=1)
    batch = pa.record_batch({"dealt_by": pa.array(np.zeros(5000, np.int32)), "codes": pa.array(codes.tolist())})
    counts = [row for part in _counter([((0,), 1), ((0, 2), 1), ((0,), 2)], [np.array([], np.int64)] * 3)([batch]) for row in part.to_pylist()]
    assert [(r["rule"], r["groups"], r["n"]) for r in counts] == [(0, 2500, 2500), (2, 2500, 2500), (1, 5000, 5000)]


def test_fixed_effects_equal_a_dense_fit(spark):
    rng = np.random.default_rng(8)
    n = 600
    city, month = rng.integers(0, 25, n), rng.integers(0, 9, n)
    size, rooms = rng.normal(7, 1, n), rng.integers(1, 6, n).astype(float)
    rate = city * 3.0 + month  # determined by the groups
    double = 2 * rooms - size  # determined by earlier terms
    price = 0.8 * size - 0.1 * rooms + rng.normal(size=25)[city] + rng.normal(size=9)[month] + rng.normal(0, 0.1, n)
    rows = [(None if c == 0 else str(c), int(m), *map(float, v)) for c, m, *v in zip(city, month, size, rooms, rate, double, price)]
    table = spark.createDataFrame([*rows, ("1", 1, None, 1.0, 1.0, 1.0, 1.0)], "city string, month int, size double, rooms double, rate double, twice double, price double")
    factors, used = two_way_effects(table, "price", ["size", "rooms", "rate", "twice"], "city", "month")
    design = np.column_stack([size, rooms, np.eye(25)[city], np.eye(9)[month]])
    dense = np.linalg.lstsq(design, price, rcond=None)[0]
    assert used == n and factors[:2] == pytest.approx(dense[:2]) and factors[2:] == [None, None]
    assert two_way_effects(table.limit(0), "price", ["size"], "city", "month") == ([None], 0)


def test_share_still_on_the_market(spark):
    rng = random.Random(9)
    day = lambda n: None if n is None else T0 + dt.timedelta(days=n, hours=rng.randrange(12))
    rows = [("S", rng.randrange(2), rng.choice(["Active", "Inactive"]), day(0), day(rng.choice([None, rng.randrange(20)])), day(rng.choice([None, -1, rng.randrange(30)]))) for _ in range(300)]
    groups = defaultdict(list)
    for market, county, status, listed, removed, seen in rows:
        left = status == "Inactive" and removed is not None
        end = removed if left else seen
        if end and (end.date() - listed.date()).days >= 0:
            groups[county].append(((end.date() - listed.date()).days, left))
    wanted = {}
    for county, spans in groups.items():
        share = 1.0
        for days in sorted({d for d, left in spans if left}):
            risk, left = sum(d >= days for d, _ in spans), spans.count((days, True))
            share *= 1 - left / risk
            wanted["S", county, days] = (risk, left, pytest.approx(share))
    table = spark.createDataFrame(rows, "market string, county_id int, status string, listed_date timestamp_ntz, removed_date timestamp_ntz, last_seen_date timestamp_ntz")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in share_remaining(table).select(F.col("*")).collect()} == wanted
