"""Runs that rewrite only changed partitions equal full runs and leave all other files alone."""

from __future__ import annotations

import datetime as dt
import os

from compare import diff, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from homemart.plans import partitioned_refresh as P
from homemart.plans import refresh
from homemart.plans.ingest import flattened
from homemart.sources.tables import read_table, table_path

FIRST, SECOND = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)


def test_partitioned_run_equals_the_full_run(spark, tmp_path):
    data = data_dir("sf0.001")
    pages = read_table(spark, data, "listing_pages").where(F.col("fetched_at") >= F.lit(FIRST).cast("timestamp_ntz"))
    first = P.first_state(spark, data, FIRST, 400, str(tmp_path / "first"))
    second, changes = P.refresh_partitions(spark, pages, first, SECOND, 400, str(tmp_path / "second"))

    none = pages.limit(0)
    full = refresh.refresh_star(spark, none, data, FIRST, first_run=True, out_dir=str(tmp_path / "full1"))
    full = refresh.refresh_star(spark, pages, full, SECOND, out_dir=str(tmp_path / "full2"))
    state, audit_log = P.load_state(spark, second)
    names = dict(zip(P.TABLES, ("sale_listings", "rent_listings", "dim_property_sale", "dim_property_rent", "fact_listings")))
    before, _ = P.load_state(spark, first)
    for name, stored in names.items():
        got, want = spark_rows(state[name].read(spark)), spark_rows(spark.read.parquet(table_path(full, stored)))
        assert got == want, f"{name}: {diff(got, want)}"
        change, old = changes[name], spark_rows(before[name].read(spark))
        assert (change.rows_before, change.rows_after) == (len(old), len(got))
        assert change.rows_before - change.rows_gone + change.rows_added == change.rows_after
        kept = [p for p in before[name].folders if p not in change.rewritten]
        assert all(state[name].folders[p] == before[name].folders[p] for p in kept)
        assert not any(str(tmp_path / "second") in state[name].folders[p] for p in kept)
    assert 0 < len(changes["sale_listings"].rewritten) < 400
    assert spark.read.parquet(*audit_log).count() == read_table(spark, full, "audit_log").count()

    again, nothing = P.refresh_partitions(spark, pages, second, SECOND, 400, str(tmp_path / "again"))
    assert all(not c.rewritten and not c.rows_gone and not c.rows_added for c in nothing.values())
    assert sorted(os.listdir(tmp_path / "again")) == ["audit_log", "quarantine", "state"]
    assert P.load_state(spark, again)[0] == state


def test_a_table_is_computed_once_to_be_stored(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    table = spark.range(300).selectExpr("cast(id as string) id").mapInArrow(counted, "id string")
    stored = P.store_partitioned(table, "id", 8, str(tmp_path / "table"))
    assert computed.value == 300 == sum(stored.rows.values()) == stored.read(spark).count()
    assert set(stored.rows) == set(stored.folders) == set(range(8))
    assert P.store_partitioned(table.limit(0), "id", 8, str(tmp_path / "none")).rows == {}


def test_a_run_merges_only_delivered_listings(spark, tmp_path, monkeypatch):
    merged = {}

    def watch(name):
        merge = getattr(P, name)

        def watched(*tables):
            target = tables[1] if name in ("merge_sale", "merge_rent") else tables[0]
            merged.setdefault(name, []).append({r["id"] for r in target.select("id").collect()})
            return merge(*tables)
        monkeypatch.setattr(P, name, watched)

    data = data_dir("sf0.001")
    pages = read_table(spark, data, "listing_pages").where(F.col("fetched_at") >= F.lit(FIRST).cast("timestamp_ntz"))
    first = P.first_state(spark, data, FIRST, 2, str(tmp_path / "first"))
    for name in ("merge_sale", "merge_rent", "apply_versions", "merge_fact"):
        watch(name)
    P.refresh_partitions(spark, pages, first, SECOND, 2, str(tmp_path / "second"))
    delivered = {r["id"] for r in flattened(pages).where("accepted").select("id").collect()}
    assert [len(merged[name]) for name in ("merge_sale", "merge_rent", "apply_versions", "merge_fact")] == [1, 1, 2, 1]
    assert merged["merge_fact"][0] and all(ids <= delivered for targets in merged.values() for ids in targets)


def test_replaced_rows_leave_others_of_their_partition(spark, tmp_path):
    rows = [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4), (None, 4), ("", 5)]
    old = P.store_partitioned(spark.createDataFrame(rows, "id string, n int"), "id", 1, str(tmp_path / "old"))

    def replaced(keys, after, folder):
        ids = spark.createDataFrame([(k,) for k in keys], "id string")
        before = old.read(spark).join(ids, "id", "left_semi")
        new, change = P.replace_changed(old, ids, before, spark.createDataFrame(after, "id string, n int"), "id", 1, str(tmp_path / folder))
        return sorted(map(tuple, new.read(spark).collect()), key=str), (change.rows_gone, change.rows_added, change.rows_after)

    assert replaced("abx", [("a", 1), ("b", None), ("x", 6)], "new") == (
        sorted([("a", 1), ("b", None), ("x", 6), *rows[3:]], key=str), (2, 2, 7))
    assert replaced("ab", rows[:3], "same") == (sorted(rows, key=str), (0, 0, 7))
    assert not (tmp_path / "same").exists()
