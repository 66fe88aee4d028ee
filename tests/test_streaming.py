"""Streaming jobs give the same result as applying pages one by one in fetch order,
however pages fall into micro-batches, and survive a restart."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
from builders import doc, listing_row, listings_df, page, pages_df
from pyspark.sql import functions as F

from homemart.plans.ingest import flattened, merge_rent, merge_sale
from homemart.plans.listings import FOR_SALE, RENT, combine_markets
from homemart.sources.tables import LISTING_PAGES, RENT_LISTINGS, SALE_LISTINGS
from homemart.streaming import pages as page_stream

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
                "timestamp_ntz": pa.timestamp("us")}


def _write(path, schema, rows):
    fields = [(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields]
    cols = {name: [r[i] for r in rows] for i, (name, _) in enumerate(fields)}
    pq.write_table(pa.table(cols, schema=pa.schema(fields)), path)


def _day(n):
    return dt.datetime(2025, 1, n, 7, 0, 0)


def _fp(price):
    return hashlib.md5(f"|Active|{price}|10|2025-01-11T08:30:00.250Z".encode()).hexdigest()


def _landing(folder):
    """Three landed files; the rent page fetched on day 8 lands last (a late landing)."""
    p1 = page(1, "sale_active", [doc(id="A", price=100), doc(id="B", price=200)], _day(5))
    p2 = page(2, "rent_active", [doc(id="R1", price=1000), doc(id="R2", price=1500)], _day(6))
    p3 = page(3, "sale_active", [doc(id="A", price=90)], _day(10))
    p5 = page(5, "rent_active", [doc(id="R1", price=1000)], _day(12))
    p6 = page(6, "sale_inactive", None, _day(11), status=503, body='{"error": "upstream unavailable"}')
    p4 = page(4, "rent_active", [doc(id="R1", price=1100), doc(id="R3", price=900)], _day(8))
    p7 = page(7, "rent_inactive", [], _day(9))
    files = [[p1, p2], [p3, p5, p6], [p4, p7, p2]]
    for i, rows in enumerate(files):
        _write(os.path.join(folder, f"listing_pages-{i + 1}.parquet"), LISTING_PAGES, rows)
    sale = [listing_row("FOR SALE", id="A", price=50.0), listing_row("FOR SALE", id="C", price=70.0)]
    rent = [listing_row("RENT", id="R2", price=1500.0, hash_value=_fp(1500)),
            listing_row("RENT", id="R3", price=800.0, hash_value="old")]
    _write(os.path.join(folder, "sale_listings.parquet"), SALE_LISTINGS,
           [tuple(r[f.name] for f in SALE_LISTINGS.fields) for r in sale])
    _write(os.path.join(folder, "rent_listings.parquet"), RENT_LISTINGS,
           [tuple(r[f.name] for f in RENT_LISTINGS.fields) for r in rent])
    return [p for rows in files for p in rows]


def _page_by_page(spark, folder, pages):
    sale = spark.read.schema(SALE_LISTINGS).parquet(os.path.join(folder, "sale_listings.parquet"))
    rent = spark.read.schema(RENT_LISTINGS).parquet(os.path.join(folder, "rent_listings.parquet"))
    seen = {}
    for p in pages:
        seen.setdefault(p[0], p)
    for p in sorted(seen.values(), key=lambda p: (p[5], p[0])):
        flat = flattened(pages_df(spark, [p]))
        if p[1].startswith("sale"):
            sale = spark.createDataFrame(merge_sale(flat, sale, p[5]).collect(), SALE_LISTINGS)
        else:
            rent = spark.createDataFrame(merge_rent(flat, rent, p[5]).collect(), RENT_LISTINGS)
    both = combine_markets(sale, rent)
    return sorted(tuple(r) for r in both.select("market", "id", "price", "status", "last_seen_date", "hash_value",
                                                 "days_on_market", "ingestion_timestamp").collect())


def test_stream_ingest_matches_page_by_page(spark, tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    pages = _landing(folder)
    want = _page_by_page(spark, folder, pages)
    out = str(tmp_path / "state")
    got = sorted(tuple(r) for r in page_stream.stream_page_ingest(spark, folder, out, max_files_per_trigger=1).collect())
    assert got == want
    r1 = [r for r in got if r[1] == "R1"]
    assert r1[0][2] == 1000.0 and r1[0][7] == _day(12)
    assert [r for r in got if r[1] == "R2"][0][7] == dt.datetime(2025, 1, 1)
    # The second file sends R1 unchanged; the late page of the third puts another price before that.
    written = spark.read.parquet(os.path.join(out, "listings")).select("batch_id", "id").collect()
    assert sorted(map(tuple, written))[-3:] == [(1, "A"), (2, "R1"), (2, "R3")]
    restarted = sorted(tuple(r) for r in page_stream.stream_page_ingest(spark, folder, out).collect())
    assert restarted == want
    one_batch = sorted(tuple(r) for r in page_stream.stream_page_ingest(spark, folder, str(tmp_path / "b")).collect())
    assert one_batch == want


def test_stream_reports_do_not_depend_on_batches(spark, tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    _landing(folder)
    for files in (None, 1):  # all files in one batch, then one by one, the second time from a stored state
        for _ in range(2):
            alerts = page_stream.stream_price_drop_alerts(spark, folder, str(tmp_path / f"a{files}"), files).collect()
            assert sorted(map(tuple, alerts)) == [("FOR SALE", "A", 3, 0, 100.0, 90.0), ("RENT", "R1", 5, 0, 1100.0, 1000.0)]
            states = page_stream.stream_dedup_documents(spark, folder, str(tmp_path / f"d{files}"), files).collect()
            assert sorted((r["id"], r["page_id"]) for r in states) == [
                ("A", 1), ("A", 3), ("B", 1), ("R1", 2), ("R1", 4), ("R2", 2), ("R3", 4)]
    activity = {(r["feed"], r["city"]): r for r in
                page_stream.stream_city_activity(spark, folder, str(tmp_path / "c")).collect()}
    rent = activity[("rent_active", "Plano")]
    assert (rent["pages"], rent["usable_pages"], rent["documents"], rent["errors"]) == (3, 3, 5, 0)
    assert activity[("sale_inactive", "Plano")]["errors"] == 1


def test_tables_of_part_files_stream_like_single_files(spark, tmp_path):
    landed = pages_df(spark, [page(i, "sale_active", [doc(id=f"L{i}", price=100 + i)], _day(i)) for i in range(1, 7)])
    landed.coalesce(1).write.parquet(str(tmp_path / "one" / "part"))
    single = next((tmp_path / "one" / "part").glob("part-*.parquet"))
    (tmp_path / "file").mkdir()
    pq.write_table(pq.read_table(single), tmp_path / "file" / "listing_pages.parquet")
    landed.repartition(3).write.parquet(str(tmp_path / "folder" / "listing_pages.parquet"))
    results = [sorted(map(tuple, page_stream.stream_city_activity(spark, str(tmp_path / kind)).collect())) for kind in ("file", "folder")]
    assert results[0] and results[0] == results[1]


def test_late_pages_correct_what_earlier_batches_stored(spark, tmp_path):
    """The newest page lands first; each later landing belongs before it."""
    folder, out = tmp_path / "landing", str(tmp_path / "out")
    folder.mkdir()
    landings = [(3, 80, _day(9)), (1, 100, _day(3)), (2, 80, _day(6))]
    want = [([], [3]), ([(3, 100.0)], [1, 3]), ([(2, 100.0)], [1, 2])]
    for (page_id, price, fetched_at), (alerts, states) in zip(landings, want):
        _write(str(folder / f"listing_pages-{page_id}.parquet"), LISTING_PAGES,
               [page(page_id, "sale_active", [doc(id="A", price=price)], fetched_at)])
        got = page_stream.stream_price_drop_alerts(spark, str(folder), f"{out}/alerts").collect()
        assert [(r["page_id"], r["old_price"]) for r in got] == alerts
        got = page_stream.stream_dedup_documents(spark, str(folder), f"{out}/states").collect()
        assert sorted(r["page_id"] for r in got) == states


def test_tables_after_all_batches_group_what_was_written_once(spark):
    initial = listings_df(spark, FOR_SALE, [listing_row(FOR_SALE, id=i, price=1.0) for i in ("A", "B", "B", None, None, "")])
    later = listings_df(spark, FOR_SALE, [listing_row(FOR_SALE, id=i, price=p) for i, p in (("A", 2.0), ("A", 3.0), ("C", 2.0))])
    none = listings_df(spark, RENT, [])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    written = combine_markets(later, none).withColumn("batch_id", F.col("price").cast("int"))
    rows = page_stream.newest_rows(combine_markets(initial, none), written.mapInArrow(counted, written.schema)).collect()
    assert sorted((str(r["id"]), r["price"]) for r in rows) == [
        ("", 1.0), ("A", 3.0), ("B", 1.0), ("B", 1.0), ("C", 2.0), ("None", 1.0), ("None", 1.0)]
    assert read.value <= 2 * 3
