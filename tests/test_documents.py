"""Page classification, document validation, flattening and fingerprints."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from builders import doc, page, pages_df
from conftest import data_dir
from pyspark.sql import functions as F

from homemart.plans.ingest import (DEFAULT_RUN_TIME, audit_rows_of, flattened, flattened_classified, ingest_changes, ingest_rent_pages,
                                   ingest_sale_pages, parsed_pages)
from homemart.sources import documents as D
from homemart.sources.tables import read_table

T0 = dt.datetime(2025, 1, 12)


def _flat(spark, feed, docs):
    return {r["position"]: r for r in flattened(pages_df(spark, [page(1, feed, docs, T0)])).collect()}


def test_pages_are_classified(spark):
    rows = [
        page(1, "sale_active", [doc()], T0),
        page(2, "sale_active", [], T0),
        page(3, "sale_active", None, T0, body='[{"id": "P-1", "price'),
        page(4, "sale_active", None, T0, status=503, body='{"error": "upstream unavailable"}'),
        page(1, "sale_active", [doc()], T0),
    ]
    got = {r["page_id"]: (r["outcome"], r["documents"]) for r in D.classify_pages(pages_df(spark, rows)).collect()}
    assert got == {1: ("data", 1), 2: ("exhausted", 0), 3: ("malformed", None), 4: ("error", None)}


def test_sale_truncates_and_rent_keeps_fractions(spark):
    d = doc(price=400000.7)
    sale = _flat(spark, "sale_active", [d])[0]
    rent = _flat(spark, "rent_active", [d])[0]
    assert (sale["bathrooms"], sale["hoa_fee"], sale["price"]) == (2.0, 40.0, 400000.0)
    assert (rent["bathrooms"], rent["hoa_fee"], rent["price"]) == (2.5, 40.75, 400000.7)
    assert sale["listing_office_website"] is None and rent["listing_office_website"] == "https://example.com/o"


def test_missing_and_null_are_kept_apart(spark):
    docs = [doc(bedrooms=...), doc(mlsName=None), doc(history=...), doc(history=None), doc(county=...)]
    got = _flat(spark, "sale_active", docs)
    assert got[0]["accepted"] and got[0]["bedrooms"] == 0
    assert got[1]["accepted"] and got[1]["mls_name"] is None
    assert got[2]["history"] == "{}"
    assert got[3]["history"] == "null"
    assert got[4]["county"] == ""


def test_null_sentinel_becomes_null(spark):
    r = _flat(spark, "sale_active", [doc(addressLine2="Null", removedDate="Null")])[0]
    assert r["accepted"] and r["address_line2"] is None and r["removed_date"] is None
    assert r["last_seen_date"] == dt.datetime(2025, 1, 11, 8, 30, 0, 250000)


def test_rejection_names_the_first_failing_field(spark):
    docs = [
        doc(bedrooms=None), doc(bedrooms="3+"), doc(price="Call for price"),
        doc(bedrooms=None, price="Call for price"), doc(listingAgent=None), doc(id=...), doc(id=""),
        doc(lastSeenDate="last week"), doc(hoa=None),
    ]
    got = _flat(spark, "sale_active", docs)
    reasons = [got[i]["reason"] for i in range(len(docs))]
    assert reasons == ["bedrooms:null", "bedrooms:not numeric", "price:not numeric", "bedrooms:null",
                       "listingAgent:null object", "id:missing id", "id:missing id", "lastSeenDate:bad date",
                       "hoa:null object"]
    assert not any(got[i]["accepted"] for i in range(len(docs)))
    assert got[1]["bedrooms"] is None and got[7]["last_seen_date"] is None


def test_sparse_area_feed_reads_null_area_as_zero(spark):
    inactive = _flat(spark, "rent_inactive", [doc(squareFootage=None)])[0]
    active = _flat(spark, "rent_active", [doc(squareFootage=None)])[0]
    assert inactive["accepted"] and inactive["square_footage"] == 0
    assert active["reason"] == "squareFootage:null"


def _md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_fingerprint_uses_values_as_sent(spark):
    docs = [doc(), doc(price=2200.0), doc(price=12500000.0), doc(status=None), doc(status=...),
            doc(listingAgent={"name": "Agent-2"}), doc(listing_agent_name="Agent-3"), doc(status="1.50, 2: -3")]
    got = _flat(spark, "rent_active", docs)
    tail = "|10|2025-01-11T08:30:00.250Z"
    want = ["|Active|400000", "|Active|2200.0", "|Active|12500000.0", "|None|400000", "||400000", "|Active|400000",
            "Agent-3|Active|400000", "|1.50, 2: -3|400000"]
    assert [got[i]["hash_value"] for i in range(len(docs))] == [_md5(w + tail) for w in want]


def test_numbers_keep_their_spelling(spark):
    spellings = ["2200.50", "1.25E7", "-0.10", "7e2", "100000000000000000000.0"]
    body = "[" + ", ".join('{"id": "A\\"1", "price": %s, "zipCode": %s, "history": {"2025-01-01": {"price": %s}}}' % (n, n, n)
                           for n in spellings) + "]"
    rows = flattened(pages_df(spark, [page(1, "rent_active", None, T0, body=body)])).orderBy("position").collect()
    assert [r["hash_value"] for r in rows] == [_md5(f"||{n}||") for n in spellings]
    assert [r["zip_code"] for r in rows] == spellings
    assert [r["price"] for r in rows] == [float(n) for n in spellings]
    assert [r["history"] for r in rows] == ['{"2025-01-01":{"price":%s}}' % n for n in spellings]
    assert {r["id"] for r in rows} == {'A"1'} and json.loads(rows[0]["doc"])["price"] == 2200.5


def test_every_document_is_accepted_or_rejected(spark):
    d = data_dir("sf0.01")
    pages = read_table(spark, d, "listing_pages")
    usable_docs = (D.classify_pages(pages).where(F.col("outcome").isin("data", "exhausted"))
                   .agg(F.sum("documents")).first()[0])
    flat = flattened(pages)
    assert flat.count() == usable_docs
    assert flat.where(F.col("accepted") == F.col("reason").isNotNull()).count() == 0


def test_page_mode_rejects_the_whole_page(spark):
    rows = [page(1, "sale_active", [doc(id="A"), doc(id="B", bedrooms=None), doc(id="C")], T0),
            page(2, "sale_active", [doc(id="D")], T0)]
    got = {(r["page_id"], r["position"]): (r["accepted"], r["reason"])
           for r in flattened(pages_df(spark, rows), on_error="page").collect()}
    assert got == {(1, 0): (False, "page:bedrooms:null"), (1, 1): (False, "bedrooms:null"),
                   (1, 2): (False, "page:bedrooms:null"), (2, 0): (True, None)}


def test_ingest_changes_agree_with_the_ingest_run(spark, tmp_path):
    d = data_dir("sf0.01")
    changes = {(r["market"], r["id"]): r["change"] for r in ingest_changes(spark, d).collect()}
    written = set()
    for market, job in (("FOR SALE", ingest_sale_pages), ("RENT", ingest_rent_pages)):
        table = job(spark, d, out_dir=str(tmp_path / market.replace(" ", "_")))
        written |= {(market, r["id"]) for r in table.where(F.col("ingestion_timestamp") == DEFAULT_RUN_TIME)
                    .select("id").distinct().collect()}
    assert {k for k, v in changes.items() if v in ("insert", "update")} == written


def test_history_text_is_kept_as_sent(spark):
    # Made-up history objects: non-ASCII text, marks inside quoted text, an escaped quote, numbers of any form.
    texts = ['{"2025-01-01": {"event": "Sale Listing", "price": 400000, "removedDate": null}}',
             '{"2024-02-26": {"event": "Café, \\"new\\": 1,2", "price": 12500000.50, "daysOnMarket": 90}}', "{}"]
    body = "[" + ", ".join('{"id": "A", "history": %s}' % t for t in texts) + "]"
    rows = flattened(pages_df(spark, [page(1, "rent_active", None, T0, body=body)])).orderBy("position") \
        .select(D.spaced_json(F.col("history")).alias("t")).collect()
    assert [r["t"] for r in rows] == texts


def test_audit_ids_are_stable_per_page(spark):
    rows = [page(1, "sale_active", [doc()], T0), page(2, "sale_active", [], T0)]
    first = {r["page_id"]: r["ingestion_id"] for r in audit_rows_of(D.classify_pages(pages_df(spark, rows)), T0).collect()}
    again = {r["page_id"]: r["ingestion_id"] for r in audit_rows_of(D.classify_pages(pages_df(spark, rows[::-1])),
                                                                     T0).collect()}
    assert first == again and first[1] != first[2] and all(len(v) == 36 for v in first.values())


def test_numbers_and_dates_must_be_written_as_such(spark):
    found = _flat(spark, "sale_active", [doc(id="A", price="12d"), doc(id="B", removedDate=""), doc(id="C", price="1.5e3")])
    assert [found[i]["reason"] for i in range(3)] == ["price:not numeric", "removedDate:bad date", None]


def test_bodies_must_be_one_valid_json_array(spark):
    # Made-up bodies that look like listing pages but are not JSON.
    broken = ['[{"id":"a","listedDate": 2024-01-01}]', '[{"id":"a","price": 007}]', '[{"id":"a","price": 1.2.3}]',
              '[{"id":"a"}] trailing', '[{"id":"a"}]]', '[{"id":"a"}],[]', "[{'id':'a'}]", '[{"id":"a","price": NaN}]', '[{"id":"a"},]',
              '{"id":"a"}', '"[]"', "null", "", '[{"id":"a"}', '[{"id":"a"}]}', '[{"id":"a","price": -}]', '[{"id":"a","price": 1.}]']
    valid = [' [ ] ', '[{"id":"a","price":-0.50E+2 ,"x":[1,2]}]\n', '[{"id":"7 [,] 007","n":{"k":0}}, {"id":"b"}]', '[1, "text", null, [2]]']
    rows = [page(i, "sale_active", None, T0, body=text) for i, text in enumerate(broken + valid)]
    got = {r["page_id"]: (r["outcome"], r["documents"]) for r in D.classify_pages(pages_df(spark, rows)).collect()}
    assert [got[i] for i in range(len(broken))] == [("malformed", None)] * len(broken)
    assert [got[i][1] for i in range(len(broken), len(rows))] == [len(json.loads(text)) for text in valid]


def test_repeated_pages_survive_another_file_split(spark, tmp_path):
    rows = [page(i % 40, "sale_active", [doc(id=f"P-{i % 40}")], T0) for i in range(60)]
    pages_df(spark, rows).repartition(7).write.parquet(str(tmp_path / "pages"))
    for size in ("1k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        pages = D.distinct_pages(spark.read.parquet(str(tmp_path / "pages")))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128k" if size == "1k" else "128m")  # executors left or joined since
        assert sorted(r["page_id"] for r in pages.select("page_id").collect()) == list(range(40))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_pages_are_parsed_once_for_summary_and_documents(spark):
    # Made up for the test: a page cut off in the middle, a failed request and a feed nobody knows.
    pages = pages_df(spark, [
        page(1, "sale_active", [doc(), doc(id=None), doc(id="P-2")], T0),
        page(2, "rent_active", [], T0),
        page(3, "sale_active", None, T0, body='[{"id": "P-1", "price'),
        page(4, "rent_inactive", None, T0, status=503, body='{"error": "upstream unavailable"}'),
        page(5, "unknown_feed", [doc(), doc()], T0)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    once = D.classify_pages(pages.mapInArrow(counted, pages.schema), distinct=False)
    rows, summary, flat = parsed_pages(once)
    try:
        got = sorted(map(str, summary.collect())), sorted(map(str, flat.collect()))
    finally:
        rows.unpersist()
    assert read.value == 5
    classified = D.classify_pages(pages, distinct=False)
    assert (summary.columns, flat.columns) == (D.page_summary(classified).columns, flattened_classified(classified).columns)
    assert got == (sorted(map(str, D.page_summary(classified).collect())), sorted(map(str, flattened_classified(classified).collect())))
