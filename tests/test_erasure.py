"""An agent's data disappears from pages and tables, and nothing else changes."""

from __future__ import annotations

import datetime as dt
import json

from builders import doc, listing_row, listings_df, page, pages_df

from homemart.plans.erasure import erase_agent, erase_from_pages, without_agent
from homemart.sources.tables import AUDIT_LOG, read_table

# An invented agent and made-up contact details.
AGENT = {"name": " José Ünal ", "phone": "555", "email": None, "website": "https://x"}


def test_only_the_agents_values_change():
    other = '{"id": "b", "price": 2200.50, "listingAgent": {"name": "Else", "phone": "1"}, "x": {"listingAgent": {"name": "José Ünal"}}}'
    for text in (json.dumps(AGENT), json.dumps(AGENT, ensure_ascii=False), json.dumps(AGENT).replace("Jos", "JOS")):
        body = f'[ {{"id": "a",  "listingAgent" : {text}, "price": 1e3}},{other} ]'
        erased = without_agent(body, "josé ünal")
        assert erased == f'[ {{"id": "a",  "listingAgent" : {{"name": "", "phone": "", "email": null, "website": ""}}, "price": 1e3}},{other} ]'
        assert without_agent(erased, "josé ünal") == erased
        assert without_agent(body[:-9], "José Ünal") == "" and without_agent(body, "Nobody") == body
    assert without_agent(None, "x") is None and without_agent("", "x") == ""


def test_tables_are_written_without_the_agent(spark, tmp_path):
    when = dt.datetime(2025, 1, 1)
    sale = [listing_row("FOR SALE", id=str(i), listing_agent_name=name, listing_agent_phone="555") for i, name in enumerate(["Ann", "ANN ", "Ann", "Bob", None, ""])]
    tables = {"sale_listings": listings_df(spark, "FOR SALE", sale), "rent_listings": listings_df(spark, "RENT", []),
              "audit_log": spark.createDataFrame([], AUDIT_LOG),
              "listing_pages": pages_df(spark, [page(1, "sale_active", [doc(listingAgent={"name": "ann", "phone": "5"}), doc()], when), page(2, "sale_active", [doc()], when),
                                                page(3, "sale_active", None, when, body='[{"listingAgent": {"name": "Ann"')])}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    rows = lambda source, target: {tuple(r) for r in erase_agent(spark, str(tmp_path / source), "Ann" if source == "out" else None, str(tmp_path / target)).collect()}
    assert rows("in", "out") == {("listing_pages", 3, 2, 0), ("sale_listings", 6, 3, 0), ("rent_listings", 0, 0, 0)}
    kept = {r["id"]: (r["listing_agent_name"], r["listing_agent_phone"]) for r in read_table(spark, str(tmp_path / "out"), "sale_listings").collect()}
    assert kept == {"0": ("", ""), "1": ("", ""), "2": ("", ""), "3": ("Bob", "555"), "4": (None, "555"), "5": ("", "555")}
    assert {r[2] for r in rows("out", "again")} == {0}


def test_page_bodies_are_not_gathered_in_large_batches(spark):
    pages = pages_df(spark, [page(1, "sale_active", [doc()], dt.datetime(2025, 1, 1))])
    assert "ArrowEvalPython" not in erase_from_pages(pages, "Ann")._jdf.queryExecution().executedPlan().toString()
