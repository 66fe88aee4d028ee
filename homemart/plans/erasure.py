"""Removal of one listing agent's personal data from landed pages and raw tables.

Pages are edited in place: only the agent's own values are replaced, and all other text of the body,
number spelling included, stays as it was sent.  The tables are written anew, and the written
ones are searched again to prove that nothing is left.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.session import new_work_dir
from homemart.sources.tables import read_table, table_path

AGENT_COLUMNS = ("listing_agent_name", "listing_agent_phone", "listing_agent_email", "listing_agent_website")
AGENT_KEYS = ("name", "phone", "email", "website")
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s"{}\[\],:]+', re.DOTALL)
_ESCAPED = re.compile(r"\\u([0-9a-fA-F]{4})")


def _plain(name: str) -> str:
    return name.strip().upper()


def _agent_values(body: str) -> list[list[tuple[str, int, int]]]:
    """For each agent object right inside a document of a page, its four values as (key, start, end) in the body."""
    agents, path, keys = [], [], []  # open brackets, and the current key of each
    value_next = False
    for token in _TOKEN.finditer(body):
        text = token[0]
        if text in ("{", "["):
            path.append(text)
            keys.append(None)
            value_next = text == "["
            if path == ["[", "{", "{"] and keys[1] == "listingAgent":
                agents.append([])
        elif text in ("}", "]"):
            path.pop()
            keys.pop()
        elif text == ":":
            value_next = True
        elif text == ",":
            value_next = path[-1] == "["
        elif not value_next:
            keys[-1] = json.loads(text)
        elif path == ["[", "{", "{"] and keys[1] == "listingAgent" and keys[2] in AGENT_KEYS and text != "null":
            agents[-1].append((keys[2], token.start(), token.end()))
    return agents


def without_agent(body: str | None, agent: str) -> str | None:
    """The page body with the agent's name, phone, email and website empty.

    Names are compared trimmed and in upper case.  Missing keys and nulls stay as they are.  A body that is not
    valid JSON but contains the name, escaped or not, becomes empty as a whole.
    """
    wanted = _plain(agent)
    if not body or wanted not in _ESCAPED.sub(lambda code: chr(int(code[1], 16)), body).upper():
        return body
    try:
        json.loads(body)
    except ValueError:
        return ""
    out, done = [], 0
    for values in _agent_values(body):
        names = [json.loads(body[start:end]) for key, start, end in values if key == "name"]
        if any(isinstance(name, str) and _plain(name) == wanted for name in names):
            for _, start, end in values:
                out += [body[done:start], '""']
                done = end
    return "".join([*out, body[done:]])


def most_listed_agent(listings: DataFrame) -> str | None:
    """The agent name on most rows; ties go to the first by bytes."""
    best = listings.where("listing_agent_name <> ''").groupBy("listing_agent_name").count().orderBy(F.desc("count"), "listing_agent_name").first()
    return best and best[0]


def erase_from_listings(listings: DataFrame, agent: str) -> DataFrame:
    """A raw listing table with the agent's four values empty in all rows that name the agent."""
    named = _names(F.col("listing_agent_name"), agent)
    return listings.withColumns({c: F.when(named, "").otherwise(F.col(c)) for c in AGENT_COLUMNS})


def _names(name: Column, agent: str) -> Column:
    return F.coalesce(F.upper(F.trim(name)) == _plain(agent), F.lit(False))


def erase_from_pages(pages: DataFrame, agent: str) -> DataFrame:
    """Landed pages without the agent's values.

    Bodies are large.  A plain function gets them a hundred at a time, where one over Arrow gets ten thousand at once.
    """
    erased = F.udf(lambda body: without_agent(body, agent), "string", useArrow=False)
    return pages.withColumn("body", erased("body"))


def erase_agent(spark: SparkSession, data_dir: str, agent: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the landed pages and both raw tables without an agent's data; by default that of the agent with most rows.

    Rows: table_name, rows, rows_changed and rows_left (rows of the written table that still name the agent).
    """
    out = out_dir or new_work_dir(spark, "erase_agent")
    names = [read_table(spark, data_dir, name).select("listing_agent_name") for name in ("sale_listings", "rent_listings")]
    agent = most_listed_agent(names[0].union(names[1])) if agent is None else agent
    report = []
    for name in ("listing_pages", "sale_listings", "rent_listings"):
        table = read_table(spark, data_dir, name)
        if agent is None or not _plain(agent):
            erase, changed = lambda rows: rows, lambda rows: rows.limit(0)
        elif name == "listing_pages":
            erase = lambda rows: erase_from_pages(rows, agent)
            changed = lambda rows: erase(rows.withColumn("before", F.xxhash64("body"))).where(F.xxhash64("body") != F.col("before"))
        else:
            erase, changed = lambda rows: erase_from_listings(rows, agent), lambda rows: rows.where(_names(F.col("listing_agent_name"), agent))
        erase(table).write.parquet(table_path(out, name))
        written = read_table(spark, out, name)
        report.append((name, written.count(), changed(table).count(), changed(written).count()))
    return spark.createDataFrame(report, "table_name string, rows bigint, rows_changed bigint, rows_left bigint")
