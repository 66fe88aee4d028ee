"""Secrets in every version of every text, scanning each text once per version of the rules.

A text is known by the SHA-256 of its content, whatever its paths.  A ledger lists
which contents were scanned with which version of the rules and what was found, so
a run scans only contents that are new to it, once each, and joins the findings back to
all their paths.  The ledger only grows; a new version of the rules scans everything again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.llm.text import stored

LEDGER = "content string, rules string, spans array<struct<kind: string, start: int, end: int>>"
HOT_SHARE, SALTS = 1000, 64  # contents with over 1/1000 of all rows (so at most 1000) are joined in 64 parts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and what a match must fulfil besides."""

    kind: str
    pattern: str
    holds: Callable[[re.Match], bool] = bool
    flags: int = re.ASCII


# Plain patterns for assignments, access keys and long hexadecimal texts.
STRICT_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda match: len(match[2]) >= 8, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of keys and tokens that the plain patterns miss.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("login_url", r"(?<=://)[^\s/:@]{1,256}:[^\s/:@]{1,256}(?=@)"),
    Rule("bearer", r"\b[Bb]earer [A-Za-z0-9._~+/-]{20,}"),
    Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("prefixed_key", r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})"),
)
RULES_VERSION = "1"


def spans_in(text: str, rules: tuple[Rule, ...]) -> list[tuple[str, int, int]]:
    """All matches (kind, start, end) by start, then in the order of the rules; matches of one rule do not overlap.

    A match that fails its rule's condition is dropped, and the search goes on after it.
    """
    found = [(match.start(), number, match.end()) for number, rule in enumerate(rules)
             for match in re.finditer(rule.pattern, text, rule.flags) if rule.holds(match)]
    return [(rules[number].kind, start, end) for start, number, end in sorted(found)]


def content_id(text: str = "text") -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = STRICT_RULES + FORMAT_RULES,
                rules_version: str = RULES_VERSION) -> DataFrame:
    """New ledger rows for the contents in ``versions`` (text) that ``ledger`` lacks for these rules.

    Contents without findings get a row as well, so they are not scanned again.  Copies
    are reduced to one inside each task before any text is moved.
    """
    texts = versions.select(content_id().alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        known = ledger.where(F.col("rules") == rules_version).select("content", F.lit(None).cast("string").alias("text"))
        texts = texts.unionByName(known)
    # A content with a ledger row has a null text among its rows.
    unseen = texts.groupBy("content").agg(F.any_value("text", F.lit(True)).alias("text"), F.max(F.col("text").isNull()).alias("known")).where("NOT known")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": kind, "start": start, "end": end} for kind, start, end in spans_in(text, rules)] for text in batch["text"]]
            yield pd.DataFrame({"content": batch["content"], "rules": rules_version, "spans": spans})

    return stored(unseen.select("content", "text").mapInPandas(scan, LEDGER), "secret-ledger")


def findings(versions: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION) -> DataFrame:
    """Every row of ``versions`` without its text, with the ``spans`` that the ledger holds for its content.

    A content shared by very many rows is spread over several tasks.
    """
    rows = versions.select(F.struct(*[F.col(f"`{c}`") for c in versions.columns if c != "text"]).alias("version"), content_id().alias("content"))
    found = ledger.where((F.col("rules") == rules_version) & (F.size("spans") > 0)).dropDuplicates(["content"])
    hot = F.broadcast(rows.groupBy("content").count().where(F.col("count") > rows.count() / HOT_SHARE + 1000)
                      .select("content", F.lit(True).alias("hot")))  # at most HOT_SHARE rows
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("version"), F.lit(SALTS))).otherwise(F.lit(0))
    parts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(hot, "content", "left").withColumn("salt", salt.cast("int")).drop("hot")
    copies = found.join(hot, "content", "left").select("content", "spans", F.explode(parts).alias("salt"))
    return dealt.join(copies, ["content", "salt"], "left").select("version.*", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Secrets in every document.

    Rows: doc_id, the number of strict matches of each kind, base_sha256 (of their
    positions as kind:start:end) and spans (all findings, written alike).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    new = scan_unseen(docs, ledger)
    found = findings(docs, new if ledger is None else ledger.unionByName(new))
    kinds = [rule.kind for rule in STRICT_RULES]
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, kinds), F.sha2(_written(F.filter("spans", lambda s: s["kind"].isin(kinds))).cast("binary"), 256)
                        .alias("base_sha256"), _written(F.col("spans")).alias("spans"))
