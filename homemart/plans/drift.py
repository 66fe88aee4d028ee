"""Keys of the listing documents that appear, vanish or change type from month to month."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.operators.joins import join_null_safe
from homemart.session import written
from homemart.sources.documents import distinct_pages
from homemart.sources.tables import read_table

DATED = "history"  # its keys are dates, so they count as one key
_TYPES = {str: "text", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def paths_in(document: dict) -> set[tuple[str, str]]:
    """All (path, type) of a document: key names joined by dots, those under ``history`` written as ``*``."""
    found, open_ = set(), [("", document)]
    while open_:
        above, values = open_.pop()
        for key, value in values.items():
            path = f"{above}.{'*' if above == DATED else key}" if above else key
            found.add((path, _TYPES.get(type(value), "number")))
            if isinstance(value, dict):
                open_.append((path, value))
    return found


def key_types(pages: DataFrame) -> DataFrame:
    """Per feed, month and path, the documents that hold it and its types.

    Only usable pages count (status 200, a valid JSON array).  Tasks add up their documents, so only counts are shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            documents, types = Counter(), defaultdict(set)
            for feed, month, body in zip(batch["feed"], batch["month"], batch["body"]):
                try:
                    page = json.loads(body, parse_constant=_refuse, parse_int=float, parse_float=float)
                except (ValueError, RecursionError):
                    continue
                for document in page if isinstance(page, list) else ():
                    if isinstance(document, dict):
                        paths = paths_in(document) | {("", "document")}
                        documents.update((feed, month, path) for path in {path for path, _ in paths})
                        for path, kind in paths:
                            types[feed, month, path].add(kind)
            yield pd.DataFrame([(*key, n, sorted(types[key])) for key, n in documents.items()], columns=["feed", "month", "path", "documents", "types"])

    usable = distinct_pages(pages).where("http_status = 200 AND body IS NOT NULL AND fetched_at IS NOT NULL")
    counted = usable.select("feed", F.trunc("fetched_at", "month").alias("month"), "body").mapInPandas(
        count, "feed string, month date, path string, documents bigint, types array<string>")
    return counted.groupBy("feed", "month", "path").agg(F.sum("documents").alias("documents"),
                                                        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))), ",").alias("types"))


def schema_drift(pages: DataFrame) -> DataFrame:
    """Every path of a feed's month or the month before, and how it changed: FIRST, NEW, GONE, RETYPED or SAME."""
    found = written(key_types(pages), "key-types")
    by_month = Window.partitionBy("feed").orderBy("month")
    months = found.where("path = ''").select("feed", "month", F.lag("month").over(by_month).alias("before"), F.lead("month").over(by_month).alias("after"))
    paths = join_null_safe(found.where("path <> ''"), months, ["feed", "month"])
    keys = ["feed", "month", "path"]
    earlier = paths.where("after IS NOT NULL").select("feed", F.col("after").alias("month"), "path", F.col("types").alias("previous_types"))
    either = paths.select(*keys).union(earlier.select(*keys)).distinct()
    rows = join_null_safe(join_null_safe(join_null_safe(either, paths.select(*keys, "documents", "types"), keys, "left"), earlier, keys, "left"),
                          months.select("feed", "month", "before"), ["feed", "month"])
    change = (F.when(F.col("before").isNull(), "FIRST").when(F.col("previous_types").isNull(), "NEW").when(F.col("types").isNull(), "GONE")
              .when(F.col("types") != F.col("previous_types"), "RETYPED").otherwise("SAME"))
    return rows.select(*keys, F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"), "types", "previous_types", change.alias("change"))


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema changes of the landed listing documents per feed and month."""
    return schema_drift(read_table(spark, data_dir, "listing_pages"))
