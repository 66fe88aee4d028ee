"""Removal of lines that other documents already hold.

Every line is reduced to a 128-bit hash.  The hashes are range-partitioned and
sorted by document and position, so one pass over each sorted range sees the
first document of every line and knows which later occurrences to drop.  The
result is a small bitmap per document; the text itself is only touched when the
bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.llm.text import BLANKS, ascii_lower, stored

HASH_BUCKETS = 1 << 16


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_key() -> Column:
    """Tells rows with the same doc_id but different texts apart."""
    return F.xxhash64("text")


def dropped_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Per document, the lines that a document with a smaller id already holds.

    Lines are equal if they are so after stripping ASCII blanks and lower-casing
    A-Z; lines of fewer than ``min_length`` characters are never dropped.  All
    repeats inside the first document stay.  Rows: doc_id, text_key,
    n_dropped and dropped_bitmap, a map from word number to 64 bits that leaves
    out words without a dropped line.  Documents that lose nothing have no row.
    A null doc_id sorts last, and documents without an id count as one document.
    """
    lines = (docs.select("doc_id", _text_key().alias("text_key"), F.posexplode(_lines(ascii_lower(F.col("text")))).alias("pos", "line"))
             .withColumn("line", F.btrim("line", F.lit(BLANKS)))
             .where(F.char_length("line") >= min_length)
             .select("doc_id", "text_key", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    lines = stored(lines, "line-hashes").withColumn("bucket", F.pmod("h1", F.lit(HASH_BUCKETS)))

    # A line held by very many documents makes its hash bucket stand out.  At most a quarter of the buckets can
    # hold more than four times the mean, which bounds this table.
    limit = 1000 + 4 * lines.count() / HASH_BUCKETS
    crowded = F.broadcast(lines.groupBy("bucket").count().where(F.col("count") > limit).select("bucket"))

    by_hash = Window.partitionBy("h1", "h2").orderBy(F.asc_nulls_last("doc_id"), "pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    streamed = (lines.join(crowded, "bucket", "left_anti").repartitionByRange("h1", "h2")
                .withColumn("first_doc", F.first("doc_id").over(by_hash)))
    common = lines.join(crowded, "bucket", "left_semi")
    firsts = common.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"))  # combined in each task first
    spread = common.join(firsts, ["h1", "h2"])

    columns = ["doc_id", "text_key", "pos", "first_doc"]
    dropped = streamed.select(columns).union(spread.select(columns)).where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    words = (dropped.distinct().groupBy("doc_id", "text_key", F.expr("CAST(pos DIV 64 AS INT)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits")))
    return (words.groupBy("doc_id", "text_key")
            .agg(F.sum(F.bit_count("bits")).alias("n_dropped"),
                 F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped_bitmap")))


def without_dropped_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """The documents with repeated lines removed from ``text``; all other columns and all rows stay.

    A document that loses nothing keeps its text as it is (null included); one
    that loses every line becomes an empty text.
    """
    kept, n_dropped = _applied()
    joined = _with_bitmaps(docs, min_length)
    text = F.when(F.col("cut.n_dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def _with_bitmaps(docs: DataFrame, min_length: int) -> DataFrame:
    cut = dropped_lines(docs.select("doc_id", "text"), min_length).alias("cut")
    return docs.alias("doc").join(cut, F.col("doc.doc_id").eqNullSafe(F.col("cut.doc_id"))
                                  & (F.xxhash64("doc.text") == F.col("cut.text_key")), "left")


def _applied() -> tuple[Column, Column]:
    """The lines a joined row keeps, and how many it loses."""
    bits = lambda at: F.try_element_at("cut.dropped_bitmap", (at / 64).cast("int"))
    kept = F.filter(_lines(F.col("doc.text")), lambda line, at: F.coalesce(F.getbit(bits(at), at % 64), F.lit(0)) == 0)
    return kept, F.coalesce("cut.n_dropped", F.lit(0)).cast("long")


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line removal leaves of every document.

    Rows: doc_id, n_lines (before), n_dropped and kept_sha256, the SHA-256 of the
    lines that stay, joined by newlines.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept, n_dropped = _applied()
    text = F.when(F.col("cut.n_dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return _with_bitmaps(docs, 10).select(
        "doc.doc_id", F.size(_lines(F.col("doc.text"))).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"),
        F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
