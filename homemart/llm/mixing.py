"""A mixture of sources in stated proportions, on a low-discrepancy schedule.

The mixture is a row of slots of equal word count.  Slot k looks up the point
frac(k times the golden ratio) in the sources' cumulative shares; such points
fill the unit interval evenly, so every stretch of the schedule has the wanted
proportions.  The r-th slot of a source takes the r-th block of the source's
shuffled words, and starts over when the source is used up.  Sources that would
get less than two slots or so give their exact number of words instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.llm.ranks import hash_slice, running_total
from homemart.llm.text import WORD_PATTERN, stored

GOLDEN = 0.6180339887498949
STRIDE = 1 << 20  # slot numbers are split here so that the products keep their fraction
CELLS = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: float) -> DataFrame:
    """The number of words to take from every source.

    Sources in code point order, null last, have the ``weights`` in turn and share
    ``share`` times all words.  No source gives more than ``most_repeats`` times
    its size; what it cannot give goes to the others by weight.  Rows: source,
    source_size, target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    totals = stored(totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats)), "sources")
    wanted = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = F.col("most") <= F.col("weight") * level
        given, open_weight = totals.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, (wanted - given) / open_weight if open_weight else level
    return totals.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mixture(docs: DataFrame, weights: list[float], share: float = 1.5, most_repeats: int = 2, block_words: int = 64) -> DataFrame:
    """How many words of every document the mixture takes.

    ``docs`` holds doc_id, text and source.  Rows: doc_id, text_key (a hash of the
    text), size, source_size, target (of the source) and taken, which counts
    repeats.  Texts without words (null included) have size 0 and are never
    taken.  The same input always gives the same mixture.
    """
    sizes = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit("shuffle")).alias("shuffled")), "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most_repeats), "source-targets")

    few = F.col("target") < 2 * block_words
    slots = stored(_schedule(targets.where(~few), block_words), "mixing-schedule")
    ranked = running_total(slots, "source", F.floor(F.col("slot") / STRIDE), ["slot"], F.lit(1), "rank")
    blocks_of = F.ceil(F.col("source_size") / block_words)
    uses = (ranked.withColumn("pass", F.floor(F.col("rank") / blocks_of)).where(F.col("pass") < most_repeats)
            .groupBy(F.col("source").alias("used_source"), (F.col("rank") % blocks_of).alias("used_block"))
            .agg(F.count("*").alias("uses")).withColumn("until", F.lit(None).cast("long")))
    # Each pass over a source with few words ends at its last word or where the target is met.
    left = F.round("target").cast("long") - F.col("pass") * F.col("source_size")
    exact = (targets.where(few).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(most_repeats)))))
             .withColumn("until", F.least("source_size", left)).where("until > 0")
             .select(F.col("source").alias("used_source"), F.explode(F.sequence(F.lit(0), F.floor((F.col("until") - 1) / block_words))).alias("used_block"),
                     F.lit(1).alias("uses"), "until"))
    uses = uses.unionByName(exact)

    placed = running_total(sizes.where("size > 0"), "source", hash_slice(F.col("shuffled")), ["shuffled", "doc_id", "text_key", "row"],
                           F.col("size"), "start")
    end = F.col("start") + F.col("size")
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
    words = F.least(end, (F.col("block") + 1) * block_words, "until") - F.greatest("start", F.col("block") * block_words)
    taken = (pieces.join(uses, F.col("source").eqNullSafe(F.col("used_source")) & (F.col("block") == F.col("used_block")))
             .withColumn("words", F.greatest(words, F.lit(0)))
             .groupBy("row").agg(F.sum(F.col("words") * F.col("uses")).alias("taken")))
    return (sizes.join(taken, "row", "left")
            .join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "text_key", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(slot, source, source_size): the source of every slot, by golden-ratio points in the cumulative shares."""
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    if not total:
        return targets.select(F.lit(0).cast("long").alias("slot"), "source", "source_size").limit(0)
    so_far = Window.orderBy(F.asc_nulls_last("source"))  # one row per source
    shares = (targets.withColumn("high", F.sum("target").over(so_far) / total)
              .withColumn("low", F.coalesce(F.lag("high").over(so_far), F.lit(0.0))).where("target > 0")
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    slot = F.col("id")
    point = (F.floor(slot / STRIDE) * ((STRIDE * GOLDEN) % 1.0) + (slot % STRIDE) * GOLDEN) % 1.0
    slots = targets.sparkSession.range(round(total / block_words)).withColumn("point", point)
    return (slots.withColumn("at_cell", F.floor(F.col("point") * CELLS))
            .join(shares, (F.col("at_cell") == F.col("cell")) & (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
            .select(slot.alias("slot"), "source", "source_size"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """The documents as often as the mixture takes them, whole; columns stay as they are.

    A document is cut by a block's end only where a source stops, so rounding to
    whole documents moves a source by at most half a document a pass.  Texts
    without words are left out.
    """
    plan = mixture(docs, weights, share, most_repeats).where("taken > 0")
    uses = (plan.groupBy("doc_id", "text_key")
            .agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("copies")).where("copies > 0"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("use.doc_id")) & (F.xxhash64("doc.text") == F.col("use.text_key"))
    joined = docs.alias("doc").join(uses.alias("use"), same)
    return joined.select(F.struct("doc.*").alias("doc"), F.explode(F.sequence(F.lit(1), F.col("use.copies")))).select("doc.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mixture of one and a half times all documents takes from each.

    Sources weigh 3, 1, 2 in turn and are used at most twice.  Rows: doc_id, size,
    source_size, target, taken (all in words).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mixture(docs, weights=[3, 1, 2]).drop("text_key")
