"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks (Luhn, ranges, digit counts) find the certain
cases.  Loose generators propose further, overlapping spans: addresses spelled
with "at" and "dot", numbers in local notation or with odd separators.  Boosted
trees judge those by their form and surroundings.  They learn from the spans the
strict checks accept and refuse, and a span is only added above a score that
keeps the trees right on spans they have not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.llm.text import stored

# A run of characters is only tried from its start (or where the last match ended), and matches never give
# characters back, so very long runs take one pass.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "spelled": rf"(?<!{_LOCAL}){_LOCAL}++(?: at [A-Za-z0-9-]++(?: dot [A-Za-z0-9-]++)++|\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
               r"(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]++)++)",
    "number": r"(?<![0-9A-Za-z])[(]?[0-9](?:[\x20()./-]{0,2}[0-9]){8,18}(?![0-9A-Za-z])",
}
# Cheap tests that rule out most texts before a pattern runs.
_HINTS = {"email": "@", "phone": "+", "spelled": "at"}
_MARK = "\x01"
KINDS = list(STRICT)


def _segments(text: Column, pattern: str) -> Column:
    """The text cut before and after every match: matches are at odd positions."""
    marked = F.regexp_replace(F.translate(text, _MARK, "\x02"), pattern, f"{_MARK}$0{_MARK}")
    return F.transform(F.split(marked, _MARK, -1), lambda part, at: F.struct(
        F.char_length(part).cast("long").alias("size"), F.when(at % 2 == 1, part).alias("match"),
        F.when(at % 2 == 0, F.right(part, F.lit(24))).alias("tail"), F.left(part, F.lit(1)).alias("head")))


def candidates(docs: DataFrame) -> DataFrame:
    """Every match of every pattern: row, generator, start, end (code points), match and what surrounds it.

    ``docs`` holds row and text.  Each pattern's matches are the leftmost
    non-overlapping ones; matches of different patterns may overlap.
    """
    digits = F.col("text").rlike("[0-9]")
    found = []
    for name, pattern in {**STRICT, **LOOSE}.items():
        possible = F.col("text").contains(_HINTS[name]) if name in _HINTS else digits
        if name == "spelled":
            possible = F.col("text").rlike(r" dot |[\[(]at[\])]")
        found.append(F.when(possible, F.struct(F.lit(name).alias("generator"), _segments(F.col("text"), pattern).alias("parts"))))
    each = docs.select("row", F.explode(F.array_compact(F.array(*found))).alias("found")).where(F.size("found.parts") > 1)
    parts = each.select("row", "found.generator", F.posexplode("found.parts").alias("at", "part"))
    order = Window.partitionBy("row", "generator").orderBy("at")
    start = F.coalesce(F.sum("part.size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (parts.select("row", "generator", start.alias("start"), (start + F.col("part.size")).alias("end"),
                         F.col("part.match").alias("match"), F.lag("part.tail").over(order).alias("before"),
                         F.lead("part.head").over(order).alias("after"))
            .where(F.col("match").isNotNull()))


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, at: F.try_to_number(d, F.lit("9")).cast("int") * (1 + at % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(F.coalesce(v, F.lit(0)))) % 10 == 0


def _accepted() -> Column:
    """The strict checks of each kind."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    count = F.char_length(digits)
    parts = F.split("match", r"\.")
    return (F.when(F.col("generator") == "email", True)
            .when(F.col("generator") == "ip", F.forall(parts, lambda p: F.coalesce(p.try_cast("bigint") <= 255, F.lit(False))))
            .when(F.col("generator") == "card", F.when(count.between(13, 19), _luhn(digits)).otherwise(False))
            .when(F.col("generator") == "phone", count.between(9, 15)))


def _instructive() -> Column:
    """Whether a checked span can teach what personal data looks like.

    A number that stands alone and has too few digits for a card may still be a
    local phone number, so its refusal as a card says nothing.
    """
    digits = F.regexp_count("match", F.lit("[0-9]"))
    alone = ~F.coalesce("before", F.lit("")).rlike("[A-Za-z0-9]$") & ~F.coalesce("after", F.lit("")).rlike("^[A-Za-z0-9]")
    return ~((F.col("generator") == "card") & digits.between(9, 12) & alone)


def _features() -> dict[str, Column]:
    """Form and surroundings of a span, the same for strict and loose generators."""
    match, count = F.col("match"), lambda pattern: F.regexp_count("match", F.lit(pattern)).cast("double")
    before = F.coalesce("before", F.lit(""))
    return {
        "length": F.char_length(match).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "groups": count("[0-9]+"), "dots": count(r"\."), "dashes": count("-"), "blanks": count(" "), "brackets": count(r"[()\[\]]"),
        "joined_before": before.rlike("[A-Za-z0-9]$").cast("double"),
        "joined_after": F.coalesce(F.col("after").rlike("^[A-Za-z0-9]"), F.lit(False)).cast("double"),
        "announced": before.rlike(r"(?i)(mail|phone|tel|call|mobile|fax|card|visa|address|contact|reach)[^.\n]*$").cast("double"),
        "key_before": before.rlike("[=\"'#/_]$").cast("double"),
    }


def added_spans(spans: DataFrame, precision: float = 0.98, folds: int = 3) -> DataFrame:
    """The loose spans that boosted trees take for personal data.

    ``spans`` are candidates with ``accepted``.  The trees learn from all strict
    spans, and from phone numbers also as they look without their country code;
    spans of equal features are counted first, so few rows are left to learn from.
    Each fold of them is also scored by trees that have not seen it.  The score needed
    to add a span is the lowest above which ``precision`` of those were accepted
    ones.  Without accepted and refused spans in two folds nothing is added.
    """
    features = _features()
    known = spans.where(F.col("accepted").isNotNull() & (F.char_length("match") >= 7) & _instructive())
    local = F.when(F.col("generator") == "phone", F.regexp_replace("match", r"^\+[0-9]{1,3}[\x20.-]+", ""))
    forms = F.array_distinct(F.array_compact(F.array("match", F.when(F.regexp_count(local, F.lit("[0-9]")) >= 9, local))))
    seen_forms = stored(known.withColumn("match", F.explode(forms))
                        .select(F.col("accepted").cast("double").alias("label"), F.pmod(F.xxhash64("row", "start", "generator"), F.lit(folds)).alias("fold"),
                                *[value.alias(name) for name, value in features.items()])
                        .groupBy("label", "fold", *features).agg(F.count("*").cast("double").alias("times")), "span-forms")
    loose = spans.where(F.col("accepted").isNull())
    spread = [r[1] for r in seen_forms.groupBy("label").agg(F.count_distinct("fold")).collect()]
    if len(spread) < 2 or min(spread) < 2:
        return loose.limit(0)
    assemble = VectorAssembler(inputCols=list(features), outputCol="features")
    learned = lambda rows: GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="times").fit(assemble.transform(rows).coalesce(1))
    score = F.floor(vector_to_array(F.col("probability"))[1] * 100)
    scored = [learned(seen_forms.where(F.col("fold") != i)).transform(assemble.transform(seen_forms.where(F.col("fold") == i))) for i in range(folds)]
    by_score = sorted(reduce(DataFrame.union, scored).groupBy(score.alias("score"))
                      .agg(F.sum("times").alias("n"), F.sum(F.col("label") * F.col("times")).alias("right")).collect(), reverse=True)  # at most 101 rows
    seen = right = 0
    needed = None
    for row in by_score:
        seen, right = seen + row["n"], right + row["right"]
        if right >= precision * seen and row["score"] >= 50:
            needed = row["score"]
    if needed is None:
        return loose.limit(0)
    judged = learned(seen_forms).transform(assemble.transform(loose.select("*", *[value.alias(name) for name, value in features.items()])))
    return judged.where(score >= needed).select(*spans.columns)


def personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data: row, kind, start, end and certain (found by a strict pattern).

    ``docs`` holds row (unique) and text.  Of the added spans, those that touch a
    certain one or start inside an earlier added one are left out.
    """
    spans = stored(candidates(docs).withColumn("accepted", _accepted()), "span-candidates")
    certain = spans.where("accepted").select("row", F.col("generator").alias("kind"), "start", "end", F.lit(True).alias("certain"))
    digits = F.regexp_count("match", F.lit("[0-9]"))
    kind = F.when(F.col("generator") == "spelled", "email").when(digits >= 13, "card").otherwise("phone")
    added = added_spans(spans).select("row", kind.alias("kind"), "start", "end", F.lit(False).alias("certain"))
    in_text = Window.partitionBy("row").orderBy("start", F.desc("certain"), F.desc("end"))
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    next_certain = F.min(F.when(F.col("certain"), F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    return (certain.union(added).withColumn("reach", reach).withColumn("next_certain", next_certain)
            .where("certain OR (start >= coalesce(reach, 0) AND end <= coalesce(next_certain, end))").drop("reach", "next_certain"))


def _listed(spans: Column) -> Column:
    """kind:start:end of sorted (kind number, start, end) spans, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document.

    Rows: doc_id, n_email, n_ip, n_card, n_phone (certain spans), base_sha256 (of
    the list of certain spans) and spans (the list of all spans), as
    kind:start:end in code points, end exclusive.  A null text counts as empty.
    """
    # Stored, as generated row numbers depend on how a scan is split.
    docs = stored(spark.read.parquet(f"{data_dir}/documents.parquet")
                  .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-documents")
    number = reduce(lambda chain, i: chain.when(F.col("kind") == KINDS[i], i), range(1, len(KINDS)), F.when(F.col("kind") == KINDS[0], 0))
    span = F.struct(number.alias("kind"), "start", "end")
    found = personal_data(docs.select("row", "text")).groupBy("row").agg(
        *[F.count_if(F.col("certain") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS],
        F.collect_list(F.when(F.col("certain"), span)).alias("certain"), F.collect_list(span).alias("every"))
    return (docs.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce(_listed(F.col("certain")), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("every")), F.lit("")).alias("spans")))
