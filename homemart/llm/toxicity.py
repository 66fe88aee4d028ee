"""Toxicity scores from two class-conditional Kneser-Ney word models.

One bigram model describes toxic and one ordinary texts.  Each takes its own
discounted counts of a word or bigram and backs off to the counts of both
classes together, the more so the less those counts differ beyond chance: an
expression too rare to tell the classes apart adds almost nothing, yet no
expression is left out.  A text's evidence is the difference of the two
log-likelihoods per word; a logistic curve fitted on texts that the counts have
not seen turns it into a probability.

Words and bigrams are counted by Spark tasks.  Only numbers reach the driver:
the counts of expressions found in several texts, and one value per sampled text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from homemart.llm.text import fold, stored

_WORD = re.compile(r"[^\W\d_]+")
START, ANY = 1, 2  # stand before a text's first word, and for whatever comes before a word
DISCOUNT = 0.75
PARTS = 3  # the calibration scores each part of the sample with the counts of the others
CONTRAST = 4.0  # topics and languages shift common words by less than this between the classes
WORD_CERTAINTY, PAIR_CERTAINTY = (5.0, 8), (8.0, 8)  # standard deviations at which own counts weigh half, and steepness
NEGLIGIBLE = 3.0  # bigrams fewer standard deviations apart would weigh less than a thousandth


class _WordIds(dict):
    """Hashes of the words seen so far."""

    def __missing__(self, word: str) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


_ids = _WordIds()


def word_ids(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, in order."""
    if len(_ids) > 1 << 17:  # some 30 MB
        _ids.clear()
    words = _WORD.findall(text.lower()) if text else []
    return np.fromiter(map(_ids.__getitem__, words), np.uint64, len(words)).view(np.int64)


def pair_ids(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each pair of word hashes."""
    return before * np.int64(0x1E3779B97F4A7C15) + words


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) of words and bigrams, by sorted hash, and the calibration."""

    words: np.ndarray
    word_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def evidence(self, text: str | None) -> float:
        """Mean log-likelihood ratio per word; 0 for a text without words."""
        words = word_ids(text)
        if not len(words):
            return 0.0
        ratio = _lookup(words, self.words, self.word_ratio, 0.0)
        return float(_lookup(pair_ids(np.concatenate(([START], words[:-1])), words), self.pairs, self.pair_ratio, ratio).mean())

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.intercept, -50, 50))))


def _lookup(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, default: np.ndarray | float) -> np.ndarray:
    """The value of every wanted key, ``default`` where the sorted keys lack it."""
    if not len(keys):
        return np.zeros(len(wanted)) + default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def expression_counts(sample: DataFrame) -> DataFrame:
    """How often words follow each other in ``sample`` (part, text, toxic): one row per ``before`` and ``word``.

    For every part p and class k (0 ordinary, 1 toxic), n<p>_<k> counts the occurrences and
    t<p>_<k> the texts that hold them.  Rows with ``before`` = ANY count words alone.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, text, toxic in zip(batch["part"], batch["text"], batch["toxic"]):
                words = word_ids(text)
                before = np.concatenate(([START], words[:-1]))[:len(words)]
                _, first, n = np.unique(pair_ids(before, words), return_index=True, return_counts=True)
                alone, times = np.unique(words, return_counts=True)
                rows.append((np.concatenate((before[first], np.full(len(alone), ANY))), np.concatenate((words[first], alone)),
                             np.concatenate((n, times)), np.full(len(n) + len(times), 2 * part + toxic)))
                if len(rows) == 64:
                    yield pd.DataFrame(dict(zip(("before", "word", "n", "slot"), map(np.concatenate, zip(*rows)))))
                    rows = []
            if rows:
                yield pd.DataFrame(dict(zip(("before", "word", "n", "slot"), map(np.concatenate, zip(*rows)))))

    rows = sample.select("part", "text", "toxic").mapInPandas(count, "before bigint, word bigint, n bigint, slot int")
    slots = [(f"{p}_{k}", F.col("slot") == 2 * p + k) for p in range(PARTS) for k in (0, 1)]
    return rows.groupBy("before", "word").agg(*[F.coalesce(F.sum(F.when(here, F.col("n"))), F.lit(0)).alias(f"n{name}") for name, here in slots],
                                              *[F.count_if(here).alias(f"t{name}") for name, here in slots])


def likelihood_ratios(counts: DataFrame, parts: Sequence[int], texts: tuple[int, int], min_texts: int = 2) -> ToxicityModel:
    """Both word models from the counts of these parts' ``texts`` ordinary and toxic texts, as log-ratios without calibration.

    Words and bigrams found in fewer than ``min_texts`` texts are left to the back-off, and so are bigrams whose own
    counts would weigh next to nothing.
    """
    total = counts.select("before", "word", *[sum((F.col(f"{c}{p}_{k}") for p in parts), F.lit(0)).alias(f"{c}{k}") for c in "nt" for k in (0, 1)])
    alone = F.col("before") == ANY
    words = (total.groupBy("word").agg(*[F.count_if(~alone & (F.col(f"n{k}") > 0)).alias(f"c{k}") for k in (0, 1)],
                                       *[F.sum(F.when(alone, F.col(f"t{k}")).otherwise(0)).alias(f"t{k}") for k in (0, 1)])
             .where(F.col("t0") + F.col("t1") >= min_texts).toPandas().sort_values("word"))
    share = texts[1] / max(sum(texts), 1)
    both = F.col("t0") + F.col("t1")
    telling = F.abs(F.col("t1") - share * both) > NEGLIGIBLE * F.sqrt(both * share * (1 - share))
    pairs = total.where(~alone & (both >= min_texts) & telling)
    followed = (total.where(~alone).groupBy(F.col("before").alias("of")).agg(
        F.sum("n0").alias("f0"), F.sum("n1").alias("f1"), F.count_if(F.col("n0") + F.col("n1") > 0).alias("types")))
    pairs = pairs.join(followed, F.col("before") == F.col("of")).drop("of").toPandas()

    # Words: continuation counts (distinct words before them), which copied or repeated passages do not inflate.
    ids = words["word"].to_numpy(np.int64)
    seen = [words[f"c{k}"].to_numpy(float) for k in (0, 1)]
    apart = _certainty(*[np.minimum(words[f"t{k}"].to_numpy(float), seen[k]) for k in (0, 1)], texts, *WORD_CERTAINTY)
    shared = (seen[0] + seen[1] + 1) / (seen[0].sum() + seen[1].sum() + len(ids) + 1)
    chance = [apart * _discounted(own, shared) + (1 - apart) * shared for own in seen]
    word_ratio = np.log(chance[1]) - np.log(chance[0])

    # Bigrams: their own discounted counts, and what those leave over by the words' chances.
    before, after = pairs["before"].to_numpy(np.int64), pairs["word"].to_numpy(np.int64)
    history = [pairs[c].to_numpy(float) for c in ("f0", "f1", "types")]
    back_off = np.minimum(DISCOUNT * history[2] / np.maximum(history[0] + history[1], 1), 1)
    joint = [np.maximum(pairs[f"n{k}"].to_numpy(float) - DISCOUNT, 0) / np.maximum(history[k], 1)
             + back_off * _lookup(after, ids, chance[k], 1e-12) for k in (0, 1)]
    apart = _certainty(pairs["t0"].to_numpy(float), pairs["t1"].to_numpy(float), texts, *PAIR_CERTAINTY)
    pair_ratio = apart * (np.log(joint[1]) - np.log(joint[0])) + (1 - apart) * _lookup(after, ids, word_ratio, 0.0)
    keys, at = np.unique(pair_ids(before, after), return_index=True)
    return ToxicityModel(ids, word_ratio, keys, pair_ratio[at])


def _certainty(ordinary: np.ndarray, toxic: np.ndarray, texts: tuple[int, int], half: float, steepness: int) -> np.ndarray:
    """How far (0 to 1) the texts that hold an expression show that the classes use it differently.

    Rises with the distance from the count that chance explains, in standard
    deviations, and with the contrast between the classes.
    """
    share = texts[1] / max(sum(texts), 1)
    both = ordinary + toxic
    deviations = np.abs(toxic - share * both) / np.sqrt(np.maximum(both * share * (1 - share), 1e-9))
    in_toxic, in_ordinary = toxic * (1 - share), ordinary * share
    less_contrast = np.minimum(in_toxic, in_ordinary) * CONTRAST / np.maximum(np.maximum(in_toxic, in_ordinary), 1e-9)
    return 1 / (1 + (half / np.maximum(deviations, 1e-9)) ** steepness) / (1 + less_contrast ** 4)


def _discounted(own: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Kneser-Ney chances: discounted own counts, and the mass taken off handed out by the shared chances."""
    mass = max(own.sum(), 1.0)
    return np.maximum(own - DISCOUNT, 0) / mass + DISCOUNT * max((own > 0).sum(), 1) / mass * shared


def _logistic(x: np.ndarray, y: np.ndarray, thinned: float) -> tuple[float, float]:
    """Slope and intercept of a ridge-damped logistic curve (Newton's method), at the classes' shares before thinning.

    One ordinary text without evidence is added, so that a text is not called toxic where the labels are undecided.
    """
    share = (y.sum() + 1) / (len(y) + 2) if len(y) else 0.0
    if len(set(y.tolist())) < 2:
        return 0.0, float(np.log(share / (1 - share))) - thinned if len(y) else -50.0
    x, y = np.append(x, 0.0), np.append(y, 0)
    scale = max(float(np.abs(x).max()), 1e-9)
    a = np.stack([x / scale, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -50, 50)))
        h = (a * (p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(h, a.T @ (y - p) - 1e-3 * beta)
    return float(beta[0] / scale), float(beta[1]) - thinned


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> ToxicityModel:
    """Train on the labelled documents, at most about ``sample_rows`` of each class.

    ``labels`` holds (doc_id, toxic 0/1); of repeated labels the highest counts
    and null ones are ignored.  Larger classes are thinned by a hash of the id,
    so the same documents are taken on every run, and the scores still follow the
    classes' shares among all labels.  With one class missing, every text gets the
    share of the class that is there.
    """
    spark = docs.sparkSession
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    shares = {label: min(1.0, sample_rows / size) for label, size in sizes.items()}
    taken = F.lit(False)
    for label, share in shares.items():
        taken = taken | ((F.col("toxic") == label) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    chosen = F.broadcast(marked.where(taken))  # its size is bounded by sample_rows
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").distinct()
                    .select("text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int").alias("part")), "toxicity-sample")
    texts = {(row["part"], row["toxic"]): row["count"] for row in sample.groupBy("part", "toxic").count().collect()}
    held = lambda *parts: tuple(sum(texts.get((p, label), 0) for p in parts) for label in (0, 1))
    counts = stored(expression_counts(sample), "toxicity-counts")

    others = [[p for p in range(PARTS) if p != part] for part in range(PARTS)]
    unseen = [likelihood_ratios(counts, parts, held(*parts)) for parts in others]
    shared = spark.sparkContext.broadcast(unseen)

    @pandas_udf("double")
    def evidence(text: pd.Series, part: pd.Series) -> pd.Series:
        return pd.Series([shared.value[p].evidence(t) for t, p in zip(text, part)], dtype="float64")

    scored = sample.select(evidence("text", "part").alias("evidence"), "toxic").toPandas()  # numbers of the sampled rows
    shared.unpersist()
    model = likelihood_ratios(counts, range(PARTS), held(*range(PARTS)))
    model.slope, model.intercept = _logistic(scored["evidence"].to_numpy(float), scored["toxic"].to_numpy(int),
                                             float(np.log(shares.get(1, 1.0) / shares.get(0, 1.0))))
    return model


def toxicity_of(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function giving the probability (0 to 1) that a text is toxic; null and empty texts get one too."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.probability(text) for text in texts], dtype="float64")

    return probability


def toxicity_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Toxicity of every document; the model learns from the labels outside fold 0.

    Rows: doc_id, held_out (fold 0), score (0 to 1) and predicted (1 from 0.5 on).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    score = toxicity_of(spark, fit_toxicity(docs, labels.where(fold(F.col("doc_id"), folds) != 0)))
    return (docs.select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
