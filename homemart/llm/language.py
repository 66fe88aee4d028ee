"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of letter n-grams.  Each language is
described by a few centroids, found by clustering vectors of its texts, and a
text gets the language of the centroid with the highest cosine.  A text further
from its nearest centroid than the language's own texts are is marked as
rejected: its language is probably none of those learned.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from homemart.llm.text import fold

BUCKETS_LOG2 = 14  # n-grams are hashed to this many bits
BUCKETS = 1 << BUCKETS_LOG2
LONGEST = 3  # letters in the longest n-gram
PIECE = 1 << 19  # letters looked at together; longer texts go through in overlapping pieces
_OTHER = re.compile(r"[\W\d_]+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def ngram_counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Hashed counts of 1- to 3-letter n-grams, one row per text, for a bounded number of texts at a time.

    Runs of anything but letters count as one blank, so n-grams know where words begin and end.
    """
    group: list[np.ndarray] = []
    letters = 0
    for text in texts:
        codes = np.frombuffer(f" {_OTHER.sub(' ', text.lower()).strip()} ".encode("utf-32-le", "surrogatepass"), np.uint32) \
            if text else np.zeros(0, np.uint32)
        if group and (letters + len(codes) > PIECE or len(group) == 64):
            yield _count(group)
            group, letters = [], 0
        group.append(codes)
        letters += len(codes)
    if group:
        yield _count(group)


def _count(group: list[np.ndarray]) -> np.ndarray:
    counts = np.zeros(len(group) * BUCKETS, np.int64)
    if len(group) == 1:
        pieces = [[group[0][at:at + PIECE + LONGEST - 1]] for at in range(0, len(group[0]), PIECE)]
    else:
        pieces = [group]
    for piece in pieces:
        codes = np.concatenate(piece).astype(np.uint64)
        row = np.repeat(np.arange(len(piece), dtype=np.int64), [len(p) for p in piece])
        mixed = np.zeros(len(codes), np.uint64)
        for n in range(min(LONGEST, len(codes))):
            mixed = mixed[:len(codes) - n] * _MIX[2] + codes[n:] * _MIX[0] + _MIX[1]
            starts = len(mixed)
            if len(pieces) > 1 and piece is not pieces[-1]:
                starts = min(starts, PIECE)  # the rest starts the next piece
            inside = row[:starts] == row[n:n + starts]
            bucket = ((mixed[:starts] * _MIX[1]) >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64)
            counts += np.bincount((row[:starts] * BUCKETS + bucket)[inside], minlength=len(counts))
    return counts.reshape(len(group), BUCKETS)


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length vectors of log-damped counts weighted by inverse document frequency."""
    vectors = np.log1p(counts).astype(np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart seeds: the unit centroids that have members, each vector's centroid and its cosine to it."""
    centres = [vectors.mean(axis=0)]
    nearest = vectors @ (centres[0] / max(float(np.linalg.norm(centres[0])), 1e-9))
    centres = [vectors[int(nearest.argmax())]]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[int((vectors @ np.stack(centres).T).max(axis=1).argmin())])
    centroids = np.stack(centres)
    for _ in range(rounds):
        member = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[member == i].sum(axis=0) if (member == i).any() else centroids[i]
                         for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosine = vectors @ centroids.T
    used, member = np.unique(cosine.argmax(axis=1), return_inverse=True)
    return centroids[used].astype(np.float32), member, cosine.max(axis=1)


@dataclass
class LanguageModel:
    """Centroids with the language and the smallest accepted cosine of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepted: np.ndarray

    def nearest(self, texts: list[str | None]) -> pd.DataFrame:
        """The nearest language, its cosine, and whether the text is too far from it."""
        if not self.languages:
            return pd.DataFrame({"lang": [None] * len(texts), "score": 0.0, "rejected": True})
        near = [tfidf(counts, self.idf) @ self.centroids.T for counts in ngram_counts(texts)]
        cosine = np.concatenate([np.zeros((0, len(self.languages)), np.float32), *near])
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(float)
        return pd.DataFrame({"lang": np.array([self.languages[i] for i in best], dtype=object), "score": score,
                             "rejected": score < self.accepted[best]})


def fit_languages(docs: DataFrame, clusters: int = 4, sample_rows: int = 300) -> LanguageModel:
    """Learn from (doc_id, text, lang); rows without a language or a letter are ignored.

    N-gram document frequencies cover all rows.  Centroids come from about
    ``sample_rows`` texts per language, chosen by a hash of the id, so one common
    language costs no more than a rare one.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, languages = np.zeros(BUCKETS, np.int64), {}
        for batch in batches:
            for counts in ngram_counts(list(batch["text"])):
                held += (counts > 0).sum(axis=0)
            for lang, n in batch["lang"].value_counts().items():
                languages[lang] = languages.get(lang, 0) + int(n)
        used = np.flatnonzero(held)
        names = np.array([None] * len(used) + list(languages), dtype=object)
        yield pd.DataFrame({"lang": names, "bucket": np.append(used, [-1] * len(languages)).astype("int64"),
                            "n": np.append(held[used], list(languages.values())).astype("int64")})

    totals = (known.mapInPandas(frequencies, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())  # one row per bucket and language
    sizes = {row["lang"]: row["n"] for row in totals if row["bucket"] < 0}
    held = np.zeros(BUCKETS)
    for row in totals:
        if row["bucket"] >= 0:
            held[row["bucket"]] = row["n"]
    idf = np.log((1 + sum(sizes.values())) / (1 + held)).astype(np.float32) + np.float32(0.1)

    def centroids(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["doc_id", "text"])
        vectors = np.concatenate([tfidf(counts, idf) for counts in ngram_counts(list(texts["text"]))])
        centres, member, cosine = cluster(vectors, clusters)
        accepted = [float(np.quantile(cosine[member == i], 0.01)) * 0.5 for i in range(len(centres))]
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "accepted": accepted, "centroid": [c.tobytes() for c in centres]})

    spark = docs.sparkSession
    shares = spark.createDataFrame([(lang, int(min(1.0, sample_rows / n) * (1 << 20))) for lang, n in sizes.items()],
                                   "lang string, share long")
    sample = known.join(F.broadcast(shares), "lang").where(  # one row per language
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < F.col("share")).drop("share")
    found = sorted(sample.groupBy("lang").applyInPandas(centroids, "lang string, accepted double, centroid binary")
                   .collect(), key=lambda row: (row["lang"], row["centroid"]))
    return LanguageModel(idf, np.array([np.frombuffer(row["centroid"], np.float32) for row in found]).reshape(-1, BUCKETS),
                         [row["lang"] for row in found], np.array([row["accepted"] for row in found]))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function giving a text's nearest language, its cosine and whether it is rejected."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return shared.value.nearest(list(texts))

    return nearest


def document_languages(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """The language of every document, learned from the texts and languages outside fold 1.

    Rows: doc_id, held_out (fold 1), lang_pred, score (cosine, 0 to 1) and
    rejected.  A text that is null or has no letter gets ``und`` and score 0; a
    rejected text still names the nearest language.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), folds) == 1
    nearest = language_of(spark, fit_languages(docs.where(~held_out)))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", held_out.alias("held_out"), lettered.alias("lettered"), nearest("text").alias("found"))
    return found.select(
        "doc_id", "held_out",
        F.when(F.col("lettered"), F.coalesce("found.lang", F.lit("und"))).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
        (~F.col("lettered") | F.col("found.rejected")).alias("rejected"))
