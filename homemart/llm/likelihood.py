"""Log-probability of texts under a subword model that weighs all segmentations.

The pieces come from an existing vocabulary file; their probabilities are learned
from the corpus.  A word can be put together from pieces in many ways, and its
probability is the sum over all of them, found by one forward pass through the
word's lattice.  A word known from the corpus may also stay in one piece, with its own
frequency as score; how much of the probability the split forms get follows from
how often the corpus shows a word for the first and only time.  A text is the
product of its words and one end mark.

Words are counted and scored once for the whole corpus.  The most frequent ones
are handed to every task; only the others are looked up by a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.llm.text import fold, stored

START_MARK = "▁"  # begins the first piece of every word
LN10 = math.log(10)
MOST_WORDS = 500_000  # distinct words a task holds before it passes its counts on


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII blanks with A-Z lower-cased, which is how bytes split and lower-case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_counts(docs: DataFrame, learn: Column) -> DataFrame:
    """(word, n): every word of the corpus and how often it occurs in the rows to learn from (0 if only elsewhere)."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, known in zip(batch["text"], batch["learn"]):
                words = _words(text)
                if known:
                    counts.update(words)
                else:
                    for word in words:
                        counts[word] += 0
                if len(counts) > MOST_WORDS:
                    yield _frame(counts)
                    counts = Counter()
        yield _frame(counts)

    def _frame(counts: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": np.array([w.decode("utf-8", "replace") for w in counts], dtype=object),
                             "n": np.array(list(counts.values()), dtype=np.int64)})

    return (docs.select("text", learn.alias("learn")).mapInPandas(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


class PieceLattice:
    """Marginal word probabilities for a vocabulary with natural-log piece scores."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        self.scores = dict(zip(pieces, scores.tolist()))
        self.longest = max(map(len, pieces), default=1)
        self.bytes = [self.scores.get(f"<0x{byte:02X}>", -30.0) for byte in range(256)]

    def word(self, word: str) -> float:
        """Natural log of the probability of a word: forward recursion over all segmentations."""
        text, get, longest = START_MARK + word, self.scores.get, self.longest
        size = len(text)
        into: list[list[float]] = [[] for _ in range(size + 1)]
        into[0].append(0.0)
        for start in range(size):
            terms = into[start]
            if not terms:
                continue
            if len(terms) == 1:
                here = terms[0]
            else:
                top = max(terms)
                here = top + math.log(sum([math.exp(term - top) for term in terms]))
            score = get(text[start])
            if score is None:
                score = sum(self.bytes[byte] for byte in text[start].encode("utf-8", "surrogatepass"))
            into[start + 1].append(here + score)
            for end in range(start + 2, min(start + longest, size) + 1):
                score = get(text[start:end])
                if score is not None:
                    into[end].append(here + score)
        top = max(into[size])
        return top + math.log(sum(math.exp(term - top) for term in into[size]))


def piece_scores(counts: DataFrame, texts: int, model_file: str) -> tuple[PieceLattice, float]:
    """The lattice with corpus frequencies as piece scores, and the end mark's score.

    Every distinct word is segmented once and weighs as often as it occurs.  One is
    added to every count, so no piece is impossible.
    """
    def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            for ids, n in zip(model.encode(list(batch["word"]), num_threads=1), batch["n"]):
                for piece in ids:
                    total[piece] += n
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"piece": seen, "n": total[seen]})

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    total = np.ones(model.get_piece_size())
    for row in counts.where("n > 0").mapInPandas(used, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n")).collect():
        total[row[0]] += row[1]  # one row per piece of the vocabulary
    total[model.eos_id()] += texts
    scores = np.log(total / total.sum())
    pieces = [model.id_to_piece(i) for i in range(len(total))]
    return PieceLattice(pieces, scores), float(scores[model.eos_id()])


def text_likelihoods(docs: DataFrame, learn: Column, model_file: str, frequent_words: int = 200_000) -> DataFrame:
    """Score every text with the lattice model and with single words, both learned where ``learn`` is true.

    Rows: doc_id, n_tokens (words and one end), n_known (those seen in learning),
    train_tokens, base_score (log10 probability with add-one word frequencies) and
    score (log10 probability of the lattice model).  A null text counts as empty.
    ``frequent_words`` bounds what every task holds in memory.
    """
    spark = docs.sparkSession
    learn = F.coalesce(learn, F.lit(False))
    counts = stored(word_counts(docs, learn), "word-counts")
    texts = docs.where(learn).count()
    n, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    tokens, distinct = n + texts, distinct + (texts > 0)
    split = (once + 1) / (tokens + 1)  # Good-Turing estimate of the share of words not seen before
    lattice, end_piece = piece_scores(counts, texts, model_file)

    def marginal(times: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """log10 of the word's chance in one piece or split."""
        whole = np.log(np.maximum((1 - split) * times / max(tokens, 1), 1e-300))
        return np.logaddexp(whole, math.log(split) + pieces) / LN10

    shared_lattice = spark.sparkContext.broadcast(lattice)
    rare = math.log10(tokens + distinct + 1)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word = shared_lattice.value.word
        for batch in batches:
            pieces = np.array([word(w) for w in batch["word"]])
            yield batch.assign(base=np.log10(batch["n"] + 1) - rare, lattice=marginal(batch["n"].to_numpy(), pieces))

    words = stored(counts.mapInPandas(scored, "word string, n bigint, base double, lattice double"), "word-scores")

    # The count from which on at most `frequent_words` words are left, from a histogram with one bin per 1/8 octave.
    bins = words.where("n > 0").groupBy(F.floor(F.log2("n") * 8).alias("bin")).count().orderBy(F.desc("bin")).collect()
    held, least = 0, None
    for row in bins:
        held += row["count"]
        if held > frequent_words:
            break
        least = row["bin"]
    top = words.where(F.floor(F.log2("n") * 8) >= least).where("n > 0") if least is not None else words.limit(0)
    table = {row["word"].encode("utf-8"): (row["base"], row["lattice"]) for row in top.toLocalIterator()}
    frequent = spark.sparkContext.broadcast(table)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = frequent.value.get
        for batch in batches:
            rows, others, times, sums = [], [], [], []
            for row, text in zip(batch["row"], batch["text"]):
                words = _words(text)
                known, base, lattice_ = 0, 0.0, 0.0
                for word, n in Counter(words).items():
                    score = get(word)
                    if score is None:
                        rows.append(row)
                        others.append(word.decode("utf-8", "replace"))
                        times.append(n)
                    else:
                        known += n
                        base += n * score[0]
                        lattice_ += n * score[1]
                sums.append((len(words) + 1, known, base, lattice_))
            # The sums of a text travel as a row of their own; no word contains a blank, so it finds no partner.
            own = pd.DataFrame(sums, columns=["tokens", "known", "base_sum", "lattice_sum"])
            own = own.assign(row=batch["row"].to_numpy(), doc_id=batch["doc_id"].to_numpy(), times=0,
                             word=np.array([f" {row}" for row in batch["row"]], dtype=object))
            yield own[columns]
            for at in range(0, len(rows), 200_000):
                part = slice(at, at + 200_000)
                size = len(rows[part])
                yield pd.DataFrame({"row": rows[part], "doc_id": np.array([None] * size, dtype=object),
                                    "word": np.array(others[part], dtype=object), "times": times[part],
                                    "tokens": 0, "known": 0, "base_sum": 0.0, "lattice_sum": 0.0})

    columns = ["row", "doc_id", "word", "times", "tokens", "known", "base_sum", "lattice_sum"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        summed, f"row bigint, doc_id {id_type}, word string, times bigint, tokens bigint, known bigint, base_sum double, lattice_sum double")
    joined = parts.join(words, "word", "left")
    add = lambda own, other: F.sum(F.col(own) + F.col("times") * F.coalesce(other, F.lit(0)))
    end_base = math.log10(texts + 1) - rare
    return (joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"),
        (add("known", (F.col("n") > 0).cast("long")) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (add("base_sum", F.col("base")) + end_base).alias("base_score"),
        (add("lattice_sum", F.col("lattice")) + float(marginal(np.float64(texts), np.float64(end_piece)))).alias("score")).drop("row"))


def document_likelihoods(spark: SparkSession, data_dir: str, folds: int = 7) -> DataFrame:
    """Log-probability of every document; the models learn outside fold 2.

    Uses the subword vocabulary in TOKENIZER_DIR.  Rows: doc_id, held_out (fold 2)
    and the columns of ``text_likelihoods``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), folds) == 2
    scores = text_likelihoods(docs, ~held_out, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
