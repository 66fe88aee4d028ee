"""Text quality by weak supervision.

Each rule looks at one property of a text and votes good, bad or not at all.  No
rule has to be right: expectation-maximisation over all documents estimates how
often each rule votes which way on good and on bad texts, and a text is kept if
its votes together make it more likely good than bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.llm.text import BLANKS, ascii_words, stored

SYMBOLS = "#*$%&|<>"
FALSE_ALARMS = 0.001

# Name, highest value that looks good, lowest value that looks bad.
RULES = [
    ("symbols_per_word", 0.02, 0.2),
    ("repeated_words", 0.05, 0.2),
    ("repeated_lines", 0.02, 0.5),
    ("capital_words", 0.2, 0.5),
    ("exclamations_per_word", 0.02, 0.2),
    ("wordless_tokens", 0.05, 0.2),  # words without a letter or digit
    ("distance_from_usual_word_length", 3.0, 6.0),
    ("repetition_of_single_words", 0.7, 0.9),
]


def _repeated_words(words: list[str]) -> int:
    """Words inside five-word windows that occur at least twice, the first occurrence included."""
    if len(words) < 5 or len(set(words)) == len(words):
        return 0
    numbers: dict[str, int] = {}
    one = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """One number for every different pair."""
        return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]

    two = joined(one[:-1], one[1:])
    five = joined(joined(two[:-2], two[2:])[:-1], one[4:]) if len(two) > 3 else one[:0]
    starts = np.flatnonzero(np.bincount(five)[five] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + 5, -1)
    return int((np.cumsum(covered) > 0).sum())


def _repetition(words: list[str]) -> float:
    """Mean share of repeated words over stretches of 200, so that long texts compare with short ones."""
    stretches = [words[at:at + 200] for at in range(0, len(words), 200)]
    return 1 - sum(len(set(stretch)) for stretch in stretches) / len(words)


def measures(text: str | None) -> tuple[int, int, int, int, int, str]:
    """Word count, characters in words, symbols, repeated lines, repeated words, and the rules' votes.

    The votes are one character per rule: ``+`` good, ``-`` bad, ``0`` none.  A
    text without words gets no votes.
    """
    text = text or ""
    words = ascii_words(text)
    n = len(words)
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated_lines = len(lines) - len(set(lines))
    repeated_words = _repeated_words(words)
    if not n:
        return 0, chars, symbols, repeated_lines, repeated_words, "0" * len(RULES)
    short = [word for word in words if len(word) < 4]
    values = (symbols / n, repeated_words / n, repeated_lines / len(lines), sum(map(str.isupper, words)) / n,
              text.count("!") / n, sum(not any(map(str.isalnum, word)) for word in short) / n,
              abs(chars / n - 5.5), _repetition(words))
    votes = "".join("+" if value <= good else "-" if value >= bad else "0" for value, (_, good, bad) in zip(values, RULES))
    return n, chars, symbols, repeated_lines, repeated_words, votes


def posteriors(patterns: list[str], counts: list[int], trust: float = 10.0, rounds: int = 200) -> np.ndarray:
    """Probability that texts with each vote pattern are good, by expectation-maximisation.

    Abstentions count as missing.  Every rule has its own chance of a good vote on good and on bad
    texts, estimated from all votes.  The rules' limits are set so that a bad vote on a good text is
    rare; this knowledge, ``FALSE_ALARMS``, enters the estimates as ``trust`` times as many made-up votes as there
    are texts.  With much less of it, the votes alone would take the most common fault for a property of good texts.
    """
    votes = np.array([[{"+": 1.0, "-": -1.0, "0": 0.0}[v] for v in p] for p in patterns]).reshape(len(patterns), len(RULES))
    weight = np.asarray(counts, dtype=float)
    up, down = votes > 0, votes < 0
    expected, made_up = (1 - FALSE_ALARMS, 0.7), (trust * weight.sum() + 2, 2)  # of a good vote, on good and on bad texts
    chance = np.tile(np.array(expected)[:, None], (1, votes.shape[1]))
    prior = 0.85
    for _ in range(rounds):
        log = up @ np.log(chance).T + down @ np.log(1 - chance).T + np.log([prior, 1 - prior])
        good = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -500, 500)))
        for row, share in enumerate((good, 1 - good)):
            mass = weight * share
            chance[row] = (mass @ up + made_up[row] * expected[row]) / (mass @ (up | down) + made_up[row])
        prior = float((weight @ good + 1) / (weight.sum() + 2))
    return good


def quality(docs: DataFrame) -> DataFrame:
    """Measure every text and judge it by the weighted votes of all rules.

    Rows: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    good (probability).  The rules' reliability is estimated from all rows; what
    reaches the driver is one count per vote pattern, of which there are at most
    3 to the number of rules.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([measures(text) for text in batch["text"]], columns=names)
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), rows], axis=1)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "votes"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} bigint" for name in names[:-1]) + ", votes string"
    table = stored(docs.select("doc_id", "text").mapInPandas(measured, schema), "text-measures")
    seen = sorted(table.groupBy("votes").count().collect())
    good = posteriors([row["votes"] for row in seen], [row["count"] for row in seen])
    judged = docs.sparkSession.createDataFrame([(row["votes"], float(p)) for row, p in zip(seen, good)], "votes string, good double")
    return table.join(F.broadcast(judged), "votes").drop("votes")  # at most one row per vote pattern


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it is kept.

    A document fails outright with fewer than 10 words or with over a fifth of
    its words in repeated passages; of the others, those more likely good than
    bad are kept.
    """
    table = quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (table.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("good") >= 0.5))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good"))
