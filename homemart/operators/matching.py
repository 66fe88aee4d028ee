"""Match weights learned without labels, from how often candidate pairs agree in what.

Every comparison of a pair has a few levels.  Pairs of the same thing reach the levels
with other chances than pairs of different things, and both sets of chances follow
from the counts of all observed patterns by expectation-maximisation.  There are few
patterns however many pairs there are, so only their counts leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = -1  # a value is missing, which speaks neither for nor against a match


def match_weights(patterns: np.ndarray, counts: np.ndarray, levels: Sequence[int], rounds: int = 200) -> tuple[float, list[np.ndarray]]:
    """The prior log-odds of a match, and per comparison the log-ratio of each level's chances.

    ``patterns`` has a row per pattern and a column per comparison, holding its level (0
    best) or UNKNOWN.  Matches start out as the pairs that agree better.
    """
    same = [np.linspace(4, 1, n) / np.linspace(4, 1, n).sum() for n in levels]
    other = [chances[::-1] for chances in same]
    share, counts = 0.5, counts.astype(float)
    for _ in range(rounds):
        odds = np.log(share) - np.log(1 - share) + _evidence(patterns, [np.log(s) - np.log(o) for s, o in zip(same, other)])
        matched = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = float(np.clip(matched.sum() / max(counts.sum(), 1), 1e-6, 1 - 1e-6))
        for i, n in enumerate(levels):
            known = patterns[:, i] != UNKNOWN
            for chances, weight in ((same, matched), (other, counts - matched)):
                seen = np.bincount(patterns[known, i], weight[known], minlength=n) + 0.1
                chances[i] = seen / seen.sum()
    return float(np.log(share / (1 - share))), [np.log(s) - np.log(o) for s, o in zip(same, other)]


def _evidence(patterns: np.ndarray, weights: Sequence[np.ndarray]) -> np.ndarray:
    return sum(np.where(patterns[:, i] == UNKNOWN, 0.0, w[patterns[:, i]]) for i, w in enumerate(weights))


def match_probability(pairs: DataFrame, comparisons: Sequence[str], levels: Sequence[int]) -> Column:
    """The probability that a pair is a match, from the level columns ``comparisons`` of all ``pairs``."""
    rows = pairs.groupBy(*comparisons).count().collect()  # one row per pattern, of which there are few
    patterns = np.array([[r[c] for c in comparisons] for r in rows], dtype=int).reshape(-1, len(comparisons))
    prior, weights = match_weights(patterns, np.array([r["count"] for r in rows]), levels)
    odds = F.lit(prior)
    for name, of_level in zip(comparisons, weights):
        odds = odds + F.when(F.col(name) == UNKNOWN, 0.0).otherwise(F.array(*map(F.lit, of_level.tolist()))[F.greatest(F.col(name), F.lit(0))])
    return 1 / (1 + F.exp(-odds))
