"""Least squares with a free level for every member of two groupings.

Subtracting the averages of one grouping from everything removes its levels exactly; those of the
other stay as columns of 0 and 1.  All sums this needs follow from one aggregate per pair of
groups, so rows are read once and only a small matrix reaches the driver, whatever the number of rows
or members of the first grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemart.session import written

NOTHING_LEFT = 1e-9  # share of a term's variation below which groups and earlier terms determine it


def two_way_effects(rows: DataFrame, outcome: str, terms: Sequence[str], many: str, few: str) -> tuple[list[float | None], int]:
    """The factor of every term and the number of rows, with levels for the groupings ``many`` and ``few``.

    ``few`` may have some thousand members.  A null is a member of its own.  Rows that lack a value of
    the outcome or a term do not count.  A term that the groups and the terms before it determine has no factor.
    """
    names = [*terms, outcome]
    complete = rows.dropna(subset=names).select(F.struct(many).alias("g"), F.struct(few).alias("h"), *[F.col(c).cast("double") for c in names])
    centre = complete.agg(F.count("*"), *[F.avg(c) for c in names]).first()
    if not centre[0]:
        return [None] * len(terms), 0
    value = [F.col(c) - F.lit(m) for c, m in zip(names, centre[1:])]  # keeps the sums small
    k = len(names)
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    cells = written(complete.groupBy("g", "h").agg(F.count("*").alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(value)],
                                                   *[F.sum(value[i] * value[j]).alias(f"q{i}_{j}") for i, j in upper]), "effect-cells")
    of_group = cells.groupBy(F.col("g").alias("of")).agg(F.sum("n").alias("all"), *[F.sum(f"s{i}").alias(f"t{i}") for i in range(k)])

    # Products of the values, of values and members of ``few``, and of its members, each less what the averages of ``many`` explain.
    squares = cells.agg(*[F.sum(f"q{i}_{j}") for i, j in upper]).first()
    explained = of_group.agg(*[F.sum(F.col(f"t{i}") * F.col(f"t{j}") / F.col("all")) for i, j in upper]).first()
    joined = cells.join(of_group, F.col("g") == F.col("of"))
    sums = joined.groupBy("h").agg(F.sum("n"), *[F.sum(F.col(f"s{i}") - F.col("n") * F.col(f"t{i}") / F.col("all")) for i in range(k)]).collect()
    other = cells.select(F.col("g").alias("of2"), F.col("h").alias("h2"), F.col("n").alias("n2"))
    shared = joined.join(other, F.col("g") == F.col("of2")).groupBy("h", "h2").agg(F.sum(F.col("n") * F.col("n2") / F.col("all"))).collect()

    at = {row[0]: i for i, row in enumerate(sums)}
    m = len(at)
    gram, whole = np.zeros((m + k, m + k)), np.zeros(m + k)
    for row in sums:
        i = at[row[0]]
        gram[i, i] = whole[i] = row[1]
        gram[i, m:] = gram[m:, i] = row[2:]
    for h, h2, product in shared:
        gram[at[h], at[h2]] -= product
    for (i, j), q, e in zip(upper, squares, explained):
        gram[m + i, m + j] = gram[m + j, m + i] = q - e
        if i == j:
            whole[m + i] = q
    return _factors(gram, whole, m, len(terms)), centre[0]


def _factors(gram: np.ndarray, whole: np.ndarray, levels: int, terms: int) -> list[float | None]:
    """Solve the normal equations, leaving out columns that those before them determine."""
    left, kept = gram.copy(), []
    for i in range(levels + terms):
        if left[i, i] > NOTHING_LEFT * whole[i]:
            kept.append(i)
            left = left - np.outer(left[:, i], left[i]) / left[i, i]
    solved = dict(zip(kept, np.linalg.solve(gram[np.ix_(kept, kept)], gram[kept, -1]))) if kept else {}
    return [float(solved[levels + i]) if levels + i in solved else None for i in range(terms)]
