"""Join helpers.

``join_null_safe`` joins on keys that may be NULL, treating NULLs as equal.
Spark still plans ``<=>`` keys as an equi-join (hash or sort-merge), so this
costs no more than a plain key join.  The right side's key columns are
renamed first, which also makes self-joins of a derived table unambiguous.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the result keeps the left keys."""
    renamed = {k: f"__r_{k}" for k in keys}
    r = right.select(*[F.col(k).alias(renamed[k]) for k in keys],
                     *[F.col(c) for c in right.columns if c not in renamed])
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())
