"""Data tests as DataFrames of violations.

A test returns the offending values or rows; it passes when it returns
nothing.  Each test is a single aggregation or anti-join, combined map-side
before any shuffle, so it scales with the table.  Small broadcast lookups
are only used behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a whole row, so that rows can be compared without moving their columns."""
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in more than one row: value, occurrences."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the number of NULLs in each of ``columns`` (one pass)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def negative_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and column whose value is below zero (NULL and zero pass)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return (df.select(*keep, F.explode(F.filter(cells, lambda x: x["value"] < 0)).alias("_cell"))
            .select(*keep, "_cell.column", "_cell.value"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values with no parent row: value and the number of child rows carrying it."""
    counted = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k"))
               .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return counted.join(parents, "_k", "left_anti")


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check is a bounded count (it stops reading after ``max_rows + 1``
    rows).  A larger side is returned unchanged, leaving Spark to plan a
    shuffle join, which adaptive execution may still convert at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
