"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, slice_: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the group's earlier rows in the order of (slice, order).

    The total is built from the totals of earlier slices and the earlier rows of
    the row's own slice, so a group is worked on by as many tasks as it has
    slices.  ``rows`` is read twice; pass a stored table.  A null group is a
    group like any other.
    """
    sliced = rows.withColumn("slice", slice_).withColumn("value", value)
    earlier_slices = Window.partitionBy("of_group").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy(F.col(group).alias("of_group"), F.col("slice").alias("of_slice")).agg(F.sum("value").alias("total"))
              .withColumn("before", F.coalesce(F.sum("total").over(earlier_slices), F.lit(0))).drop("total"))
    earlier_rows = Window.partitionBy(group, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced.join(before, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("slice") == F.col("of_slice")))
            .withColumn(name, F.col("before") + F.coalesce(F.sum("value").over(earlier_rows), F.lit(0)))
            .drop("slice", "value", "before", "of_group", "of_slice"))


def hash_slice(hashed: Column, slices: int = 1024) -> Column:
    """The slice of a 64-bit hash: ranges of equal width, in the order of the hash."""
    return F.floor((hashed.cast("double") / 2.0 ** 64 + 0.5) * slices).cast("int")
