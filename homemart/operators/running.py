"""Running totals inside groups of any size.

The total before a row is the total of the group's earlier slices plus that of
the earlier rows in the row's own slice.  So a group is worked on by as many
tasks as it has slices, and only the slice totals meet in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homemart.operators.joins import join_null_safe


def totals_before(rows: DataFrame, groups: Sequence[str], slice_: Column, order: Sequence[str],
                  totals: Mapping[str, Column]) -> DataFrame:
    """Add each column of ``totals``: the sum of its expression over the group's earlier rows.

    Rows are ordered by ``slice_``, then ``order``.  NULL groups count as groups,
    NULL values as zero.
    """
    names = list(totals)
    sliced = rows.select("*", slice_.alias("_slice"), *[F.coalesce(v, F.lit(0)).alias(f"_v_{n}") for n, v in totals.items()])
    earlier_slices = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(*groups, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    per_slice = (sliced.groupBy(*groups, "_slice").agg(*[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in names])
                 .select(*groups, "_slice", *[F.coalesce(F.sum(f"_s_{n}").over(earlier_slices), F.lit(0)).alias(f"_b_{n}")
                                              for n in names]))
    inside = sliced.select("*", *[F.coalesce(F.sum(f"_v_{n}").over(earlier_rows), F.lit(0)).alias(f"_i_{n}") for n in names])
    return join_null_safe(inside, per_slice, [*groups, "_slice"]).select(
        *rows.columns, *[(F.col(f"_b_{n}") + F.col(f"_i_{n}")).alias(n) for n in names])
