"""Exact percentiles per group with linear interpolation.

The percentile of ``p`` in a group of ``n`` values sits at 0-based position
``p * (n - 1)`` of the ascending values, interpolating between the two
neighbouring ranks (so the median of an even count is the mean of the two
middle values).

Values are first counted per (group, value) with a map-side combined
aggregate.  Each value then belongs to a slice, a fixed function of the value
itself that keeps their order and is about 0.4 % wide.  The totals of the slices
show which of them hold the wanted positions, and only those are ranked, each on
its own.  So a group of any size is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homemart.operators.joins import join_null_safe

SLICES_PER_E_FOLD = 256


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: Column | str,
                      probs: Mapping[str, float], count_name: str | None = None,
                      weight: str | None = None) -> DataFrame:
    """One row per group: ``groups``, optional count, and one column per probability.

    ``weight`` names a column holding how many times each input row occurs,
    for input that has already been counted.
    """
    positions = {}
    for name, p in probs.items():
        positions |= {f"_lo_{name}": F.floor(_position(p)), f"_hi_{name}": F.ceil(_position(p))}
    out = ordered_values(df, groups, value, positions, weight)
    cols = [F.col(g) for g in groups]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    for name, p in probs.items():
        frac = _position(p) - F.floor(_position(p))
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return out.select(*cols)


def _position(p: float) -> Column:
    return F.lit(float(p)) * (F.col("_n") - 1)


def ordered_values(df: DataFrame, groups: Sequence[str], value: Column | str, positions: Mapping[str, Column],
                   weight: str | None = None) -> DataFrame:
    """One row per group: ``groups``, ``_n`` (its number of values) and the value at each 0-based position.

    Positions are expressions over ``_n``.  One outside 0 to ``_n`` - 1 gives NULL, and a group with no other
    is left out.
    """
    groups = list(groups)
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    counted = (df.select(*groups, v.cast("double").alias("_v"), w.alias("_c"))
               .where(F.col("_v").isNotNull())
               .groupBy(*groups, "_v").agg(F.sum("_c").alias("_c"))
               .withColumn("_slice", slice_of(F.col("_v"))))
    totals = counted.groupBy(*groups, "_slice").agg(F.sum("_c").alias("_in_slice"))
    wanted = slices_holding(totals, groups, positions.values())
    return values_at(join_null_safe(counted, wanted, [*groups, "_slice"]), groups, positions)


def slice_of(value: Column) -> Column:
    """The slice of a value: whole numbers that rise with the value."""
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * SLICES_PER_E_FOLD)


def slices_holding(totals: DataFrame, groups: Sequence[str], positions: Iterable[Column]) -> DataFrame:
    """The slices that hold a wanted position, with ``_before`` (values in lower slices) and the group's ``_n``.

    ``totals`` has one row per group and ``_slice`` with the number of values ``_in_slice``.
    """
    in_order = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = (totals.withColumn("_before", F.coalesce(F.sum("_in_slice").over(in_order), F.lit(0)))
              .withColumn("_n", F.sum("_in_slice").over(Window.partitionBy(*groups))))
    wanted = F.lit(False)
    for position in positions:
        wanted = wanted | ((position >= F.col("_before")) & (position < F.col("_before") + F.col("_in_slice")))
    return placed.where(wanted).drop("_in_slice")


def values_at(counted: DataFrame, groups: Sequence[str], positions: Mapping[str, Column]) -> DataFrame:
    """Read the values at ``positions`` off (group, ``_slice``, ``_v``, ``_c``) rows joined with their wanted slices."""
    inside = (Window.partitionBy(*groups, "_slice").orderBy("_v")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counted.withColumn("_end", F.col("_before") + F.sum("_c").over(inside))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    here = [F.max(F.when((F.col("_start") <= position) & (position < F.col("_end")), F.col("_v"))).alias(name)
            for name, position in positions.items()]
    return ranked.groupBy(*groups).agg(F.first("_n").alias("_n"), *here)
