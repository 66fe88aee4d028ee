"""Months in which prices, rents and crime moved to a new level.

Monthly figures are computed by Spark over all rows.  Each county's series, a few hundred
months at most, is then segmented by one task with dynamic programming.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.operators.quantiles import exact_percentiles
from homemart.plans.crime import crime_mart
from homemart.plans.listings import current_listings
from homemart.sources.tables import read_table

SHORTEST = 3  # months of a segment


def segments(values: list[float]) -> list[tuple[int, int]]:
    """Cut a series into segments (start, end) so that squared distances from their means plus a price per segment are least.

    The price grows with the noise between neighbouring months.  Ties go to fewer segments, then to earlier
    cuts; sums are exact, so rounding decides none.
    """
    n, exact = len(values), [Fraction(v) for v in values]
    if n < 2 * SHORTEST:
        return [(0, n)]
    price = Fraction(2 * math.log(n)) * sum((b - a) ** 2 for a, b in zip(exact, exact[1:])) / (n - 1) / 2
    total, squares = [Fraction(0)], [Fraction(0)]
    for v in exact:
        total.append(total[-1] + v)
        squares.append(squares[-1] + v * v)
    best = {0: (Fraction(0), 0, ())}
    for end in range(SHORTEST, n + 1):
        ways = [(best[start][0] + squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start) + price,
                 best[start][1] + 1, (*best[start][2], start)) for start in best if end - start >= SHORTEST]
        best[end] = min(ways)
    starts = best[n][2]
    return list(zip(starts, (*starts[1:], n)))


def level_shifts(monthly: DataFrame) -> DataFrame:
    """One row per segment of every series: ``monthly`` holds series, county_id, month and value."""
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        values, months, out, before = rows["value"].tolist(), rows["month"].tolist(), [], None
        for number, (start, end) in enumerate(segments(values), 1):
            level = math.fsum(values[start:end]) / (end - start)
            out.append((rows["series"].iloc[0], rows["county_id"].iloc[0], number, months[start], months[end - 1], level,
                        None if not before else 100 * (level - before) / before))
            before = level
        return pd.DataFrame(out, columns=["series", "county_id", "segment", "first_month", "last_month", "level", "change_pct"])

    return monthly.groupBy("series", "county_id").applyInPandas(
        cut, "series string, county_id int, segment int, first_month date, last_month date, level double, change_pct double")


def market_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of median prices, median rents and offenses per county, and the months in which they changed."""
    month = lambda c: F.trunc(c, "month").alias("month")
    priced = current_listings(spark, data_dir).where("price > 0 AND listed_date IS NOT NULL").select(F.col("market").alias("series"), "county_id", month("listed_date"), "price")
    medians = exact_percentiles(priced, ["series", "county_id", "month"], "price", {"value": 0.5})
    dates = read_table(spark, data_dir, "crime_incidents").where("incident_date IS NOT NULL").select("incident_id", month("incident_date")).dropDuplicates(["incident_id"])
    offenses = (crime_mart(spark, data_dir).select("incident_id", "county_id").join(dates, "incident_id").groupBy("county_id", "month")
                .agg(F.count("*").cast("double").alias("value")).withColumn("series", F.lit("CRIME")))
    return level_shifts(medians.unionByName(offenses))
