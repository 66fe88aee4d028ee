"""Asking prices of homes for sale against similar homes close by.

Distances are taken between points in space, so the same rule holds at every
latitude and across the date line.  Space is cut into cubes twice as wide as the
search radius.  Each cube gets, besides its own homes, the prices of all homes within
the radius of its sides, so its homes find their neighbours there.

There are far more pairs of neighbours than homes where many are for sale.  So pairs
are only looked at inside a task, some at a time, and a place leaves it with the
number of its neighbours and the values next to the middle.  All homes at one point
share the same neighbours: they are looked up once for the point, and a home's own
price is taken out at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.operators.joins import join_null_safe
from homemart.plans.listings import FOR_SALE, current_listings

EARTH_RADIUS_KM = 6371.0
PLACE = ["property_type", "latitude", "longitude"]
AXES = ["x", "y", "z"]
MIDDLE = "property_type string, latitude double, longitude double, _n bigint, _a double, _b double, _c double"
PAIRS_AT_ONCE = 1 << 18
TILED_FROM = 5000  # prices in a cube


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per square foot of every active home for sale, against the median of its type within two kilometres."""
    return comparables_of(current_listings(spark, data_dir).where(F.col("market") == FOR_SALE))


def comparables_of(listings: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """One row per active listing with a price, an area and a location.

    ``comparables`` counts the other listings of its type within ``radius_km``; without
    any, their median and the ratio to it are NULL.
    """
    at_origin = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    homes = (listings.where((F.col("status") == "Active") & (F.col("price") > 0) & (F.col("square_footage") > 0)
                            & ~F.coalesce(at_origin, F.lit(False)))
             .select("id", *PLACE, (F.col("price") / F.col("square_footage")).alias("price_per_sqft")))
    around = _middle_prices(homes, radius_km)
    own, others = F.col("price_per_sqft"), F.coalesce(F.col("_n") - 1, F.lit(0))
    low = F.when(own > F.col("_a"), F.col("_a")).otherwise(F.col("_b"))
    next_low = F.when(own > F.col("_b"), F.col("_b")).otherwise(F.col("_c"))
    median = F.when(others > 0, F.when(others % 2 == 1, low).otherwise((low + next_low) / 2))
    return (join_null_safe(homes, around, PLACE, "left")
            .select("id", "property_type", "price_per_sqft", others.alias("comparables"),
                    median.alias("median_price_per_sqft"), (own / median).alias("ratio")))


def _middle_prices(homes: DataFrame, radius_km: float) -> DataFrame:
    """For each place, ``_n`` prices of its type lie within the radius, its own included; ``_a``, ``_b`` and ``_c`` are in their middle.

    Without a home of the place, the two middle values of the other ``_n`` - 1 are among these three.
    """
    width = 2 * radius_km
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    prices = (homes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .groupBy(*PLACE, "price_per_sqft").agg(F.count(F.lit(1)).alias("times")).select("*", *_in_space()))
    for a in AXES:
        reach = [F.floor((F.col(a) + side) / width) for side in (-radius_km, radius_km)]
        prices = prices.withColumn(f"cube_{a}", F.explode(F.array_distinct(F.array(*reach))))
    inside = [F.floor(F.col(a) / width) == F.col(f"cube_{a}") for a in AXES]
    return (prices.withColumn("asks", inside[0] & inside[1] & inside[2])
            .groupBy(*[f"cube_{a}" for a in AXES])
            .applyInPandas(lambda cube: _middles_in_cube(cube, radius_km, chord), MIDDLE))


def _middles_in_cube(cube: pd.DataFrame, radius_km: float, chord: float) -> pd.DataFrame:
    """The middle prices around each place that ``asks``, from all prices that reach into its cube."""
    if not cube["asks"].any():
        return cube[PLACE][:0].assign(_n=0, _a=0.0, _b=0.0, _c=0.0)
    cube = cube.sort_values("price_per_sqft")
    kinds = pd.factorize(cube["property_type"], use_na_sentinel=False)[0]
    points, values, times = cube[AXES].to_numpy(), cube["price_per_sqft"].to_numpy(), cube["times"].to_numpy()
    places = cube.assign(kind=kinds)[cube["asks"]].drop_duplicates(["kind", "latitude", "longitude"])
    asking, middles = places[AXES].to_numpy(), np.full((len(places), 3), np.nan)
    totals = np.zeros(len(places), dtype=np.int64)
    # Places are taken by type, and many of them by small tiles, so that only prices around the tile are compared.
    tiles = pd.DataFrame(np.floor(asking * 4 / radius_km) if len(cube) > TILED_FROM else np.zeros(asking.shape)).assign(kind=places["kind"].to_numpy())
    for (*_, kind), tile in tiles.groupby([0, 1, 2, "kind"]).indices.items():
        low, high = asking[tile].min(axis=0) - 1.001 * radius_km, asking[tile].max(axis=0) + 1.001 * radius_km
        near = np.flatnonzero((kinds == kind) & ((points >= low) & (points <= high)).all(axis=1))
        around, near_times, near_values = points[near], times[near], values[near]
        at_once = max(1, PAIRS_AT_ONCE // len(near))
        for chosen in np.split(tile, range(at_once, len(tile), at_once)):
            apart = sum((around[:, a] - asking[chosen, a, None]) ** 2 for a in range(3))
            ends = np.cumsum(np.where(apart <= chord ** 2, near_times, 0), axis=1)
            totals[chosen] = ends[:, -1]
            for place, end in zip(chosen, ends):
                first = (end[-1] - 2) // 2
                wanted = np.array([p for p in range(first, first + 3) if 0 <= p < end[-1]])
                middles[place, wanted - first] = near_values[np.searchsorted(end, wanted, side="right")]
    return places[PLACE].assign(_n=totals, _a=middles[:, 0], _b=middles[:, 1], _c=middles[:, 2])


def _in_space() -> list[Column]:
    """The place as a point in space, in kilometres from the centre of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(EARTH_RADIUS_KM * part).alias(name) for name, part in
            zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))]
