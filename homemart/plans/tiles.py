"""Map tiles for every zoom level, finer where listings are dense.

The map is a quadtree: a tile with more listings than its limit is split into the four tiles of
the next zoom level.  A listing's tile at the finest zoom tells its tiles at all others by dropping
bits.  A few zoom levels are counted at a time, and only listings in tiles that were split go on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.operators.checks import bounded_broadcast
from homemart.operators.quantiles import exact_percentiles
from homemart.plans.listings import current_listings
from homemart.session import written

FINEST_ZOOM = 22
ZOOMS_AT_ONCE = 6
TILE = ["market", "zoom", "x", "y"]
TILES = "market string, zoom int, x bigint, y bigint, listings bigint, split boolean, median_price double"


def finest_tile(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Column and row, from the north-west, of the web-map tile at the finest zoom (spherical Mercator)."""
    angle = F.radians(latitude)
    size = float(1 << FINEST_ZOOM)
    x = (longitude + 180) / 360
    y = (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    return F.floor(x * size), F.floor(y * size)


def tile_tree(listings: DataFrame, limit: int = 100, finest: int = FINEST_ZOOM) -> DataFrame:
    """Every tile that arises and holds a listing: its listings, whether it was split, and their median price.

    ``listings`` holds market, latitude, longitude and price.  Tiles of the ``finest`` zoom are never
    split.  Prices of 0 or less and null ones do not count for the median.
    """
    spark = listings.sparkSession
    x, y = finest_tile(F.col("latitude"), F.col("longitude"))
    open_ = written(listings.select("market", x.alias("fx"), y.alias("fy"), F.when(F.col("price") > 0, F.col("price")).alias("price")), "tile-points")
    tiles = spark.createDataFrame([], TILES)
    family = Window.partitionBy("market", "zoom", F.shiftright("x", 1), F.shiftright("y", 1))  # a tile's parts: four rows
    for first in range(0, finest + 1, ZOOMS_AT_ONCE):
        last = min(first + ZOOMS_AT_ONCE - 1, finest)
        placed = (open_.withColumn("zoom", F.explode(F.sequence(F.lit(first), F.lit(last))))
                  .select("market", "zoom", F.expr(f"shiftright(fx, {FINEST_ZOOM} - zoom)").alias("x"),
                          F.expr(f"shiftright(fy, {FINEST_ZOOM} - zoom)").alias("y"), "price"))
        counted = placed.groupBy(*TILE).agg(F.count("*").alias("listings"))
        # All points of the first zoom come from split tiles.
        arisen = (counted.withColumn("above", F.sum("listings").over(family)).where((F.col("zoom") == first) | (F.col("above") > limit))
                  .select(*TILE, "listings", ((F.col("listings") > limit) & (F.col("zoom") < finest)).alias("split")))
        medians = exact_percentiles(placed, TILE, "price", {"median_price": 0.5})
        level = written(arisen.join(medians, TILE, "left"), "tiles")
        tiles = tiles.unionByName(level)
        going_on = level.where((F.col("zoom") == last) & F.col("split")).select("market", F.col("x").alias("sx"), F.col("y").alias("sy"))
        if last == finest or going_on.isEmpty():
            break
        bits = FINEST_ZOOM - last
        inside = [open_["market"].eqNullSafe(going_on["market"]), F.shiftright("fx", bits) == F.col("sx"), F.shiftright("fy", bits) == F.col("sy")]
        open_ = written(open_.join(bounded_broadcast(going_on), inside, "left_semi"), "tile-points")
    return tiles


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles of all active listings with a location, split where they hold more than 100."""
    lat, lon = F.col("latitude"), F.col("longitude")
    shown = (F.col("status") == "Active") & lat.between(-85, 85) & (lon >= -180) & (lon < 180) & ~((lat == 0) & (lon == 0))
    return tile_tree(current_listings(spark, data_dir).where(shown))
