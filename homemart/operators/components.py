"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemart.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``edges`` holds pairs (a, b) in any order, repeats and loops allowed; nulls
    are ignored.  Returns one row (node, component) per node that has a link to
    another node and is not itself the smallest of its component.

    Alternates two contractions: link every larger neighbour, then every smaller
    one, to the smallest neighbour.  The number of rounds grows with the
    logarithm of the longest chain.  Each round is written to the shared work
    folder, so a lost executor costs one round at most, and only a count and a
    checksum come back to the driver.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    pairs = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, step = None, 0
    while True:
        path = f"{folder}/{step}"
        pairs.distinct().write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return pairs.toDF("node", "component")
        before, step = state, step + 1
        pairs = _link_smaller(_link_larger(pairs))


def _link_larger(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = pairs.union(pairs.select("b", "a"))
    smallest = both.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low"))
    return (both.join(smallest, F.col("a") == F.col("centre")).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _link_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low"))
    return (pairs.join(smallest, F.col("a") == F.col("centre"))
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")))
