"""Comparison of the members of large groups in tiles of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiled(members: DataFrame, keys: list[str], spread: Column, tile_rows: int) -> DataFrame:
    """Deal each group with more than one member into tiles, so that every two members meet in one tile.

    A group is cut into blocks of about ``tile_rows`` members by the hash
    ``spread``; a tile holds one block or two.  Adds the columns ``tile`` (its
    number in the group), ``block`` and ``within`` (a tile of one block compares
    all its members, one of two blocks only members of different blocks).
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    dealt = (members.join(sizes, keys)
             .withColumn("blocks", F.ceil(F.col("group_rows") / tile_rows).cast("int"))
             .withColumn("block", F.pmod(spread, F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (dealt.withColumn("tile", low.cast("long") * F.col("blocks") + high)
            .withColumn("within", F.col("block") == F.col("other"))
            .drop("group_rows", "blocks", "other"))


def spanning_links(size: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node it is connected with: at most one per node, however many pairs."""
    root = np.arange(size)
    while len(left):
        a, b = root[left], root[right]
        open_ = a != b
        if not open_.any():
            break
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    nodes = np.flatnonzero(root != np.arange(size))
    return nodes, root[nodes]
