"""Near-duplicate vectors by cosine, compared in tiles along principal axes.

Vectors are rotated so that the axes with the most variance come first.  Halving the
vectors along one leading axis after another gives blocks of neighbours.  Unit vectors with
a high cosine are close on every axis, so two blocks that are too far apart hold no pair
and are never brought together.  A tile, one block or two, adds up the products of the leading axes and bounds what the others can still
add by the length of the vectors' remainders; pairs that cannot reach the
threshold any more are left out of the next step.  Pairs that reach the end are
decided by the cosine of the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.llm.text import stored
from homemart.llm.tiles import spanning_links
from homemart.operators.components import connected_components

LEADING = 8  # axes along which vectors are halved and blocks compared
SLACK = 1e-9  # rounding allowance of the bounds; the final decision has none


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length in use, the axes (as columns) by falling variance over all vectors."""
    sizes = [row[0] for row in vectors.select(F.size("embedding")).distinct().collect()]
    axes = {}
    for size in sizes:
        same = vectors.where(F.size("embedding") == size).select(array_to_vector(F.col("embedding").cast("array<double>")).alias("v"))
        axes[size] = np.eye(size) if len(same.take(2)) < 2 else \
            PCA(k=size, inputCol="v", outputCol="pc").fit(same).pc.toArray()
    return axes


def close_pairs(vectors: np.ndarray, axes: np.ndarray, rows: np.ndarray, others: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with i in ``rows`` and j in ``others`` whose cosine is at least ``threshold``."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]) @ axes
    size = turned.shape[1]
    steps = sorted({min(size, step) for step in (max(1, size // 8), size // 4, size // 2)} | {size})
    rest = np.sqrt(np.maximum(np.cumsum((turned ** 2)[:, ::-1], axis=1)[:, ::-1], 0))
    rest = np.concatenate([rest, np.zeros((len(turned), 1))], axis=1)

    first = steps[0]
    product = turned[rows, :first] @ turned[others, :first].T
    at, to = np.nonzero(product + rest[rows, first][:, None] * rest[others, first] >= threshold - SLACK)
    product, i, j = product[at, to], rows[at], others[to]
    for start, end in zip(steps, steps[1:]):
        product = product + np.einsum("ij,ij->i", turned[i, start:end], turned[j, start:end])
        open_ = product + rest[i, end] * rest[j, end] >= threshold - SLACK
        product, i, j = product[open_], i[open_], j[open_]
    cosine = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (length[i] * length[j])
    return i[cosine >= threshold], j[cosine >= threshold]


@dataclass
class Halving:
    """Splits along the leading axes: node i sends values of ``axis[i]`` up to ``middle[i]`` to node 2i+1, others to 2i+2."""

    axis: np.ndarray
    middle: np.ndarray

    def leaf(self, places: np.ndarray) -> np.ndarray:
        """The leaf of every row of coordinates."""
        node = np.zeros(len(places), np.int64)
        for _ in range(len(self.axis).bit_length()):
            node = 2 * node + 1 + (places[np.arange(len(places)), self.axis[node]] > self.middle[node])
        return node


def halve(places: np.ndarray, depth: int) -> Halving:
    """Halve sampled coordinates ``depth`` times, each time along the axis on which a part is widest."""
    axis, middle = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
    parts = {0: places}
    for node in range(len(axis)):
        part = parts.pop(node)
        if len(part):
            axis[node] = np.argmax(part.max(axis=0) - part.min(axis=0))
            middle[node] = np.median(part[:, axis[node]])
        above = part[:, axis[node]] > middle[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~above], part[above]
    return Halving(axis, middle)


def neighbouring_tiles(vectors: DataFrame, axes: dict[int, np.ndarray], threshold: float, tile_rows: int, sample_rows: int = 50_000) -> DataFrame:
    """Deal vectors into tiles so that every two with a cosine of ``threshold`` or more meet in one.

    ``vectors`` holds label, dims, embedding and h1 (a hash).  Adds ``tile``, ``block`` and ``within`` (a tile of one block
    compares all its members, one of two blocks only members of different blocks).  Where to halve is read off
    at most about ``sample_rows`` vectors of a label; the bounds of the blocks cover all.
    """
    key = ["label", "dims"]
    sizes = {(r["label"], r["dims"]): r["count"] for r in vectors.groupBy(*key).count().where("count > 1").collect()}  # one row per label

    def leading(batch: pd.DataFrame) -> np.ndarray:
        matrix = np.stack(batch["embedding"].to_numpy()).astype(np.float64)
        turned = (matrix / np.linalg.norm(matrix, axis=1)[:, None]) @ axes[matrix.shape[1]][:, :LEADING]
        return np.pad(turned, ((0, 0), (0, LEADING - turned.shape[1])))

    splits = {}
    for group, size in sizes.items():
        if size > tile_rows:
            part = vectors.where((F.col("label") == group[0]) & (F.col("dims") == group[1]))
            share = min(1.0, sample_rows / size)
            sampled = part.where(F.pmod("h1", F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("embedding").toPandas()
            if len(sampled):
                splits[group] = halve(leading(sampled), (-(-size // tile_rows) - 1).bit_length())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby(key):
                spots = leading(rows)
                leaf = splits[group].leaf(spots) if group in splits else np.zeros(len(rows), np.int64)
                yield rows.assign(leaf=leaf, spot=list(spots))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    placed = stored(vectors.mapInPandas(place, f"{columns}, leaf bigint, spot array<double>"), "placed-vectors")
    # Vectors that no axis tells apart can still crowd a leaf, which is then cut by their hash.
    crowd = placed.groupBy(*key, "leaf").agg(F.ceil(F.count("*") / tile_rows).alias("cuts"))
    member = stored(placed.join(F.broadcast(crowd), [*key, "leaf"])  # one row per leaf
                    .withColumn("block", F.col("leaf") * (1 << 20) + F.pmod(F.shiftright("h1", 20), F.col("cuts"))).drop("leaf", "cuts"), "vector-blocks")
    edges = [f(F.col("spot")[i]).alias(f"{name}{i}") for i in range(LEADING) for name, f in (("low", F.min), ("high", F.max))]
    boxes = stored(member.groupBy(*key, "block").agg(*edges), "block-bounds")
    gap = lambda i: F.greatest(F.col(f"a.low{i}") - F.col(f"b.high{i}"), F.col(f"b.low{i}") - F.col(f"a.high{i}"), F.lit(0.0))
    apart = sum((F.pow(gap(i), 2) for i in range(LEADING)), F.lit(0.0))
    near = (boxes.alias("a").join(boxes.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in key] + [F.col("a.block") <= F.col("b.block")])
            .where(apart <= 2 - 2 * threshold + SLACK).select("a.label", "a.dims", F.col("a.block").alias("one"), F.col("b.block").alias("two"))
            .withColumn("tile", F.xxhash64("one", "two")))
    near = stored(near, "near-blocks")
    meetings = near.select(*key, "tile", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"), (F.col("one") == F.col("two")).alias("within"))
    return member.drop("spot").join(meetings, [*key, "block"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 2048) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    ``vectors`` holds (vec_id, embedding, label).  Rows: vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable) and kept.
    Null, zero and non-finite vectors, and those without a label, link with
    nothing; so do vectors of different lengths.  Equal vectors are compared once
    and counted as often as they occur.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size) & F.col("label").isNotNull(), F.lit(False))
    marked = stored(vectors.select("vec_id", "label", "embedding", usable.alias("usable"),
                                   F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")), "vectors")
    copies = stored(marked.where("usable AND vec_id IS NOT NULL").groupBy("label", "h1", "h2").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "distinct-vectors")
    axes = principal_axes(copies)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(tile["embedding"].to_numpy()).astype(np.float64)
        block, ids, weight = tile["block"].to_numpy(), tile["first_id"].to_numpy(), tile["copies"].to_numpy()
        basis, counted, links = axes[matrix.shape[1]], np.zeros(len(tile), np.int64), []
        rows = np.arange(len(tile)) if tile["within"].iloc[0] else np.flatnonzero(block == block.min())
        others = rows if tile["within"].iloc[0] else np.flatnonzero(block != block.min())
        for part in np.array_split(rows, max(1, len(rows) // 512)):
            i, j = close_pairs(matrix, basis, part, others, threshold)
            if tile["within"].iloc[0]:
                i, j = i[i != j], j[i != j]
            else:
                np.add.at(counted, j, weight[i])
            np.add.at(counted, i, weight[j])
            links.append(spanning_links(len(tile), i, j))
        nodes, roots = spanning_links(len(tile), *map(np.concatenate, zip(*links)))
        root = np.arange(len(tile))
        root[nodes] = roots
        linked = counted > 0
        return pd.DataFrame({"node": ids[linked], "n": counted[linked], "root": ids[root[linked]]})

    dealt = neighbouring_tiles(copies.withColumn("dims", F.size("embedding")), axes, threshold, tile_rows)
    found = stored(dealt.groupBy("label", "dims", "tile").applyInPandas(compare, "node bigint, n bigint, root bigint"), "vector-links")
    groups = connected_components(found.select("node", "root"))
    counts = found.groupBy(F.col("node").alias("first_id")).agg(F.sum("n").alias("n"))
    named = (copies.drop("embedding").join(counts, "first_id", "left")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select("label", "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id"), F.lit(True).alias("usable")))
    return (marked.drop("embedding").join(named, ["label", "h1", "h2", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.98)
