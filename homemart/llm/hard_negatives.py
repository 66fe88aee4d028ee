"""Hard negatives for training embedding models: other-label vectors that score close to the positives.

Scores are exact integer inner products, read from tables instead of multiplied.
Every vector is packed once into bit planes: one byte holds the same bit of eight
neighbouring components.  An anchor's table lists, for each group of eight
components, the sums of all 256 subsets of them.  A candidate's byte picks its
subset's sum; adding up the groups and shifting from plane to plane gives the score.

Anchors are taken in blocks of bounded size.  For each block Spark passes over all packed
vectors twice: once for the positives, then for the negatives between
their bounds.  Tasks keep the leading rows of their part only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.llm.text import stored
from homemart.session import new_work_dir

LARGEST = 1 << 24  # a component beyond this has no exact 64-bit score
TILE_ANCHORS, TILE_ROWS = 256, 1024
NO_ID = (1 << 63) - 1  # stands for a null id, which sorts last


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Pack whole numbers (rows x components) into bytes: rows x planes x groups of eight components.

    Plane p holds bit p of every component; the last one is the sign.
    """
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    return np.stack([np.packbits((padded >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in range(planes)], axis=1)


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The whole numbers in bit planes, padded with zeros to a multiple of eight components."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weight = 1 << np.arange(packed.shape[1])
    weight[-1] *= -1
    return np.einsum("npc,p->nc", bits, weight)


def subset_sums(anchors: np.ndarray, largest: int) -> np.ndarray:
    """For each group of eight components, the sums of all 256 subsets of every anchor: groups x 256 x anchors."""
    small = largest * np.abs(anchors).sum(axis=1).max(initial=0) < 1 << 30
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(np.int32 if small else np.int64)
    sums = np.zeros((len(groups), 256, len(anchors)), groups.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products of all packed rows with all anchors of a table: rows x anchors."""
    out = np.zeros((len(packed), sums.shape[2]), sums.dtype)
    for start in range(0, len(packed), TILE_ROWS):
        total, rows = out[start:start + TILE_ROWS], packed[start:start + TILE_ROWS]
        found = np.empty_like(total)
        for plane in reversed(range(packed.shape[1])):
            np.left_shift(total, 1, out=total)
            for group, table in enumerate(sums):
                np.take(table, rows[:, plane, group], axis=0, out=found, mode="clip")
                (np.subtract if plane == packed.shape[1] - 1 else np.add)(total, found, out=total)
    return out


class Leaders:
    """The best rows seen so far: highest score first, ties by smaller id, then by row number."""

    def __init__(self, most: int, low: int | None = None, high: int | None = None):
        self.most, self.low, self.high = most, low, high
        self.rows = np.zeros((3, 0), np.int64)  # score, id, row

    def add(self, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        open_ = np.ones(len(score), bool) if self.high is None else score <= self.high
        floor = self.rows[0, -1] if self.rows.shape[1] == self.most else self.low
        at = np.flatnonzero(open_ if floor is None else open_ & (score >= floor))
        if len(at):
            both = np.concatenate([self.rows, [score[at], ids[at], rows[at]]], axis=1)
            self.rows = both[:, np.lexsort((both[2], both[1], -both[0]))[:self.most]]


@dataclass
class Anchors:
    """A block of anchors with the same number of components."""

    rows: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def packed_vectors(vectors: DataFrame, anchor: Column) -> DataFrame:
    """``vectors`` (vec_id, embedding of whole numbers, label) with numbered rows and bit planes instead of components."""
    largest = vectors.agg(F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x))))).first()[0] or 0
    planes = int(largest).bit_length() + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["planes"] = [bit_planes(np.array(v, np.int64).reshape(1, -1), planes).tobytes() for v in batch["embedding"]]
            yield batch.drop(columns="embedding")

    return stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), "label",
                                 F.size("embedding").alias("dims"), F.coalesce(anchor, F.lit(False)).alias("anchor"), "embedding")
                  .mapInPandas(pack, "row bigint, vec_id bigint, label int, dims int, anchor boolean, planes binary"), "bit-planes") \
        .withColumn("plane_count", F.lit(planes))


def _unpack(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(batch["planes"]), np.uint8).reshape(len(batch), int(batch["plane_count"].iloc[0]), -1)


def _leading(packed: DataFrame, anchors: Anchors, dims: int, start: Callable[[int], list[Leaders]], same_label: bool) -> DataFrame:
    """Every task's leading rows for the lists that ``start`` opens for each anchor: anchor, list, score, vec_id, row."""
    tables = [slice(i, i + TILE_ANCHORS) for i in range(0, len(anchors.rows), TILE_ANCHORS)]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists, sums = [start(i) for i in range(len(anchors.rows))], None
        for batch in batches:
            planes, labels = _unpack(batch), batch["label"].to_numpy()
            ids, rows = batch["vec_id"].to_numpy(np.int64), batch["row"].to_numpy(np.int64)
            sums = sums or [subset_sums(anchors.values[t], 1 << planes.shape[1]) for t in tables]
            for tile, table in zip(tables, sums):
                of = np.arange(len(anchors.rows))[tile]
                groups = [(np.flatnonzero(labels == label), of[anchors.labels[of] == label]) for label in np.unique(anchors.labels[of])] \
                    if same_label else [(np.arange(len(batch)), of)]
                for at, wanted in groups:
                    found = scores(table[:, :, wanted - tile.start], planes[at])
                    for i, score in zip(wanted, found.T):
                        if any(leaders.most for leaders in lists[i]):
                            use = rows[at] != anchors.rows[i] if same_label else labels[at] != anchors.labels[i]
                            for leaders in lists[i]:
                                leaders.add(score[use], ids[at][use], rows[at][use])
        for i, leaders in enumerate(lists):
            for number, one in enumerate(leaders):
                if one.rows.shape[1]:
                    yield pd.DataFrame({"anchor": i, "list": number, "score": one.rows[0], "vec_id": one.rows[1], "row": one.rows[2]})

    return packed.where(F.col("dims") == dims).drop("anchor", "dims").mapInPandas(
        scan, "anchor int, list int, score bigint, vec_id bigint, row bigint")


def _first(leading: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "vec_id", "row")
    return leading.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   block_anchors: int = 2048) -> DataFrame:
    """For every anchor and each of its best positives, the best vectors of other labels.

    ``vectors`` holds vec_id, embedding (whole numbers) and label; ``anchor`` marks the
    anchors.  Positives are the ``positives`` other rows of the anchor's label with the
    highest inner products.  A negative's score must be ``low`` to ``high`` per cent of
    the positive's.  Ties go to the smaller vec_id, null last.  Every row counts, so a repeated vector can
    be its copy's positive.  Rows with a null label, vector or component, or a component
    beyond 2^24, take no part; vectors of different lengths are not compared.
    Rows: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    packed = packed_vectors(vectors.where(usable), anchor)
    chosen = packed.where("anchor")
    folder = new_work_dir(spark, "hard-negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none")
    blocks = [f"{folder}/none"]
    for (dims,) in chosen.select("dims").distinct().orderBy("dims").collect():
        after = -1
        while True:
            block = (chosen.where((F.col("dims") == dims) & (F.col("row") > after)).orderBy("row").limit(block_anchors).toPandas())
            if not len(block):
                break
            after = int(block["row"].max())
            anchors = Anchors(block["row"].to_numpy(np.int64), block["label"].to_numpy(), from_planes(_unpack(block)))
            best = _first(_leading(packed, anchors, dims, lambda i: [Leaders(positives)], True), positives).toPandas()  # bounded by the block
            pairs = {i: list(zip(rows["score"].tolist(), rows["vec_id"].tolist())) for i, rows in best.sort_values("rank").groupby("anchor")}
            bounds = lambda i: [Leaders(negatives, -(-low * score // 100), high * score // 100) for score, _ in pairs.get(i, [])]
            found = _first(_leading(packed, anchors, dims, bounds, False), negatives)
            names = [(i, number, int(block["vec_id"][i]), vec_id, score) for i, of in pairs.items() for number, (score, vec_id) in enumerate(of)]
            named = spark.createDataFrame(names, "anchor int, list int, anchor_id bigint, positive_id bigint, positive_score bigint")
            path = f"{folder}/{dims}-{after}"
            known = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
            (found.withColumnRenamed("vec_id", "negative_id").join(F.broadcast(named), ["anchor", "list"])
             .select(known("anchor_id"), known("positive_id"), "rank", known("negative_id"), "positive_score", F.col("score").alias("negative_score"))
             .write.parquet(path))
            blocks.append(path)
    return spark.read.schema(schema).parquet(*blocks)


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors with every component multiplied by ``scale`` and rounded down; one that is not finite becomes null."""
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * scale).try_cast("bigint")))
    return vectors.withColumn("embedding", scaled)
