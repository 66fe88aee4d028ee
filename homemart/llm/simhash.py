"""Near duplicates by SimHash fingerprints, filtered through tables of pivot distances.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Equal fingerprints are compared once.  Fingerprints that may be close meet in a
bucket: among more blocks of bits than may differ, two blocks must agree.  In a
bucket, each fingerprint's distances to many reference fingerprints are worked
out first; by the triangle inequality two fingerprints whose distances to any
reference differ by more than the limit cannot be close.  Only the pairs that
pass are compared bit by bit, and each bucket returns at most one link per
fingerprint, however many pairs are close.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.llm.text import stored
from homemart.llm.tiles import spanning_links, tiled
from homemart.operators.components import connected_components

PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 16, dtype=np.uint64) << np.uint64(1)
AT_ONCE = 1 << 18  # shingles hashed before their bits are added up


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit majority of the shingles' XXH64 hashes, as a signed integer; 0 for a text without words.

    Bytes split and lower-case by the ASCII rules wanted here.  A text shorter
    than a shingle is hashed whole.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate(([0], np.cumsum([len(word) + 1 for word in words])))
    size = min(shingle, len(words))
    first, last = starts[:len(words) - size + 1].tolist(), (starts[size:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(first[at:at + AT_ONCE], last[at:at + AT_ONCE])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(hashed, f"doc_id {id_type}, fingerprint bigint")


def close_links(prints: DataFrame, max_bits: int, tile_rows: int = 2048) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` apart.

    ``prints`` holds one row (fingerprint, first_doc) per distinct fingerprint.
    Of ``max_bits`` + 2 blocks of bits at least two agree in a close pair, so
    every choice of two blocks gives each fingerprint one bucket.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    masks = [np.uint64(a | b).astype(np.int64).item() for a, b in combinations(blocks, 2)]
    buckets = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                                  for i, mask in enumerate(masks)]))
    members = prints.where("first_doc IS NOT NULL").withColumn("bucket", buckets)
    dealt = (tiled(members, ["bucket"], F.xxhash64(F.col("fingerprint"), F.lit(7)), tile_rows)
             .select(F.xxhash64("bucket", "tile").alias("tile"), "block", "within", "fingerprint", "first_doc"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tiles in _whole_tiles(batches):
            yield _close_in_tiles(tiles, max_bits)

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInPandas(linked, "a bigint, b bigint")


def _whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no tile is cut in two."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        last = batch["tile"].iloc[-1] if len(batch) else None
        cut = int(np.searchsorted(batch["tile"].to_numpy(), last)) if len(batch) else 0
        if cut or (rest and len(batch) and rest[-1]["tile"].iloc[-1] != last):
            yield pd.concat([*rest, batch.iloc[:cut]])
            rest = []
        if len(batch):
            rest.append(batch.iloc[cut:])
    if rest:
        yield pd.concat(rest)


def _close_in_tiles(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Compare each row with the following ones of its tile, one step further away at a time."""
    tile, block, within = (rows[c].to_numpy() for c in ("tile", "block", "within"))
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, found, at, step = np.arange(len(rows)), [], np.arange(len(rows)), 0
    while len(at):
        step += 1
        at = at[at + step < len(rows)]
        at = at[tile[at] == tile[at + step]]
        left = at[within[at] | (block[at] != block[at + step])]
        left = left[np.abs(distances[left] - distances[left + step]).max(axis=1, initial=0) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        if len(left):
            found.append((left, left + step))
        if len(found) > 256:
            found = [spanning_links(len(rows), *map(np.concatenate, zip(*found)))]
    nodes, roots = spanning_links(len(rows), *map(np.concatenate, zip(*found))) if found else (at, at)
    docs = rows["first_doc"].to_numpy()
    return pd.DataFrame({"a": docs[nodes], "b": docs[roots]}).drop_duplicates()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Rows: doc_id, fingerprint and component_id, the smallest doc_id of the group.
    Texts without words (null included) share fingerprint 0 and link like any
    other.  Documents without an id join a group but never name or extend one.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("first_doc"))
    groups = connected_components(close_links(distinct, max_bits))
    named = (distinct.join(groups, F.col("first_doc") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "first_doc").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group, the one with the smallest id; columns stay as they are.

    Of several rows with that id one stays.  Documents without an id stay.
    """
    groups = stored(near_duplicate_groups(docs, shingle, max_bits), "near-duplicates").where("doc_id IS NOT NULL")
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min(F.col("doc_id") == F.col("component_id")).alias("first"))
    # Ids are unique in most collections, so hardly any text is moved to choose among repeated rows.
    once = docs.join(rows.where("NOT first OR rows > 1").select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(rows.where("first AND rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.select(docs.columns).union(repeated.select(docs.columns))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits.

    Rows: doc_id, fingerprint (16 hexadecimal digits) and component_id.
    """
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
