"""Packing of tokenised documents into sequences of fixed length.

The lengths of all pieces make a histogram with one bin per possible length.
Patterns of two or three lengths that fill a sequence exactly are fitted to it
by non-negative least squares, which says how often to use each pattern.  What
rounding leaves over is packed by best fit, longest first.  All of this works on
the histogram, so it costs the same for any number of documents; Spark numbers
the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homemart.llm.ranks import hash_slice, running_total
from homemart.llm.text import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARK, END_MARK_ID = "<|endoftext|>", 50256


def byte_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a rank file: base64 token and id on each line."""
    with open(rank_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_MARK: END_MARK_ID})


def text_encoder(rank_file: str) -> Callable[[str], list[int]]:
    """The token ids of a text, as the rank file and the .json file of the same name both define them.

    The rank file's encoder is several times faster, but cannot split runs of about
    a million blanks; texts that it refuses go to the .json file's.
    """
    fast = byte_tokenizer(rank_file)
    thorough: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            if not thorough:
                thorough.append(Tokenizer.from_file(os.path.splitext(rank_file)[0] + ".json"))
            return thorough[0].encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, rank_file: str, capacity: int) -> DataFrame:
    """Tokenise every text, add id 0 and cut documents longer than ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``.  Rows:
    doc_id, piece, start, length and ids_crc32 (CRC-32 of the piece's ids as
    little-endian 32-bit numbers).  A null text counts as empty.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(rank_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), 0], dtype="<u4")
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    end = start + (capacity if piece else (len(ids) - 1) % capacity + 1)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


@dataclass
class PackingPlan:
    """Runs of places for pieces of equal length.

    Run i serves the pieces of length ``length[i]`` numbered from ``first[i]`` on.
    It fills ``sequences[i]`` sequences from number ``sequence[i]`` on, first all of
    them at ``offset[i]``, then all of them one length further, and so on.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    sequences: np.ndarray
    offset: np.ndarray
    total: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of the pieces with these lengths and numbers."""
        key = np.array([(1 << 44)]) * self.length + self.first
        run = np.searchsorted(key, (1 << 44) * lengths + ranks, side="right") - 1
        turn, place = np.divmod(ranks - self.first[run], self.sequences[run])
        return self.sequence[run] + place, self.offset[run] + turn * lengths


def exact_patterns(lengths: np.ndarray, capacity: int, partners: int = 12) -> np.ndarray:
    """Patterns (a, b, c) of present lengths with a + b + c = capacity; c is 0 in pairs.

    All pairs are listed and, for every a, triples at up to ``partners`` evenly spaced b.
    """
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    pairs = [(a, capacity - a, 0) for a in lengths.tolist() if 2 * a <= capacity and present[capacity - a]]
    triples = []
    for a in lengths[3 * lengths <= capacity].tolist():
        fitting = np.arange(a, (capacity - a) // 2 + 1)
        fitting = fitting[present[fitting] & present[capacity - a - fitting]]
        chosen = fitting[np.unique(np.linspace(0, len(fitting) - 1, min(partners, len(fitting))).astype(int))] if len(fitting) else fitting
        triples += [(a, b, capacity - a - b) for b in chosen.tolist()]
    return np.array(pairs + triples, dtype=np.int64).reshape(-1, 3)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by multiplicative updates."""
    wanted = counts.astype(float)
    wanted[0] = 0
    use = lambda x: sum(np.bincount(patterns[:, i], x, minlength=len(counts)) for i in range(3)) * (np.arange(len(counts)) > 0)
    goal = wanted[patterns].sum(axis=1)
    repeats = np.ones(len(patterns))
    for _ in range(rounds):
        repeats *= goal / np.maximum(use(repeats)[patterns].sum(axis=1), 1e-12)
    return repeats


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Places for ``counts[n]`` pieces of every length n up to ``capacity``."""
    left = counts.astype(np.int64).copy()
    groups: list[tuple[list[tuple[int, int]], int]] = []  # ([(length, how many)], sequences)
    patterns = exact_patterns(np.flatnonzero(left[:capacity]), capacity)
    if len(patterns):
        total = np.floor(np.cumsum(fitted_repeats(patterns, left)) + 0.5)  # rounded so that the sum is kept
        for pattern, repeats in zip(patterns.tolist(), np.diff(total, prepend=0).astype(int).tolist()):
            parts = [(n, pattern.count(n)) for n in dict.fromkeys(pattern) if n]
            repeats = min(repeats, *(int(left[n]) // k for n, k in parts))
            if repeats > 0:
                groups.append((parts, repeats))
                for n, k in parts:
                    left[n] -= k * repeats
    groups += _best_fit(left, capacity)

    runs, used, sequence = [], np.zeros(len(left), np.int64), 0
    for parts, sequences in groups:
        offset = 0
        for n, k in parts:
            runs.append((n, used[n], sequence, sequences, offset))
            used[n] += k * sequences
            offset += k * n
        sequence += sequences
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return PackingPlan(*table, total=sequence)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Best fit, longest first, for many equal sequences at a time."""
    open_: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}  # by free room
    rooms: list[int] = []

    def put(room: int, group: tuple[list[tuple[int, int]], int]) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append(group)

    for n in range(len(left) - 1, 0, -1):
        todo = int(left[n])
        while todo:
            at = bisect_left(rooms, n)
            room = rooms[at] if at < len(rooms) else capacity
            if at < len(rooms):
                parts, sequences = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                parts, sequences = [], -(-todo // (capacity // n))
            each = min(room // n, max(1, todo // sequences))
            filled = min(sequences, todo // each)
            put(room - each * n, ([*parts, (n, each)], filled))
            if parts and filled < sequences:
                put(room, (parts, sequences - filled))
            todo -= filled * each
    return [group for groups in open_.values() for group in groups]


def packed(docs: DataFrame, rank_file: str, capacity: int = 2048) -> DataFrame:
    """Put every document's pieces into as few sequences of ``capacity`` tokens as the patterns allow.

    Rows: those of ``token_pieces`` with sequence_id and offset.  Pieces in a
    sequence follow each other without gaps.  Repeated rows are packed like others.
    """
    pieces = stored(token_pieces(docs, rank_file, capacity).withColumn(
        "mixed", F.xxhash64("doc_id", "piece", "start", "ids_crc32")), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length, at most `capacity`
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, capacity)
    ranked = running_total(pieces, "length", hash_slice(F.col("mixed")), ["mixed", "doc_id", "piece"], F.lit(1), "rank")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = plan.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    kept = ranked.drop("mixed")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "rank")
    return kept.mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the byte-level vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
