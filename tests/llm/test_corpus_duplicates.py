"""Line, text and vector duplicates, mixing and packing against brute force on small made-up tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from homemart.llm import embedding_dedup, line_dedup, mixing, packing, simhash
from homemart.llm.tiles import spanning_links
from homemart.operators.components import connected_components

DOCS = "doc_id bigint, text string, source string, line string, n_dropped string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, text, source, "clash", None) for i, text, source in rows], DOCS)


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, n) for n in range(8, 40)] + [(3, 3), (5, None), (9, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()}
    real = [(a, b) for a, b in edges if b is not None]
    wanted = smallest_reachable({n for e in real for n in e}, real)
    assert found == {n: c for n, c in wanted.items() if n != c}


def test_spanning_links_join_what_pairs_join():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 300, (2, 200))
    nodes, roots = spanning_links(300, a, b)
    wanted = smallest_reachable(range(300), zip(a.tolist(), b.tolist()))
    assert {**{n: n for n in range(300)}, **dict(zip(nodes.tolist(), roots.tolist()))} == wanted


@pytest.mark.parametrize("buckets", [1 << 16, 1])
def test_lines_stay_in_their_first_document(spark, monkeypatch, buckets):
    monkeypatch.setattr(line_dedup, "HASH_BUCKETS", buckets)
    shared = "A line that many documents hold"
    rows = [(i, f"own line number {i}\n  {shared.upper() if i % 2 else shared}\t\nshort\nshort", "s") for i in range(1, 90)]
    rows += [(0, None, "s"), (200, "", "s"), (201, f"{shared}\n{shared}", "s"), (1, rows[0][1], "s"), (None, f"x\n{shared}", "s"),
             (202, "\n".join(f"line of a long text {i}" for i in range(300)), "s"), (203, "\n".join(f"line of a long text {i}" for i in range(0, 300, 7)), "s")]
    out = line_dedup.without_dropped_lines(docs_of(spark, rows))
    assert out.columns == DOCS.replace(" bigint", "").replace(" string", "").split(", ")
    found = defaultdict(list)
    for row in out.collect():
        found[row["doc_id"]].append(row["text"])
    assert found[1] == [rows[0][1]] * 2 and found[0] == [None] and found[200] == [""] and found[201] == [""] and found[None] == ["x"]
    assert all(found[i] == [f"own line number {i}\nshort\nshort"] for i in range(2, 90))
    assert found[203] == [""] and found[202][0].count("\n") == 299


def by_hand(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile_rows", [2048, 3])
def test_fingerprints_and_their_links(spark, tile_rows):
    random.seed(2)
    prints = [random.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in random.sample(range(64), k)) for p in prints[:40] for k in (1, 4, 5)]
    prints += [prints[0] ^ 1 << b for b in range(64)]
    prints = sorted(set(prints))
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)]
    links = simhash.close_links(spark.createDataFrame(rows, "fingerprint bigint, first_doc bigint"), 4, tile_rows).collect()
    pairs = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints[:i]) if (p ^ q).bit_count() <= 4]
    assert smallest_reachable(range(len(prints)), [(r["a"], r["b"]) for r in links]) == smallest_reachable(range(len(prints)), pairs)
    for text in ("", None, "one", "A b C d e f g", "ünï cödé wörds are here too", "a\x1cb  c\nd e"):
        assert simhash.fingerprint(text, 4) % (1 << 64) == by_hand(text, 4)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "s"), (3, text.upper(), "s"), (3, text.upper(), "s"), (9, text + " more", "s"), (4, "another text entirely", "s"), (8, None, "s"), (7, "", "s"), (None, "no id", "s")]
    kept = simhash.without_near_duplicates(docs_of(spark, rows)).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept) == [(False, 3), (False, 4), (False, 7), (True, None)]
    assert simhash.without_near_duplicates(docs_of(spark, [])).count() == 0


@pytest.mark.parametrize("tile_rows", [2048, 7])
def test_close_vectors(spark, tile_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    near = np.concatenate([base, base + rng.normal(size=base.shape) * 0.1, base + rng.normal(size=base.shape) * 0.2, base[:3], 2 * base[:2]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 12 % 2) for i, v in enumerate(near)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, near[0].tolist(), None), (104, [1.0, None], 0), (105, [1.0, 2.0], 0)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int"), 0.98, tile_rows)
    unit = near.astype(float) / np.linalg.norm(near.astype(float), axis=1, keepdims=True)
    close = [(i, j) for i in range(len(near)) for j in range(len(near)) if i != j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98]
    wanted = smallest_reachable([r[0] for r in rows + odd], close)
    assert len(close) > 20
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == {
        i: (sum(a == i for a, _ in close), c, c == i) for i, c in wanted.items()}


def test_far_blocks_of_vectors_are_not_compared(spark):
    rng = np.random.default_rng(9)
    spread = rng.normal(size=(3000, 3)) @ rng.normal(size=(3, 6))  # three directions in six components
    spread[:600] = spread[0] + rng.normal(size=(600, 6)) * 1e-9  # hardly told apart by any axis
    rows = [(i, v.tolist(), 1) for i, v in enumerate(spread)]
    vectors = spark.createDataFrame(rows, "first_id bigint, embedding array<double>, label int").selectExpr("*", "size(embedding) AS dims", "xxhash64(embedding) AS h1")
    axes = np.linalg.svd(spread)[2].T
    tiles = embedding_dedup.neighbouring_tiles(vectors, {6: axes}, 0.98, tile_rows=60).select("first_id", "tile", "block", "within").toPandas()
    blocks = tiles["block"].nunique()
    compared = tiles["tile"].nunique()
    assert blocks >= 50 and compared < 0.35 * blocks * (blocks + 1) / 2
    assert tiles.groupby("tile").size().max() <= 4 * 60
    unit = spread / np.linalg.norm(spread, axis=1, keepdims=True)
    members = tiles.groupby("first_id")["tile"].agg(set)
    i, j = np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))
    assert len(i) > 1000 and all(members[a] & members[b] for a, b in zip(i.tolist(), j.tolist()))


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (20 + i % 90), f"s{i % 4}" if i % 5 else None) for i in range(600)] + [(1000, None, "s0"), (1001, "", "new"), (1, "w " * 21, "s1")]
    docs = docs_of(spark, rows)
    plan = mixing.mixture(docs, [3, 1, 2], block_words=16).collect()
    assert len(plan) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in plan)
    source = {doc_id: name for doc_id, _, name in rows}
    taken, target, total = defaultdict(int), {}, sum(r["size"] for r in plan)
    for r in plan:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[k] - target[k]) <= 0.01 * target[k] + 32 for k in target)
    assert sorted(plan) == sorted(mixing.mixture(docs, [3, 1, 2], block_words=16).collect())
    assert mixing.mixture(docs_of(spark, []), [1]).count() == 0
    mixed = mixing.mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns and abs(mixed.selectExpr("sum(length(text)) / 2").first()[0] - 1.5 * total) < 0.05 * total


def test_mixture_keeps_tiny_sources(spark):
    rows = [(i, "w " * 100, "large") for i in range(400)] + [(1000 + i, "w " * (5 + i % 20), f"tiny{i // 2}") for i in range(200)]
    taken, target = defaultdict(int), {}
    for r in mixing.mixture(docs_of(spark, rows), [3, 1, 2], share=0.02).collect() + mixing.mixture(docs_of(spark, rows), [3, 1, 2]).collect():
        key = (r["source_size"], r["target"], r["doc_id"] // 2 if r["doc_id"] >= 1000 else "large")
        taken[key] += r["taken"]
        target[key] = r["target"]
    assert len(target) == 202 and all(taken[k] == round(target[k]) for k in target if k[2] != "large")


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(3, 1.5, 3000 * seed + 5).astype(int) + 1, 128)
    plan = packing.plan_packing(np.bincount(lengths, minlength=129), 128)
    ranks = np.zeros(len(lengths), int)
    for n in set(lengths.tolist()):
        ranks[lengths == n] = np.arange((lengths == n).sum())
    sequence, offset = plan.place(lengths, ranks)
    order = np.lexsort((offset, sequence))
    new = np.diff(sequence[order], prepend=-1) != 0
    ends = (offset + lengths)[order]
    assert (offset[order] == np.where(new, 0, np.roll(ends, 1))).all() and ends.max() <= 128
    assert len(set(sequence.tolist())) == plan.total <= 1.01 * lengths.sum() / 128 + 2


def test_packed_pieces_hold_the_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "Some words, and more.\n\n  Ünïcode 😀", "a<|endoftext|>b", "word " * 300, "x" * 3000, "word " * 300]
    docs = docs_of(spark, [(i, text, "s") for i, text in enumerate(texts)] + [(4, texts[4], "s")])
    rows = packing.packed(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64).collect()
    ids = [[*Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"] and (r["piece"] == 0 or r["length"] == 64)
    assert sum(r["length"] for r in rows) == sum(map(len, ids)) + len(ids[4])
    assert packing.packed(docs_of(spark, []), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_packing_of_very_long_blank_runs(spark, blank):
    folder = os.environ["TOKENIZER_DIR"]
    text = f"start{blank * 2_000_000}end"
    ids = [*Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids, 0]
    rows = packing.packed(docs_of(spark, [(1, text, "s")]), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    assert sum(r["length"] for r in rows) == len(ids)
    assert all(zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()) == r["ids_crc32"] for r in rows)


def test_mixing_keeps_columns_named_like_its_own(spark):
    names = ["copies", "of_doc", "text_key", "taken", "size", "col", "doc", "use"]
    docs = docs_of(spark, [(i, "w " * 50, f"s{i % 3}") for i in range(60)]).selectExpr("*", *[f"doc_id AS {name}" for name in names])
    mixed = mixing.mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows and all(r[name] == r["doc_id"] for r in rows for name in names)
