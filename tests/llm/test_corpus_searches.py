"""Conversation repair, hard negatives and secrets against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from homemart.llm import conversation_repair, hard_negatives, secret_scan

TURNS = "conv_id bigint, turn bigint, role string, text string, segment string, place int"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FITTING = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
NAMES = {"u": "user", "a": "assistant"}


def repaired_by_hand(rows):
    """Faults, least cost, first list of edits and result: costs of all turns and states, then the first cheapest edit each time."""
    seen, faults = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))

    def edits(i, state):
        yield "I", 2, i, NEXT[state], NAMES[NEXT[state]] + ":"
        if i < len(rows):
            (role, text), cut = rows[i], faults[i] == "truncated"
            yield "D", 3, i + 1, state, None
            if faults[i] in ("", "truncated"):
                yield "R", 2 + cut, i + 1, NEXT[state], f"{NAMES[NEXT[state]]}:{text}"
                if (state, role[:1]) in FITTING:
                    yield "K", int(cut), i + 1, role[:1], f"{role}:{text}"

    costs = {(len(rows), state): cost for state, cost in (("", 0), ("a", 0), ("u", 2), ("s", 4))}
    for i in reversed(range(len(rows))):
        for state in NEXT:
            costs[i, state] = min(cost + costs[j, then] for letter, cost, j, then, _ in edits(i, state) if letter != "I")
        for _ in range(3):
            for state in NEXT:
                costs[i, state] = min(costs[i, state], 2 + costs[i, NEXT[state]])
    i, state, audit, lines = 0, "", "", []
    while i < len(rows) or costs[i, state]:
        letter, _, then_i, then, line = min(e for e in edits(i, state) if e[1] + costs[e[2], e[3]] == costs[i, state])
        audit, i, state = audit + letter, then_i, then
        lines += [] if line is None else [line]
    pairs = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], pairs, costs[0, ""], audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("segment_turns", [4096, 3])
def test_repairs_equal_the_cheapest_by_hand(spark, monkeypatch, segment_turns):
    monkeypatch.setattr(conversation_repair, "SEGMENT_TURNS", segment_turns)
    rng = random.Random(5)
    # Made-up turns: known and unknown speakers, good, cut-off, blank and repeated texts.
    said = ["Yes.", "No!", "And then", "", " \t", "Why?", "Well, said ünï.", " ", None]
    rows = [(conv, turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]), f"{text} {turn}." if rng.random() < 0.5 else text)
            for conv in range(120) for turn, text in enumerate(rng.choices(said, k=rng.randrange(1, 14)))]
    rows += [(200, None, "user", "Hello."), (200, 3, "assistant", "Hi."), (200, 9, "user", "Bye."), (None, 1, "user", "No id.")]
    rows += [(300, turn, "user" if turn % 2 else "assistant", f"Turn {turn}{'.' * (turn % 7 > 0)}") for turn in range(200)]
    turns = spark.createDataFrame([(*row, "x", 0) for row in rows], TURNS)
    report = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repair_report(turns, turns.union(turns.limit(1)).select("conv_id").union(
        spark.createDataFrame([(999,)], "conv_id bigint"))).collect()}
    by_id = {}
    for conv, turn, role, text in rows:
        by_id.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    wanted = {conv: repaired_by_hand([turn[2:] for turn in sorted(turns)]) for conv, turns in by_id.items()}
    assert {conv: row[1:] for conv, row in report.items() if conv != 999} == {c: w for c, w in wanted.items()}
    assert report[200][0] == 5 and report[None][0] == 0
    assert report[999] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "Hi.", "", 0)] * 3 + [(1, 0, "assistant", "Hello.", "", 0), (1, 1, "user", "Hi.", "", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    report = conversation_repair.repair_report(turns, turns).first()
    assert (report["duplicate"], report["gaps"], len(report["audit"].replace("I", ""))) == (3, 0, 5)
    none = spark.createDataFrame([], TURNS)
    assert conversation_repair.repair_report(none, none).count() == 0
    assert conversation_repair.repair_report(none, turns).first()["audit"] == ""


def test_scores_read_from_tables_are_inner_products():
    rng = np.random.default_rng(4)
    for dims, largest in ((1, 3), (19, 300), (64, 1 << 22)):
        anchors, rows = rng.integers(-largest, largest + 1, (7, dims)), rng.integers(-largest, largest + 1, (2000, dims))
        planes = int(largest).bit_length() + 1
        packed = hard_negatives.bit_planes(rows, planes)
        assert (hard_negatives.from_planes(packed)[:, :dims] == rows).all()
        padded = hard_negatives.from_planes(hard_negatives.bit_planes(anchors, planes))
        assert (hard_negatives.scores(hard_negatives.subset_sums(padded, 1 << planes), packed) == rows @ anchors.T).all()


@pytest.mark.parametrize("block_anchors", [2048, 3])
def test_hard_negatives_by_brute_force(spark, block_anchors):
    rng = np.random.default_rng(6)
    values = rng.integers(-2, 6, (300, 10)) / 4
    values[50:90] = values[0]  # many ties
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(values)] + [(7, values[7].tolist(), 1)]
    odd = [(900, None, 1), (901, [1.0] * 10, None), (910, [1.0, None], 1), (920, [float("nan")] * 10, 1), (930, [float("inf")] * 10, 1),
           (940, [1.0, 2.0], 1), (950, [], 1), (960, [1e30] * 10, 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<float>, label int, row string")
    found = hard_negatives.hard_negatives(hard_negatives.whole_components(vectors), F.col("vec_id") % 10 == 0, block_anchors=block_anchors)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    wanted = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            fitting = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            wanted += [(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fitting, 1)]
    assert len(wanted) > 500 and sorted(tuple(r) for r in found.collect()) == sorted(wanted)
    assert hard_negatives.hard_negatives(hard_negatives.whole_components(vectors.limit(0)), F.lit(True)).count() == 0


# Made-up credentials in the shape of real ones.
SECRETS = ['password = "hunter2hunter2"', "PassWd:short", "api_key='abcdefgh'", "token: token: abcdefghijk", "AKIA" + "Z" * 12, "AKIA" + "Z" * 11,
           "f" * 31, "0123456789abcdef" * 3, "paſſword=abcdefghij", "ünï secret=" + "a" * 40, "-----BEGIN RSA PRIVATE KEY-----", "https://me:pass1234@example.com"]


def strict_by_hand(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?:[Pp][Aa][Ss][Ss][Ww][Dd])|(?:[Ss][Ee][Cc][Rr][Ee][Tt])|(?:[Tt][Oo][Kk][Ee][Nn])|(?:[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def test_secrets_of_every_path(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "HOT_SHARE", 3)
    texts = [*SECRETS, " ".join(SECRETS), None, "", "nothing here", *[SECRETS[0]] * 3000]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(None, SECRETS[4], "x")], "doc_id bigint, text string, content string")
    ledger = secret_scan.scan_unseen(docs)
    rows = secret_scan.findings(docs, ledger).collect()
    assert ledger.count() == len({t or "" for t in texts}) and len(rows) == len(texts) + 1
    strict = {rule.kind for rule in secret_scan.STRICT_RULES}
    for row in rows:
        text = SECRETS[4] if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert [tuple(s) for s in row["spans"] if s["kind"] in strict] == strict_by_hand(text)
    kinds = {row["doc_id"]: {s["kind"] for s in row["spans"]} for row in rows}
    assert "private_key" in kinds[10] and "login_url" in kinds[11]


def test_only_unseen_contents_are_scanned(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(SECRETS)], "doc_id bigint, text string")
    first = secret_scan.scan_unseen(docs.where("doc_id < 5"))
    second = secret_scan.scan_unseen(docs, first)
    assert (first.count(), second.count(), first.join(second, "content").count()) == (5, len(SECRETS) - 5, 0)
    both = first.unionByName(second)
    assert secret_scan.scan_unseen(docs, both).count() == 0
    assert secret_scan.scan_unseen(docs, both, rules_version="2").count() == len(SECRETS)
    everything = {r["doc_id"]: r["spans"] for r in secret_scan.findings(docs, secret_scan.scan_unseen(docs)).collect()}
    assert {r["doc_id"]: r["spans"] for r in secret_scan.findings(docs, both).collect()} == everything
