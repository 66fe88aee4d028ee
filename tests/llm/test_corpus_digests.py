"""Per-document results over stored tables against plain versions; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from homemart.llm import language, line_dedup, mixing, personal_data

BLANK = " \t\n\x0b\x0c\r"
SHARED = "A line that several documents hold"
# Invented contact data in the forms that are looked for, and near misses.
CONTACTS = ["Write to ünï.ann@example.com or bob@mail.example.org, ok", "at 10.0.0.1, not 300.1.1.1 nor 1.2.3", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
            "call +49 (30) 1234-5678 or +1 22", "5500000000000004+12345678901 x@y", "a@b.c.d@e.f 1.2.3.4.5.6.7.8", "++49 30 1234567 8"]
TEXTS = [f"own {i}\n  {SHARED.upper() if i % 2 else SHARED}\t\nshort\n{CONTACTS[i % len(CONTACTS)]}" for i in range(30)] + [None, "", "\n\n", f"{SHARED}\r\nünïcödé lines\nünïcödé lines", *CONTACTS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame([(i, text, "en", "s", 0) for i, text in enumerate(TEXTS)], "doc_id bigint, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{path}/documents.parquet")
    return path


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def test_lines_that_stay(spark, folder):
    first, holders = {}, {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            key = lower(line.strip(BLANK))
            first.setdefault(key, i)
            holders.setdefault(key, set()).add(i)
    wanted = {}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key := lower(x.strip(BLANK))) < 10 or len(holders[key]) < 2 or first[key] == i]
        wanted[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert {r["doc_id"]: tuple(r)[1:] for r in line_dedup.line_dedup_digests(spark, folder).collect()} == wanted


def strict_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda match: re.sub("[^0-9]", "", match[0])
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text or "") if holds(m)]


def test_personal_data_of_stored_documents(spark, folder):
    rows = personal_data.document_personal_data(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        strict = strict_spans(TEXTS[row["doc_id"]])
        counts = Counter(kind for kind, _, _ in strict)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in strict]
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [counts[kind] for kind in ("email", "ip", "card", "phone")]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(",")) | {""}


@pytest.mark.parametrize("share", [0.3, 1.5, 1.99, 3.0])
def test_source_targets_by_hand(spark, share):
    sizes = {"B": 1000, "a": 10, "é": 300, "A": 500, "z": 0, None: 70}
    found = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint"), [3, 1, 2], share, 2).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(sizes), share * sum(sizes.values())
    while open_:  # those above twice their size give that much, and the others share what is left
        given = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if given[s] > 2 * sizes[s]}
        if not full:
            target |= given
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        open_ -= full
    assert found == pytest.approx(target)


def test_nearest_centroid_by_hand(spark):
    texts = ["the house by the river and the garden", "das haus am fluss und der garten", "la maison et le jardin pres de la riviere"]
    rows = [(i, f"{texts[i % 3]} {texts[i % 3][i % 7:]}", ("en", "de", "fr")[i % 3]) for i in range(60)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = ["the garden", "der fluss!", "maison 12 jardin", "Zug"]
    found = model.nearest(asked)
    for text, lang, score in zip(asked, found["lang"], found["score"]):
        counts = next(language.ngram_counts([text]))[0]
        letters = f" {re.sub(r'[^a-z]+', ' ', text.lower()).strip()} "
        assert counts.sum() == sum(len(letters) - n + 1 for n in (1, 2, 3))
        vector = [math.log1p(n) * w for n, w in zip(counts.tolist(), model.idf.tolist())]
        length = math.sqrt(sum(v * v for v in vector))
        cosines = [float(np.dot(vector, centre)) / length for centre in model.centroids]
        assert model.languages[int(np.argmax(cosines))] == lang and score == pytest.approx(max(0, *cosines), abs=1e-4)
