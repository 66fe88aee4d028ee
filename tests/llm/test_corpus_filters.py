"""Language, toxicity, quality, likelihood and personal data on small made-up texts."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from homemart.llm import language, likelihood, personal_data, quality, toxicity
from homemart.llm.text import fold

DOCS = "doc_id bigint, text string, lang string, source string, score string"
ENGLISH = ["the house by the river was old and the garden with it", "they went to the town and looked for the shop",
           "this is the first thing that the children want to see"]
GERMAN = ["das haus am fluss war alt und der garten auch", "sie gingen in die stadt und suchten nach dem laden",
          "das ist die erste sache die die kinder sehen wollen"]


def with_insult(text, at):
    """The made-up insult at varying places, as real ones follow many words."""
    words = text.split()
    return " ".join([*words[:at % len(words)], "blorp", *words[at % len(words):]])


def docs_of(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", "an extra column") for i, text, lang in rows], DOCS)


def test_language_of_unseen_texts(spark):
    rows = [(i, f"{texts[i % 3]} {texts[(i + 1) % 3]}", lang) for i in range(30) for texts, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    model = language.fit_languages(docs_of(spark, [*rows, (99, None, "en"), (98, "", "de"), (97, "words", None)]))
    found = model.nearest(["the children went to the house by the river and looked for the garden", "die kinder suchten den alten fluss", None, "", "ж" * 50])
    assert list(found["lang"][:2]) == ["en", "de"] and found["score"].between(0, 1).all()
    assert not found["rejected"][0] and found["rejected"][4]


def test_language_counts_do_not_depend_on_pieces(monkeypatch):
    text = " ".join(ENGLISH * 9)
    whole = next(language.ngram_counts([text]))
    monkeypatch.setattr(language, "PIECE", 100)
    assert (next(language.ngram_counts([text])) == whole).all()


def test_language_without_examples(spark):
    model = language.fit_languages(docs_of(spark, []))
    assert model.nearest(["some text"])["lang"][0] is None


def toxicity_model(spark, texts, labels):
    return toxicity.fit_toxicity(docs_of(spark, [(i, text, None) for i, text in enumerate(texts)]),
                                 spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int"))


def test_toxicity_on_unseen_texts(spark):
    # Made-up sentences; a few invented insults stand for toxic expressions.
    filler = [f"{a} {b} {c}" for a in ENGLISH for b in ENGLISH for c in ENGLISH]
    texts = [with_insult(t, 7 * i) if i % 3 == 0 else t for i, t in enumerate(filler * 8)]
    model = toxicity_model(spark, [*texts, None, ""], [int(i % 3 == 0) for i in range(len(texts))] + [0, 0])
    assert model.probability(f"{ENGLISH[1]} what a blorp") > 0.5 > model.probability(ENGLISH[1])
    assert 0 <= model.probability(None) == model.probability("") < 0.5


@pytest.mark.parametrize("labels", [[], [0] * 5, [1] * 5])
def test_toxicity_with_a_class_missing(spark, labels):
    model = toxicity_model(spark, ["some words"] * len(labels), labels)
    assert (model.probability("some words") >= 0.5) == (sum(labels) > 0)


def test_toxicity_ratios_by_hand(spark):
    """Both Kneser-Ney models written out with dictionaries; START stands before the first word."""
    texts = [(f"what a blorp {ENGLISH[i % 3]}", 1) if i % 4 == 0 else (ENGLISH[i % 3], 0) for i in range(60)] + [("", 0), ("once", 1)]
    n_texts = [sum(y == k for _, y in texts) for k in (0, 1)]
    pairs, holding = [Counter(), Counter()], [Counter(), Counter()]
    for text, y in texts:
        words = text.split()
        here = list(zip(["START", *words], words))
        pairs[y].update(here)
        holding[y].update({*here, *words})
    words = sorted({w for _, w in [*pairs[0], *pairs[1]] if holding[0][w] + holding[1][w] > 1})
    before = [{w: len({b for b, v in pairs[k] if v == w}) for w in words} for k in (0, 1)]
    share = n_texts[1] / sum(n_texts)

    def certainty(ordinary, toxic, half, steep):
        spread = math.sqrt((ordinary + toxic) * share * (1 - share))
        low, high = sorted((toxic * (1 - share), ordinary * share))
        return 1 / (1 + (half * spread / max(abs(toxic - share * (ordinary + toxic)), 1e-9)) ** steep) / (1 + (4 * low / high) ** 4)

    total = [sum(before[k].values()) for k in (0, 1)]
    chance, weight = [{}, {}], {w: certainty(*[min(holding[k][w], before[k][w]) for k in (0, 1)], 5, 8) for w in words}
    for w in words:
        shared = (before[0][w] + before[1][w] + 1) / (sum(total) + len(words) + 1)
        for k in (0, 1):
            own = max(before[k][w] - 0.75, 0) / total[k] + 0.75 * sum(n > 0 for n in before[k].values()) / total[k] * shared
            chance[k][w] = weight[w] * own + (1 - weight[w]) * shared
    wanted = {}
    for b, w in {p for p in [*pairs[0], *pairs[1]] if holding[0][p] + holding[1][p] > 1}:
        after = [sum(n for (x, _), n in pairs[k].items() if x == b) for k in (0, 1)]
        back = min(1, 0.75 * len({p for p in [*pairs[0], *pairs[1]] if p[0] == b}) / sum(after))
        both = holding[0][b, w] + holding[1][b, w]
        if abs(holding[1][b, w] - share * both) <= 3 * math.sqrt(both * share * (1 - share)):
            continue  # its own counts weigh next to nothing
        own = [max(pairs[k][b, w] - 0.75, 0) / max(after[k], 1) + back * chance[k][w] for k in (0, 1)]
        sure = certainty(holding[0][b, w], holding[1][b, w], 8, 8)
        wanted[b, w] = sure * math.log(own[1] / own[0]) + (1 - sure) * math.log(chance[1][w] / chance[0][w])

    assert wanted
    sample = spark.createDataFrame([(i % toxicity.PARTS, text, y) for i, (text, y) in enumerate(texts)], "part int, text string, toxic int")
    model = toxicity.likelihood_ratios(toxicity.expression_counts(sample), range(toxicity.PARTS), n_texts)
    word_ratio = dict(zip(model.words.tolist(), model.word_ratio))
    pair_ratio = dict(zip(model.pairs.tolist(), model.pair_ratio))
    id_of = lambda w: np.array([toxicity.START]) if w == "START" else toxicity.word_ids(w)
    assert word_ratio == pytest.approx({int(id_of(w)[0]): math.log(chance[1][w] / chance[0][w]) for w in words})
    assert pair_ratio == pytest.approx({int(toxicity.pair_ids(id_of(b), id_of(w))[0]): r for (b, w), r in wanted.items()})


def test_toxicity_fit_takes_each_document_once(spark):
    docs = docs_of(spark, [(i, with_insult(ENGLISH[i % 3], i) if i % 2 else ENGLISH[i % 3], None) for i in range(90)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(90)] + [(1, 0), (2, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select(toxicity.toxicity_of(spark, model)("text").alias("p"), "doc_id").collect()
    assert all((row["p"] >= 0.5) == (row["doc_id"] % 2 == 1) for row in scored)


def test_toxicity_scores_do_not_depend_on_thinning(spark):
    # Made-up texts, one in nine toxic; the invented insult is in most toxic and some ordinary ones.
    rows = [(i, with_insult(ENGLISH[i % 3], i) if (i // 9) % 10 < (7 if i % 9 == 0 else 1) else ENGLISH[i % 3], None) for i in range(4500)]
    docs, labels = docs_of(spark, rows), spark.createDataFrame([(i, int(i % 9 == 0)) for i, _, _ in rows], "doc_id bigint, toxic int")
    every, thinned = (toxicity.fit_toxicity(docs, labels, sample_rows=n) for n in (4500, 500))
    for model in (every, thinned):
        assert np.mean([model.probability(text) for _, text, _ in rows]) == pytest.approx(1 / 9, abs=0.04)


def repeated_by_hand(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    return len({i + k for i, w in enumerate(windows) if w in twice for k in range(5)})


@pytest.mark.parametrize("text", ["", None, "a b c d e a b c d e", "x " * 40, "a b c d e f a b c d e\nq\nq\n \n ", "ä ö # ** <b>", "a\x1cb c"])
def test_quality_measures(text):
    n, chars, symbols, lines, repeated, votes = quality.measures(text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    assert (n, chars, repeated) == (len(words), sum(map(len, words)), repeated_by_hand(words))
    assert symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    kept = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    assert lines == len(kept) - len(set(kept)) and len(votes) == len(quality.RULES)


def test_quality_posteriors_by_hand():
    """Expectation-maximisation over single texts with plain loops."""
    votes = ["+" * 8] * 40 + ["-" + "+" * 7] * 4 + ["--" + "+" * 5 + "0"] * 3 + ["0" * 8] * 2 + ["+-0+-+++"] * 2
    chance, prior, trust = [[0.999] * 8, [0.7] * 8], 0.85, 10 * len(votes) + 2
    for _ in range(200):
        odds = []
        for vote in votes:
            likely = [p * math.prod(c if v == "+" else 1 - c for v, c in zip(vote, of) if v != "0") for p, of in zip((prior, 1 - prior), chance)]
            odds.append(likely[0] / sum(likely))
        for row, (start, made_up) in enumerate(((0.999, trust), (0.7, 2))):
            share = [p if row == 0 else 1 - p for p in odds]
            chance[row] = [(sum(s for s, v in zip(share, votes) if v[i] == "+") + made_up * start)
                           / (sum(s for s, v in zip(share, votes) if v[i] != "0") + made_up) for i in range(8)]
        prior = (sum(odds) + 1) / (len(votes) + 2)
    patterns = sorted(set(votes))
    found = dict(zip(patterns, quality.posteriors(patterns, [votes.count(p) for p in patterns])))
    assert [found[vote] for vote in votes] == pytest.approx(odds)


def test_quality_finds_faults_of_different_kinds(spark):
    good = [(i, f"{ENGLISH[i % 3]}, {i} and {ENGLISH[(i + 1) % 3]}.", None) for i in range(300)]
    shouting = [(1000 + i, f"{ENGLISH[i % 3].upper().replace(' ', '!! ')}!! {i}", None) for i in range(20)]
    symbols = [(2000 + i, f"{ENGLISH[i % 3].replace(' ', '*** ')} {i}", None) for i in range(20)]
    found = {row["doc_id"]: row["good"] for row in quality.quality(docs_of(spark, good + shouting + symbols)).collect()}
    assert all((p >= 0.5) == (doc < 1000) for doc, p in found.items()) and len(found) == 340


def test_likelihood_base_and_segmentations(spark):
    texts = [(i, text, None) for i, text in enumerate([*ENGLISH, "The THE ünseen", None, "", " \t ", "x" * 5000, "the the"])] + [(0, ENGLISH[0], None)]
    docs = docs_of(spark, texts)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = likelihood.text_likelihoods(docs, F.col("doc_id") != 3, model_file, frequent_words=2).collect()
    words = lambda text: (text or "").encode().lower().split() + ["end"]
    seen = Counter(w for i, text, _ in texts if i != 3 for w in words(text))
    total = sum(seen.values())
    wanted = sorted((i, len(words(t)), sum(w in seen for w in words(t)), round(sum(
        math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words(t)), 6)) for i, t, _ in texts)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows) == wanted
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in rows)


def test_lattice_sums_over_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.1, "▁a": 0.3, "ab": 0.1, "▁ab": 0.2}
    lattice = likelihood.PieceLattice(list(pieces), np.log(list(pieces.values())))

    def by_hand(text):
        return 1.0 if not text else sum(p * by_hand(text[len(piece):]) for piece, p in pieces.items() if text.startswith(piece))

    assert math.isclose(math.exp(lattice.word("abab")), by_hand("▁abab"))


def luhn(digits):
    return sum(int(c) * (1 + i % 2) - 9 * (int(c) * (1 + i % 2) > 9) for i, c in enumerate(reversed(digits))) % 10 == 0


STRICT = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
]


def test_personal_data_strict_spans(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.com%x@y.org a@b.c@d.e.f ..@x.y", "1" * 50000 + " 4111 1111-1111 1111 +1(2)3.4-5 6789 01", "a" * 100000 + "@x", None, "",
             "1.2.3.4.5 256.1.1.1 001.002.003.0004", "+" * 50 + "12345678901", "\x01 a@b.co \x01 😀 4111111111111111", "1." * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string")
    found = personal_data.personal_data(docs).where("certain").collect()
    for row, text in enumerate(texts):
        wanted = {(kind, m.start(), m.end()) for kind, pattern, check in STRICT for m in re.finditer(pattern, text or "") if check(m.group())}
        assert {(s["kind"], s["start"], s["end"]) for s in found if s["row"] == row} == wanted


def test_personal_data_adds_spelled_and_local_forms(spark):
    # Made-up contacts: accepted and refused numbers teach the trees, then local notation is judged.
    rows = [f"call me on +1 (555) 010-{i:04d} today" for i in range(200)] + [f"item x{i:04d}0001234567{i:04d}z in stock" for i in range(200)]
    rows += ["call me on 1 (555) 010-7788 today", "part a00012345678901b"]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(rows)), "row bigint, text string")).collect()
    spans = {(s["row"], s["kind"], rows[s["row"]][s["start"]:s["end"]]) for s in found if not s["certain"]}
    assert spans == {(400, "phone", "1 (555) 010-7788")}


def test_personal_data_adds_local_numbers_without_brackets(spark):
    # Made-up contacts: numbers with a country code, dates and part numbers teach the trees, then common local forms are judged.
    rows = [f"call me on +1 555-{i:03d}-4567 today" for i in range(200)] + [f"call me on +49 30 1234{i:04d} today" for i in range(200)]
    rows += [f"sent on 2024-05-{i % 30 + 1:02d} with part x{i:04d}0001234567{i:04d}z" for i in range(200)]
    local = [number for i in range(100) for number in (f"555-{i:03d}-4567", f"030 123456{i:02d}", f"01 23 45 67 {i:02d}")]
    docs = spark.createDataFrame(list(enumerate([*rows, *[f"call me on {number} today" for number in local]])), "row bigint, text string")
    found = personal_data.personal_data(docs).where("NOT certain").collect()
    assert {(s["row"] - len(rows), s["kind"], s["start"], s["end"]) for s in found} == {
        (i, "phone", 11, 11 + len(number)) for i, number in enumerate(local)}


def test_personal_data_is_learned_from_every_span(spark):
    """Made-up numbers: six refused ones among 60,000 accepted are enough to learn from, whichever rows they are in."""
    share = F.pmod(F.xxhash64("row", F.lit(0).cast("bigint"), F.lit("phone")), F.lit(1 << 20)) / (1 << 20)
    rows = spark.range(60_000).select(F.col("id").alias("row"), F.lit("phone").alias("generator"), F.lit(0).cast("bigint").alias("start"))
    refused = [r[0] for r in rows.where(share > 0.5).orderBy("row").limit(6).collect()]
    strict = rows.withColumn("accepted", ~F.col("row").isin(refused)).withColumn("match", F.expr("if(accepted, '+44 20 7946 0958', '+1.2.3.4.5')"))
    loose = spark.createDataFrame([(-1, "number", 0, None, "20 7946 0958")], "row bigint, generator string, start bigint, accepted boolean, match string")
    spans = strict.unionByName(loose).withColumns({"end": F.char_length("match").cast("bigint"), "before": F.lit("call "), "after": F.lit(" ")})
    assert [r["row"] for r in personal_data.added_spans(spans).collect()] == [-1]


def test_personal_data_stays_with_its_document(spark, tmp_path):
    # Made-up addresses; the files are split differently while the result is read.
    rows = [(i, "a@b.com " * (i % 7)) for i in range(400)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8).write.parquet(f"{tmp_path}/documents.parquet")
    splits = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "4096"}
    before = {name: spark.conf.get(name) for name in splits}
    try:
        for name, value in splits.items():
            spark.conf.set(name, value)
        found = personal_data.document_personal_data(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert {r["doc_id"]: r["n_email"] for r in found.collect()} == {i: i % 7 for i, _ in rows}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        for name, value in before.items():
            spark.conf.set(name, value)


def test_folds_of_odd_ids(spark):
    rows = spark.createDataFrame([(None,), (0,), (-5,)], "doc_id bigint").select("doc_id", fold(F.col("doc_id"), 3).alias("f")).collect()
    assert [r["f"] for r in rows] == [0, zlib.crc32(b"0") % 3, zlib.crc32(b"-5") % 3]
