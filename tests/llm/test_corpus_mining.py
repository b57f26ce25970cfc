"""Languages, phrases and hard negatives on small made-up tables, against brute force and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courier.llm import collocations, hard_negatives, language_id

SYLLABLES = {"aa": "the ing th er ed tion".split(), "bb": "eau oi que ment é ès".split(), "cc": "при вет ом ска ний".split()}


def prose(lang: str, seed: int, n: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, prose(lang, k, 60), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 40)] + [(500, None, "aa"), (501, "eau", None)]
    return language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_of_unseen_and_odd_texts(spark, model):
    texts = {k: prose(lang, 1000 + k, 1 + k) for k, lang in enumerate(["aa", "bb", "cc"] * 20)}
    odd = {100: None, 101: "", 102: " 12 ½ ?! \n", 103: "日本", 104: "the" * 20_000}
    docs = spark.createDataFrame([(k, t, "x", 1.0) for k, t in (texts | odd).items()], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in language_id.identify_languages(docs.union(docs.where("doc_id = 5")), model).collect()}
    assert len(got) == len(texts) + len(odd)
    right = [got[k].lang_pred == ("aa", "bb", "cc")[k % 3] for k in texts]
    assert np.mean(right[6:]) == 1 and np.mean(right) >= 0.9
    assert all((got[k].lang_pred, got[k].score, got[k].spans) == ("und", 0, []) for k in (100, 101, 102))
    assert got[103].lang_pred in SYLLABLES and got[104].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.identify_languages(docs.limit(0), model).count() == 0


def test_a_quotation_is_a_span_of_its_own(model):
    text = f"{prose('aa', 1, 30)} {prose('cc', 2, 12)} {prose('aa', 3, 30)} {prose('bb', 4, 20)}"
    lang, score, spans = language_id.label_text(language_id.WordScores(model), text)
    assert lang == "aa" and 0.6 < score < 0.7
    assert [s[2] for s in spans] == ["aa", "cc", "aa", "bb"]
    assert all(abs(a - b) <= 2 for a, b in zip([s[0] for s in spans], [0, 30, 42, 72], strict=True))


def test_labels_are_the_best_path():
    draw = np.random.default_rng(1)
    for _ in range(300):
        scores = draw.normal(size=(draw.integers(1, 7), 3)) * draw.choice([0.5, 2])
        paths = np.stack(np.meshgrid(*[range(3)] * len(scores), indexing="ij"), -1).reshape(-1, len(scores))
        totals = scores[np.arange(len(scores)), paths].sum(axis=1) - 1.5 * (np.diff(paths, axis=1) != 0).sum(axis=1)
        path = language_id.best_labels(scores, 1.5)
        total = scores[np.arange(len(scores)), path].sum() - 1.5 * (np.diff(path) != 0).sum()
        assert total == pytest.approx(totals.max())


def test_without_labels_every_language_is_unknown(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "text", "x")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.identify_languages(docs, language_id.learn_languages(empty)).collect()] == ["und"]


def all_phrases(rows, least, top):
    """The phrases of (lang, text) rows by counting every run of up to five words."""
    n, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= frequent[p[i : i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, left, right, n[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_tiles_count_every_pair_once(monkeypatch):
    # Few ranked keys, small tiles and a table of bits that lets most keys pass.
    for name, value in {"RANKED": 16, "TILE": 4, "DENSE": 20, "BITS": 128}.items():
        monkeypatch.setattr(collocations, name, value)
    draw = np.random.default_rng(2)
    keys = draw.integers(1, 1 << 62, 60).astype(np.uint64)
    stretch = np.where(draw.random(4000) < 0.1, 0, keys[np.minimum(draw.geometric(0.06, 4000) - 1, 59)]).astype(np.uint64)
    bits = np.zeros(2, np.uint64)
    for key in keys[:40].tolist():
        bits[key % 128 // 64] |= np.uint64(1 << key % 64)
    ids, key_of = collocations.Frequent(keys[:16], bits).ids(stretch)
    both = (ids[:-1] >= 0) & (ids[1:] >= 0)
    a, b, n = collocations.tile_counts(ids[:-1][both], ids[1:][both])
    got = dict(zip(zip(key_of[a].tolist(), key_of[b].tolist(), strict=True), n.tolist(), strict=True))
    want = Counter(zip(stretch[:-1].tolist(), stretch[1:].tolist(), strict=True))
    frequent = set(keys[:40].tolist())
    assert len(got) == len(n) and all(want[p] == k for p, k in got.items())
    assert {p for p in want if frequent.issuperset(p)} <= set(got) and 0 not in {k for p in got for k in p}


def test_phrases_equal_all_runs_of_words(spark):
    pick, names = random.Random(4), ["New York", "new\tyork City", "a", "b", "É", "é", "to be or not to be", "x.y", " "]
    rows = [(lang, " ".join(pick.choices(names, k=pick.randint(0, 40))) + pick.choice(["", "!", "\r\nb a"])) for lang in ["en", "fr", None, "und"] * 25]
    rows += [("en", None), ("en", ""), ("fr", "ha " * 5000), ("de", "once")] + rows[:10]
    docs = spark.createDataFrame([(k, *r, "x", 2) for k, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string, n int").repartition(3)
    want = all_phrases(rows, 7, 25)
    assert sorted(map(tuple, collocations.mine_phrases(docs, 7, 25).collect())) == want and len(want) > 60
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, small):
    if small:
        for name, value in {"ROWS": 50, "ANCHORS": 7, "TOGETHER": 3, "FIRST": 2}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(7)
    # Coarse components make many ties; later dimensions weigh less and less.
    vectors = np.round(draw.normal(size=(300, 20)) * 4 / np.arange(1, 21)) / 4
    vectors[50:60] = vectors[0]
    rows = [(k, v.tolist(), k % 3 if k < 290 else 9) for k, v in enumerate(vectors)]
    odd = [None, [], [math.nan] * 20, [math.inf] * 20, [None] * 20, [1.0] * 3]
    rows += [(300 + k, v, 0) for k, v in enumerate(odd)] + [(310, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, scale=16).collect()
    x, labels, want = np.floor(vectors * 16).astype(int), np.array([r[2] for r in rows[:300]]), []
    for a in range(0, 300, 10):
        scores = x @ x[a]
        order = np.lexsort((np.arange(300), -scores)).tolist()
        for p in [p for p in order if labels[p] == labels[a] and p != a][:5]:
            inside = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            want += [(a, p, k + 1, n, int(scores[p]), int(scores[n])) for k, n in enumerate(inside[:3])]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 200
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
