"""Embeddings, addresses and dialogues on small made-up tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courier.llm import embedding_dedup
from courier.llm.chat_perspectives import rotate_perspectives
from courier.llm.components import connected_components, linked_members
from courier.llm.embedding_dedup import near_vectors
from courier.llm.url_filter import judge_urls, suffix_statistics


@pytest.mark.parametrize("largest", [8192, 60])
def test_near_vectors_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(embedding_dedup, "LARGEST", largest)
    draw = np.random.default_rng(3)
    rows = []
    for k in range(600):
        centre = draw.normal(size=16)
        for _ in range(1 + 3 * (k % 10 == 0)):
            rows.append((len(rows), (centre + draw.normal(size=16) * 0.1).tolist(), k % 2))
    rows += [(len(rows) + k, rows[0][1], 0) for k in range(5)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] * 16, [None] + [1.0] * 15]
    rows += [(n + k, v, 0) for k, v in enumerate(odd)] + [(n + 6, rows[0][1], None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:n]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:n]])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.arange(n)
    for _ in range(10):
        component = np.array([min([component[k], *component[linked[k]]]) for k in range(n)])
    want = {k: (int(linked[k].sum()), int(component[k]), bool(component[k] == k)) for k in range(n)}
    assert linked.sum() > 100
    assert np.mean([got[k] == want[k] for k in range(n)]) >= 0.99
    assert all(got[k][0] <= want[k][0] for k in range(n))
    assert all(got[k] == (0, k, True) for k in range(n, n + 7))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_groups_of_near_copies_find_all_their_links(spark):
    draw = np.random.default_rng(5)
    rows = [(100 * g + k, (centre + draw.normal(size=16) * 0.01).tolist(), 0) for g, centre in enumerate(draw.normal(size=(10, 16))) for k in range(100)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {k: (99, k // 100 * 100) for k in range(1000)}


def test_a_dense_group_of_many_centres_keeps_all_its_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD", 20)
    monkeypatch.setattr(embedding_dedup, "LARGEST", 150)
    draw = np.random.default_rng(6)
    vectors = [*(draw.normal(size=16) + draw.normal(size=(400, 16)) * 0.01), *draw.normal(size=(400, 16))]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {k: (399, 0) if k < 400 else (0, k) for k in range(800)}


def pairs_apart(draw, cosine, n, size=16):
    """n pairs of unit vectors with the given cosine."""
    one, other = draw.normal(size=(2, n, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return np.concatenate([one, cosine * one + (1 - cosine**2) ** 0.5 * other])


def test_links_at_the_threshold_are_found_among_many_centres(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD", 10)
    vectors = pairs_apart(np.random.default_rng(8), 0.981, 2500)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    true = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    assert all(got[k] <= true[k] for k in got) and true.sum() >= 5000
    assert sum(got.values()) >= 0.98 * true.sum()


def test_the_audit_counts_missing_links(spark):
    # Two linked pairs; one vector has a copy, which its partner is linked with too. The other pair's ends are missing.
    vectors = pairs_apart(np.random.default_rng(9), 0.99, 2)
    classes = spark.createDataFrame([(0, v.tolist(), k, 1 + (k == 0)) for k, v in enumerate(vectors)], "label int, vector array<double>, id long, copies long")
    found = spark.createDataFrame([(0, 0, 1), (2, 2, 2)], "id long, other long, n long")
    assert tuple(embedding_dedup.audit_recall(classes, found).first()) == (5, 3, 0.6)
    assert embedding_dedup.audit_recall(classes.limit(0), found).first().recall == 1.0


def test_components_and_split_groups(spark, monkeypatch):
    chain = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {90: 90, 95: 90, 100: 90}
    # Neighbouring numbers are linked; a group of 300 is compared in blocks of 50.
    from courier.llm import components

    monkeypatch.setattr(components.in_blocks, "__defaults__", (50,))
    near = lambda columns: (lambda row, others, x=columns[0].to_numpy(): abs(x[others] - x[row]) <= 1)
    rows = spark.range(300).selectExpr("1L as k", "id", "id as x").union(spark.createDataFrame([(2, 1000, 0), (3, 1001, 0)], "k long, id long, x long"))
    links = connected_components(linked_members(rows, "k", "id", ["x"], near)).collect()
    assert {r.node: r.component for r in links} == {k: 0 for k in range(300)}


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def test_url_rules_and_trees(spark):
    urls = {
        "HTTP://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net/de": ("example.net", "/de", "net/"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None),
        "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/"),
        "http://example.com": ("example.com", "", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    labelled = spark.createDataFrame(
        [(f"http://shop-{k}-{k * 37 % 91}-offers.example.org/a/b/c/{k}?u={k}&v=1", 1) for k in range(80)] + [(f"http://www.site.example.org/{'ab' * (k % 5)}", 0) for k in range(80)] + [(None, None)],
        "url string, label int",
    )
    got = judge_urls(pages, labelled, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == list(urls.values())
    assert all(r.verdict == RULES[r.rule] for r in got if r.rule)
    new = spark.createDataFrame([(1, "http://shop-7-55-offers.example.org/a/b/c/99?u=5&v=1"), (2, "http://www.site.example.org/abab")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(new, labelled, {}).orderBy("page_id").collect()] == ["block", "allow"]
    assert [r.verdict for r in judge_urls(new, labelled.where("label = 1"), {}).collect()] == ["allow", "allow"]
    assert judge_urls(pages.limit(0), labelled, RULES).count() == 0


def test_every_participant_is_once_the_assistant(spark):
    # An invented talk among three people.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yes <|im_end|>"), (1, 2, "bob", "Yes <|im_end|>"), (1, 70, "cy", None), (1, None, None, "?"), (2, 0, "system", "alone")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    got = {(r.part, r.assistant): r for r in rotate_perspectives(turns).collect()}
    assert set(got) == {(-1, "unknown"), (0, "ann"), (0, "bob"), (1, "cy")}
    first = got[0, "bob"]
    assert first.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n<|im_start|>assistant\nYes <im_end><|im_end|>\n"
    )
    assert [first.text[a:b] for a, b in first.trained] == ["Yes <im_end><|im_end|>\n"]
    assert [got[1, "cy"].text[a:b] for a, b in got[1, "cy"].trained] == ["<|im_end|>\n"]
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_renderings_grow_with_the_turns(spark):
    # Made-up talk: 1,000 numbered turns by 500 speakers, and 640 unnumbered ones that all say the same.
    numbered = spark.range(1000).selectExpr("7L as conv_id", "id as turn", "concat('speaker ', id % 500) as role", "'Hello' as text")
    same = spark.range(640).selectExpr("cast(null as long) as conv_id", "cast(null as long) as turn", "'ann' as role", "'Hm' as text")
    got = rotate_perspectives(numbered.union(same)).collect()
    assert sum(r.conv_id == 7 for r in got) == 1000 and all(r.trained for r in got)
    loose = [r for r in got if r.conv_id is None]
    assert sum(r.n_turns for r in loose) == 640 and len(loose) == 10 and max(r.n_turns for r in loose) < 128


@pytest.mark.parametrize("column", ["conv_id", "role", "text"])
def test_renderings_keep_rows_with_nulls(spark, column):
    turns = spark.createDataFrame([(5, 0, "ann", "Hi")], "conv_id long, turn long, role string, text string")
    assert rotate_perspectives(turns.withColumn(column, F.lit(None).cast(turns.schema[column].dataType))).count() == 1


def test_suffix_shares_leave_out_the_rows_own_fold(spark):
    rows = [("a.example", 0, 1.0), ("a.example", 0, 1.0), ("a.example", 1, 0.0), ("b.example", 1, 1.0)]
    labelled = spark.createDataFrame(rows, "suffix string, fold int, label double")
    whole = {r.suffix: r.suffix_share for r in suffix_statistics(labelled).collect()}
    assert whole == {"a.example": 3 / 5, "b.example": 2 / 3}
    apart = {(r.suffix, r.fold): r.suffix_share for r in suffix_statistics(labelled, "fold").collect()}
    assert apart == {("a.example", 0): 1 / 3, ("a.example", 1): 3 / 4, ("b.example", 1): 1 / 2}
