"""Text expressions against plain-Python versions, on the sample tables and generated text."""

from __future__ import annotations

import re
import unicodedata

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courier.functions import text as tx
from courier.plans import topics

WS = " \t\n\x0b\f\r"


def py_longest_run(term: str) -> int:
    best, run, prev = 0, 0, None
    for ch in term:
        run = run + 1 if ch == prev else 1
        prev = ch
        best = max(best, run)
    return best


def py_ratio(text):
    if text is None:
        return None
    kept = [c for c in text if c not in WS]
    if not kept:
        return None
    return sum(1 for c in kept if unicodedata.category(c).startswith("L")) / len(kept)


def py_tokens(text):
    if text is None:
        return []
    return [t for t in re.findall(r"[a-z]+", text.lower()) if len(t) <= 76]


def py_words(text):
    return re.findall(r"[A-Za-z0-9_]+", text)


def py_sentences(text):
    pieces = regex.split(r"(?<=[.!?])[ \t\n\x0b\f\r]+(?=[A-Z])", text)
    return [p for p in pieces if any(c not in WS for c in p)]


def test_longest_run_matches_python_on_every_token(spark, sf001):
    rows = topics.longest_run(spark, sf001).collect()
    assert rows
    assert all(r.longest_run == py_longest_run(r.term) for r in rows)


ALPHABET = st.sampled_from(
    list("abcXYZ019_.!?,'-") + list(WS) + ["é", "Ω", "ж", "ß", "😀", "Ⅻ", "İ", " ", " "]
)
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(TEXTS)
def test_text_expressions_match_python(spark, texts):
    # generated strings, made up for the test
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i",
        tx.letter_ratio("t").alias("ratio"),
        tx.letter_tokens("t").alias("tokens"),
        tx.words("t").alias("words"),
        tx.sentences("t").alias("sentences"),
        F.length("t").alias("n"),
    ).collect()
    for r in rows:
        text = texts[r.i]
        want = py_ratio(text)
        assert (r.ratio is None and want is None) or abs(r.ratio - want) < 1e-12
        assert r.words == py_words(text)
        assert r.sentences == py_sentences(text)
        assert r.n == len(text)
        assert r.tokens == py_tokens(text)
