"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Five small transducers (insult, threat, target, negation, reported speech) are composed into
one. It reads the word classes of a clause, and each word's weight is multiplied by the factors
of the arcs it takes: an insult counts for more beside a target, for little where it is
denied or only reported, and a threat needs a target. A document's score is a logistic function
of what its clauses add up to. Words, stems, their weights and the function are learned from
labelled texts; texts of any language can be labelled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import product
from statistics import median
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries per table of a Python worker (about 30 MB); several workers share an executor's memory.
CACHED_CHUNKS = 200_000
# Labelled texts that a model is fitted on at most, drawn evenly from all of them.
MAX_TRAINING = 20_000
# Words and stems in the lexicon at most, the most telling first.
MAX_LEXICON = 5_000
# Log-likelihood gain and share of toxic texts that a word or stem needs.
LEAST_GAIN, LEAST_SHARE = 12.0, 0.7
STEMS = range(4, 8)

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your he she they them him her u ihr euch dich dir sie vous tu toi ils elles lui tú usted ustedes ellos él ella"
NEGATIONS = "not no never isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca jamás ni"
REPORTING = "said says say told called wrote quote sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó"
THREATS = "kill hurt destroy shoot stab beat burn murder töten umbringen tuer frapper matar golpear"
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, END = b"ihtnro."
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.,;:!?\n]")

# State -> word class -> next state and factor; other classes change nothing.
Transducer = dict[str, dict[int, tuple[str, float]]]
# Further insults of a clause repeat the first.
INSULTING: Transducer = {"": {INSULT: ("insulting", 1.0)}, "insulting": {INSULT: ("insulting", 0.5)}}
# An insult beside a threat is meant.
THREATENING: Transducer = {"": {THREAT: ("threatening", 1.0)}, "threatening": {THREAT: ("threatening", 0.5), INSULT: ("threatening", 1.5)}}
TARGETED: Transducer = {"": {TARGET: ("targeted", 1.0), THREAT: ("", 0.0)}, "targeted": {INSULT: ("targeted", 1.5)}}
# A second negation lifts the first.
NEGATED: Transducer = {"": {NEGATION: ("negated", 1.0)}, "negated": {NEGATION: ("", 1.0), INSULT: ("negated", 0.25), THREAT: ("negated", 0.0)}}
REPORTED: Transducer = {"": {REPORT: ("reported", 1.0)}, "reported": {INSULT: ("reported", 0.25), THREAT: ("reported", 0.0)}}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that runs both side by side: its states join theirs by a space, its factors are their products."""
    symbols = {s for t in (first, second) for moves in t.values() for s in moves}
    out: Transducer = {}
    for a, b in product(first, second):
        moves = out[f"{a} {b}".strip()] = {}
        for s in symbols:
            (to_a, by_a), (to_b, by_b) = first[a].get(s, (a, 1.0)), second[b].get(s, (b, 1.0))
            moves[s] = f"{to_a} {to_b}".strip(), by_a * by_b
    return out


GRAMMAR = reduce(compose, (INSULTING, THREATENING, TARGETED, NEGATED, REPORTED))


def score_clause(symbols: bytes, weights: Iterator[float]) -> tuple[float, float]:
    """What the insults and the threats of a clause come to; ``weights`` has those of the insults in order."""
    state, insults, threats = "", 0.0, 0.0
    # Targets may follow what they are called: a clause that names one is targeted from its start.
    if TARGET in symbols:
        state, _ = GRAMMAR[state][TARGET]
    for symbol in symbols:
        state, factor = GRAMMAR[state].get(symbol, (state, 1.0))
        if symbol == INSULT:
            insults += factor * next(weights)
        elif symbol == THREAT:
            threats += factor
    return insults, threats


class Model(NamedTuple):
    lexicon: dict[str, float]
    coefficients: tuple[float, ...]


class ClauseReader(dict):
    """chunk -> its word class and, behind it, a clause end; insults also have a weight."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.weights = lexicon, {}
        self.usual = median(lexicon.values()) if lexicon else 0.0
        lists = ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTING, REPORT), (THREATS, THREAT))
        self.closed = {w: c for words, c in lists for w in words.split(" ")}

    def weight(self, word: str) -> float:
        known = [word + "$", *(word[:k] for k in STEMS if len(word) > k)]
        return max((self.lexicon.get(k, 0.0) for k in known), default=0.0)

    def __missing__(self, chunk: str) -> bytes:
        out = bytearray()
        for word in WORD.findall(chunk.lower()):
            if weight := self.weight(word):
                self.weights.setdefault(chunk, []).append(weight)
                out.append(INSULT)
            else:
                out.append(self.closed.get(word, OTHER))
        if CLAUSE_END.search(chunk):
            out.append(END)
        symbols = self[chunk] = bytes(out)
        return symbols

    def clause_sums(self, text: str | None) -> tuple[float, float, int]:
        """What the insults and the threats of all clauses come to, and the number of words and clauses."""
        # A full table starts afresh between texts only: the weights of a text's insults are looked up after its last chunk.
        if len(self) >= CACHED_CHUNKS:
            self.clear()
            self.weights.clear()
        chunks = (text or "").replace("\n", " \n ").split(" ")
        each = list(map(self.__getitem__, chunks))
        symbols = b"".join(each)
        insults = threats = 0.0
        if INSULT in symbols or THREAT in symbols:
            weights = iter([w for c, s in zip(chunks, each, strict=True) if INSULT in s for w in self.weights[c]])
            for clause in symbols.split(b"."):
                if INSULT in clause or THREAT in clause:
                    more = score_clause(clause, weights)
                    insults, threats = insults + more[0], threats + more[1]
        return insults, threats, len(symbols)

    def features(self, text: str | None) -> list[float]:
        """Logarithms of 1 + what all clauses come to and of 1 + the words; a threat weighs as much as a usual insult."""
        insults, threats, words = self.clause_sums(text)
        return [math.log1p(insults + threats * self.usual), math.log1p(words)]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words (ending in $) and stems that tell toxic texts of (text, label) from others, with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            keys = list(toxic.keys() | other.keys())
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in (toxic, other))], names=["entry", "toxic", "other"])

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(WORD.findall((text.as_py() or "").lower()))
                (toxic if label else other).update({w + "$" for w in words} | {w[:k] for w in words for k in STEMS if len(w) > k})
                if len(toxic) + len(other) > CACHED_CHUNKS:
                    yield counted()
                    toxic.clear()
                    other.clear()
        yield counted()

    sizes = {bool(r.label): r.n for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = sizes.get(True, 0) / max(1, sum(sizes.values()))
    if not 0 < share < 1:
        return {}
    sums = labelled.select("text", "label").mapInArrow(count, "entry string, toxic long, other long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    own = F.col("toxic") / (F.col("toxic") + F.col("other"))
    gain = F.col("toxic") * F.log(own / share) + F.when(F.col("other") > 0, F.col("other") * F.log((1 - own) / (1 - share))).otherwise(0.0)
    telling = sums.where((F.col("toxic") > 1) & (own >= LEAST_SHARE)).withColumn("gain", gain).where(F.col("gain") >= LEAST_GAIN)
    best = {r.entry: r for r in telling.orderBy(F.desc("gain"), "entry").limit(MAX_LEXICON).collect()}
    # A stem that only one word or longer stem bears out says no more than that one, and would catch innocent words.
    needless = {entry[:k] for entry, r in best.items() for k in STEMS if k < len(entry) and entry[:k] in best and best[entry[:k]].toxic == r.toxic}
    return {e: math.log((r.toxic + 0.5) / (sizes[True] + 1) * (sizes[False] + 1) / (r.other + 0.5)) for e, r in best.items() if e not in needless}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Coefficients of a logistic function, the last one constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    at = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(at)), x.T @ (y - p) - ridge * at)
        at = at + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(at.tolist())


def draw_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", most: int = MAX_TRAINING) -> DataFrame:
    """(id, label) of at most ``most`` labelled rows, drawn evenly by a hash of their ids.

    Rows without an id or a label are left out. Drawn before the texts are looked up, the labels are few
    enough to broadcast, whatever the number of documents.
    """
    rows = labels.select(id_col, label_col).dropna()
    # A tenth more than needed pass the first filter, so that only these have to be ordered.
    passing = min(1.0, 1.1 * most / max(1, rows.count()))
    order = F.xxhash64(id_col)
    return rows.where(F.pmod(order, F.lit(1_000_000)) < int(passing * 1_000_000)).orderBy(order, id_col).limit(most)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model from labelled texts, of which up to about ``MAX_TRAINING`` are used.

    Rows without a label are ignored. With labels of one kind only, or none, every text gets
    the same score.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    drawn = min(1.0, MAX_TRAINING / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(drawn * 1_000_000))
    lexicon = learn_lexicon(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(lexicon)
        for batch in batches:
            found = [reader.features(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    seen = rows.mapInArrow(read, "x array<double>, label int").toPandas()
    if not lexicon:
        share = seen["label"].mean() if len(seen) else 0.0
        return Model({}, (0.0, 0.0, math.log((share + 1e-3) / (1 - share + 1e-3))))
    return Model(lexicon, fit_logistic(np.stack(seen["x"]), seen["label"].to_numpy(float)))


def toxicity_score(model: Model):
    """A column function text -> score from 0 to 1; null counts as an empty text."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = ClauseReader(model.lexicon)
        for texts in batches:
            x = np.array([[*reader.features(t), 1.0] for t in texts]).reshape(len(texts), len(model.coefficients))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(model.coefficients), -30, 30))), dtype=float)

    return F.pandas_udf(score, "double")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score under 0.5."""
    return docs.where(toxicity_score(model)(F.col(text_col)) < 0.5)
