"""Languages of whole texts, span by span.

The script of a word narrows down its candidate languages, and letter triples score the word
in each of them. A Viterbi pass then labels all words of a text, where every change of language
costs a penalty, so that a quotation in another language is a span of its own while a single
odd word is not. A text's language is the one that most of its words are labelled with.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.tokens import CACHED_CHUNKS

# Languages that are learned at most, and texts that each is learned from, drawn evenly.
MAX_LANGUAGES, TEXTS = 200, 4_000
# Letter triples in a model at most, the most frequent first.
MAX_TRIPLES = 200_000
SMOOTHING = 0.5
# What a change of language costs, and a word in a script that a language does not use.
SWITCH, FOREIGN = 25.0, -40.0
# A language uses a script that holds this share of its letters.
LEAST_SHARE = 0.01
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")

# First code point of each script's blocks; a script may have several.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3130, "Hangul"), (0x3400, "Han"),
    (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0x20000, "Han"),
)
LAST_LATIN = "\u024f"
STARTS = [first for first, _ in SCRIPTS]


def script_of(letter: str) -> str:
    return SCRIPTS[bisect(STARTS, ord(letter)) - 1][1]


class Model(NamedTuple):
    """Languages in order, the row of each letter triple, and its logarithmic share in each language.

    The last row is that of unknown triples. ``foreign`` has, for each script that a language
    uses, the penalty of the other languages.
    """

    languages: list[str]
    triples: dict[str, int]
    weights: np.ndarray
    foreign: dict[str, np.ndarray]


def triples_of(word: str) -> list[str]:
    """Letter triples of a word between spaces; each letter is the middle of one."""
    word = f" {word} "
    return [word[k : k + 3] for k in range(len(word) - 2)]


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model of the ``lang_col`` values, from up to about ``TEXTS`` texts of each.

    Rows without a text or a language are ignored. Without any, every text is of unknown language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES)
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("id", "text"), F.col("n")) < TEXTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                columns = [pa.array([lang] * len(found)), pa.array(found.keys()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "triple", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for word, n in Counter(WORD.findall(text.as_py().lower())).items():
                    for triple in triples_of(word):
                        counts[lang][triple] += n
            if sum(map(len, counts.values())) > CACHED_CHUNKS:
                yield from counted()
        yield from counted()

    found = drawn.select("lang", "text").mapInArrow(count, "lang string, triple string, n long")
    each = found.groupBy("triple", "lang").agg(F.sum("n").alias("n")).groupBy("triple").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("counts"))
    best = each.orderBy(F.desc("total"), "triple").limit(MAX_TRIPLES).select("triple", "counts").collect()

    languages = sorted({c.lang for r in best for c in r.counts})
    place = {lang: k for k, lang in enumerate(languages)}
    counts, letters = np.zeros((len(best) + 1, len(languages))), defaultdict(lambda: np.zeros(len(languages)))
    for k, row in enumerate(best):
        for c in row.counts:
            counts[k, place[c.lang]] += c.n
        letters[script_of(row.triple[1])] += counts[k]
    total = counts.sum(axis=0)
    weights = np.log((counts + SMOOTHING) / (total + SMOOTHING * len(counts)))
    used = {script: n >= LEAST_SHARE * total for script, n in letters.items()}
    foreign = {script: np.where(own, 0.0, FOREIGN) for script, own in used.items() if own.any()}
    return Model(languages, {r.triple: k for k, r in enumerate(best)}, weights, foreign)


def best_labels(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of each word, by rows of scores, when every change costs ``switch``."""
    best = int(scores.sum(axis=0).argmax())
    # What each language gains over the best one: up to a word, and at most within any stretch.
    gain = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, [best]], axis=0, out=gain[1:])
    lowest = np.minimum.accumulate(gain, axis=0)
    # No stretch pays for the changes around it, nor do a first and a last one for a change between them.
    if (gain - lowest).max() <= switch and gain.max() + (gain[-1] - lowest[-1]).max() <= switch:
        return np.full(len(scores), best)
    stay, back = np.arange(scores.shape[1]), np.empty(scores.shape, int)
    at = scores[0]
    for k in range(1, len(scores)):
        top = at.argmax()
        moved = at[top] - switch
        back[k] = np.where(at >= moved, stay, top)
        at = np.maximum(at, moved) + scores[k]
    path = np.empty(len(scores), int)
    path[-1] = at.argmax()
    for k in range(len(scores) - 1, 0, -1):
        path[k - 1] = back[k, path[k]]
    return path


class WordScores(dict):
    """word -> its row of scores; row 0 is for words without letters."""

    def __init__(self, model: Model):
        self.model, self.new, self.used = model, [], 1
        self.rows = np.zeros((1024, len(model.languages)))
        self.limit = min(CACHED_CHUNKS, (16 << 20) // max(1, len(model.languages)))

    def __missing__(self, word: str) -> int:
        # Digits of some kinds count as word characters, but are no letters.
        runs = [run for run in WORD.findall(word.lower()) if run.isalpha() or any(map(str.isalpha, run))]
        if runs:
            self.new.append(runs)
        row = self[word] = self.used + len(self.new) - 1 if runs else 0
        return row

    def _score_new(self) -> None:
        triples, unknown = self.model.triples, len(self.model.weights) - 1
        each = [[triples.get(t, unknown) for run in runs for t in triples_of(run)] for runs in self.new]
        starts = np.cumsum([0, *map(len, each[:-1])])
        scores = np.add.reduceat(self.model.weights[np.concatenate(each)], starts, axis=0)
        latin = self.model.foreign.get("Latin", 0.0)
        scores += latin
        for k, runs in enumerate(self.new):
            if max(map(max, runs)) > LAST_LATIN:
                scores[k] += sum(self.model.foreign.get(script, 0.0) for script in {script_of(c) for run in runs for c in run}) - latin
        stop = self.used + len(scores)
        if stop > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros((stop, scores.shape[1]))])
        self.rows[self.used : stop] = scores
        self.used, self.new = stop, []

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word, and whether it has letters."""
        if self.used > self.limit:
            self.clear()
            self.used = 1
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self._score_new()
        return self.rows[at], at > 0


def label_text(known: WordScores, text: str | None) -> tuple[str, float, list[tuple[int, int, str]]]:
    """Language, score and (first word, number of words, language) spans of a text."""
    words = (text or "").split()
    languages = known.model.languages
    if not words or not languages:
        return UNKNOWN, 0.0, []
    scores, lettered = known.of(words)
    if not lettered.any():
        return UNKNOWN, 0.0, []
    path = best_labels(scores)
    n = np.bincount(path[lettered], minlength=len(languages))
    own = int(n.argmax())
    total = scores[path == own].sum(axis=0)
    sure = 1 / np.exp(np.clip(total - total[own], -700, 700)).sum()
    starts = np.flatnonzero(np.diff(path, prepend=-1))
    lengths = np.diff(np.append(starts, len(path)))
    spans = [(a, k, languages[path[a]]) for a, k in zip(starts.tolist(), lengths.tolist(), strict=True)]
    return languages[own], float(min(1.0, sure * n[own] / n.sum())), spans


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, spans) for every row.

    ``spans`` lists (first_word, n_words, lang) over the text's white-space separated words.
    ``score`` is the share of words with letters in the text's own language, times the
    probability of that language for them. A text that is null or has no letter is ``und``,
    with score 0 and no spans. Languages with equally many words: the first by name.
    """
    span = pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())])
    kind = docs.schema[id_col].dataType.simpleString()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in batches:
            found = [label_text(known, t.as_py()) for t in batch.column(1)]
            lang, score, spans = zip(*found, strict=True) if found else ((), (), ())
            named = [[dict(zip(("first_word", "n_words", "lang"), s, strict=True)) for s in own] for own in spans]
            columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(named, pa.list_(span))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "lang_pred", "score", "spans"])

    schema = f"`{id_col}` {kind}, lang_pred string, score double, spans array<struct<first_word:int,n_words:int,lang:string>>"
    return docs.select(id_col, text_col).mapInArrow(label, schema)
