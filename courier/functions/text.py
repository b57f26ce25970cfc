"""Text column expressions: letter ratio, tokens, words, cleaning and sentence cuts.

White space throughout means the six characters space, tab, line feed,
vertical tab, form feed and carriage return, which is exactly Java's ``\\s``.
Lengths and counts are in Unicode code points, as Spark counts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The forwarded-block marker of the mail client: 22 hyphens, then " Forwarded by".
FORWARD_MARKER = "-" * 22 + " Forwarded by"

# Words for the TF-IDF vocabulary that carry no topic in this corpus (the default stop list).
TFIDF_STOP_WORDS = (
    "the", "and", "enron", "for", "com", "you", "ect", "that",
    "this", "with", "from", "will", "have", "are", "hou",
)

# Default stop list for per-mail word lists.
WORD_STOP_WORDS = ("in", "it", "let", "no", "or", "the")

# Longest letter run kept as a token; longer runs are treated as junk.
MAX_TOKEN_LENGTH = 76

SENTENCE_BREAK = r"(?<=[.!?])\s+(?=[A-Z])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_space_length(text: Column | str) -> Column:
    """Number of characters that are not white space.

    Removing white-space runs (not single characters) keeps the number of
    regex matches near the number of words.
    """
    return F.length(F.regexp_replace(_col(text), r"\s+", ""))


def letter_count(text: Column | str) -> Column:
    """Number of Unicode letters: the length left after removing runs of non-letters."""
    return F.length(F.regexp_replace(_col(text), r"\P{L}+", ""))


def letter_ratio(text: Column | str) -> Column:
    """Unicode letters over non-white-space characters; NULL for NULL or blank text."""
    t = _col(text)
    denom = non_space_length(t)
    return F.when(denom > 0, letter_count(t) / denom).cast("double")


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or all-white-space text."""
    t = _col(text)
    return t.isNull() | (non_space_length(t) == 0)


def letter_tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of ASCII a-z, 1 to 76 letters, in order; [] for NULL."""
    runs = F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z]+"), 0)
    kept = F.filter(runs, lambda x: F.length(x) <= MAX_TOKEN_LENGTH)
    return F.coalesce(kept, F.array().cast("array<string>"))


def with_distinct_tokens(df: DataFrame, tokens: str, target: str) -> DataFrame:
    """``df`` with the column ``tokens`` replaced by ``target``: its distinct tokens, each with its positions.

    Rows without a token are dropped. Tokens are sorted within their row and cut where they change, so
    a row costs little more than its own length, and no rows are shuffled.
    """
    others = [c for c in df.columns if c != tokens]
    placed = F.sort_array(F.transform(tokens, lambda w, i: F.struct(w.alias("term"), (i + 1).alias("at"))))
    ordered = df.where(F.size(tokens) > 0).select(*others, placed.alias("_s"))
    last = lambda k: (k == F.size("_s")) | (F.get("_s", k)["term"] != F.get("_s", k - 1)["term"])
    cut = ordered.select(*others, "_s", F.filter(F.sequence(F.lit(1), F.size("_s")), last).alias("_ends"))

    def entry(end: Column, i: Column) -> Column:
        before = F.coalesce(F.get("_ends", i - 1), F.lit(0))
        positions = F.transform(F.slice("_s", before + 1, end - before), lambda s: s["at"])
        return F.struct(F.get("_s", before)["term"].alias("term"), positions.alias("positions"))

    return cut.select(*others, F.transform("_ends", entry).alias(target))


def words(text: Column | str) -> Column:
    """Maximal runs of ASCII letters, digits and underscore, case kept; NULL for NULL."""
    return F.regexp_extract_all(_col(text), F.lit(r"\w+"), 0)


def code_points(text: Column | str) -> Column:
    """The characters of the text, one array element per code point."""
    return F.regexp_extract_all(_col(text), F.lit(r"(?s)."), 0)


def space_tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters; [] for NULL."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(r"\S+"), 0), F.array().cast("array<string>")
    )


def longest_run(term: Column | str) -> Column:
    """Length of the longest stretch of one repeated character; 0 for empty text."""
    runs = F.regexp_extract_all(_col(term), F.lit(r"(?s)(.)\1*"), 0)
    return F.coalesce(F.array_max(F.transform(runs, lambda r: F.length(r))), F.lit(0)).cast("int")


def flatten_lines(text: Column | str) -> Column:
    """Replace every line feed with one space; carriage returns stay."""
    return F.replace(_col(text), F.lit("\n"), F.lit(" "))


def strip_forwarded(text: Column | str, marker: str = FORWARD_MARKER) -> Column:
    """Everything before the first forwarded-block marker, or all of it."""
    return F.substring_index(_col(text), marker, 1)


def _quoted(name: Column | str) -> Column:
    """A regex that matches the name literally."""
    if isinstance(name, str):
        return F.lit(r"\Q" + name.replace(r"\E", r"\E\\E\Q") + r"\E")
    return F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _name_length(name: Column | str) -> Column:
    return F.length(F.lit(name) if isinstance(name, str) else name)


def through_name(text: Column | str, name: Column | str) -> Column:
    """Text from the start through the first ``name`` directly preceded by white space.

    NULL when there is no such occurrence. ``name`` may begin a longer word.
    The pattern is anchored, so a miss costs one linear scan.
    """
    pattern = F.concat(F.lit(r"(?s)^.*?\s"), _quoted(name))
    found = F.regexp_substr(_col(text), pattern)
    return F.when(_name_length(name) > 0, found)


def before_name(text: Column | str, name: Column | str) -> Column:
    """Text before the first white-space-preceded ``name``, that white space kept; NULL on a miss."""
    through = through_name(text, name)
    return through.substr(F.lit(1), F.length(through) - _name_length(name))


def sentences(text: Column | str) -> Column:
    """Sentence pieces: cut at each maximal white-space run after . ! or ? and before A-Z.

    Blank pieces are dropped; the punctuation stays with the earlier piece.
    """
    pieces = F.split(_col(text), SENTENCE_BREAK, -1)
    return F.filter(pieces, lambda p: non_space_length(p) > 0)
