"""Word- and character-level statistics over mail bodies.

Each operator first reduces the archive to one (uuid, body) row per record,
shuffling only those two columns, then explodes or measures with native
expressions. Hot words and characters are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.functions import text as tx
from courier.sources.mail import one_per_uuid

# Tokens that a frequent-items sketch tracks, several MB at most.
TRACKED_TERMS = 65_536


def bodies(records: DataFrame) -> DataFrame:
    """(uuid, body), one row per uuid."""
    return one_per_uuid(records, "body")


def explode_words(mail: DataFrame) -> DataFrame:
    """(uuid, pos, word): every word occurrence, 0-based position, case kept."""
    return mail.select("uuid", F.posexplode(tx.words("body")).alias("pos", "word")).select(
        "uuid", F.col("pos").cast("int").alias("pos"), "word"
    )


def char_counts(mail: DataFrame) -> DataFrame:
    """(ch, n): occurrences of every code point over all bodies."""
    chars = mail.select(F.explode(tx.code_points("body")).alias("ch"))
    return chars.groupBy("ch").agg(F.count("*").alias("n"))


def word_counts(mail: DataFrame) -> DataFrame:
    """(word, n): occurrences of every word, case-sensitive."""
    ws = mail.select(F.explode(tx.words("body")).alias("word"))
    return ws.groupBy("word").agg(F.count("*").alias("n"))


def word_length_distribution(mail: DataFrame) -> DataFrame:
    """(length, n): word occurrences per word length."""
    ws = mail.select(F.explode(tx.words("body")).alias("word"))
    return ws.groupBy(F.length("word").cast("int").alias("length")).agg(F.count("*").alias("n"))


def drop_stopwords(mail: DataFrame, stop_words=tx.WORD_STOP_WORDS) -> DataFrame:
    """(uuid, words): lower-cased words in order, stop words removed, repeats kept."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    lowered = F.transform(tx.words("body"), lambda w: F.lower(w))
    kept = F.filter(lowered, lambda w: ~F.array_contains(stop, w))
    return mail.where(F.col("body").isNotNull()).select("uuid", kept.alias("words"))


def message_lengths(mail: DataFrame) -> DataFrame:
    """(uuid, n_chars, n_words): code points and words per body; NULL body gives NULLs."""
    body = F.col("body")
    return mail.select(
        "uuid",
        F.length(body).cast("long").alias("n_chars"),
        F.when(body.isNotNull(), F.size(tx.words(body))).cast("long").alias("n_words"),
    )


def total_body_chars(mail: DataFrame) -> DataFrame:
    """One row: total code points over non-NULL bodies; NULL when there is none."""
    return mail.agg(F.sum(F.length("body")).cast("long").alias("total"))


def blank_body_count(mail: DataFrame) -> DataFrame:
    """One row: n = records whose body is NULL, empty or only white space."""
    return mail.agg(F.count_if(tx.is_blank("body")).cast("long").alias("n"))


def heavy_hitter_terms(mail: DataFrame, support: float = 0.01) -> DataFrame:
    """(term, est_n): letter tokens making up at least ``support`` of all token occurrences.

    Every task keeps a frequent-items sketch of ``TRACKED_TERMS`` tokens, and only
    sketches cross the network. An estimate is off by less than 0.01 % of all
    occurrences, so a cut between half of ``support`` and all of it reports every
    token above ``support`` and none below half of it.
    """
    terms = mail.select(F.explode(tx.letter_tokens("body")).alias("term"))
    found = terms.agg(
        F.expr(f"approx_top_k(term, {int(2 / support)}, {TRACKED_TERMS})").alias("top"), F.count("*").alias("total")
    )
    each = found.select("total", F.explode("top").alias("t")).select("total", "t.item", "t.count")
    return each.where(F.col("count") >= 0.75 * support * F.col("total")).select(F.col("item").alias("term"), F.col("count").alias("est_n"))
