"""Tokens, document frequency, vocabulary and TF-IDF summaries.

Plan shape: one shuffle on uuid to keep one body per record; token counts per
(uuid, term) then reuse that uuid partitioning (a grouping on (uuid, term) is
satisfied by hash partitioning on uuid), so ``max_tf`` is a window with no new
exchange. Document frequency is a map-side-combined count by term. The
vocabulary is broadcast, so that the counts stay with their records.

Score: ``(0.5 + 0.5 * tf / max_tf) * ln(N / df)``, natural log, unsmoothed;
N counts every record, blank bodies included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courier.functions import text as tx
from courier.functions import time as tf

SUMMARY_TERMS = 10
MIN_TERM_LENGTH = 3
MAX_RUN = 5


def tokenize(mail: DataFrame) -> DataFrame:
    """(uuid, tokens): lower-case letter tokens of each body, order and repeats kept."""
    return mail.select("uuid", tx.letter_tokens("body").alias("tokens"))


def term_counts(mail: DataFrame) -> DataFrame:
    """(uuid, term, tf): occurrences of every token in every record."""
    toks = mail.select("uuid", F.explode(tx.letter_tokens("body")).alias("term"))
    return toks.groupBy("uuid", "term").agg(F.count("*").alias("tf"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """(term, df): records containing each token."""
    return counts.groupBy("term").agg(F.count("*").alias("df"))


def single_document_terms(doc_freq: DataFrame) -> DataFrame:
    """One row: n = tokens found in exactly one record, before any vocabulary filter."""
    return doc_freq.agg(F.count_if(F.col("df") == 1).cast("long").alias("n"))


def longest_runs(mail: DataFrame) -> DataFrame:
    """(term, longest_run) for every distinct token."""
    terms = mail.select(F.explode(tx.letter_tokens("body")).alias("term")).distinct()
    return terms.select("term", tx.longest_run("term").alias("longest_run"))


def in_vocabulary(term: Column, stop_words=tx.TFIDF_STOP_WORDS) -> Column:
    """Length 3 to 76, not a stop word, and no letter five or more times in a row."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    return (
        (F.length(term) >= MIN_TERM_LENGTH)
        & (F.length(term) <= tx.MAX_TOKEN_LENGTH)
        & ~F.array_contains(stop, term)
        & ~term.rlike(r"(.)\1{%d}" % (MAX_RUN - 1))
    )


def vocabulary(doc_freq: DataFrame, stop_words=tx.TFIDF_STOP_WORDS) -> DataFrame:
    """(term, df) for vocabulary terms found in more than one record."""
    return doc_freq.where((F.col("df") > 1) & in_vocabulary(F.col("term"), stop_words))


def term_frequency(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(uuid, term, tf, df, max_tf): vocabulary term counts with each record's largest count.

    The vocabulary, which grows far slower than the mail, is broadcast whatever its size: a shuffle by term would
    move all counts, and the one back to their records would move them again.
    """
    joined = counts.join(F.broadcast(vocab), "term")
    w = Window.partitionBy("uuid")
    return joined.select("uuid", "term", "tf", "df", F.max("tf").over(w).alias("max_tf"))


def n_documents(records: DataFrame) -> Column:
    """Scalar: number of distinct uuids."""
    return records.agg(F.count_distinct("uuid")).scalar()


def score(tf_table: DataFrame, n_docs: Column) -> DataFrame:
    """Add ``tfidf`` = (0.5 + 0.5 * tf / max_tf) * ln(N / df)."""
    augmented = F.lit(0.5) + F.lit(0.5) * F.col("tf") / F.col("max_tf")
    idf = F.log(n_docs.cast("double") / F.col("df"))
    return tf_table.withColumn("tfidf", (augmented * idf).cast("double"))


def tfidf_index(records: DataFrame, mail: DataFrame) -> DataFrame:
    """(uuid, term, tf, df, max_tf, tfidf) over one-row-per-uuid ``mail``."""
    counts = term_counts(mail)
    vocab = vocabulary(document_frequency(counts))
    return score(term_frequency(counts, vocab), n_documents(records))


def summaries(scores: DataFrame, k: int = SUMMARY_TERMS) -> DataFrame:
    """(uuid, terms): each record's k best terms, best first.

    Scores are rounded to 9 places before ranking so float noise cannot reorder
    ties; ties go to the smaller term.
    """
    order = [F.round("tfidf", 9).desc(), F.asc("term")]
    w = Window.partitionBy("uuid").orderBy(*order)
    top = scores.select("uuid", "term", F.row_number().over(w).alias("rk")).where(F.col("rk") <= k)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("rk", "term"))), lambda s: s["term"])
    return top.groupBy("uuid").agg(ordered.alias("terms"))


def monthly_topics(mail: DataFrame, k: int = SUMMARY_TERMS) -> DataFrame:
    """(month, rank, term, n_mails, rise): the k terms that set each UTC month apart.

    ``rise`` is the share of the month's mail with the term less its share of all mail; only
    terms with a rise are listed. Mail is tokenised once: a term's document frequency is the
    sum of its months.
    """
    month = F.trunc(tf.utc_date("date_utc_epoch"), "month").alias("month")
    terms = mail.select(month, F.explode(F.array_distinct(tx.letter_tokens("body"))).alias("term"))
    counts = terms.where(in_vocabulary(F.col("term"))).groupBy("month", "term").agg(F.count(F.lit(1)).alias("n_mails"))
    spread = counts.withColumn("df", F.sum("n_mails").over(Window.partitionBy("term"))).where("df > 1")
    months = mail.groupBy(month).agg(F.count(F.lit(1)).alias("n_month"))
    rise = F.col("n_mails") / F.col("n_month") - F.col("df") / months.agg(F.sum("n_month")).scalar()
    rising = spread.join(months, "month").withColumn("rise", rise).where(F.round("rise", 9) > 0)
    order = Window.partitionBy("month").orderBy(F.round("rise", 9).desc(), "term")
    return rising.select("month", F.row_number().over(order).alias("rank"), "term", "n_mails", "rise").where(F.col("rank") <= k)


def _deletions(term: Column, k: int) -> Column:
    """The term and every string made by deleting up to ``k`` characters."""
    variants = F.array(term)
    for _ in range(k):
        one_less = F.flatten(
            F.transform(
                variants,
                lambda v: F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))),
                    lambda i: F.concat(v.substr(F.lit(1), i - 1), v.substr(i + 1, F.length(v))),
                ),
            )
        )
        variants = F.array_distinct(F.concat(variants, one_less))
    return variants


def near_terms(probes: DataFrame, vocab: DataFrame, k: int = 1) -> DataFrame:
    """(probe, term, distance): vocabulary terms within edit distance ``k`` of each probe.

    Candidate pairs come from an equi-join on shared deletion variants: two
    strings within distance k always share a string reachable from both by at
    most k deletions. Candidates are then verified with the exact distance, so
    no probe is compared with the whole vocabulary.
    Only vocabulary terms whose length is within k of some probe's length are
    expanded (a semi-join on the small set of lengths).
    """
    lengths = probes.select(
        F.explode(F.sequence(F.length("probe") - k, F.length("probe") + k)).alias("len")
    ).distinct()
    near_length = vocab.join(lengths, F.length(vocab["term"]) == lengths["len"], "left_semi")
    p = probes.select(F.col("probe"), F.explode(_deletions(F.col("probe"), k)).alias("key"))
    v = near_length.select(F.col("term"), F.explode(_deletions(F.col("term"), k)).alias("key"))
    pairs = p.join(v, "key").select("probe", "term").distinct()
    dist = F.levenshtein("probe", "term", k)
    return pairs.select("probe", "term", dist.alias("distance")).where(F.col("distance") >= 0)
