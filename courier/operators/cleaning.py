"""Text cleaning for author prose: letter ratio filters, forwarded blocks,
sign-off cuts, sentence splitting, and per-author training corpora.

Everything is a native expression; the per-row sign-off pattern is built from
a column, and Spark compiles it once per task while the name stays the same.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courier.functions import text as tx
from courier.sources.mail import one_per_uuid, text_partitions

RATIO_THRESHOLD = 0.8


def letter_ratio(mail: DataFrame, body: str = "body") -> DataFrame:
    """(uuid, ratio) for every record; NULL for NULL or blank bodies."""
    return mail.select("uuid", tx.letter_ratio(body).alias("ratio"))


def mostly_letters(mail: DataFrame, threshold: float = RATIO_THRESHOLD) -> DataFrame:
    """(uuid, ratio) with ratio strictly above ``threshold``; NULL never passes."""
    return letter_ratio(mail).where(F.col("ratio") > F.lit(threshold))


def mostly_letters_adaptive(mail: DataFrame, k: float = 1.0) -> DataFrame:
    """(uuid, ratio) above the mean plus ``k`` population stdev of the same mail's ratios."""
    scored = letter_ratio(mail)
    cut = scored.agg(F.avg("ratio") + F.lit(k) * F.stddev_pop("ratio")).scalar()
    return scored.where(F.col("ratio") > cut)


def series_letter_ratio(texts: pd.Series) -> pd.Series:
    """Letter ratio of a whole series of texts, for use as a user-supplied column function."""
    values = pa.array(texts, pa.string())
    left = lambda dropped: pc.utf8_length(pc.replace_substring_regex(values, dropped, "")).cast(pa.float64())
    visible = left("[ \t\n\x0b\f\r]+")
    return pc.if_else(pc.greater(visible, 0), pc.divide(left(r"\P{L}+"), visible), None).to_pandas()


def with_text_function(df: DataFrame, fn: Callable[[pd.Series], pd.Series], source: str, target: str, return_type=T.DoubleType()) -> DataFrame:
    """Apply a user's function as a column; it takes and returns whole series, an Arrow batch at a time.

    Prefer native expressions where they exist. A function defined in this package is shipped
    to the Python workers by value, so executors do not need the package installed.
    """
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)

    def apply(texts: pd.Series) -> pd.Series:
        return fn(texts)

    return df.withColumn(target, F.pandas_udf(apply, return_type)(F.col(source)))


def text_through_signature(mail: DataFrame, name: str | Column) -> DataFrame:
    """(uuid, text): body through the first white-space-preceded sign-off; misses dropped."""
    cut = tx.through_name("body", name)
    return mail.where(F.col("body").isNotNull()).select("uuid", cut.alias("text")).where(
        F.col("text").isNotNull()
    )


def strip_forwarded(mail: DataFrame) -> DataFrame:
    """(uuid, text): line feeds to spaces, cut at the first forwarded-block marker."""
    text = tx.strip_forwarded(tx.flatten_lines("body"))
    return mail.where(F.col("body").isNotNull()).select("uuid", text.alias("text"))


def text_before_signature(mail: DataFrame, name: str | Column) -> DataFrame:
    """(uuid, text): on flattened, forward-stripped text, what precedes the sign-off."""
    stripped = tx.strip_forwarded(tx.flatten_lines("body"))
    cut = tx.before_name(stripped, name)
    return mail.where(F.col("body").isNotNull()).select("uuid", cut.alias("text")).where(
        F.col("text").isNotNull()
    )


def split_sentences(mail: DataFrame, text: str = "body") -> DataFrame:
    """(uuid, pos, sentence): non-blank sentence pieces in order, pos from 0."""
    return mail.where(F.col(text).isNotNull()).select(
        "uuid", F.posexplode(tx.sentences(text)).alias("pos", "sentence")
    ).select("uuid", F.col("pos").cast("int").alias("pos"), "sentence")


def sentence_count_stats(mail: DataFrame, name: str | Column) -> DataFrame:
    """Statistics of sentences per signed document: n_docs, mean, stdev (population), max, min.

    A document is a body through its first white-space-preceded sign-off; the
    sign-off line itself counts as a sentence.
    """
    docs = text_through_signature(mail, name)
    counts = docs.select(F.size(tx.sentences("text")).alias("k"))
    return counts.agg(
        F.count("k").alias("n_docs"),
        F.avg("k").alias("mean"),
        F.stddev_pop("k").alias("stdev"),
        F.max("k").cast("long").alias("max"),
        F.min("k").cast("long").alias("min"),
    )


def signed_sentences(records: DataFrame, authors: DataFrame, keys: tuple[str, ...] = ("author_addr",)) -> DataFrame:
    """Training sentences of each author: (keys..., uuid, pos, sentence).

    ``authors`` holds ``address`` (matched exactly against from_addr),
    ``sign_off`` and the ``keys`` columns to carry. Per author: mail with letter
    ratio > 0.8, line feeds to spaces, forwarded blocks cut, text before the
    first white-space-preceded sign-off (mail without one dropped), split into
    sentences, blank pieces dropped, pos among kept pieces.
    """
    named = authors.where(F.col("sign_off").isNotNull() & (F.length("sign_off") > 0))
    mail = records.select("uuid", "from_addr", "body").join(
        named.select(*keys, F.col("address").alias("from_addr"), "sign_off"), "from_addr"
    )
    mail = mail.repartition(text_partitions(mail), "uuid").dropDuplicates([*keys, "uuid"])
    passed = mail.where(tx.letter_ratio("body") > F.lit(RATIO_THRESHOLD))
    kept = tx.before_name(tx.strip_forwarded(tx.flatten_lines("body")), F.col("sign_off"))
    texts = passed.select(*keys, "uuid", kept.alias("text")).where(F.col("text").isNotNull())
    return texts.select(
        *keys, "uuid", F.posexplode(tx.sentences("text")).alias("pos", "sentence")
    ).select(*keys, "uuid", F.col("pos").cast("int").alias("pos"), "sentence")


def requested_authors(*requests: DataFrame) -> DataFrame:
    """Distinct non-NULL author_addr over the request tables."""
    union = None
    for r in requests:
        part = r.select("author_addr").where(F.col("author_addr").isNotNull())
        union = part if union is None else union.union(part)
    return union.distinct()


def author_corpus(records: DataFrame, owners: DataFrame, authors: DataFrame) -> DataFrame:
    """(author_addr, uuid, pos, sentence) for each author that is an owner with a sign-off."""
    named = authors.join(
        owners.select(F.col("address").alias("author_addr"), "sign_off"), "author_addr"
    ).withColumn("address", F.col("author_addr"))
    return signed_sentences(records, named, ("author_addr",))


def one_sender_mail(records: DataFrame, sender: Column, *columns: str) -> DataFrame:
    """One row per uuid of the mail whose from_addr equals ``sender`` exactly."""
    return one_per_uuid(records.where(F.col("from_addr") == sender), *columns)


def owner_sign_off(owners: DataFrame, address: Column) -> Column:
    """Scalar: the sign-off of the owner with this address (NULL when none)."""
    return owners.where(F.col("address") == address).agg(F.min("sign_off")).scalar()
