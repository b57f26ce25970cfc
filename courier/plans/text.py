"""Jobs over mail bodies: word statistics, letter ratio and prose cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.functions.sql import register_letter_ratio
from courier.operators import cleaning as cl
from courier.operators import words as wd
from courier.operators.senders import most_frequent_sender
from courier.sources.mail import one_per_uuid
from courier.sources.tables import read_table

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_records")


def _mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.bodies(_records(spark, tables_dir))


def message_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.message_lengths(_mail(spark, tables_dir))


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.explode_words(_mail(spark, tables_dir))


def char_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.char_counts(_mail(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_counts(_mail(spark, tables_dir))


def drop_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.drop_stopwords(_mail(spark, tables_dir))


def word_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_length_distribution(_mail(spark, tables_dir))


def total_body_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.total_body_chars(_mail(spark, tables_dir))


def blank_body_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.blank_body_count(_mail(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    return wd.heavy_hitter_terms(_mail(spark, tables_dir), support)


def letter_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.letter_ratio(_mail(spark, tables_dir))


def mostly_letters_fixed(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    return cl.mostly_letters(_mail(spark, tables_dir), threshold)


def _top_sender_mail(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    records = _records(spark, tables_dir)
    return cl.one_sender_mail(records, most_frequent_sender(records), *columns)


def _top_sender_name(spark: SparkSession, tables_dir: str):
    records = _records(spark, tables_dir)
    owners = read_table(spark, tables_dir, "mailbox_owners")
    return cl.owner_sign_off(owners, most_frequent_sender(records))


def mostly_letters_adaptive(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """The most frequent sender's mail whose ratio exceeds their mean + k stdev."""
    return cl.mostly_letters_adaptive(_top_sender_mail(spark, tables_dir, "body"), k)


def approx_letter_ratio_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """(q, value): approximate quantiles of the letter ratio (rank error about 1/accuracy)."""
    ratios = cl.letter_ratio(_mail(spark, tables_dir)).where(F.col("ratio").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = ratios.agg(F.percentile_approx("ratio", qs, accuracy).alias("v"))
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))


def text_through_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = _top_sender_mail(spark, tables_dir, "body")
    return cl.text_through_signature(mail, _top_sender_name(spark, tables_dir))


def strip_forwarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.strip_forwarded(_top_sender_mail(spark, tables_dir, "body"))


def text_before_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = _top_sender_mail(spark, tables_dir, "body")
    return cl.text_before_signature(mail, _top_sender_name(spark, tables_dir))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.split_sentences(_mail(spark, tables_dir))


def sentence_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = _top_sender_mail(spark, tables_dir, "body")
    return cl.sentence_count_stats(mail, _top_sender_name(spark, tables_dir))


def author_view_sql(spark: SparkSession, tables_dir: str, view: str = "sender_mail") -> DataFrame:
    """The most frequent sender's mail as a named view, scored through SQL."""
    register_letter_ratio(spark)
    _top_sender_mail(spark, tables_dir, "body").createOrReplaceTempView(view)
    return spark.sql(f"SELECT uuid, body, letter_ratio(body) AS ratio FROM {view}")


def letter_filter_sql(spark: SparkSession, tables_dir: str, view: str = "sender_mail_for_model") -> DataFrame:
    """The SQL step of the language-model job: keep the sender's mail with ratio > 0.8."""
    register_letter_ratio(spark)
    _top_sender_mail(spark, tables_dir, "body").createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT uuid, body FROM (
          SELECT uuid, body, letter_ratio(body) AS ratio FROM {view}
          WHERE letter_ratio(body) > 0.8
        )
        """
    )


def letter_ratio_column(spark: SparkSession, tables_dir: str, prefix_chars: int = 8) -> DataFrame:
    """A user-supplied Python ratio function applied as a column to a sender-prefix selection."""
    records = _records(spark, tables_dir)
    prefix = F.substring(most_frequent_sender(records), 1, prefix_chars)
    mail = one_per_uuid(records.where(F.col("from_addr").startswith(prefix)), "from_addr", "body")
    scored = cl.with_text_function(mail, cl.series_letter_ratio, "body", "ratio")
    return scored.select("uuid", "from_addr", "ratio")


