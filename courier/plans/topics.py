"""Jobs for TF-IDF, summaries, topic search and the topic timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.operators import bursts as bu
from courier.operators import phrases as ph
from courier.operators import search as se
from courier.operators import tfidf as ti
from courier.operators.generate import bucketed
from courier.operators.threads import one_per_message
from courier.operators.words import bodies
from courier.session import fresh_dir
from courier.sources.mail import one_per_uuid
from courier.sources.store import export_text, is_complete, summary_lines, write_table
from courier.sources.tables import read_table
from courier.streaming.ingest import topic_alerts


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_records")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_requests")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-(uuid, term) counts, hash-partitioned by uuid.

    Kept in the plan rather than checkpointed: the join to a broadcast
    vocabulary preserves the uuid partitioning, so max_tf needs no new
    exchange. ``build_tfidf_index`` stores the counts as part of its output.
    """
    return ti.term_counts(bodies(_records(spark, tables_dir)))


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    counts = _counts(spark, tables_dir)
    vocab = ti.vocabulary(ti.document_frequency(counts))
    return ti.score(ti.term_frequency(counts, vocab), ti.n_documents(records))


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ti.summaries(_index(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ti.tokenize(bodies(_records(spark, tables_dir)))


def longest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ti.longest_runs(bodies(_records(spark, tables_dir)))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ti.document_frequency(_counts(spark, tables_dir))


def single_document_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ti.single_document_terms(ti.document_frequency(_counts(spark, tables_dir)))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ti.vocabulary(ti.document_frequency(_counts(spark, tables_dir)))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _counts(spark, tables_dir)
    tf = ti.term_frequency(counts, ti.vocabulary(ti.document_frequency(counts)))
    return tf.select("uuid", "term", "tf", "max_tf")


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _index(spark, tables_dir).select("uuid", "term", "tfidf")


def document_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summaries(spark, tables_dir)


def near_terms(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Vocabulary terms within edit distance k of each distinct topic search term."""
    probes = _requests(spark, tables_dir).select(F.explode("terms").alias("probe")).where(
        F.col("probe").isNotNull()
    ).distinct()
    vocab = ti.vocabulary(ti.document_frequency(_counts(spark, tables_dir)))
    return ti.near_terms(probes, vocab, k)


def build_tfidf_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tokenise all mail, build the vocabulary and write the TF-IDF index.

    The (uuid, term) counts are stored once and every later step reads them.
    N and the number of tokens found in exactly one mail are stored in ``<out>/report``.
    """
    records = _records(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "tfidf_index")
    counts = write_table(ti.term_counts(bodies(records)), f"{out}/term_counts")
    doc_freq = ti.document_frequency(counts)
    index = ti.score(ti.term_frequency(counts, ti.vocabulary(doc_freq)), ti.n_documents(records))
    stored = write_table(index.select("uuid", "term", "tf", "df", "max_tf", "tfidf"), f"{out}/index")
    single = ti.single_document_terms(doc_freq)
    report = records.agg(F.count_distinct("uuid").alias("n_mails"), F.lit(single.scalar()).alias("n_single_mail_tokens"))
    write_table(report, f"{out}/report")
    return stored


def tfidf_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the TF-IDF table and read it back; writing again replaces it."""
    out = out_dir or fresh_dir(spark, "tfidf")
    return write_table(_index(spark, tables_dir).select("uuid", "term", "tfidf"), out)


def text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each summary as 'uuid<TAB>term,term,...' text lines and read them back."""
    out = out_dir or fresh_dir(spark, "summaries_text")
    return export_text(summary_lines(_summaries(spark, tables_dir)), out)


def _stored_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hits of all topic searches, stored as they are read twice: to pick their records and to join them."""
    return write_table(search_summaries(spark, tables_dir), fresh_dir(spark, "topic_hits"))


def search_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.search_summaries(_summaries(spark, tables_dir), _requests(spark, tables_dir))


def hits_with_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.hits_with_messages(_stored_hits(spark, tables_dir), _records(spark, tables_dir))


def topic_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    spans = se.topic_time_span(_stored_hits(spark, tables_dir), _records(spark, tables_dir))
    return spans.select("request_id", "first_at", "last_at", "n_hits")


def topic_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    # Searching and numbering both read the summaries: they are computed once.
    out = fresh_dir(spark, "topic_first_day")
    summaries = write_table(_summaries(spark, tables_dir), f"{out}/summaries")
    spans = se.topic_time_span(se.search_summaries(summaries, _requests(spark, tables_dir)), records)
    return se.topic_first_day(spans, records, summaries)


def topic_timeline_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, index_dir: str | None = None
) -> DataFrame:
    """From raw mail and topic searches to one stored timeline row per topic.

    Reuses a stored TF-IDF index at ``index_dir`` when one is complete there,
    otherwise builds it; writes the summaries table and the timeline report.
    """
    records = _records(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "topic_timeline")
    index_path = index_dir or f"{out}/tfidf"
    if is_complete(spark, index_path):
        index = spark.read.parquet(index_path)
    else:
        index = write_table(ti.tfidf_index(records, bodies(records)).select("uuid", "term", "tfidf"), index_path)
    summaries = write_table(ti.summaries(index), f"{out}/summaries")
    spans = write_table(
        se.topic_time_span(se.search_summaries(summaries, _requests(spark, tables_dir)), records),
        f"{out}/spans",
    )
    first_day = se.topic_first_day(spans, records, summaries)
    return write_table(se.topic_timeline(spans, first_day), f"{out}/timeline")


def monthly_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terms that set each month's mail apart from the rest of the archive."""
    return ti.monthly_topics(one_per_uuid(_records(spark, tables_dir), "date_utc_epoch", "body"))


def related_mail(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each topic search, the ten mails most like its earliest hit; the TF-IDF index is stored once."""
    records = _records(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "related_mail")
    index = bucketed(spark, _index(spark, tables_dir).select("uuid", "term", "tfidf"), f"{out}/tfidf", ("uuid",), dealt=True)
    hits = write_table(se.search_summaries(ti.summaries(index), _requests(spark, tables_dir)), f"{out}/hits")
    return write_table(se.related_mail(hits, records, index), f"{out}/related")


def topic_bursts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write, for each topic search, the periods in which its mail surged."""
    out = out_dir or fresh_dir(spark, "topic_bursts")
    messages = one_per_message(_records(spark, tables_dir), "from_addr", "date_utc_epoch", "loaded_at", "body")
    hits = write_table(topic_alerts(messages, _requests(spark, tables_dir)).select("request_id", "uuid"), f"{out}/hits")
    times = one_per_message(_records(spark, tables_dir), "date_utc_epoch")
    return write_table(bu.topic_bursts(times, hits), f"{out}/bursts")


def phrase_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index where every word of the archive stands, and find the mail that holds each requested sentence."""
    out = out_dir or fresh_dir(spark, "phrase_search")
    index = bucketed(spark, ph.position_index(bodies(_records(spark, tables_dir))), f"{out}/index", ("uuid",), dealt=True)
    return write_table(ph.find_sentences(index, read_table(spark, tables_dir, "scoring_requests")), f"{out}/found")


def fixed_word_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word pairs that stand together far more often than by chance."""
    out = out_dir or fresh_dir(spark, "word_pairs")
    pairs = write_table(ph.pair_counts(one_per_message(_records(spark, tables_dir), "body")), f"{out}/counts")
    return write_table(ph.fixed_pairs(pairs), f"{out}/fixed")
