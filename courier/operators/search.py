"""Topic search over TF-IDF summaries and the topic timeline.

A request matches a record when every one of its terms is among the record's
summary terms. Matching is an equi-join of request terms against exploded
summary terms followed by a count per (request, record); no request is ever
paired with records that share none of its terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courier.functions import time as tf


def search_summaries(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, uuid, summary): records whose summary holds every request term.

    Terms match exactly (case-sensitive, untrimmed); a repeated term needs one
    occurrence. Requests with a NULL or empty list match nothing.
    """
    wanted = requests.where(F.size("terms") > 0).select(
        "request_id", F.array_distinct("terms").alias("terms")
    )
    req_terms = wanted.select("request_id", F.size("terms").alias("need"), F.explode("terms").alias("term"))
    doc_terms = summaries.select("uuid", "terms", F.explode(F.array_distinct("terms")).alias("term"))
    matched = req_terms.join(doc_terms, "term").groupBy("request_id", "uuid", "need", "terms").count()
    hits = matched.where(F.col("count") == F.col("need"))
    return hits.select("request_id", "uuid", F.col("terms").alias("summary"))


def _records_of(records: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """One row per uuid for the records whose uuid is in ``keys``.

    The semi-join runs before deduplication, so only matching records (not
    the whole archive) are shuffled.
    """
    wanted = records.select("uuid", *columns).join(keys.select("uuid").distinct(), "uuid", "left_semi")
    return wanted.dropDuplicates(["uuid"])


def hits_with_messages(hits: DataFrame, records: DataFrame) -> DataFrame:
    """(request_id, uuid, sender, sent_at, body, summary): each hit with its full record."""
    mail = _records_of(records, hits, "from_addr", "date_utc_epoch", "body")
    return hits.join(mail, "uuid").select(
        "request_id",
        "uuid",
        F.col("from_addr").alias("sender"),
        tf.sent_at("date_utc_epoch").alias("sent_at"),
        "body",
        "summary",
    )


def _hit_times(hits: DataFrame, records: DataFrame) -> DataFrame:
    times = _records_of(records, hits, "date_utc_epoch")
    return hits.select("request_id", "uuid").join(times, "uuid")


def topic_time_span(hits: DataFrame, records: DataFrame) -> DataFrame:
    """(request_id, first_at, last_at, n_hits) per request with at least one hit."""
    spans = _hit_times(hits, records).groupBy("request_id").agg(
        F.min("date_utc_epoch").alias("first_ms"),
        F.max("date_utc_epoch").alias("last_ms"),
        F.count_distinct("uuid").alias("n_hits"),
    )
    return spans.select(
        "request_id",
        tf.sent_at("first_ms").alias("first_at"),
        tf.sent_at("last_ms").alias("last_at"),
        "n_hits",
        "first_ms",
        "last_ms",
    )


def topic_first_day(spans: DataFrame, records: DataFrame, summaries: DataFrame) -> DataFrame:
    """(request_id, pos, uuid, sent_at, summary): mail strictly inside each span on its first day.

    The span is joined to the mail of its first UTC date (an equi-join on the
    date), then filtered to the strict time range; mail without a summary is
    dropped. pos orders by sent_at, then uuid, within each request.
    """
    first_days = spans.select(
        "request_id", "first_ms", "last_ms", tf.epoch_day("first_ms").alias("day")
    )
    on_days = records.select("uuid", "date_utc_epoch").withColumn("day", tf.epoch_day("date_utc_epoch"))
    mail = on_days.join(first_days.select("day").distinct(), "day", "left_semi").distinct()
    inside = first_days.join(mail, "day").where(
        (F.col("date_utc_epoch") > F.col("first_ms")) & (F.col("date_utc_epoch") < F.col("last_ms"))
    )
    with_summary = inside.join(summaries, "uuid").withColumn(
        "minute", F.floor(F.col("date_utc_epoch") / F.lit(60_000))
    )
    # Three-level numbering: counts give the offsets of each minute in its day (at
    # most 1,440) and of each instant and uuid prefix in its minute; only rows
    # that share all of these are ordered together. A day, or one broken clock's
    # instant, that holds much of the archive is so spread over many tasks, and
    # the order is still that of (time, uuid).
    with_summary = with_summary.withColumn("prefix", F.substring("uuid", 1, 3))
    slot = ["request_id", "minute", "date_utc_epoch", "prefix"]
    per_slot = with_summary.groupBy(*slot).agg(F.count("*").alias("s_n"))
    per_minute = per_slot.groupBy("request_id", "minute").agg(F.sum("s_n").alias("m_n"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    minutes = per_minute.select(
        "request_id", "minute", F.coalesce(F.sum("m_n").over(before("request_id").orderBy("minute")), F.lit(0)).alias("m_offset")
    )
    in_minute = before("request_id", "minute").orderBy("date_utc_epoch", "prefix")
    slots = per_slot.select(*slot, F.coalesce(F.sum("s_n").over(in_minute), F.lit(0)).alias("s_offset"))
    within = Window.partitionBy(*slot).orderBy("uuid")
    numbered = with_summary.withColumn("rn", F.row_number().over(within)).join(slots, slot).join(minutes, ["request_id", "minute"])
    return numbered.select(
        "request_id",
        (F.col("m_offset") + F.col("s_offset") + F.col("rn")).cast("int").alias("pos"),
        "uuid",
        tf.sent_at("date_utc_epoch").alias("sent_at"),
        F.col("terms").alias("summary"),
    )


def topic_timeline(spans: DataFrame, first_day: DataFrame) -> DataFrame:
    """(request_id, n_hits, first_at, last_at, n_first_day, first_day) per request with hits."""
    days = first_day.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "uuid"))), lambda s: s["uuid"]).alias(
            "first_day"
        )
    )
    joined = spans.join(days, "request_id", "left")
    day_list = F.coalesce("first_day", F.array().cast("array<string>"))
    return joined.select(
        "request_id",
        "n_hits",
        "first_at",
        "last_at",
        F.size(day_list).cast("long").alias("n_first_day"),
        day_list.alias("first_day"),
    )


def related_mail(hits: DataFrame, records: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """(request_id, rank, seed_uuid, uuid, similarity): the k mails most like each request's earliest hit.

    Similarity is the cosine of the TF-IDF vectors in ``index``. Of mail with equal bodies only
    the smallest uuid is listed, and none with the body of the earliest hit itself. Only mail
    that shares a term with a seed is compared with it. The terms of the seeds, one mail for each
    request, are broadcast; with an index in buckets of uuid, its rows are never shuffled.
    """
    mail = records.select("uuid", "date_utc_epoch", F.sha2("body", 256).alias("digest")).distinct()
    earliest = F.min(F.struct("date_utc_epoch", "uuid", "digest")).alias("seed")
    seeds = hits.join(mail, "uuid").groupBy("request_id").agg(earliest).select(
        "request_id", F.col("seed.uuid").alias("seed_uuid"), F.col("seed.digest").alias("seed_digest")
    )
    lengths = index.groupBy("uuid").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"))
    seed_terms = index.select(F.col("uuid").alias("seed_uuid"), "term", F.col("tfidf").alias("weight"))
    seed_lengths = lengths.select(F.col("uuid").alias("seed_uuid"), F.col("length").alias("seed_length")).join(
        F.broadcast(seeds.select("seed_uuid").distinct()), "seed_uuid", "left_semi"
    )
    products = (
        index.join(F.broadcast(seed_terms.join(F.broadcast(seeds.select("seed_uuid").distinct()), "seed_uuid", "left_semi")), "term")
        .groupBy("seed_uuid", "uuid")
        .agg(F.sum(F.col("weight") * F.col("tfidf")).alias("product"))
    )
    candidates = mail.groupBy("digest").agg(F.min("uuid").alias("uuid"))
    similarity = F.try_divide("product", F.col("length") * F.col("seed_length")).alias("similarity")
    compared = (
        products.join(lengths, "uuid").join(candidates, "uuid").join(F.broadcast(seed_lengths), "seed_uuid").join(F.broadcast(seeds), "seed_uuid")
        .where(F.col("digest") != F.col("seed_digest"))
        .select("request_id", "seed_uuid", "uuid", similarity)
        .where(F.round("similarity", 9) > 0)
    )
    order = Window.partitionBy("request_id").orderBy(F.round("similarity", 9).desc(), "uuid")
    ranked = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("request_id", "rank", "seed_uuid", "uuid", "similarity")
