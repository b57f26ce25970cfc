"""Sender statistics and the joins between senders and mailbox owners.

Counts are of distinct uuids, so a record stored twice counts once while a copy
filed under another uuid counts again. Distinct counting shuffles on
(sender, uuid) before grouping by sender, which spreads a hot sender's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courier.functions.time import sent_at
from courier.sources.mail import one_per_uuid


def sender_counts(records: DataFrame) -> DataFrame:
    """(sender, n): distinct uuids per exact from_addr; NULL senders form one row."""
    return records.groupBy(F.col("from_addr").alias("sender")).agg(
        F.count_distinct("uuid").alias("n")
    )


def recipient_counts(records: DataFrame) -> DataFrame:
    """(recipient, n): distinct records addressed to each exact to_addrs value.

    Recipient lists are exploded and (recipient, uuid) pairs deduplicated
    first, so a bulk list address on a large share of the mail is spread over
    many tasks before the per-recipient count.
    """
    pairs = records.select(F.explode("to_addrs").alias("recipient"), "uuid").where(
        F.col("recipient").isNotNull()
    )
    return pairs.distinct().groupBy("recipient").agg(F.count("*").alias("n"))


# Leading reply/forward markers stripped from subjects before grouping into threads.
REPLY_PREFIX = r"(?i)^([ \t\n\x0B\f\r]*(re|fw|fwd)[ \t\n\x0B\f\r]*:)+"
EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def thread_key(subject: Column) -> Column:
    """Subject without leading Re:/Fw:/Fwd: markers (any case, repeated), trimmed, lower-cased."""
    stripped = F.regexp_replace(subject, REPLY_PREFIX, "")
    return F.lower(F.regexp_replace(stripped, EDGE_SPACE, ""))


def subject_threads(records: DataFrame) -> DataFrame:
    """(thread, n, n_senders, first_sent, last_sent) per normalised subject.

    Records whose subject is NULL or empty after normalisation belong to no
    thread. Distinct counts shuffle on (thread, uuid) and (thread, sender), so
    a very common subject is spread over many tasks.
    """
    keyed = records.select(
        thread_key(F.col("subject")).alias("thread"), "uuid", "from_addr", "date_utc_epoch"
    ).where(F.col("thread").isNotNull() & (F.col("thread") != ""))
    return keyed.groupBy("thread").agg(
        F.count_distinct("uuid").alias("n"),
        F.count_distinct("from_addr").alias("n_senders"),
        sent_at(F.min("date_utc_epoch")).alias("first_sent"),
        sent_at(F.max("date_utc_epoch")).alias("last_sent"),
    )


def approx_distinct_senders(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: est_senders, a HyperLogLog++ estimate of distinct non-NULL from_addr."""
    return records.agg(F.approx_count_distinct("from_addr", rsd=rsd).cast("long").alias("est_senders"))


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The limit runs first (a bounded top-k per partition, then a merge), so the
    window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_senders(records: DataFrame, k: int = 10) -> DataFrame:
    """(rank, sender, n): the k senders with most records, ties by sender ascending."""
    counts = sender_counts(records).where(F.col("sender").isNotNull())
    return ranked(counts, [F.desc("n"), F.asc("sender")], k).select("rank", "sender", "n")


def most_frequent_sender(records: DataFrame) -> Column:
    """Scalar: the from_addr with most distinct uuids, ties to the smallest; NULLs excluded."""
    counts = sender_counts(records).where(F.col("sender").isNotNull())
    return counts.orderBy(F.desc("n"), F.asc("sender")).limit(1).select("sender").scalar()


def sender_aggregates(records: DataFrame) -> DataFrame:
    """(sender, n, total_chars, first_sent, last_sent) per non-NULL from_addr."""
    mail = records.where(F.col("from_addr").isNotNull()).select(
        F.col("from_addr").alias("sender"), "uuid", "date_utc_epoch", F.length("body").alias("chars")
    ).dropDuplicates(["uuid"])
    return mail.groupBy("sender").agg(
        F.count("*").alias("n"),
        F.sum("chars").cast("long").alias("total_chars"),
        sent_at(F.min("date_utc_epoch")).alias("first_sent"),
        sent_at(F.max("date_utc_epoch")).alias("last_sent"),
    )


def sender_message_lists(records: DataFrame) -> DataFrame:
    """(sender, uuids): each non-NULL sender's distinct uuids in binary order."""
    pairs = records.where(F.col("from_addr").isNotNull()).select(
        F.col("from_addr").alias("sender"), "uuid"
    ).distinct()
    return pairs.groupBy("sender").agg(F.array_sort(F.collect_list("uuid")).alias("uuids"))


def owners_left_join(owners: DataFrame, records: DataFrame) -> DataFrame:
    """(user_name, address, n_sent): every owner with the records sent from their address."""
    counts = sender_counts(records).where(F.col("sender").isNotNull())
    joined = owners.join(counts, owners["address"] == counts["sender"], "left")
    return joined.select(
        owners["user_name"], owners["address"], F.coalesce(counts["n"], F.lit(0)).alias("n_sent")
    )


def senders_right_join(owners: DataFrame, records: DataFrame) -> DataFrame:
    """(sender, user_name, n): every non-NULL sender with its owner, if any."""
    counts = sender_counts(records).where(F.col("sender").isNotNull())
    joined = owners.join(counts, owners["address"] == counts["sender"], "right")
    return joined.select(counts["sender"], owners["user_name"], counts["n"])


def mailbox_cogroup(owners: DataFrame, records: DataFrame) -> DataFrame:
    """(user_name, sent, filed): per mailbox user, records sent and records filed, side by side.

    Keys are every owner plus every UserName in the metadata. Each side is
    gathered per key and the two are full-outer joined; an absent side is [].
    """
    empty = F.array().cast("array<string>")
    sent_pairs = (
        records.select(F.col("from_addr").alias("address"), "uuid")
        .join(owners.select("user_name", "address"), "address")
        .select("user_name", "uuid")
        .distinct()
    )
    sent = sent_pairs.groupBy("user_name").agg(F.array_sort(F.collect_list("uuid")).alias("sent"))
    filed_pairs = records.select(
        F.try_element_at("mail_fields", F.lit("UserName")).alias("user_name"), "uuid"
    ).where(F.col("user_name").isNotNull()).distinct()
    filed = filed_pairs.groupBy("user_name").agg(F.array_sort(F.collect_list("uuid")).alias("filed"))
    keys = owners.select("user_name").union(filed.select("user_name")).distinct()
    return (
        keys.join(sent, "user_name", "left")
        .join(filed, "user_name", "left")
        .select(
            "user_name",
            F.coalesce("sent", empty).alias("sent"),
            F.coalesce("filed", empty).alias("filed"),
        )
    )


def address_of(text: Column) -> Column:
    """The address in a sender text, in lower case: between its last '<' and the next '>', else all of it."""
    tail = F.substring_index(text, "<", -1)
    bracketed = F.contains(text, F.lit("<")) & F.contains(tail, F.lit(">"))
    return F.lower(F.trim(F.when(bracketed, F.substring_index(tail, ">", 1)).otherwise(text), F.lit(" \t\r\n")))


def sender_identities(records: DataFrame, lines: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per sender address over both exports: records, JSON lines, spellings and mailbox owner.

    ``lines`` are parsed JSON lines with a ``sender``. Texts are counted before their address is
    read, so a frequent sender is combined within each task.
    """
    archived = one_per_uuid(records, "from_addr").select(F.col("from_addr").alias("text"), F.lit(1).alias("r"), F.lit(0).alias("l"))
    exported = lines.select(F.col("sender").alias("text"), F.lit(0).alias("r"), F.lit(1).alias("l"))
    texts = archived.unionAll(exported).where("text is not null").groupBy("text").agg(F.sum("r").alias("r"), F.sum("l").alias("l"))
    found = texts.withColumn("address", address_of(F.col("text"))).where("address != ''")
    senders = found.groupBy("address").agg(
        F.sum("r").alias("n_records"), F.sum("l").alias("n_lines"), F.array_sort(F.collect_list("text")).alias("spellings")
    )
    names = owners.groupBy(address_of(F.col("address")).alias("address")).agg(F.min("user_name").alias("user_name"))
    return senders.join(names, "address", "left")
