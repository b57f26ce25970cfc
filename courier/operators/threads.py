"""Conversations: which message a reply answers, and what a message repeats from earlier ones.

A thread is all mail with the same subject once its reply and forward markers are gone. Both
jobs meet within (thread, address) or (thread, line), never within a whole thread, so a subject
that very much mail carries is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courier.functions import text as tx
from courier.functions import time as tf
from courier.operators.senders import EDGE_SPACE, address_of, thread_key
from courier.sources.mail import text_partitions

# Words that a line needs before it can count as quoted; greetings and closings stay.
QUOTED_WORDS = 4


def one_per_message(records: DataFrame, *columns: str) -> DataFrame:
    """(uuid, columns...) of each message: of the copies with one message id, the smallest uuid's.

    Mail with a blank message id, or none, is a message of its own. Only ids are grouped; the
    other columns are shuffled once, into as many parts as text stages need.
    """
    own_id = F.when(~tx.is_blank("message_id"), F.col("message_id"))
    first = records.groupBy(own_id.alias("id"), F.when(own_id.isNull(), F.col("uuid")).alias("single")).agg(F.min("uuid").alias("uuid"))
    narrow = records.select("uuid", *columns)
    return narrow.repartition(text_partitions(narrow), "uuid").join(first.select("uuid"), "uuid", "left_semi").dropDuplicates(["uuid"])


def reply_times(records: DataFrame) -> DataFrame:
    """(uuid, answered_uuid, replier, asker, waited_ms): each reply with the message that it answers.

    That is the latest message of the thread sent before the reply, to the replier and by someone
    else; of several at once, the one with the smallest uuid. Messages to an address are ordered
    within each day, and days by their last message, so no task orders all mail of an address.
    """
    mail = one_per_message(records, "from_addr", "to_addrs", "subject", "date_utc_epoch").select(
        "uuid", thread_key(F.col("subject")).alias("thread"), F.nullif(address_of(F.col("from_addr")), F.lit("")).alias("sender"),
        "to_addrs", F.col("date_utc_epoch").alias("at"), F.regexp_replace("subject", EDGE_SPACE, "").ilike("re:%").alias("is_reply"),
    ).where("thread != '' and sender is not null")
    replies = mail.where("is_reply").select("thread", F.col("sender").alias("address"), "at", "uuid")
    received = mail.select("thread", F.explode(F.array_distinct(F.transform("to_addrs", address_of))).alias("address"), "at", "uuid", "sender")
    received = received.where("address != '' and address != sender").join(replies.select("thread", "address").distinct(), ["thread", "address"], "left_semi")
    # One message for each instant leaves the latest one without ties.
    instants = received.groupBy("thread", "address", "at").agg(F.min(F.struct("uuid", "sender")).alias("first"))
    asked = instants.select("thread", "address", "at", F.struct("at", "first.uuid", "first.sender").alias("asked"), F.lit(None).cast("string").alias("uuid"))
    events = asked.unionByName(replies.withColumn("asked", F.lit(None).cast(asked.schema["asked"].dataType))).withColumn("day", tf.epoch_day("at"))
    days = events.groupBy("thread", "address", "day").agg(F.max("asked").alias("last"))
    earlier_days = Window.partitionBy("thread", "address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("thread", "address", "day", F.max("last").over(earlier_days).alias("before"))
    earlier = Window.partitionBy("thread", "address", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    answered = events.withColumn("today", F.max("asked").over(earlier)).where("uuid is not null").join(days, ["thread", "address", "day"])
    found = answered.withColumn("asked", F.coalesce("today", "before")).where("asked is not null")
    return found.select(
        "uuid", F.col("asked.uuid").alias("answered_uuid"), F.col("address").alias("replier"), F.col("asked.sender").alias("asker"),
        (F.col("at") - F.col("asked.at")).alias("waited_ms"),
    )


def unquoted_mail(records: DataFrame) -> DataFrame:
    """(uuid, own_text, n_quoted): each message without the lines that earlier mail of its thread holds.

    Lines are compared without quote marks and white space around them, and need four words. Only
    digests of lines are grouped: a line is quoted when its thread has it from an earlier time.
    """
    mail = one_per_message(records, "subject", "date_utc_epoch", "body").select(
        "uuid", thread_key(F.col("subject")).alias("thread"), F.col("date_utc_epoch").alias("at"), F.split(F.replace("body", F.lit("\r"), F.lit("")), "\n", -1).alias("lines")
    )
    bare = F.regexp_replace("line", r"^[>\s]+|\s+$", "")
    lines = mail.where("thread != ''").select("uuid", "thread", "at", F.posexplode("lines").alias("pos", "line")).withColumn("line", bare)
    lines = lines.where(F.col("line").rlike(rf"^\S+(\s+\S+){{{QUOTED_WORDS - 1}}}")).select("uuid", "thread", "at", "pos", F.md5("line").alias("digest"))
    first = lines.groupBy("thread", "digest").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at")).where("first_at < last_at")
    quoted = lines.join(first, ["thread", "digest"]).where("at > first_at").groupBy("uuid").agg(F.collect_list("pos").alias("cut"))
    own = F.when(F.col("cut").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, k: ~F.array_contains("cut", k)))
    return mail.join(quoted, "uuid", "left").select("uuid", F.array_join(own, "\n").alias("own_text"), F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_quoted"))
