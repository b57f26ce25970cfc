"""Continuous ingest and continuously maintained counts.

Arriving mail records are read with a file stream source in arrival order.
Each uuid counts once however late it arrives: streaming deduplication on uuid
keeps every uuid seen in the checkpointed state store (no watermark, so no row
is ever dropped for lateness). Progress and state live in the checkpoint
folder, so a stopped query restarts where it left off without loss or double
counting.

Counts tables are written by ``versioned_upsert``: each micro-batch's updated
rows are merged into the previous version and stored as version
``batch_id + 1``. A batch replayed after a failure rewrites the same version
from the same base, so the sink is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courier.functions import text as tx
from courier.functions import time as tf
from courier.operators.senders import address_of
from courier.sources.store import is_complete, list_dirs
from courier.sources.tables import MAIL_RECORDS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def mail_stream(spark: SparkSession, feed_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Mail records arriving as Parquet files anywhere under ``feed_dir``, oldest file first.

    Without ``files_per_batch``, a batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(MAIL_RECORDS).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large dedupe state off the JVM heap, unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each uuid once, at its first arrival."""
    return stream.dropDuplicates(["uuid"])


def start_archive_ingest(stream: DataFrame, archive_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each uuid's first arrival to a Parquet archive (exactly-once file sink)."""
    _use_rocksdb(stream.sparkSession)
    return (
        first_arrivals(stream)
        .writeStream.format("parquet")
        .option("path", archive_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


ALERTS = "request_id long, uuid string, sender string, sent_at timestamp, loaded_at timestamp"


def topic_alerts(mail: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, uuid, sender, sent_at, loaded_at): mail whose body holds every term of a request.

    Terms match whole tokens exactly; a list that is empty or holds a NULL matches nothing.
    """
    distinct = F.array_distinct("terms")
    wanted = requests.select("request_id", F.size(distinct).alias("need"), F.explode(distinct).alias("term"))
    columns = ["uuid", F.col("from_addr").alias("sender"), tf.sent_at("date_utc_epoch").alias("sent_at"), "loaded_at"]
    terms = mail.select(*columns, F.explode(F.array_distinct(tx.letter_tokens("body"))).alias("term"))
    found = wanted.join(terms, "term").groupBy("request_id", "need", "uuid", "sender", "sent_at", "loaded_at").count()
    return found.where(F.col("count") == F.col("need")).drop("count", "need")


def start_topic_watch(stream: DataFrame, requests: DataFrame, alerts_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the alerts of each batch to a table, each (request, uuid) once.

    A batch has its own folder, so one that is repeated after a failure replaces its alerts.
    """
    _use_rocksdb(stream.sparkSession)

    def sink(mail: DataFrame, batch_id: int) -> None:
        topic_alerts(mail, requests).write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")

    return (
        first_arrivals(stream)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def hour_of_week_updates(stream: DataFrame) -> DataFrame:
    """Running distinct-uuid counts per UTC weekday and hour."""
    mail = first_arrivals(stream)
    return mail.groupBy(
        tf.weekday_name("date_utc_epoch").alias("weekday"), tf.utc_hour("date_utc_epoch").alias("hour")
    ).agg(F.count("*").alias("n"))


def sender_updates(stream: DataFrame) -> DataFrame:
    """Running distinct-uuid counts per exact from_addr (NULL senders form one row)."""
    mail = first_arrivals(stream)
    return mail.groupBy(F.col("from_addr").alias("sender")).agg(F.count("*").alias("n"))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    names = [d for d in list_dirs(spark, table_dir) if d.startswith("v=")]
    return sorted(int(d[2:]) for d in names if is_complete(spark, f"{table_dir}/{d}"))


def read_versioned(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest completed version of a table, or no rows of ``schema`` before the first batch."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table_dir}/v={versions[-1]:010d}")


def versioned_upsert(table_dir: str, keys: list[str]):
    """A ``foreachBatch`` sink that upserts the batch's rows by ``keys`` (NULL-safe)."""

    def sink(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        base = [v for v in _versions(spark, table_dir) if v <= batch_id]
        target = f"{table_dir}/v={batch_id + 1:010d}"
        if base:
            current = spark.read.parquet(f"{table_dir}/v={base[-1]:010d}")
            changed = updates.select(*keys).alias("u")
            cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys]
            kept = current.alias("c").join(changed, cond, "left_anti")
            merged = kept.unionByName(updates)
        else:
            merged = updates
        merged.write.mode("overwrite").parquet(target)

    return sink


HOUR_OF_WEEK_COUNTS = "weekday string, hour int, n long"
SENDER_COUNTS = "sender string, n long"


def start_counts(updates: DataFrame, table_dir: str, checkpoint_dir: str, keys: list[str]) -> StreamingQuery:
    """Maintain a counts table from a streaming aggregate in update mode."""
    _use_rocksdb(updates.sparkSession)
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(versioned_upsert(table_dir, keys))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


# Mail of a sender that follows within this time belongs to the same session. Windows that touch are
# joined, so one that starts a full gap later must find the last one closed.
SESSION_GAP_MS = 3_600_000
SESSIONS = "sender string, started_at timestamp, ended_at timestamp, n_messages long"


def sender_sessions(mail: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """(sender, started_at, ended_at, n_messages): each sender's runs of mail without a pause of ``gap_ms``.

    Works on a table and on a stream. Copies with one message id count once in a session. Without
    a watermark no mail is too late: it extends a session, or joins two into one.
    """
    own_id = F.when(~tx.is_blank("message_id"), F.col("message_id"))
    message = F.struct(own_id.alias("id"), F.when(own_id.isNull(), F.col("uuid")).alias("single"))
    sent = mail.select(address_of(F.col("from_addr")).alias("sender"), tf.sent_at("date_utc_epoch").alias("at"), message.alias("message")).where("sender != ''")
    window = F.session_window("at", f"{gap_ms - 1} milliseconds").alias("window")
    found = sent.groupBy("sender", window).agg(F.size(F.collect_set("message")).cast("long").alias("n_messages"))
    return found.select("sender", F.col("window.start").alias("started_at"), F.timestamp_millis(F.unix_millis("window.end") - (gap_ms - 1)).alias("ended_at"), "n_messages")


def start_sessions(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Maintain the table of sender sessions; every batch stores it as a new version.

    Joined sessions replace the ones that they are made of, so each version holds all sessions.
    """
    _use_rocksdb(stream.sparkSession)

    def sink(sessions: DataFrame, batch_id: int) -> None:
        sessions.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id + 1:010d}")

    return (
        sender_sessions(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
