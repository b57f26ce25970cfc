"""Jobs over the mail archive: loading, counting, senders and mailboxes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courier.functions.time import sent_at
from courier.operators import correspondents as cp
from courier.operators import mailbox as mb
from courier.operators import senders as sd
from courier.operators import threads as th
from courier.operators.sampling import sample_rows as _sample
from courier.session import fresh_dir
from courier.sources.mail import base_name, canonical_mail, one_per_uuid, parse_mail_json, read_export_lines
from courier.sources.store import write_table
from courier.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_records")


def _owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mailbox_owners")


# ---- loading ---------------------------------------------------------------


def load_mail_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load exported records into the canonical mail table, one row per uuid.

    Reads with the declared schema, drops whole-row repeats and writes the table.
    The numbers of rows read and written are stored beside it, in ``<out>-report``.
    """
    records = _records(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "mail_archive")
    seen = Observation()
    stored = write_table(canonical_mail(records.observe(seen, F.count(F.lit(1)).alias("n"))), out)
    report = spark.range(1).select(F.lit(seen.get["n"]).alias("rows_read"), F.lit(stored.count()).alias("rows_written"))
    write_table(report, f"{out}-report")
    return stored


def load_mail_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse a JSON-lines export; write parsed rows and quarantine invalid lines.

    One pass stores both: the rows under ``valid=true`` and, with their text, the
    quarantined lines under ``valid=false``.
    """
    lines = read_table(spark, tables_dir, "mail_json_lines")
    parsed = parse_mail_json(lines)
    out = out_dir or fresh_dir(spark, "mail_json")
    rejected = F.when(~F.col("valid"), F.col("line")).alias("line")
    fields = ["line_id", "file_name", "sender", "recipients", "subject", "date_header", "message_id", "payload"]
    parsed.select(*fields, rejected, "valid").write.mode("overwrite").partitionBy("valid").parquet(out)
    schema = parsed.select(*fields, "line", "valid").schema
    return spark.read.schema(schema).parquet(out).where(F.col("valid")).select(*fields)


def load_export_files(spark: SparkSession, folder: str, out_dir: str | None = None, file_name: Callable[[Column], Column] = base_name) -> DataFrame:
    """Load a folder tree of JSON-lines files, gzipped or plain; every line and whether it is one JSON object.

    Writes the mail parsed from the valid lines under ``<out>/mail/is_object=true`` and sets
    the other lines aside, with file name and line number, under ``is_object=false``.
    """
    out = out_dir or fresh_dir(spark, "export_files")
    parsed = parse_mail_json(read_export_lines(spark, folder, f"{out}/lines", file_name)).withColumnRenamed("valid", "is_object")
    parsed.write.mode("overwrite").partitionBy("is_object").parquet(f"{out}/mail")
    return spark.read.schema(parsed.schema).parquet(f"{out}/mail").select("file_name", "line_no", "line", "is_object")


def json_sender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid JSON lines per From header text; lines without one form the NULL row."""
    parsed = parse_mail_json(read_table(spark, tables_dir, "mail_json_lines")).where(F.col("valid"))
    return parsed.groupBy("sender").agg(F.count("*").alias("n"))


def message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: n_rows, n_records (distinct uuids), n_messages (distinct message ids)."""
    records = _records(spark, tables_dir)
    return records.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("uuid").alias("n_records"),
        F.count_distinct("message_id").alias("n_messages"),
    )


def lookup_message(spark: SparkSession, tables_dir: str, uuid: str | None = None) -> DataFrame:
    """The stored record of one uuid, by default the smallest uuid."""
    records = _records(spark, tables_dir)
    target = F.lit(uuid) if uuid is not None else records.agg(F.min("uuid")).scalar()
    cols = ["message_id", "from_addr", "subject", "date_utc_epoch", "body"]
    return one_per_uuid(records.where(F.col("uuid") == target), *cols)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample of n records: (uuid, body).

    The sample is drawn on uuids alone; only the chosen records' bodies are
    then fetched, so no body outside the sample is shuffled.
    """
    records = _records(spark, tables_dir)
    chosen = _sample(records.select("uuid").distinct(), n, seed)
    return one_per_uuid(records.join(chosen, "uuid", "left_semi"), "body")


def merge_mail_batch(
    spark: SparkSession, tables_dir: str, cutoff: str = "2001-07-01T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Create the archive from records loaded before ``cutoff``, then upsert the rest by uuid."""
    from courier.operators.archive import merge_by_key

    records = _records(spark, tables_dir)
    t = F.to_timestamp(F.lit(cutoff.replace("Z", "+00:00")))
    out = out_dir or fresh_dir(spark, "archive")
    write_table(records.where(F.col("loaded_at") < t).dropDuplicates(["uuid"]), f"{out}/v=00000")
    batch = records.where(F.col("loaded_at") >= t)
    return merge_by_key(spark, out, batch, "uuid")


# ---- mailboxes -------------------------------------------------------------


def user_folder_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.user_folder_pairs(_records(spark, tables_dir))


def folders_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.folders_per_user(_records(spark, tables_dir))


def approx_folders_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.approx_folders_per_user(_records(spark, tables_dir))


def folder_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.folder_stats(mb.folders_per_user(_records(spark, tables_dir)))


def folder_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.histogram(mb.folders_per_user(_records(spark, tables_dir)))


def users_with_folder_count(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    return mb.users_with_folder_count(mb.folders_per_user(_records(spark, tables_dir)), n)


def folders_of_user(spark: SparkSession, tables_dir: str, user: str | None = None) -> DataFrame:
    return mb.folders_of_user(_records(spark, tables_dir), user)


def folder_stats_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.folder_stats_trimmed(mb.folders_per_user(_records(spark, tables_dir)))


def folder_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.folder_totals(mb.folders_per_user(_records(spark, tables_dir)))


def mail_field_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.mail_field_entries(_records(spark, tables_dir))


def mailbox_folder_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The folder analysis as one stored report row.

    The per-user counts and the (user, folder) pairs are materialised once and
    every statistic reads the stored tables.
    """
    records = _records(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "folder_report")
    per_user = write_table(mb.folders_per_user(records), f"{out}/folders_per_user")
    pairs = write_table(mb.user_folders(records), f"{out}/user_folders")
    return write_table(mb.folder_report(per_user, pairs), f"{out}/report")


def unique_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per message, however many mailboxes it was filed in."""
    return write_table(mb.unique_messages(_records(spark, tables_dir)), out_dir or fresh_dir(spark, "unique_messages"))


def mail_volume_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write mail volume by mailbox user, folder and month, with every subtotal."""
    return write_table(mb.mail_volume(_records(spark, tables_dir)), out_dir or fresh_dir(spark, "mail_volume"))


# ---- threads ---------------------------------------------------------------


def reply_times(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write which message each reply answers, and how long that one waited."""
    return write_table(th.reply_times(_records(spark, tables_dir)), out_dir or fresh_dir(spark, "reply_times"))


def unquoted_mail(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each message without the lines that it repeats from earlier mail of its thread."""
    return write_table(th.unquoted_mail(_records(spark, tables_dir)), out_dir or fresh_dir(spark, "unquoted_mail"))


# ---- senders ---------------------------------------------------------------


def key_correspondents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write everyone who writes or receives mail, scored by how much mail from well-connected people reaches them."""
    scores = cp.key_correspondents(cp.mail_links(_records(spark, tables_dir)))
    return write_table(scores, out_dir or fresh_dir(spark, "key_correspondents"))


def sender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.sender_counts(_records(spark, tables_dir))


def recipient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.recipient_counts(_records(spark, tables_dir))


def sender_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who sent how much, over the mail records and the JSON-lines export, whatever the spelling."""
    lines = parse_mail_json(read_table(spark, tables_dir, "mail_json_lines")).where("valid")
    return sd.sender_identities(_records(spark, tables_dir), lines, _owners(spark, tables_dir))


def subject_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.subject_threads(_records(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return sd.top_senders(_records(spark, tables_dir), k)


def approx_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.approx_distinct_senders(_records(spark, tables_dir))


def sender_equals(spark: SparkSession, tables_dir: str, sender: str | None = None) -> DataFrame:
    """(uuid, sent_at, body) of one exact sender, by default the most frequent."""
    records = _records(spark, tables_dir)
    s = F.lit(sender) if sender is not None else sd.most_frequent_sender(records)
    mail = one_per_uuid(records.where(F.col("from_addr") == s), "date_utc_epoch", "body")
    return mail.select("uuid", sent_at("date_utc_epoch").alias("sent_at"), "body")


def sender_prefix(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """(uuid, from_addr, sent_at) of senders starting with ``prefix``.

    The default prefix is the first 8 characters of the most frequent sender.
    """
    records = _records(spark, tables_dir)
    p = F.lit(prefix) if prefix is not None else F.substring(sd.most_frequent_sender(records), 1, 8)
    mail = one_per_uuid(records.where(F.col("from_addr").startswith(p)), "from_addr", "date_utc_epoch")
    return mail.select("uuid", "from_addr", sent_at("date_utc_epoch").alias("sent_at"))


def sender_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.sender_aggregates(_records(spark, tables_dir))


def sender_message_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.sender_message_lists(_records(spark, tables_dir))


def owners_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.owners_left_join(_owners(spark, tables_dir), _records(spark, tables_dir))


def senders_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.senders_right_join(_owners(spark, tables_dir), _records(spark, tables_dir))


def mailbox_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.mailbox_cogroup(_owners(spark, tables_dir), _records(spark, tables_dir))
