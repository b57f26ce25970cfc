"""Mailbox statistics: users, folders, and how folders spread over users.

All statistics start from ``folders_per_user``; distinct counting shuffles on
(user, folder) first, so a user who owns a third of the archive does not land
in one task. Global thresholds (mean, maximum, bucket edges) enter as scalar
subqueries, which Spark evaluates once and plugs into the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courier.functions import text as tx
from courier.functions.time import sent_at, utc_date
from courier.sources.mail import field

HISTOGRAM_BUCKETS = 100


def user_folder_pairs(records: DataFrame) -> DataFrame:
    """(uuid, user_name, folder_name) for every record whose metadata holds both keys."""
    pairs = records.select(
        "uuid",
        field("mail_fields", "UserName").alias("user_name"),
        field("mail_fields", "FolderName").alias("folder_name"),
    ).where(F.col("user_name").isNotNull() & F.col("folder_name").isNotNull())
    return pairs.dropDuplicates(["uuid"])


def _pairs(records: DataFrame) -> DataFrame:
    return (
        records.select(
            field("mail_fields", "UserName").alias("user_name"),
            field("mail_fields", "FolderName").alias("folder_name"),
        )
        .where(F.col("user_name").isNotNull() & F.col("folder_name").isNotNull())
    )


def folders_per_user(records: DataFrame) -> DataFrame:
    """(user_name, n_folders): exact distinct folder names per mailbox user."""
    return _pairs(records).groupBy("user_name").agg(
        F.count_distinct("folder_name").alias("n_folders")
    )


def approx_folders_per_user(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(user_name, est_folders): HyperLogLog++ estimate of distinct folders per user."""
    est = F.approx_count_distinct("folder_name", rsd=rsd)
    return _pairs(records).groupBy("user_name").agg(
        F.greatest(est, F.lit(1)).cast("long").alias("est_folders")
    )


def _stats_columns(x: str) -> list[Column]:
    return [
        F.count(x).alias("n_users"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("stdev"),
        F.max(x).cast("long").alias("max"),
        F.min(x).cast("long").alias("min"),
        F.coalesce(F.sum(x), F.lit(0)).cast("long").alias("total"),
    ]


def folder_stats(per_user: DataFrame, x: str = "n_folders") -> DataFrame:
    """One row: n_users, mean, population stdev, max, min, total."""
    return per_user.agg(*_stats_columns(x))


def folder_cut(per_user: DataFrame, k: float = 2.0, x: str = "n_folders") -> Column:
    """Scalar mean + k population standard deviations of ``x``."""
    return per_user.agg((F.avg(x) + F.lit(k) * F.stddev_pop(x)).alias("cut")).scalar()


def folder_stats_trimmed(per_user: DataFrame, k: float = 2.0, x: str = "n_folders") -> DataFrame:
    """folder_stats over values strictly below mean + k stdev (the low end is never cut)."""
    return folder_stats(per_user.where(F.col(x) < folder_cut(per_user, k, x)), x)


def folder_totals(per_user: DataFrame, x: str = "n_folders") -> DataFrame:
    """One row: total_users, total_folders, min_folders, max_folders, avg_folders."""
    users = F.count(x)
    total = F.coalesce(F.sum(x), F.lit(0)).cast("long")
    return per_user.agg(
        users.alias("total_users"),
        total.alias("total_folders"),
        F.min(x).cast("long").alias("min_folders"),
        F.max(x).cast("long").alias("max_folders"),
        F.when(users > 0, total / users).alias("avg_folders"),
    )


def histogram(values: DataFrame, x: str = "n_folders", buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Equal-width histogram from min to max with every bucket present.

    (bucket, lower, upper, n). The last bucket is closed at the maximum. When
    min = max there is one bucket holding every value; no values give no rows.
    """
    spark = values.sparkSession
    bounds = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    one = lo == hi
    width = (hi - lo) / F.lit(buckets)
    idx = F.when(one, F.lit(0)).otherwise(
        F.least(F.floor((F.col(x) - lo) * F.lit(buckets) / (hi - lo)), F.lit(buckets - 1))
    ).cast("int")
    counts = values.select(idx.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))
    n_buckets = F.when(one, F.lit(1)).otherwise(F.lit(buckets))
    domain = (
        spark.range(buckets)
        .select(F.col("id").cast("int").alias("bucket"))
        .where(lo.isNotNull() & (F.col("bucket") < n_buckets))
    )
    lower = F.when(one, lo.cast("double")).otherwise(lo + F.col("bucket") * width)
    upper = F.when(one, lo.cast("double")).otherwise(lo + (F.col("bucket") + 1) * width)
    return domain.join(counts, "bucket", "left").select(
        "bucket",
        lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def users_with_folder_count(per_user: DataFrame, n: int | None = None) -> DataFrame:
    """Users whose n_folders equals ``n``, by default the largest n_folders."""
    target = F.lit(n) if n is not None else per_user.agg(F.max("n_folders")).scalar()
    return per_user.where(F.col("n_folders") == target).select("user_name", "n_folders")


def busiest_user(per_user: DataFrame) -> Column:
    """Scalar: the user with the most folders, ties to the smallest name."""
    return (
        per_user.orderBy(F.desc("n_folders"), F.asc("user_name")).limit(1).select("user_name").scalar()
    )


def folders_of_user(records: DataFrame, user: str | Column | None = None) -> DataFrame:
    """(folder_name, pos): one user's distinct folders in binary order, pos from 1."""
    target = busiest_user(folders_per_user(records)) if user is None else F.lit(user) if isinstance(user, str) else user
    folders = _pairs(records).where(F.col("user_name") == target).distinct()
    w = Window.partitionBy("user_name").orderBy("folder_name")
    return folders.select("folder_name", F.row_number().over(w).cast("int").alias("pos"))


def mail_field_entries(records: DataFrame) -> DataFrame:
    """(uuid, field, value): one row per metadata map entry of every record."""
    entries = records.select("uuid", F.explode("mail_fields").alias("field", "value"))
    return entries.dropDuplicates(["uuid", "field"])


def user_folders(records: DataFrame) -> DataFrame:
    """Distinct (user_name, folder_name) pairs."""
    return _pairs(records).distinct()


def folder_report(per_user: DataFrame, pairs: DataFrame, buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """The whole folder analysis in one row.

    ``per_user`` is ``folders_per_user`` output and ``pairs`` holds
    (user_name, folder_name); pass materialised tables, since every column below
    reads them again. Columns: n_users, mean, stdev, max, min, histogram (bucket
    counts in order), top_users (users at the maximum, ascending), top_folders
    (folders of the first top user), trimmed_n, trimmed_mean, trimmed_stdev
    (values below mean + 2 stdev).
    """
    stats = folder_stats(per_user)
    hist = histogram(per_user, buckets=buckets)
    hist_array = hist.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bucket", "n"))), lambda s: s["n"])
    ).scalar()
    max_n = per_user.agg(F.max("n_folders")).scalar()
    top_users = per_user.where(F.col("n_folders") == max_n).agg(
        F.array_sort(F.collect_list("user_name"))
    ).scalar()
    first_top = per_user.where(F.col("n_folders") == max_n).agg(F.min("user_name")).scalar()
    top_folders = pairs.where(F.col("user_name") == first_top).agg(
        F.array_sort(F.collect_set("folder_name"))
    ).scalar()
    trimmed = per_user.where(F.col("n_folders") < folder_cut(per_user)).agg(
        F.count("n_folders").alias("trimmed_n"),
        F.avg("n_folders").alias("trimmed_mean"),
        F.stddev_pop("n_folders").alias("trimmed_stdev"),
    )
    return stats.select(
        "n_users", "mean", "stdev", "max", "min",
        F.coalesce(hist_array, F.array().cast("array<bigint>")).alias("histogram"),
        F.coalesce(top_users, F.array().cast("array<string>")).alias("top_users"),
        F.coalesce(top_folders, F.array().cast("array<string>")).alias("top_folders"),
        trimmed.select("trimmed_n").scalar().alias("trimmed_n"),
        trimmed.select("trimmed_mean").scalar().alias("trimmed_mean"),
        trimmed.select("trimmed_stdev").scalar().alias("trimmed_stdev"),
    )


def unique_messages(records: DataFrame) -> DataFrame:
    """One row per message, with the mailboxes that hold a copy and whether all copies agree.

    Records of the same ``message_id`` are copies; a record without one stands for itself. The
    copies are grouped by digests of their contents, so bodies are shuffled once, and only
    those of the records that stay.
    """
    content = F.sha2(F.to_json(F.struct("from_addr", "date_utc_epoch", "body")), 256)
    own_id = F.when(~tx.is_blank("message_id"), F.col("message_id"))
    copies = records.select(
        "uuid",
        own_id.alias("own_id"),
        F.when(own_id.isNull(), F.col("uuid")).alias("single"),
        content.alias("content"),
        field("mail_fields", "UserName").alias("user_name"),
    ).distinct()
    messages = copies.groupBy("own_id", "single").agg(
        F.min("uuid").alias("uuid"),
        F.count(F.lit(1)).alias("n_copies"),
        F.array_sort(F.collect_set("user_name")).alias("mailboxes"),
        (F.min("content") == F.max("content")).alias("copies_agree"),
    )
    texts = records.select("uuid", "message_id", "from_addr", "date_utc_epoch", "subject", "body")
    kept = texts.join(messages.select("uuid"), "uuid", "left_semi").dropDuplicates(["uuid"])
    return kept.join(messages, "uuid").select(
        "uuid", "message_id", F.col("from_addr").alias("sender"), sent_at("date_utc_epoch").alias("sent_at"),
        "subject", "body", "n_copies", "mailboxes", "copies_agree",
    )


def mail_volume(records: DataFrame) -> DataFrame:
    """Records and distinct senders by mailbox user, folder and month, with every subtotal.

    (user_name, folder_name, month, per_user, per_folder, per_month, n_mails, n_senders). A column is
    told apart where its per_ flag is true, and null there means mail without the value. Records
    are first counted by sender at every level, so that distinct senders need no further shuffle of
    records, and a busy level is spread over its senders.
    """
    month = F.trunc(utc_date("date_utc_epoch"), "month")
    mail = records.select(
        "uuid", field("mail_fields", "UserName").alias("user_name"), field("mail_fields", "FolderName").alias("folder_name"), month.alias("month"), "from_addr"
    ).dropDuplicates(["uuid"])
    values = ("user_name", "folder_name", "month")
    levels = [[v for k, v in enumerate(values) if level >> k & 1] for level in range(8)]
    told = [(F.grouping(v) == 0).alias(f"per_{v.removesuffix('_name')}") for v in values]
    by_sender = mail.groupingSets([[*level, "from_addr"] for level in levels], *values, "from_addr").agg(*told, F.count(F.lit(1)).alias("n"))
    flags = ("per_user", "per_folder", "per_month")
    return by_sender.groupBy(*values, *flags).agg(F.sum("n").alias("n_mails"), F.count("from_addr").alias("n_senders"))
