"""The canonical mail table and the loaders that produce it.

Canonical columns: ``uuid, message_id, sender, sent_at, body, user_name,
folder_name, mail_fields, loaded_at``. Values are carried as stored: nothing is
trimmed or case-folded, so exact-match semantics stay with the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courier.functions.time import sent_at
from courier.sources.store import write_table

CANONICAL_COLUMNS = (
    "uuid", "message_id", "sender", "sent_at", "body",
    "user_name", "folder_name", "mail_fields", "loaded_at",
)


def text_partitions(df: DataFrame) -> int:
    """Partition count for CPU-heavy text stages: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def one_per_uuid(records: DataFrame, *columns: str) -> DataFrame:
    """One row per uuid, keeping only the named columns.

    Rows with the same uuid are whole-row copies, so any one of them stands for
    the record. Projecting first keeps the shuffle on uuid narrow. The shuffle
    has an explicit partition count: text stages downstream are CPU-bound, and
    merging their input into a few partitions by byte size would idle cores.
    The deduplication reuses this hash partitioning, so there is one exchange.
    """
    narrow = records.select("uuid", *columns)
    return narrow.repartition(text_partitions(narrow), "uuid").dropDuplicates(["uuid"])


def field(mail_fields: str, key: str):
    """Value under ``key`` of a string map column, NULL when the key is missing."""
    return F.try_element_at(F.col(mail_fields), F.lit(key))


def canonical_mail(records: DataFrame) -> DataFrame:
    """Normalise exported mail records to the canonical mail table, one row per uuid."""
    deduped = records.dropDuplicates(["uuid"])
    return deduped.select(
        "uuid",
        "message_id",
        F.col("from_addr").alias("sender"),
        sent_at("date_utc_epoch").alias("sent_at"),
        "body",
        field("mail_fields", "UserName").alias("user_name"),
        field("mail_fields", "FolderName").alias("folder_name"),
        "mail_fields",
        "loaded_at",
    )


# Field names of the original Avro mail record, mapped to the canonical table.
AVRO_RECORD = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("from", T.StringType()),
        T.StructField("dateUtcEpoch", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("mailFields", T.MapType(T.StringType(), T.StringType())),
    ]
)


def canonical_from_avro_records(records: DataFrame) -> DataFrame:
    """Canonical mail table from records in the original Avro field naming.

    Fields outside the known record (``messageId``, ``loadedAt``) become NULL
    when absent, so the loader accepts any version of the external schema.
    """
    cols = set(records.columns)

    def opt(name: str, dtype: str):
        return F.col(name) if name in cols else F.lit(None).cast(dtype)

    deduped = records.dropDuplicates(["uuid"])
    return deduped.select(
        F.col("uuid"),
        opt("messageId", "string").alias("message_id"),
        F.col("from").alias("sender"),
        sent_at("dateUtcEpoch").alias("sent_at"),
        F.col("body"),
        field("mailFields", "UserName").alias("user_name"),
        field("mailFields", "FolderName").alias("folder_name"),
        F.col("mailFields").alias("mail_fields"),
        opt("loadedAt", "timestamp").alias("loaded_at"),
    )


def read_avro_mail(spark, path: str, fmt: str = "avro") -> DataFrame:
    """Read Avro mail-record files into the canonical mail table.

    ``fmt`` selects the data source; Avro needs the ``spark-avro`` package on
    the classpath. Other formats holding the same record schema work as well.
    """
    return canonical_from_avro_records(spark.read.format(fmt).load(path))


def unescaped(path: Column) -> Column:
    """A path with its ``%XX`` escapes decoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def base_name(path: Column) -> Column:
    """The last part of a path, without ``.gz``."""
    return F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"\.gz$", "")


def read_export_lines(spark: SparkSession, folder: str, work_dir: str, file_name: Callable[[Column], Column] = base_name) -> DataFrame:
    """(file_name, line_no, line) for every line of the text files anywhere under ``folder``.

    Files ending in ``.gz`` are unpacked. Only a line feed ends a line; lines are numbered
    from 1 in each file, and empty ones count. ``file_name`` turns a file's path into its name.

    Large plain files are read in several parts at once. Lines are numbered within a part,
    and the parts of a file by the lines before them, so no task has to hold a whole file.
    The lines are stored in ``work_dir`` with their numbers in the part.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    raw = write_table(
        lines.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        ),
        work_dir,
    )
    parts = raw.groupBy("path", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("path", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return raw.join(offsets, ["path", "part"]).select(file_name(unescaped(F.col("path"))).alias("file_name"), (F.col("id") + F.col("shift")).alias("line_no"), "line")


# Declared schema of one JSON-lines export object.
MAIL_JSON_OBJECT = T.StructType(
    [
        T.StructField(
            "headers",
            T.StructType(
                [
                    T.StructField("From", T.StringType()),
                    T.StructField("To", T.StringType()),
                    T.StructField("Subject", T.StringType()),
                    T.StructField("Date", T.StringType()),
                    T.StructField("Message-ID", T.StringType()),
                ]
            ),
        ),
        T.StructField("payload", T.StringType()),
    ]
)


def parse_mail_json(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse JSON-lines text against the declared object schema.

    Adds ``valid`` (the line is one JSON object) and the parsed fields. A line
    is valid when its whole text is an object in strict JSON. The parser stops
    after the first value, so the line is also parsed inside a list, which
    shows a second value, and inside an object, which shows trailing text. The
    fields come from the typed parse, so an object whose ``headers`` is not
    itself an object stays valid with NULL header fields.
    """
    line = F.col(line_col)
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_list = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>", strict)
    in_object = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "map<string,string>", strict)
    whole_object = F.regexp_like(line, F.lit(r"^\s*\{")) & (F.size(in_list) == 1) & in_object.isNotNull()
    parsed = F.from_json(line, MAIL_JSON_OBJECT, strict)
    return (
        lines.withColumn("_obj", parsed)
        .withColumn("valid", F.coalesce(whole_object, F.lit(False)))
        .select(
            "*",
            F.col("_obj.headers.From").alias("sender"),
            F.col("_obj.headers.To").alias("recipients"),
            F.col("_obj.headers.Subject").alias("subject"),
            F.col("_obj.headers.Date").alias("date_header"),
            F.col("_obj.headers").getField("Message-ID").alias("message_id"),
            F.col("_obj.payload").alias("payload"),
        )
        .drop("_obj")
    )
