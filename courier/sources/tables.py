"""Declared schemas of the archive tables and a typed reader.

Reading with a declared schema skips inference, fails loudly on drift and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIL_RECORDS = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("from_addr", T.StringType()),
        T.StructField("to_addrs", T.ArrayType(T.StringType())),
        T.StructField("subject", T.StringType()),
        T.StructField("date_utc_epoch", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("mail_fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

MAIL_JSON_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

MAILBOX_OWNERS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("sign_off", T.StringType()),
        T.StructField("division", T.StringType()),
    ]
)

TOPIC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
    ]
)

GENERATION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("author_addr", T.StringType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("draw_key", T.LongType()),
        T.StructField("max_words", T.IntegerType()),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("author_addr", T.StringType()),
        T.StructField("sentence", T.StringType()),
    ]
)

SCHEMAS = {
    "mail_records": MAIL_RECORDS,
    "mail_json_lines": MAIL_JSON_LINES,
    "mailbox_owners": MAILBOX_OWNERS,
    "topic_requests": TOPIC_REQUESTS,
    "generation_requests": GENERATION_REQUESTS,
    "scoring_requests": SCORING_REQUESTS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
