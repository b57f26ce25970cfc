"""Streaming ingest and counts survive a stop and restart without loss or double counting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courier.session import fresh_dir
from courier.sources.tables import MAIL_RECORDS
from courier.streaming import ingest

DAY = 86_400_000


def _rows(uuids, sender, sent_ms, loaded):
    return [
        (u, f"<{u}>", sender, [], "s", sent_ms, "body", {"UserName": "u"}, loaded)
        for u in uuids
    ]


def _write(spark, feed, name, rows):
    spark.createDataFrame(rows, MAIL_RECORDS).coalesce(1).write.mode("overwrite").parquet(f"{feed}/_{name}")
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(f"{feed}/_{name}")
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(src):
        if status.getPath().getName().endswith(".parquet"):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{feed}/{name}.parquet"))


def test_counts_and_archive_across_restart(spark):
    base = fresh_dir(spark, "stream_test")
    feed = f"{base}/feed"
    t0 = dt.datetime(2001, 1, 1)
    monday_9 = int(dt.datetime(2001, 1, 1, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
    # made-up arrivals: a repeat inside a batch, a repeat in a later batch, a row sent months earlier
    first = _rows(["a", "b", "b"], "x@example.com", monday_9, t0) + _rows(["c"], None, monday_9 + DAY, t0)
    second = _rows(["a"], "x@example.com", monday_9, t0 + dt.timedelta(days=30)) + _rows(
        ["d"], "X@example.com", monday_9 - 200 * DAY, t0 + dt.timedelta(days=31)
    )
    _write(spark, feed, "arrivals-000", first)

    def run():
        stream = ingest.mail_stream(spark, feed)
        q1 = ingest.start_counts(ingest.sender_updates(stream), f"{base}/senders", f"{base}/ck_senders", ["sender"])
        q1.awaitTermination()
        stream = ingest.mail_stream(spark, feed)
        q2 = ingest.start_counts(ingest.hour_of_week_updates(stream), f"{base}/how", f"{base}/ck_how", ["weekday", "hour"])
        q2.awaitTermination()
        ingest.start_archive_ingest(ingest.mail_stream(spark, feed), f"{base}/archive", f"{base}/ck_archive").awaitTermination()

    run()
    _write(spark, feed, "arrivals-001", second)
    run()
    senders = {r.sender: r.n for r in ingest.read_versioned(spark, f"{base}/senders", ingest.SENDER_COUNTS).collect()}
    assert senders == {"x@example.com": 2, None: 1, "X@example.com": 1}
    how = {(r.weekday, r.hour): r.n for r in ingest.read_versioned(spark, f"{base}/how", ingest.HOUR_OF_WEEK_COUNTS).collect()}
    assert sum(how.values()) == 4 and how[("Monday", 9)] == 2
    archive = spark.read.schema(MAIL_RECORDS).parquet(f"{base}/archive")
    assert sorted(r.uuid for r in archive.select("uuid").collect()) == ["a", "b", "c", "d"]


def test_upsert_sink_is_idempotent(spark):
    table = fresh_dir(spark, "upsert_test")
    sink = ingest.versioned_upsert(table, ["k"])
    batch0 = spark.createDataFrame([("a", 1), (None, 2)], "k string, n long")
    batch1 = spark.createDataFrame([("a", 5), ("b", 1)], "k string, n long")
    sink(batch0, 0)
    sink(batch1, 1)
    sink(batch1, 1)
    got = {r.k: r.n for r in ingest.read_versioned(spark, table, "k string, n long").collect()}
    assert got == {"a": 5, None: 2, "b": 1}
    assert ingest.read_versioned(spark, table, "k string, n long").where(F.col("k").isNull()).count() == 1


def test_topic_alerts_are_raised_once_across_restarts(spark):
    base = fresh_dir(spark, "watch_test")
    t0 = dt.datetime(2001, 1, 1)
    requests = spark.createDataFrame(
        [(1, ["body"]), (2, ["body", "body"]), (3, ["Body"]), (4, []), (5, ["body", None]), (6, ["body", "other"])],
        "request_id long, terms array<string>",
    )
    for name, uuids in (("arrivals-000", ["a", "a"]), ("arrivals-001", ["a", "b"])):
        _write(spark, f"{base}/feed", name, _rows(uuids, None, 0, t0))
        ingest.start_topic_watch(ingest.mail_stream(spark, f"{base}/feed"), requests, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    alerts = spark.read.parquet(f"{base}/alerts").select("request_id", "uuid").collect()
    assert sorted(map(tuple, alerts)) == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]


def test_late_mail_joins_sessions_across_restarts(spark):
    base = fresh_dir(spark, "sessions_test")
    minute, t0 = 60_000, dt.datetime(2001, 1, 1)
    # Made-up arrivals: (uuid, message id, sender, minute sent); the last one of the first batch is exactly an hour late.
    batches = [
        [("a", "m1", "x@example.com", 0), ("b", "m1", " X@example.com", 0), ("c", "m2", "x@example.com", 118), ("d", " ", "x@example.com", 178), ("e", None, None, 5)],
        [("f", "m3", "X <x@example.com>", 59), ("a", "m1", "x@example.com", 0), ("g", None, "y@example.com", 7)],
    ]
    seen = []
    for k, batch in enumerate(batches):
        rows = [(u, m, s, [], "s", at * minute, "body", {}, t0) for u, m, s, at in batch]
        _write(spark, f"{base}/feed", f"arrivals-{k:03d}", rows)
        ingest.start_sessions(ingest.mail_stream(spark, f"{base}/feed"), f"{base}/sessions", f"{base}/checkpoint").awaitTermination()
        found = ingest.read_versioned(spark, f"{base}/sessions", ingest.SESSIONS).selectExpr("sender", "unix_millis(started_at) div 60000", "unix_millis(ended_at) div 60000", "n_messages")
        seen.append(sorted(map(tuple, found.collect())))
    x, y = "x@example.com", "y@example.com"
    assert seen == [[(x, 0, 0, 1), (x, 118, 118, 1), (x, 178, 178, 1)], [(x, 0, 118, 3), (x, 178, 178, 1), (y, 7, 7, 1)]]
    arrived = spark.read.schema(MAIL_RECORDS).parquet(f"{base}/feed/arrivals-000.parquet", f"{base}/feed/arrivals-001.parquet")
    assert ingest.sender_sessions(arrived).count() == 3
