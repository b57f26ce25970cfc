"""Periods in which a topic's mail surged, by the cheapest two-state labelling of its days."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.functions import time as tf

TIE = 1e-9


def surging_runs(totals: list[int], matches: list[int]) -> list[tuple[int, int]]:
    """(first, last) of each run of surging days, from the messages and the matches of each day.

    A day costs minus the log-likelihood of its matches: at their overall share when calm, at twice
    that share when surging. Every start of a surge also costs the logarithm of the number of
    days. Of equally cheap labellings, the one that is calm on the first day that differs.
    """
    share, start = sum(matches) / sum(totals), math.log(len(totals))
    cost = lambda d, r, q: -(r * math.log(q) + (d - r) * math.log(1 - q))
    days = [(cost(d, r, share), cost(d, r, 2 * share)) for d, r in zip(totals, matches, strict=True)]
    # Cost of the remaining days after a calm and after a surging one.
    ahead = [(0.0, 0.0)]
    for calm, surge in reversed(days):
        stay, rise = calm + ahead[-1][0], surge + ahead[-1][1]
        ahead.append((min(stay, rise + start), min(stay, rise)))
    runs, surging = [], False
    for day, (calm, surge) in enumerate(days):
        after = ahead[len(days) - day - 1]
        before, surging = surging, calm + after[0] > surge + after[1] + (0 if surging else start) + TIE
        if surging and before:
            runs[-1] = (runs[-1][0], day)
        elif surging:
            runs.append((day, day))
    return runs


def bursts_of(totals: pd.Series, matches: pd.Series) -> pd.Series:
    return pd.Series([[{"first": a, "last": b} for a, b in surging_runs(d.tolist(), r.tolist())] for d, r in zip(totals, matches, strict=True)])


def topic_bursts(mail: DataFrame, hits: DataFrame) -> DataFrame:
    """(request_id, first_day, last_day, n_messages): the runs of days on which a request's mail surged.

    ``mail`` holds (uuid, date_utc_epoch) of all messages, ``hits`` (request_id, uuid) of the matching
    ones. Days are UTC dates with any message. Requests that half of all mail or more matches have
    no surges. What a request's row holds grows with the calendar, not with the mail.
    """
    day = tf.utc_date("date_utc_epoch").alias("day")
    counts = mail.groupBy(day).agg(F.count(F.lit(1)).alias("n"))
    days = counts.agg(F.array_sort(F.collect_list(F.struct("day", "n")))).scalar()
    per_day = hits.join(mail, "uuid").groupBy("request_id", day).agg(F.count(F.lit(1)).alias("n"))
    found = per_day.groupBy("request_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("own"), F.sum("n").alias("hits")).withColumn("days", days)
    series = found.select("request_id", "hits", F.col("days.day").alias("day"), F.col("days.n").alias("totals"), F.transform("days", lambda d: F.coalesce(F.col("own")[d["day"]], F.lit(0))).alias("matches"))
    rare = series.where(2 * F.col("hits") < F.aggregate("totals", F.lit(0).cast("long"), lambda a, b: a + b))
    runs = rare.select("*", F.explode(F.pandas_udf(bursts_of, "array<struct<first:int,last:int>>")("totals", "matches")).alias("run"))
    own = F.slice("matches", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + 1)
    return runs.select(
        "request_id", F.col("day")[F.col("run.first")].alias("first_day"), F.col("day")[F.col("run.last")].alias("last_day"),
        F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_messages"),
    )
