"""Row normalisation and DuckDB evaluation for comparing query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("mail_records", "mail_json_lines", "mailbox_owners", "topic_requests", "generation_requests", "scoring_requests")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    return v


def norm_rows(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_rows(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]
