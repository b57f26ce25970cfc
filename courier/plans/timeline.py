"""Jobs over sending times: hour-of-week profile, weekday series and time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courier.operators import timeline as tl
from courier.session import fresh_dir
from courier.sources.store import write_table
from courier.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_records")


def hour_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.hour_of_week(_records(spark, tables_dir))


def hour_of_week_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the ranked hour-of-week profile as a stored table."""
    out = out_dir or fresh_dir(spark, "hour_of_week")
    ranked = tl.rank_hour_of_week(tl.hour_of_week(_records(spark, tables_dir)))
    return write_table(ranked, out)


def weekday_series(spark: SparkSession, tables_dir: str, weekday: str = "Monday") -> DataFrame:
    return tl.weekday_series(_records(spark, tables_dir), weekday)


def series_pct_of_peak(spark: SparkSession, tables_dir: str, weekday: str = "Monday") -> DataFrame:
    return tl.series_pct_of_peak(tl.weekday_series(_records(spark, tables_dir), weekday))


def weekday_trend_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every date's count as a share of its weekday's busiest date."""
    out = out_dir or fresh_dir(spark, "weekday_trend")
    return write_table(tl.weekday_trend(_records(spark, tables_dir)), out)


def between_times(
    spark: SparkSession, tables_dir: str, lo: str = "2001-10-01T00:00:00Z", hi: str = "2001-11-01T00:00:00Z"
) -> DataFrame:
    return tl.between_times(_records(spark, tables_dir), lo, hi)


def same_day(spark: SparkSession, tables_dir: str, instant: str = "2001-10-15T12:00:00Z") -> DataFrame:
    return tl.same_day(_records(spark, tables_dir), instant)


def earliest_messages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return tl.earliest_messages(_records(spark, tables_dir), k)


def late_arrivals(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    """Per arrival month, records arrived and those sent more than ``lag_days`` earlier."""
    return tl.late_arrivals(_records(spark, tables_dir), lag_days)
