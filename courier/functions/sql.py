"""SQL functions registered in the session, written in SQL so Catalyst inlines them."""

from __future__ import annotations

from pyspark.sql import SparkSession

# letter_ratio(text): Unicode letters over non-white-space characters; NULL when blank.
LETTER_RATIO_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION letter_ratio(text STRING) RETURNS DOUBLE
RETURN CASE
  WHEN length(regexp_replace(text, '\\s+', '')) > 0
  THEN length(regexp_replace(text, '\\P{L}+', '')) / length(regexp_replace(text, '\\s+', ''))
END
"""


def register_letter_ratio(spark: SparkSession) -> None:
    """Make ``letter_ratio(text)`` callable from SQL in this session."""
    spark.sql(LETTER_RATIO_FUNCTION)
