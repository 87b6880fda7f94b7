"""A store of matches by month, so that a span of time reads only its own files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.frames import as_date, date_range_filter


def write_by_month(matches: DataFrame, path: str, date_col: str = "match_date") -> None:
    """Writes ``matches`` to ``path``, a folder per month; matches without a date get one of their own."""
    month = F.trunc(date_col, "month").alias("month")
    # Months may be large: their rows stay spread over the tasks that hold them.
    matches.select("*", month).write.partitionBy("month").parquet(path)


def read_months(spark: SparkSession, path: str, start: str | None = None, end: str | None = None, date_col: str = "match_date") -> DataFrame:
    """Stored matches from ``start`` to ``end``, both included. The bounds also pick the months to read."""
    rows, low, high = spark.read.parquet(path), as_date(start), as_date(end)
    if low is not None:
        rows = rows.where(F.col("month") >= F.lit(low.replace(day=1)))
    if high is not None:
        rows = rows.where(F.col("month") <= F.lit(high))
    return date_range_filter(rows, date_col, low, high).drop("month")
