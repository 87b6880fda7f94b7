"""Chronological train / validation split at a weekly cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import week_start


def period_counts(df: DataFrame, date_col: str = "match_date", unit_col: str = "week") -> DataFrame:
    """Rows per calendar week (Monday start); rows with a null date are left out."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(week_start(date_col).alias(unit_col))
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def cumulative_share(counts: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Adds ``cumsum_abs`` and ``cumsum_rel`` ordered by ``order_col``.

    The frame is RANGE up to the current row, so ties share one value. ``counts`` is
    an aggregate (one row per period), so the single ordered window stays small
    however many matches there are.
    """
    running = Window.orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return counts.withColumns(
        {
            "cumsum_abs": F.sum(value_col).over(running),
            "_total": F.sum(value_col).over(everything),
        }
    ).select(
        *counts.columns,
        "cumsum_abs",
        (F.col("cumsum_abs") / F.col("_total")).alias("cumsum_rel"),
    )


def weekly_cutoff(matches: DataFrame, threshold: float = 0.80, date_col: str = "match_date") -> DataFrame:
    """One-row frame holding ``cutoff``: the Monday of the first week whose cumulative
    share of dated matches is strictly above ``threshold``."""
    weekly = cumulative_share(period_counts(matches, date_col), "week", "matches")
    return weekly.where(F.col("cumsum_rel") > F.lit(threshold)).agg(F.min("week").alias("cutoff"))


def chronological_split(
    matches: DataFrame, threshold: float = 0.80, date_col: str = "match_date"
) -> DataFrame:
    """Adds ``split`` ('train' before the cutoff, 'valid' from it, null without a date)
    and ``cutoff`` to one-row-per-match input.

    The cutoff is an aggregate over weekly counts, evaluated once as a scalar subquery.
    """
    cutoff = weekly_cutoff(matches, threshold, date_col).scalar()
    date = F.col(date_col)
    return matches.withColumn("cutoff", cutoff).withColumn(
        "split",
        F.when(date < F.col("cutoff"), F.lit("train")).when(date >= F.col("cutoff"), F.lit("valid")),
    )
