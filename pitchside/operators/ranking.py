"""Ordered scans (ranks, running sums, as-of lookups) without a single-task window.

A window with no partition key sorts every row in one task. Here rows are cut
into value ranges whose boundaries are approximate quantiles (one small
aggregate); each range is scanned on its own and the totals of earlier ranges
are carried in from a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def with_range(df: DataFrame, col: str, ranges: int = RANGES, name: str = "_bkt") -> DataFrame:
    """Adds ``name``: the index of the value range holding ``col``; equal values share one.

    The ``ranges - 1`` boundaries are approximate quantiles from one aggregate; that
    short list is read once and enters the plan as literals.
    """
    probs = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 1000).alias("b")).first()
    bounds = sorted(set(row["b"] or []))
    x = F.col(col).cast("double")
    index = sum((F.when(x >= F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    return df.withColumn(name, index)


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rank", key: str | None = None) -> DataFrame:
    """Adds ``name``: 1 for the first row in ``order``, then 2, 3, ... (no ties).

    ``key`` (default the first ordering column, which must be numeric) defines the
    value ranges; the full ``order`` decides within a range.
    """
    first = key or (order[0] if isinstance(order[0], str) else None)
    if first is None:
        raise ValueError("pass key= when the first ordering term is an expression")
    ranged = with_range(df, first)
    counts = ranged.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bkt", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bkt").orderBy(*order))
    ranked = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_bkt", "inner")
    return ranked.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop("_bkt", "_local", "_offset")


def sum_before(df: DataFrame, order_col: str, value_col: str, name: str = "before", tie_col: str | None = None) -> DataFrame:
    """Adds ``name`` = sum of ``value_col`` over rows strictly earlier by ``(order_col, tie_col)``."""
    ranged = with_range(df, order_col)
    totals = ranged.groupBy("_bkt").agg(F.sum(value_col).alias("_t"))
    earlier = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_bkt", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_carry"))
    order = [order_col] + ([tie_col] if tie_col else [])
    local = Window.partitionBy("_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(local), F.lit(0)))
    out = out.join(F.broadcast(carry), "_bkt").withColumn(name, F.col("_local") + F.col("_carry"))
    return out.drop("_bkt", "_local", "_carry")


def min_after(df: DataFrame, order_col: str, value: Column, name: str, tie_col: str | None = None) -> DataFrame:
    """Adds ``name`` = min of ``value`` over this row and every later row by
    ``(order_col, tie_col)``; nulls in ``value`` are skipped."""
    ranged = with_range(df, order_col).withColumn("_mv", value)
    mins = ranged.groupBy("_bkt").agg(F.min("_mv").alias("_m"))
    later = Window.orderBy("_bkt").rowsBetween(1, Window.unboundedFollowing)
    carry = mins.select("_bkt", F.min("_m").over(later).alias("_carry"))
    order = [order_col] + ([tie_col] if tie_col else [])
    local = Window.partitionBy("_bkt").orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    out = ranged.withColumn("_local", F.min("_mv").over(local))
    out = out.join(F.broadcast(carry), "_bkt").withColumn(name, F.least("_local", "_carry"))
    return out.drop("_bkt", "_mv", "_local", "_carry")
