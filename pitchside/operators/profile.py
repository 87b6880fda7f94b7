"""Profiling aggregates: frequencies, crosstabs, quantile summaries, histograms,
null profiles and key overlaps.

Each is one grouped aggregate with partial (map-side) aggregation, so a key that
holds a third of all rows is combined inside every task before the shuffle.
Windows only run over already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import ratio_half_up
from pitchside.operators.stages import BROADCAST_ROWS_MAX


def labelled(col: str, null_label: str | None) -> Column:
    """The column as text, with null shown as ``null_label`` (kept null when None)."""
    c = F.col(col)
    return c if null_label is None else F.coalesce(c.cast("string"), F.lit(null_label))


def frequency(df: DataFrame, col: str, null_label: str | None = None) -> DataFrame:
    """``Absolute`` count and ``Relative`` share of each value of ``col``; null is a value."""
    counts = df.groupBy(labelled(col, null_label).alias(col)).agg(F.count(F.lit(1)).alias("Absolute"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("Relative", F.col("Absolute") / total)


def grouped_frequency(
    df: DataFrame, group_cols: Sequence[str], on_col: str, null_label: str | None = "NULL"
) -> DataFrame:
    """Counts of ``on_col`` within each group and their share of the group.

    Null keys are kept and shown as ``null_label``.
    """
    keys = [labelled(c, null_label).alias(c) for c in [*group_cols, on_col]]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("Absolute"))
    within = Window.partitionBy(*group_cols)
    return counts.withColumn("Relative", F.col("Absolute") / F.sum("Absolute").over(within))


def frequency_pivot(
    freq: DataFrame, row_col: str, col_col: str, values: Sequence[str], value_col: str = "Relative"
) -> DataFrame:
    """Crosstab of a frequency table: one row per ``row_col`` value, one column per listed
    value of ``col_col``; absent cells are null."""
    return freq.groupBy(row_col).pivot(col_col, list(values)).agg(F.first(value_col))


def describe_columns(df: DataFrame, columns: Sequence[str], digits: int | None = None, accuracy: int = 10000) -> DataFrame:
    """``column, min, q_25, median, q_75, max, mean`` per column, nulls ignored.

    Quartiles come from ``percentile_approx`` (rank error at most n / accuracy); min,
    max and mean are exact. All columns are summarised in a single aggregate.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
        ]
    wide = df.agg(*aggs)

    def r(col: Column) -> Column:
        return col if digits is None else F.round(col, digits)

    rows = [
        F.struct(
            F.lit(c).alias("column"),
            r(F.col(f"{c}__min")).alias("min"),
            r(F.get(F.col(f"{c}__q"), 0)).alias("q_25"),
            r(F.get(F.col(f"{c}__q"), 1)).alias("median"),
            r(F.get(F.col(f"{c}__q"), 2)).alias("q_75"),
            r(F.col(f"{c}__max")).alias("max"),
            r(F.col(f"{c}__mean")).alias("mean"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def _binned(values: DataFrame, x: str, lo: str, hi: str, bins: int) -> Column:
    width = (F.col(hi) - F.col(lo)) / F.lit(float(bins))
    raw = F.floor((F.col(x) - F.col(lo)) / width).cast("int") + 1
    return F.when(F.col(hi) == F.col(lo), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def grouped_histogram(df: DataFrame, group_cols: Sequence[str], col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``col`` per group, each group with its own edges.

    Bin = floor((x - min) / width) + 1 with the last bin closed at the maximum; when
    min = max every value is in bin 1 with low = high = min. Only non-empty bins get
    a row. The per-group bounds are one small aggregate joined back to the values.
    """
    values = df.select(*group_cols, F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = values.groupBy(*group_cols).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    if group_cols:
        # One row per group; broadcast, a group with most of the rows stays spread out.
        side = F.broadcast(bounds) if bounds.count() <= BROADCAST_ROWS_MAX else bounds
        joined = values.join(side, list(group_cols), "inner")
    else:
        packed = bounds.select(F.struct("_lo", "_hi").alias("b")).scalar()
        joined = values.withColumns({"_lo": packed.getField("_lo"), "_hi": packed.getField("_hi")})
    counted = joined.groupBy(*group_cols, "_lo", "_hi", _binned(joined, "_x", "_lo", "_hi", bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    low = F.col("_lo") + (F.col("bin") - 1).cast("double") * width
    return counted.select(
        *group_cols,
        "bin",
        low.alias("low"),
        (low + width).alias("high"),
        "count",
    )


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of one column (see :func:`grouped_histogram`); zeros count."""
    return grouped_histogram(df, [], col, bins)


def null_profile(
    df: DataFrame, columns: Sequence[str], group_col: str | None = None, digits: int = 4
) -> DataFrame:
    """Per group and column: ``n_rows``, ``n_null`` and ``null_rate`` (half up to ``digits``),
    plus ``rows_any_null``. NaN counts as missing for float columns.

    One aggregate computes every column's count; ``stack`` turns it long.
    """
    def missing(c: str) -> Column:
        x = F.col(c)
        return x.isNull() | F.isnan(x) if _is_float(df, c) else x.isNull()

    any_null = None
    for c in columns:
        any_null = missing(c) if any_null is None else any_null | missing(c)
    keys = [group_col] if group_col else []
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(any_null).alias("rows_any_null")]
    aggs += [F.count_if(missing(c)).alias(f"_n{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(*keys).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(columns)])
    long = wide.select(*keys, "n_rows", "rows_any_null", F.inline(pairs))
    return long.withColumn("null_rate", ratio_half_up("n_null", "n_rows", digits))


def _is_float(df: DataFrame, col: str) -> bool:
    from pyspark.sql.types import DoubleType, FloatType

    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def key_overlap(left: DataFrame, right: DataFrame, key: str, digits: int = 4) -> DataFrame:
    """Distinct keys only left, in both and only right, with counts and shares of the union.

    Null is a key like any other. One tagged union and one aggregate by key replace
    two ``distinct`` and an ``intersect``.
    """
    tagged = left.select(F.col(key).alias("_k"), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(F.col(key).alias("_k"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_key = tagged.groupBy("_k").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    region = F.when((F.col("_l") == 1) & (F.col("_r") == 1), F.lit("both")).when(
        F.col("_l") == 1, F.lit("left_only")
    ).otherwise(F.lit("right_only"))
    counts = per_key.groupBy(region.alias("region")).agg(F.count(F.lit(1)).alias("n"))
    regions = left.sparkSession.createDataFrame([("left_only",), ("both",), ("right_only",)], "region string")
    full = regions.join(counts, "region", "left").select("region", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return full.withColumn("share", ratio_half_up(F.col("n"), total, digits))
