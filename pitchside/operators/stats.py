"""Statistical tests over DataFrames, with optional group keys.

Sums, counts and moments are Spark aggregates; ranks come from hash-free range
partitioning (see ``ranking``); only the final per-group numbers pass through
small pandas UDFs for the distribution functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from pitchside.functions import distributions as dist
from pitchside.operators.pairwise import kth_smallest_and_largest, weighted_values
from pitchside.operators.ranking import global_row_number, sum_before

Z_975 = 1.959964


def _ok(*values) -> bool:
    return all(v is not None and not pd.isna(v) for v in values)


# Pandas UDFs run on every row of their input, whatever branch of a ``when`` they
# sit in, so each returns null for missing or out-of-range arguments.


@pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([dist.t_ppf(float(a), float(b)) if _ok(a, b) and b > 0 else None for a, b in zip(p, df)], dtype="float64")


@pandas_udf(DoubleType())
def f_tail_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    out = [dist.f_sf(float(x), float(a), float(b)) if _ok(x, a, b) and a > 0 and b > 0 else None for x, a, b in zip(f, d1, d2)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def normal_tail_udf(z: pd.Series) -> pd.Series:
    return pd.Series([2.0 * dist.normal_cdf(-abs(float(v))) if _ok(v) else None for v in z], dtype="float64")


@pandas_udf(DoubleType())
def shapiro_weight_udf(i: pd.Series, n: pd.Series) -> pd.Series:
    out = [dist.shapiro_weight(int(a), int(b)) if _ok(a, b) and 3 <= b <= 5000 and 1 <= a <= b else None for a, b in zip(i, n)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def shapiro_p_udf(w: pd.Series, n: pd.Series) -> pd.Series:
    out = [dist.shapiro_p(float(a), int(b)) if _ok(a, b) and 3 <= b <= 5000 else None for a, b in zip(w, n)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def signed_rank_exact_udf(stat: pd.Series, n: pd.Series) -> pd.Series:
    out = [dist.signed_rank_exact_p(float(a), int(b)) if _ok(a, b) and 0 < b <= 1000 else None for a, b in zip(stat, n)]
    return pd.Series(out, dtype="float64")


def mean_ci(df: DataFrame, value_col: str, group_cols: Sequence[str] = (), confidence: float = 0.95) -> DataFrame:
    """Per group: n, mean, and mean -/+ t * s / sqrt(n) (null bounds when n < 2)."""
    x = F.col(value_col).cast("double")
    agg = df.where(x.isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("_s")
    )
    q = 1.0 - (1.0 - confidence) / 2.0
    t = F.when(F.col("n") >= 2, t_quantile_udf(F.lit(q), (F.col("n") - 1).cast("double")))
    half = t * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    return agg.select(*group_cols, "n", "mean", (F.col("mean") - half).alias("low"), (F.col("mean") + half).alias("high"))


def shapiro_wilk(values: DataFrame, value_col: str = "x") -> DataFrame:
    """One row: n, Shapiro-Wilk W and Royston's p-value (null when n < 3 or n > 5000)."""
    x = values.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull()).cache()
    moments = x.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.var_pop("x").alias("v"))
    n = moments.select("n").scalar()
    ranked = global_row_number(x, [F.col("x").asc()], "i", key="x")
    valid = (n >= 3) & (n <= 5000)
    weighted = ranked.where(valid).select((shapiro_weight_udf(F.col("i"), n) * F.col("x")).alias("ax"))
    num = weighted.agg(F.sum("ax").alias("s"))
    ss = moments.select((F.col("v") * F.col("n")).alias("ss"))
    w = F.try_divide(num.select("s").scalar() ** 2, ss.scalar())
    out = moments.select("n").withColumn("shapiro_w", F.when(valid, w))
    return out.withColumn("shapiro_p", F.when(valid, shapiro_p_udf(F.col("shapiro_w"), F.col("n"))))


def signed_rank_test(values: DataFrame, value_col: str = "d", exact_max_n: int = 50) -> DataFrame:
    """Two-sided Wilcoxon signed-rank test on paired differences.

    Zeros are dropped; tied |d| share their mean rank; the statistic is min(W+, W-).
    The p-value is exact for at most ``exact_max_n`` differences without ties,
    otherwise the tie-corrected normal approximation without continuity correction.
    """
    d = F.col(value_col).cast("double")
    nz = values.select(d.alias("d")).where(F.col("d").isNotNull() & (F.col("d") != 0))
    per_abs = nz.groupBy(F.abs("d").alias("a")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("d") > 0).alias("pos")
    )
    ranked = sum_before(per_abs, "a", "c")
    mean_rank = F.col("before") + (F.col("c") + 1) / 2.0
    summary = ranked.agg(
        F.sum("c").alias("n"),
        F.sum(F.col("pos") * mean_rank).alias("w_plus"),
        F.sum((F.col("c") - F.col("pos")) * mean_rank).alias("w_minus"),
        F.sum(F.col("c") ** 3 - F.col("c")).alias("ties"),
        F.max("c").alias("max_c"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    stat = F.least("w_plus", "w_minus")
    mu = n * (n + 1) / 4.0
    var = n * (n + 1) * (2 * n + 1) / 24.0 - F.coalesce(F.col("ties"), F.lit(0)) / 48.0
    z = F.try_divide(stat - mu, F.sqrt(var))
    exact = (n <= exact_max_n) & (F.col("max_c") == 1)
    p = F.when(n == 0, F.lit(None)).when(exact, signed_rank_exact_udf(stat, n)).otherwise(normal_tail_udf(z))
    return summary.select(n.alias("n"), stat.alias("wilcoxon_stat"), p.alias("wilcoxon_p"))


def anova_f(df: DataFrame, features: Sequence[str], label_col: str = "target") -> DataFrame:
    """One-way ANOVA of each feature across label classes: ``feature, f_statistic, p_value``.

    One aggregate per class gives counts, means and variances; the F statistic and
    its upper-tail p-value under F(k - 1, n - k) follow from those rows. A constant
    feature has null F and p.
    """
    per_class = df.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in features],
        *[F.var_pop(F.col(c).cast("double")).alias(f"_v_{c}") for c in features],
    )
    rows = []
    total_n = F.sum("_n")
    k = F.count(F.lit(1))
    for c in features:
        grand = F.sum(F.col("_n") * F.col(f"_m_{c}")) / total_n
        within = F.sum(F.col("_n") * F.col(f"_v_{c}"))
        between = F.sum(F.col("_n") * F.col(f"_m_{c}") ** 2) - total_n * grand**2
        rows.append(F.struct(F.lit(c).alias("feature"), between.alias("ssb"), within.alias("ssw")))
    stacked = per_class.agg(total_n.alias("n"), k.alias("k"), F.array(*rows).alias("r")).select("n", "k", F.inline("r"))
    d1 = (F.col("k") - 1).cast("double")
    d2 = (F.col("n") - F.col("k")).cast("double")
    ssb = F.greatest(F.col("ssb"), F.lit(0.0))
    f = F.try_divide(ssb / d1, F.col("ssw") / d2)
    f = F.when((F.col("ssw") > 0) & (d1 > 0) & (d2 > 0), f)
    return stacked.select("feature", f.alias("f_statistic"), f_tail_udf(f, d1, d2).alias("p_value"))


def correlation_long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of features: ``feature_a, feature_b, r``.

    One aggregate of sample covariances and deviations; r is null when either
    feature is constant or there are fewer than two rows, and 1 on the diagonal.
    The wide projections are written as SQL text, one expression per column.
    """
    cols = list(features)
    d = [f"CAST(`{c}` AS DOUBLE)" for c in cols]
    aggs = [f"stddev_samp({d[i]}) AS _s{i}" for i in range(len(cols))]
    aggs += [f"covar_samp({d[i]}, {d[j]}) AS _c{i}_{j}" for i in range(len(cols)) for j in range(i + 1, len(cols))]
    wide = df.selectExpr(*[f"`{c}`" for c in cols]).agg(*[F.expr(a) for a in aggs])
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            usable = f"_s{i} > 0 AND _s{j} > 0"
            r = "1.0D" if i == j else f"try_divide(_c{min(i, j)}_{max(i, j)}, _s{i} * _s{j})"
            entries.append(f"named_struct('feature_a', '{a}', 'feature_b', '{b}', 'r', CASE WHEN {usable} THEN {r} END)")
    return wide.selectExpr(f"inline(array({', '.join(entries)}))")


def prune_correlated(corr: DataFrame, order: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """``feature, removed``: a feature is removed when |r| > threshold with any feature
    earlier in ``order``, whether or not that one was removed itself."""
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("feature_a"))
    pos_b = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("feature_b"))
    flagged = corr.where((pos_b < pos) & (F.abs(F.col("r")) > threshold)).select(F.col("feature_a").alias("feature")).distinct()
    names = corr.select(F.col("feature_a").alias("feature")).distinct()
    return names.join(flagged.withColumn("removed", F.lit(True)), "feature", "left").select(
        "feature", F.coalesce("removed", F.lit(False)).alias("removed")
    )


def _k_rank(n: Column, m: Column | None = None) -> Column:
    if m is None:
        core = n * (n + 1) / 4.0 - F.lit(Z_975) * F.sqrt(n * (n + 1) * (2 * n + 1) / 24.0)
    else:
        core = n * m / 2.0 - F.lit(Z_975) * F.sqrt(n * m * (n + m + 1) / 12.0)
    return F.ceil(core).cast("long")


def paired_k(n: int) -> int:
    return math.ceil(n * (n + 1) / 4.0 - Z_975 * math.sqrt(n * (n + 1) * (2 * n + 1) / 24.0))


def unpaired_k(n: int, m: int) -> int:
    return math.ceil(n * m / 2.0 - Z_975 * math.sqrt(n * m * (n + m + 1) / 12.0))


def paired_median_ci(diffs: DataFrame, value_col: str = "d") -> tuple[int, int, float | None, float | None]:
    """``(n, k, low, high)``: the k-th smallest and largest Walsh average of the
    differences, i <= j with multiplicity; null bounds when k < 1."""
    w = weighted_values(diffs, value_col)
    n = w.agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    k = paired_k(n) if n else 0
    if k < 1:
        return n, k, None, None
    low, high = kth_smallest_and_largest(w, w, k, diagonal=True)
    return n, k, None if low is None else low / 2.0, None if high is None else high / 2.0


def unpaired_median_ci(x: DataFrame, y: DataFrame, x_col: str = "x", y_col: str = "y") -> tuple[int, int, int, float | None, float | None]:
    """``(n, m, k, low, high)``: the k-th smallest and largest of all x - y."""
    wx = weighted_values(x, x_col)
    wy = weighted_values(y, y_col, -1.0)
    n = wx.agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    m = wy.agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    k = unpaired_k(n, m) if n and m else 0
    if k < 1:
        return n, m, k, None, None
    low, high = kth_smallest_and_largest(wx, wy, k)
    return n, m, k, low, high
