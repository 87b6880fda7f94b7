"""Known answers for the statistical tests, and pairwise intervals against brute force."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.functions import distributions as dist
from pitchside.operators import stats


def _values(spark, xs, name="x"):
    return spark.createDataFrame([(float(v),) for v in xs], f"{name} double")


def test_mean_ci_known_answer(spark):
    got = stats.mean_ci(_values(spark, [1, 2, 3, 4, 5]), "x").first()
    assert got["mean"] == 3.0
    assert math.isclose(got["low"], 1.036757, abs_tol=1e-6) and math.isclose(got["high"], 4.963243, abs_tol=1e-6)


def test_mean_ci_single_value_has_no_bounds(spark):
    got = stats.mean_ci(_values(spark, [7]), "x").first()
    assert got["n"] == 1 and got["low"] is None and got["high"] is None


DIFFS = [6, 8, 14, 16, 23, 24, 28, 29, 41, -48, 49, 56, 60, -67, 75]


def test_paired_median_ci_known_answer(spark):
    assert stats.paired_median_ci(_values(spark, DIFFS, "d"), "d") == (15, 26, 4.0, 41.5)


def test_paired_median_ci_tiny_sample_is_null(spark):
    n, k, low, high = stats.paired_median_ci(_values(spark, [1, 2, 3, 4], "d"), "d")
    assert k < 1 and low is None and high is None


def test_unpaired_median_ci_known_answer(spark):
    x = _values(spark, [10, 12, 15, 17, 21, 26], "x")
    y = _values(spark, [7, 8, 11, 13, 14], "y")
    assert stats.unpaired_median_ci(x, y) == (6, 5, 5, -1.0, 13.0)


def _brute_unpaired(x, y, k):
    d = sorted(a - b for a in x for b in y)
    return d[k - 1], d[-k]


def _brute_walsh(d, k):
    w = sorted(d[i] + d[j] for i in range(len(d)) for j in range(i, len(d)))
    return w[k - 1] / 2, w[-k] / 2


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.integers(-40, 40), min_size=8, max_size=60),
    st.lists(st.integers(-40, 40), min_size=8, max_size=60),
)
def test_unpaired_matches_brute_force_with_ties(spark, xs, ys):
    x = [v / 4 for v in xs]
    y = [v / 4 for v in ys]
    n, m, k, low, high = stats.unpaired_median_ci(_values(spark, x, "x"), _values(spark, y, "y"))
    if k < 1:
        assert low is None
        return
    assert (low, high) == _brute_unpaired(x, y, k)


def test_pairwise_selection_on_wide_continuous_sample(spark):
    rng = random.Random(3)
    x = [round(rng.gauss(0, 1), 3) for _ in range(500)] + [0.5] * 40
    y = [round(rng.gauss(0.3, 1), 2) for _ in range(450)]
    n, m, k, low, high = stats.unpaired_median_ci(_values(spark, x, "x"), _values(spark, y, "y"))
    assert (low, high) == _brute_unpaired(x, y, k)
    d = [round(rng.gauss(0, 1), 4) for _ in range(250)] + [0.0, 0.0, 1.0, 1.0]
    n, k, low, high = stats.paired_median_ci(_values(spark, d, "d"), "d")
    assert (low, high) == _brute_walsh(d, k)


def test_shapiro_wilk_known_answer(spark):
    xs = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    got = stats.shapiro_wilk(_values(spark, xs), "x").first()
    assert math.isclose(got["shapiro_w"], 0.788815, abs_tol=1e-6)
    assert math.isclose(got["shapiro_p"], 0.006704, abs_tol=1e-6)


def test_shapiro_wilk_needs_three_values(spark):
    got = stats.shapiro_wilk(_values(spark, [1, 2]), "x").first()
    assert got["shapiro_w"] is None and got["shapiro_p"] is None


def test_signed_rank_exact_and_normal(spark):
    got = stats.signed_rank_test(_values(spark, DIFFS, "d"), "d").first()
    assert got["wilcoxon_stat"] == 24.0
    assert math.isclose(got["wilcoxon_p"], 0.041260, abs_tol=1e-6)
    long = DIFFS * 4  # 60 differences: beyond the exact limit, ties present
    got = stats.signed_rank_test(_values(spark, long, "d"), "d").first()
    assert got["n"] == 60 and 0 < got["wilcoxon_p"] < 1


def test_normal_approximation_matches_known_value():
    n, stat = 15, 24.0
    mu = n * (n + 1) / 4
    sd = math.sqrt(n * (n + 1) * (2 * n + 1) / 24)
    assert math.isclose(2 * dist.normal_cdf(-abs((stat - mu) / sd)), 0.040888, abs_tol=1e-6)


def test_anova_known_answer(spark):
    rows = [(v, "a") for v in (1, 2, 3)] + [(v, "b") for v in (2, 3, 4)] + [(v, "c") for v in (6, 7, 8)]
    df = spark.createDataFrame([(float(v), c, 1.0) for v, c in rows], "f double, target string, k double")
    got = {r["feature"]: r for r in stats.anova_f(df, ["f", "k"]).collect()}
    assert math.isclose(got["f"]["f_statistic"], 21.0)
    assert math.isclose(got["f"]["p_value"], 0.001953125, rel_tol=1e-9)
    assert got["k"]["f_statistic"] is None and got["k"]["p_value"] is None


def test_prune_correlated_counts_removed_predecessors(spark):
    corr = spark.createDataFrame(
        [("a", "b", 0.95), ("b", "a", 0.95), ("b", "c", 0.95), ("c", "b", 0.95), ("a", "c", 0.85), ("c", "a", 0.85),
         ("a", "a", 1.0), ("b", "b", 1.0), ("c", "c", 1.0)],
        "feature_a string, feature_b string, r double",
    )
    got = {r["feature"]: r["removed"] for r in stats.prune_correlated(corr, ["a", "b", "c"], 0.9).collect()}
    assert got == {"a": False, "b": True, "c": True}


def test_correlation_is_symmetric_and_null_for_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in stats.correlation_long(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "b")] == pytest.approx(got[("b", "a")])


def test_t_quantile():
    assert math.isclose(dist.t_ppf(0.975, 4), 2.776445, abs_tol=1e-6)
    assert math.isclose(dist.t_ppf(0.975, 1000), 1.962339, abs_tol=1e-5)
