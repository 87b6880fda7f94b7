"""Distribution functions for test statistics, without SciPy.

Scalar helpers applied to aggregated rows (one row per group or feature) through
pandas UDFs: the normal distribution from the standard library, Student's t and
the F tail from the regularized incomplete beta function, the exact null
distribution of the signed-rank statistic, and Royston's Shapiro-Wilk weights
and p-value.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

_STD = NormalDist()


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_ppf(p: float) -> float:
    return _STD.inv_cdf(p)


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def t_ppf(p: float, df: float) -> float:
    """Student-t quantile by bisection on the CDF."""
    if not 0.0 < p < 1.0 or df <= 0:
        return float("nan")
    if p == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F(d1, d2) distribution."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


@lru_cache(maxsize=64)
def _signed_rank_counts(n: int) -> tuple[int, ...]:
    """Number of subsets of {1..n} with each rank sum 0..n(n+1)/2."""
    top = n * (n + 1) // 2
    counts = [0] * (top + 1)
    counts[0] = 1
    for r in range(1, n + 1):
        for s in range(top, r - 1, -1):
            counts[s] += counts[s - r]
    return tuple(counts)


def signed_rank_exact_p(stat: float, n: int) -> float:
    """Two-sided exact p-value of min(W+, W-) with n untied nonzero differences."""
    counts = _signed_rank_counts(n)
    total = 2.0**n
    below = sum(counts[: int(math.floor(stat)) + 1])
    return min(1.0, 2.0 * below / total)


# Royston (1995) polynomial coefficients for the Shapiro-Wilk weights and p-value.
_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_G = (-2.273, 0.459)
_C3 = (0.5440, -0.39978, 0.025054, -0.0006714)
_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
_C6 = (-0.4803, -0.082676, 0.0030302)


def _poly(coefs: tuple[float, ...], x: float) -> float:
    return sum(c * x**i for i, c in enumerate(coefs))


@lru_cache(maxsize=16)
def shapiro_weights(n: int) -> tuple[float, ...]:
    """Weights a_1..a_n of the W statistic for ordered samples of size n (3 <= n <= 5000)."""
    if n == 3:
        r = math.sqrt(0.5)
        return (-r, 0.0, r)
    m = [normal_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    ssq = sum(v * v for v in m)
    u = 1.0 / math.sqrt(n)
    a = [0.0] * n
    an = m[-1] / math.sqrt(ssq) + _poly(_C1, u)
    if n > 5:
        an1 = m[-2] / math.sqrt(ssq) + _poly(_C2, u)
        phi = (ssq - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
        for i in range(2, n - 2):
            a[i] = m[i] / math.sqrt(phi)
        a[0], a[1], a[-2], a[-1] = -an, -an1, an1, an
    else:
        phi = (ssq - 2 * m[-1] ** 2) / (1 - 2 * an**2)
        for i in range(1, n - 1):
            a[i] = m[i] / math.sqrt(phi)
        a[0], a[-1] = -an, an
    return tuple(a)


def shapiro_weight(i: int, n: int) -> float:
    """Weight of the i-th smallest value (1-based)."""
    return shapiro_weights(n)[i - 1]


def shapiro_p(w: float, n: int) -> float:
    """Royston's (1995) p-value of W for 3 <= n <= 5000."""
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(min(w, 1.0))) - math.asin(math.sqrt(0.75)))
        return max(p, 0.0)
    if w >= 1.0:
        return 1.0
    if n <= 11:
        gamma = _poly(_G, n)
        arg = gamma - math.log1p(-w)
        if arg <= 0:
            return 0.0
        y = -math.log(arg)
        mu = _poly(_C3, n)
        sigma = math.exp(_poly(_C4, n))
    else:
        xx = math.log(n)
        y = math.log1p(-w)
        mu = _poly(_C5, xx)
        sigma = math.exp(_poly(_C6, xx))
    return 1.0 - normal_cdf((y - mu) / sigma)
