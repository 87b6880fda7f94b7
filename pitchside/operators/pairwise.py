"""The k-th smallest of all pairwise sums without listing the pairs.

For values a (weights w_a) and b (weights w_b), the number of pairs with
a + b < t is sum_a w_a * #{b < t - a}. Those counts are as-of lookups of the
points t - a among the sorted b values: a union of both, range-partitioned by
value, numbered inside each range with the totals of earlier ranges carried in.
Work per step is linear in the number of distinct values, never in the number
of pairs.

Selection narrows a value interval [lo, hi) holding the k-th sum: each step
counts pairs below a batch of thresholds in one job, and checks whether the
smallest pair sum at or above ``lo`` is already the answer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.ranking import min_after, sum_before

THRESHOLDS_PER_STEP = 32
# Grid thresholds sit at this fraction of a step rather than on round values.
OFFSET = 0.6180339887
MAX_STEPS = 80


def weighted_values(df: DataFrame, col: str, scale: float = 1.0) -> DataFrame:
    """Distinct non-null values of ``col`` (times ``scale``) with their multiplicity."""
    v = (F.col(col).cast("double") * F.lit(scale)).alias("v")
    return df.select(v).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("w"))


def _union(points: DataFrame, queries: DataFrame) -> DataFrame:
    """Points (kind 1) and queries (kind 0) in one frame; query columns other than
    ``q`` ride along as payload (null on point rows)."""
    payload = [f for f in queries.schema.fields if f.name != "q"]
    pts = points.select(
        F.col("v").alias("_val"), F.lit(1).alias("_kind"), F.col("w").cast("long").alias("_w"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in payload],
    )
    qs = queries.select(
        F.col("q").alias("_val"), F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("_w"),
        *[F.col(f.name) for f in payload],
    )
    return pts.unionByName(qs)


def count_below(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query row (``q`` plus payload): ``n_lt`` = total weight of points below q.

    At equal values queries sort before points, so a point equal to q is not counted.
    """
    payload = [c for c in queries.columns if c != "q"]
    scanned = sum_before(_union(points, queries), "_val", "_w", "_n", tie_col="_kind")
    return scanned.where(F.col("_kind") == 0).select(*payload, F.col("_n").alias("n_lt"))


def first_at_or_above(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query row (``q`` plus payload): ``v_ge`` = the smallest point value >= q."""
    payload = [c for c in queries.columns if c != "q"]
    pv = F.when(F.col("_kind") == 1, F.col("_val"))
    scanned = min_after(_union(points, queries), "_val", pv, "_next", tie_col="_kind")
    return scanned.where(F.col("_kind") == 0).select(*payload, F.col("_next").alias("v_ge"))


def _pairs_below(a: DataFrame, b: DataFrame, thresholds: Sequence[float], diagonal: bool) -> list[int]:
    """Pairs with a + b < t for each threshold; with ``diagonal`` (a and b the same
    values) only pairs i <= j are counted. One job for all thresholds."""
    if not thresholds:
        return []
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    fanned = a.select("v", "w", F.posexplode(grid).alias("tid", "t"))
    queries = fanned.select((F.col("t") - F.col("v")).alias("q"), F.col("w").alias("wa"), "tid")
    below = count_below(b, queries)
    counts = below.groupBy("tid").agg(F.sum(F.col("n_lt") * F.col("wa")).alias("c"))
    if diagonal:
        diag = fanned.where(F.lit(2.0) * F.col("v") < F.col("t")).groupBy("tid").agg(F.sum("w").alias("d"))
        counts = counts.join(diag, "tid", "full").select(
            "tid", ((F.coalesce("c", F.lit(0)) + F.coalesce("d", F.lit(0))) / 2).cast("long").alias("c")
        )
    got = {r["tid"]: int(r["c"]) for r in counts.collect()}
    return [got.get(i, 0) for i in range(len(thresholds))]


def _band_pairs(a: DataFrame, b: DataFrame, lo: float, hi: float, diagonal: bool) -> DataFrame:
    """Value pairs (u from a, v from b) with lo <= u + v < hi, and their multiplicity.

    A band join as an equi-join: b is bucketed by width hi - lo, and each a value
    looks only at the two buckets its band can touch.
    """
    width = hi - lo
    bb = b.select(F.col("v").alias("_v"), F.col("w").alias("_wv"), F.floor(F.col("v") / F.lit(width)).cast("long").alias("_bkt"))
    start = F.floor((F.lit(lo) - F.col("v")) / F.lit(width)).cast("long")
    aa = a.select(F.col("v").alias("_u"), F.col("w").alias("_wu"), F.explode(F.array(start, start + 1)).alias("_bkt"))
    pairs = aa.join(bb, "_bkt").select("_u", "_v", "_wu", "_wv", (F.col("_u") + F.col("_v")).alias("s"))
    # The same comparison as the counts (v against t - u), so the band holds exactly
    # the pairs counted between lo and hi.
    pairs = pairs.where((F.col("_v") >= F.lit(lo) - F.col("_u")) & (F.col("_v") < F.lit(hi) - F.col("_u")))
    if diagonal:
        pairs = pairs.where(F.col("_u") <= F.col("_v"))
        mult = F.when(F.col("_u") == F.col("_v"), F.col("_wu") * (F.col("_wu") + 1) / 2).otherwise(F.col("_wu") * F.col("_wv"))
    else:
        mult = F.col("_wu") * F.col("_wv")
    return pairs.select("s", mult.cast("long").alias("m"))


# Pair counts at or below this are listed directly from their value band.
BAND_PAIRS_MAX = 200_000


def kth_smallest_sums(a: DataFrame, b: DataFrame, ks: Sequence[int], diagonal: bool = False) -> list[float | None]:
    """The k-th smallest (1-based, with multiplicity) of a + b, for each k in ``ks``.

    ``a`` and ``b`` are weighted value frames (see :func:`weighted_values`). With
    ``diagonal`` both are the same values and only pairs i <= j count. Each rank's
    value interval is narrowed by exact pair counts on a grid of thresholds (one job
    per step for all ranks) until it holds at most :data:`BAND_PAIRS_MAX` pairs;
    those pairs are then listed with a band join and the rank is read off them.
    """
    a = a.cache()
    b = b.cache()
    try:
        ea = a.agg(F.min("v"), F.max("v"), F.sum("w")).first()
        eb = b.agg(F.min("v"), F.max("v"), F.sum("w")).first()
        if ea[0] is None or eb[0] is None:
            return [None for _ in ks]
        total = ea[2] * (ea[2] + 1) // 2 if diagonal else ea[2] * eb[2]
        lo0, hi0 = ea[0] + eb[0], math.nextafter(ea[1] + eb[1], math.inf)
        brackets = {k: [lo0, hi0, 0, total] for k in ks if 1 <= k <= total}
        guesses = _sampled_thresholds(a, b, [k / total for k in brackets], lo0, hi0)
        for step in range(MAX_STEPS):
            wide = [k for k, (lo, hi, clo, chi) in brackets.items() if chi - clo > BAND_PAIRS_MAX and math.nextafter(lo, math.inf) < hi]
            if not wide:
                break
            grid: list[tuple[int, float]] = []
            for k in wide:
                lo, hi = brackets[k][0], brackets[k][1]
                if step == 0 and guesses.get(k / total):
                    grid += [(k, t) for t in guesses[k / total] if lo < t < hi]
                    continue
                width = (hi - lo) / (THRESHOLDS_PER_STEP + 1)
                grid += [(k, lo + width * (i + OFFSET)) for i in range(THRESHOLDS_PER_STEP) if lo < lo + width * (i + OFFSET) < hi]
            counts = _pairs_below(a, b, [t for _, t in grid], diagonal)
            for (k, t), c in zip(grid, counts):
                br = brackets[k]
                if c < k and t > br[0]:
                    br[0], br[2] = t, c
                elif c >= k and t < br[1]:
                    br[1], br[3] = t, c
        out = []
        for k in ks:
            if k not in brackets:
                out.append(None)
                continue
            lo, hi, clo, _ = brackets[k]
            band = _band_pairs(a, b, lo, hi, diagonal)
            out.append(_kth_in_band(band, k - clo))
        return out
    finally:
        a.unpersist()
        b.unpersist()


# Values drawn from each side to guess where a rank's pair sum lies.
SAMPLE_VALUES = 2000
# Rank offsets (as shares of all pairs) around a guess at which exact counts are taken.
GUESS_OFFSETS = (0.0, 0.0002, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)


def _sampled_thresholds(a: DataFrame, b: DataFrame, shares: list[float], lo: float, hi: float) -> dict[float, list[float]]:
    """Thresholds around each target share, from the pair sums of a bounded random
    sample of values (at most SAMPLE_VALUES from each side reach the driver)."""
    import numpy as np

    def draw(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = df.orderBy(F.rand(17)).limit(SAMPLE_VALUES).collect()
        return np.array([r["v"] for r in rows], dtype=float), np.array([r["w"] for r in rows], dtype=float)

    va, wa = draw(a)
    vb, wb = draw(b)
    if len(va) == 0 or len(vb) == 0:
        return {}
    sums = (va[:, None] + vb[None, :]).ravel()
    weights = (wa[:, None] * wb[None, :]).ravel()
    order = np.argsort(sums, kind="stable")
    sums, cum = sums[order], np.cumsum(weights[order])
    cum /= cum[-1]
    out: dict[float, list[float]] = {}
    last = len(sums) - 1
    for p in shares:
        ts = set()
        for off in GUESS_OFFSETS:
            for q in (p - off, p + off):
                if 0.0 < q < 1.0:
                    i = min(int(np.searchsorted(cum, q)), last)
                    j = min(i + 1, last)
                    # Between two sampled sums, off-centre, so that a threshold does not
                    # coincide with a pair sum on a decimal grid.
                    ts.add(float(sums[i] + OFFSET * (sums[j] - sums[i])))
        out[p] = sorted(t for t in ts if lo < t < hi)
    return out


def _kth_in_band(band: DataFrame, k: int) -> float | None:
    """The k-th smallest value of a small weighted band of pair sums."""
    per_value = band.groupBy("s").agg(F.sum("m").alias("m"))
    upto = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = per_value.withColumn("_cum", F.sum("m").over(upto)).where(F.col("_cum") >= k).agg(F.min("s")).first()
    return row[0]


def kth_smallest_sum(a: DataFrame, b: DataFrame, k: int, diagonal: bool = False) -> float | None:
    return kth_smallest_sums(a, b, [k], diagonal)[0]


def kth_smallest_and_largest(a: DataFrame, b: DataFrame, k: int, diagonal: bool = False) -> tuple[float | None, float | None]:
    """The k-th smallest and the k-th largest pair sum (the latter is the
    (N - k + 1)-th smallest of N pairs), found in the same jobs."""
    na = a.agg(F.sum("w")).first()[0] or 0
    nb = b.agg(F.sum("w")).first()[0] or 0
    total = na * (na + 1) // 2 if diagonal else na * nb
    low, high = kth_smallest_sums(a, b, [k, total - k + 1], diagonal)
    return low, high
