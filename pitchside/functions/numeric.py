"""Numeric helpers: half-up rounding, row means, seeded hashing, arg-max labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round a double half up to ``digits`` decimals (Spark's ``round`` is HALF_UP)."""
    return F.round(_c(col).cast("double"), digits)


def ratio_half_up(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half up on the exact decimal ratio; null when ``den`` is 0.

    Counts are divided as decimals so that ties such as 57/800 = 0.07125 round up
    the way decimal arithmetic says, independent of binary floating point.
    """
    # decimal(18,0) / decimal(18,0) keeps 19 digits of scale, so the quotient is
    # rounded once, here, and not first to 6 digits by the division itself.
    n = _c(num).cast("decimal(18,0)")
    d = F.nullif(_c(den), F.lit(0)).cast("decimal(18,0)")
    return F.round(F.try_divide(n, d), digits).cast("double")


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean across columns, skipping nulls; null when every column is null."""
    cs = [_c(c).cast("double") for c in cols]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cs])
    count = reduce(lambda a, b: a + b, [F.when(c.isNotNull(), 1).otherwise(0) for c in cs])
    return F.try_divide(total, count.cast("double"))


def seeded_hash(col: Column | str, seed: int = 42) -> Column:
    """Repeatable 60-bit hash: the first 15 hex digits of ``md5(f"{seed}:{value}")``.

    Depends only on the value and the seed, so samples built on it do not change
    with row order or partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), _c(col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def argmax_label(cols: Sequence[Column | str], labels: Sequence[str]) -> Column:
    """Label of the largest column; the first listed wins ties, nulls are skipped.

    Null when every column is null.
    """
    cs = [_c(c) for c in cols]
    top = F.greatest(*cs)
    expr = None
    for c, label in zip(cs, labels):
        cond = c.isNotNull() & (c == top)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
