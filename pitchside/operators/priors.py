"""Prior-probability baselines and filling of missing model probabilities.

A prior gives every match the same (home, draw, away) probabilities (uniform or
global) or those of its league. League priors are one grouped aggregate; the
result has one row per league and is joined back by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.stages import join_lookup
from pitchside.schema import LABELS

# Uniform prior, as three decimals that sum to one: home gets the extra 1e-7.
UNIFORM = (0.3333334, 0.3333333, 0.3333333)


def label_shares(df: DataFrame, group_cols: Sequence[str] = (), label_col: str = "target", labels: Sequence[str] = LABELS) -> DataFrame:
    """Unrounded share of each label per group (0 for a label never seen there).

    Rows with a null label are left out.
    """
    rows = df.where(F.col(label_col).isNotNull())
    counts = [F.count_if(F.col(label_col) == lab).alias(f"_c_{lab}") for lab in labels]
    agg = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), *counts)
    return agg.select(*group_cols, *[(F.col(f"_c_{lab}") / F.col("_n")).alias(lab) for lab in labels])


def uniform_prior(labels: Sequence[str] = LABELS) -> list[Column]:
    return [F.lit(v).alias(lab) for v, lab in zip(UNIFORM, labels)]


def league_prior_table(train: DataFrame, league_col: str = "league_id", label_col: str = "target") -> DataFrame:
    """League label shares on training matches plus a row with a null league holding
    the uniform fallback for leagues not seen in training."""
    leagues = label_shares(train.where(F.col(league_col).isNotNull()), [league_col], label_col)
    fallback = train.sparkSession.range(1).select(F.lit(None).cast("string").alias(league_col), *uniform_prior())
    return leagues.unionByName(fallback)


def with_prior(df: DataFrame, prior: str, train: DataFrame, league_col: str = "league_id", label_col: str = "target") -> DataFrame:
    """Adds ``home``, ``draw``, ``away`` from the named prior: 'uniform', 'global' or 'league'.

    'league' falls back to uniform when a match's league is null or unseen in ``train``.
    """
    if prior == "uniform":
        return df.select("*", *uniform_prior())
    if prior == "global":
        shares = label_shares(train, (), label_col)
        packed = shares.select(F.struct(*LABELS).alias("s")).scalar()
        return df.select("*", *[packed.getField(lab).alias(lab) for lab in LABELS])
    if prior == "league":
        shares = label_shares(train.where(F.col(league_col).isNotNull()), [league_col], label_col)
        renamed = shares.select(league_col, *[F.col(lab).alias(f"_p_{lab}") for lab in LABELS])
        joined = join_lookup(df, renamed, league_col, renamed.count())
        known = F.col(f"_p_{LABELS[0]}").isNotNull()
        return joined.select(
            *df.columns,
            *[F.when(known, F.col(f"_p_{lab}")).otherwise(F.lit(u)).alias(lab) for lab, u in zip(LABELS, UNIFORM)],
        )
    raise ValueError(f"unknown prior {prior!r}")
