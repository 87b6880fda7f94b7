"""Frames that many queries share: scored matches, the chronological split and the
built feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.split import chronological_split
from pitchside.sources.tables import finished_matches, read_match_scores


def scored_matches(spark: SparkSession, folder: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct finished matches that have a row in ``match_scores``."""
    history = finished_matches(spark, folder, ("match_date",) + tuple(c for c in columns if c != "match_date"))
    # A semi join needs no de-duplication of the score side.
    return history.join(read_match_scores(spark, folder).select("id"), "id", "left_semi")


def split_training_matches(spark: SparkSession, folder: str, threshold: float = 0.80) -> DataFrame:
    """Each scored finished match with its split ('train', 'valid' or null) and the cutoff.

    The cutoff is the Monday of the first week whose cumulative share of dated
    scored matches is strictly above ``threshold``.
    """
    return chronological_split(scored_matches(spark, folder), threshold).select("id", "split", "cutoff")


def split_matches(
    spark: SparkSession, folder: str, columns: tuple[str, ...], threshold: float = 0.80
) -> DataFrame:
    """Scored finished matches with ``columns`` and their split; null-split rows dropped."""
    rows = chronological_split(scored_matches(spark, folder, columns), threshold)
    return rows.where(F.col("split").isNotNull()).drop("cutoff")
