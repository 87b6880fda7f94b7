"""Streaming queries over the finished-match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.plans.build import run_key
from pitchside.streaming.running_tables import run_league_counts, run_mood_counts
from pitchside.workspace import store_path

# Part of every stream's state location: a change to a stream's stateful plan
# bumps it, so a new plan never resumes from state written by an older one.
STATE_VERSION = 1


def streaming_league_factors(spark: SparkSession, folder: str) -> DataFrame:
    """League factors kept current as finished matches stream in; repeated deliveries
    change nothing and a restart resumes from the saved state."""
    key = run_key(folder, "league_counts", STATE_VERSION)
    return run_league_counts(
        spark,
        folder,
        "match_history.parquet",
        store_path(spark, "streams", key, "table"),
        store_path(spark, "streams", key, "checkpoint"),
    )


def streaming_mood_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """The home-mood against result table kept current as finished matches stream in."""
    key = run_key(folder, "mood_counts", STATE_VERSION)
    return run_mood_counts(
        spark,
        folder,
        "match_history.parquet",
        store_path(spark, "streams", key, "table"),
        store_path(spark, "streams", key, "checkpoint"),
    )
