"""Typed scans of the match tables and run-record tables.

Each table lives at ``{folder}/{name}.parquet``. Match tables are read with a
declared schema, so a column the file lacks reads as null instead of shifting
the others, and Catalyst prunes the 190 columns down to what a query uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchside.schema import PROBA_SCHEMA, SCORE_SCHEMA, match_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Finished matches: 10 base columns (``target`` included) and 180 history columns."""
    return spark.read.schema(match_schema(True)).parquet(table_path(folder, "match_history"))


def read_match_upcoming(spark: SparkSession, folder: str) -> DataFrame:
    """Matches still to be predicted: the same layout without ``target``."""
    return spark.read.schema(match_schema(False)).parquet(table_path(folder, "match_upcoming"))


def read_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(table_path(folder, "match_scores"))


def read_match_probas(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PROBA_SCHEMA).parquet(table_path(folder, "match_probas"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any other table by name, with the schema stored in the file."""
    return spark.read.parquet(table_path(folder, name))


def distinct_by_id(df: DataFrame, columns: Sequence[str] | None = None, key: str = "id") -> DataFrame:
    """One row per ``key``, keeping only ``columns``.

    The feeds promise that rows equal in ``key`` are identical copies, so a plain
    ``distinct`` over the pruned columns gives one row per key. It runs as a hash
    aggregate on keys only, with map-side combining, and moves only the columns
    the query needs.
    """
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key])
    return df.distinct()


def finished_matches(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Distinct finished matches with the given columns."""
    return distinct_by_id(read_match_history(spark, folder), columns)


def upcoming_matches(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Distinct upcoming matches with the given columns."""
    return distinct_by_id(read_match_upcoming(spark, folder), columns)


def finished_rows(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Finished-match rows with ``id`` and ``columns``, repeated deliveries still in.

    Copies of a match are identical, so per-row features can be computed first and
    :func:`distinct_by_id` applied to the narrow result: the de-duplicating shuffle
    then moves a few derived columns instead of the raw history slots.
    """
    return read_match_history(spark, folder).select("id", *[c for c in columns if c != "id"])


def upcoming_rows(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Upcoming-match rows with ``id`` and ``columns``, repeated deliveries still in."""
    return read_match_upcoming(spark, folder).select("id", *[c for c in columns if c != "id"])
