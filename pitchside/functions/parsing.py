"""Parsers for the text and float-coded fields of the raw match feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_history_flag(col: Column | str) -> Column:
    """History flags are stored as 1.0 / 0.0: true for 1.0, false otherwise, null stays null."""
    return _c(col) == F.lit(1.0)


def parse_cup_flag(col: Column | str) -> Column:
    """Cup flag text to 0 or 1 through Spark's boolean cast.

    ``True``/``true``/``1`` give 1, ``False``/``false``/``0`` give 0; empty text, other
    text and null give null.
    """
    return _c(col).try_cast("boolean").cast("int")


_GOALS = r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"


def parse_score(col: Column | str) -> Column:
    """Score text ``"{home}-{away}"`` to ``struct(home_goals, away_goals, outcome)``.

    The text must hold exactly one ``-`` with a whole number of digits on each side
    (surrounding spaces allowed). Anything else - null, empty, ``3``, ``-1``, ``2:1``,
    words - gives null goals and a null outcome. Outcome is HOME, AWAY or DRAW.
    """
    score = _c(col)
    ok = score.rlike(_GOALS)
    home = F.when(ok, F.regexp_extract(score, _GOALS, 1).try_cast("int"))
    away = F.when(ok, F.regexp_extract(score, _GOALS, 2).try_cast("int"))
    outcome = (
        F.when(home > away, F.lit("HOME"))
        .when(home < away, F.lit("AWAY"))
        .when(home == away, F.lit("DRAW"))
    )
    return F.struct(home.alias("home_goals"), away.alias("away_goals"), outcome.alias("outcome"))
